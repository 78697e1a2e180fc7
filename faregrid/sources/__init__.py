"""Scans of the landing files, schema conforming, table storage and the landing listing."""

from faregrid.sources.files import (
    conform_schema,
    read_legacy_trips,
    read_trips,
    read_zones,
)
from faregrid.sources.tables import TableStore, checkpoint_root, warehouse_for

__all__ = [
    "TableStore",
    "checkpoint_root",
    "conform_schema",
    "read_legacy_trips",
    "read_trips",
    "read_zones",
    "warehouse_for",
]
