"""Broadcast only what is proven small.

A broadcast side is copied to every executor, so its size must not grow
with the data. ``broadcast_if_small`` counts the rows first (a cheap,
column-pruned scan of a dimension) and hints a broadcast only below the
limit; above it the join is left to Catalyst, which plans a shuffle join
that adaptive execution can split on skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast by default; the zone lookup has a few hundred rows.
DEFAULT_MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    return F.broadcast(df) if df.count() <= max_rows else df
