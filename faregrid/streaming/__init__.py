"""Incremental jobs on Structured Streaming: landing, hourly counts, dedup and the monthly mart.

Every job reads files as a stream, keeps its progress and state in a
checkpoint folder under the warehouse, and runs with
``trigger(availableNow=True)``: each run processes whatever arrived since
the last one and stops; ``max_files_per_trigger`` bounds each micro-batch.
A run stopped half way resumes from the last committed batch, so no row
is lost or counted twice.

Aggregating jobs write their complete result each batch with an
idempotent overwrite (``foreachBatch``), which is safe to replay; the
dedup job appends through the file sink, whose commit log makes appends
exactly-once.
"""

from faregrid.streaming.jobs import (
    dedup_trip_stream,
    incremental_monthly_summary,
    ingest_landed_files,
    ingest_new_files,
    row_key,
    streaming_hourly_volume,
)

__all__ = [
    "dedup_trip_stream",
    "incremental_monthly_summary",
    "ingest_landed_files",
    "ingest_new_files",
    "row_key",
    "streaming_hourly_volume",
]
