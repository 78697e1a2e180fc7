"""Small presentation helpers: previews and ordered reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

PREVIEW_COLUMNS = ("company", "total_fare", "trip_miles", "trip_duration_minutes")


def preview(df: DataFrame, n: int = 50, columns: Sequence[str] = PREVIEW_COLUMNS) -> DataFrame:
    """An arbitrary sample of ``n`` rows (all rows if fewer) of the given columns.

    The limit is the feature here: Spark stops scanning once ``n`` rows are
    found, so the cost does not grow with the table.
    """
    return df.select(*columns).limit(n)
