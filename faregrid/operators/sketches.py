"""Percentiles and distinct counts, exact and approximate.

The approximate forms use Spark's mergeable sketches (a quantile summary
with bounded rank error, HyperLogLog++ for distinct counts), so each task
builds a small sketch and only sketches are shuffled - a borough holding
most trips costs no more than a small one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregrid.sources.tables import ensure_checkpoint_dir

# Rank error of approximate percentiles is at most 1 / accuracy of the rows.
DEFAULT_ACCURACY = 10_000
# Relative standard deviation of approximate distinct counts.
DEFAULT_RSD = 0.01


def exact_percentile(df: DataFrame, col: str, p: float, value_name: str, count_name: str) -> DataFrame:
    """One row: the linearly interpolated ``p`` quantile of the non-NULL values, and their count.

    With ``n`` values sorted into ``x[0..n-1]`` and ``h = p * (n - 1)``, the
    result is ``x[floor(h)] + (x[ceil(h)] - x[floor(h)]) * (h - floor(h))``.

    The input is read once, to count each distinct value. The counts are dealt
    out by value range; ranks are running totals within a range, on top of
    what the ranges before it hold.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = (
        df.groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("c")).where("_v IS NOT NULL")
        .repartitionByRange("_v").withColumn("_range", F.spark_partition_id()).checkpoint()
    )
    schema = f"`{value_name}` double, `{count_name}` long"
    n = counts.agg(F.sum("c")).first()[0]
    if n is None:
        return df.sparkSession.createDataFrame([(None, 0)], schema)
    h = p * (n - 1)
    # One row per range.
    earlier = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.groupBy("_range").agg(F.sum("c").alias("_n")).select("_range", F.coalesce(earlier, F.lit(0)).alias("_before"))
    upto_here = F.sum("c").over(Window.partitionBy("_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumn("_upto", upto_here).join(F.broadcast(offsets), "_range").withColumn("_end", F.col("_before") + F.col("_upto"))
    # The value of rank k is the smallest one with more than k values up to it.
    low, high = ranked.agg(*[F.min(F.when(F.col("_end") > k, F.col("_v"))) for k in (math.floor(h), math.ceil(h))]).first()
    return df.sparkSession.createDataFrame([(float(low + (high - low) * (h - math.floor(h))), n)], schema)


def approx_percentile(c: Column | str, p: float, accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Aggregate: a value whose rank is within ``n / accuracy`` of ``p * n``."""
    return F.percentile_approx(F.col(c) if isinstance(c, str) else c, p, accuracy)


def approx_distinct(cols: Sequence[str], rsd: float = DEFAULT_RSD) -> Column:
    """Aggregate: approximate number of distinct combinations of ``cols``."""
    return F.approx_count_distinct(F.struct(*cols), rsd)
