"""Ranks over aggregated rows: top-k with ties, per-group top-k, and two-measure rank gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(counts: DataFrame, measure: str, k: int, rank_col: str) -> DataFrame:
    """Rows whose standard rank (gaps, ties shared) by ``measure`` descending is at most ``k``.

    The k-th largest value is found with a distributed top-k (each task
    keeps k rows), then only rows at or above it are ranked, so the ranking
    window sees k rows plus ties, never the whole input.
    """
    kth = counts.select(measure).orderBy(F.col(measure).desc_nulls_last()).limit(k).agg(F.min(measure).alias("_kth"))
    candidates = counts.join(F.broadcast(kth), F.col(measure) >= F.col("_kth"), "left_semi")
    w = Window.orderBy(F.col(measure).desc_nulls_last())
    return candidates.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)


def top_k_per_group(counts: DataFrame, group: Sequence[str], measure: str, k: int, rank_col: str) -> DataFrame:
    """Within each group, rows whose standard rank by ``measure`` descending is at most ``k``."""
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc_nulls_last())
    return counts.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)


def rank_gap(report: DataFrame, first: str, second: str, first_rank: str, second_rank: str) -> DataFrame:
    """Rank rows on two measures (largest first, NULLs last and tied) and add their difference."""
    by_first = Window.orderBy(F.col(first).desc_nulls_last())
    by_second = Window.orderBy(F.col(second).desc_nulls_last())
    return (
        report.withColumn(first_rank, F.rank().over(by_first))
        .withColumn(second_rank, F.rank().over(by_second))
        .withColumn("rank_gap", F.col(first_rank) - F.col(second_rank))
    )
