"""Audits of the raw feed: NULLs, repeats, stray codes and times, and row reconciliation.

Each audit is one aggregation over the raw (or staged) table; repeated rows
count every time. Repeated rows are found by a hash first and then grouped
on all 24 columns with Spark's partial aggregation, so a group of copies
holding a large share of the table is combined on the map side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.operators.broadcast import broadcast_if_small
from faregrid.operators.staging import valid_trip
from faregrid.schemas import COMPANY_BY_LICENCE, EXCLUDED_BOROUGHS, RAW_TRIP_COLUMNS, UNKNOWN_BOROUGH
from faregrid.sources.tables import ensure_checkpoint_dir


def raw_null_counts(raw: DataFrame) -> DataFrame:
    """NULLs per column of the raw trip table, with the table's row count.

    One pass computes all 24 counts; the single result row is unpivoted
    into one row per column.
    """
    counts = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in RAW_TRIP_COLUMNS],
    )
    return counts.unpivot("rows", RAW_TRIP_COLUMNS, "column_name", "null_count").select(
        "column_name", "null_count", "rows"
    )


def duplicate_trip_rows(raw: DataFrame) -> DataFrame:
    """Groups of raw rows identical in all 24 columns (NULL equals NULL) with more than one member.

    Rows are first counted by a hash, so that a task holds eight bytes for a row that occurs once.
    Only rows whose hash occurs again are then compared in full.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    hashed = raw.withColumn("_hash", F.xxhash64(*RAW_TRIP_COLUMNS))
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_hash").checkpoint()
    return (
        hashed.join(broadcast_if_small(again, max_rows=2_000_000), "_hash", "left_semi")
        .groupBy(*RAW_TRIP_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def duplicate_zone_ids(raw_zones: DataFrame) -> DataFrame:
    """Non-NULL zone ids listed more than once; each multiplies the trips that reference it."""
    return (
        raw_zones.where(F.col("locationid").isNotNull())
        .groupBy("locationid")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def unexpected_licence_values(raw: DataFrame, accepted: tuple[str, ...] = tuple(COMPANY_BY_LICENCE)) -> DataFrame:
    """Non-NULL licence values other than the accepted codes (exact text), with their trip counts."""
    lic = F.col("hvfhs_license_num")
    return raw.where(lic.isNotNull() & ~lic.isin(*accepted)).groupBy("hvfhs_license_num").agg(
        F.count(F.lit(1)).alias("trips")
    )


def trips_outside_period(raw: DataFrame, start: dt.date = dt.date(2023, 1, 1), end: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Trips whose pickup falls before ``start`` or at/after ``end``, per pickup month."""
    t = F.col("pickup_datetime")
    # Bounds as text, so no session or process time zone can shift them.
    lo = F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{end.isoformat()} 00:00:00").cast("timestamp_ntz")
    return (
        raw.where(t.isNotNull() & ((t < lo) | (t >= hi)))
        .groupBy(F.trunc(F.to_date(t), "month").alias("pickup_month"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def duration_disagreement(stg: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Per company: staged trips, trips ending before they start, and trips whose reported seconds
    differ from the timestamps by more than the tolerance."""
    elapsed = F.timestamp_diff("SECOND", F.col("pickup_datetime"), F.col("dropoff_datetime"))
    secs = F.col("trip_duration_seconds")
    return stg.groupBy("company").agg(
        F.count(F.lit(1)).alias("staged_trips"),
        F.count_if(F.col("dropoff_datetime") < F.col("pickup_datetime")).alias("backwards"),
        F.count_if(secs.isNotNull() & (F.abs(secs - elapsed) > tolerance_seconds)).alias("mismatched"),
    )


def row_reconciliation(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows at each layer: raw, staged, joined (after both zone joins) and fact (after the borough filter).

    Computed in one pass over the raw table: each zone id carries how many
    zone rows it matches (join fan-out) and how many of those are city
    boroughs, so a trip's joined and fact row counts are products of the
    two ends' figures. No trip row is joined or shuffled.
    """
    borough = F.coalesce(F.col("borough"), F.lit(UNKNOWN_BOROUGH))
    stats = broadcast_if_small(
        zones.groupBy("zone_id").agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(~borough.isin(*EXCLUDED_BOROUGHS)).alias("city"),
        )
    )
    pu = stats.select(F.col("zone_id").alias("pulocationid"), F.col("matches").alias("pu_m"), F.col("city").alias("pu_c"))
    do = stats.select(F.col("zone_id").alias("dolocationid"), F.col("matches").alias("do_m"), F.col("city").alias("do_c"))
    flagged = raw.select("pulocationid", "dolocationid", F.coalesce(valid_trip(), F.lit(False)).alias("_valid"))
    joined = flagged.join(pu, "pulocationid", "left").join(do, "dolocationid", "left")
    valid = F.col("_valid")
    totals = joined.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(valid).alias("staged"),
        F.coalesce(F.sum(F.when(valid, F.coalesce("pu_m", F.lit(1)) * F.coalesce("do_m", F.lit(1)))), F.lit(0)).alias("joined"),
        F.coalesce(F.sum(F.when(valid, F.coalesce("pu_c", F.lit(0)) * F.coalesce("do_c", F.lit(0)))), F.lit(0)).alias("fact"),
    )
    return totals.unpivot([], ["raw", "staged", "joined", "fact"], "stage", "rows").select(
        "stage", F.col("rows").cast("long").alias("rows")
    )
