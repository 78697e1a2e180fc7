"""Staging: keep valid trips, name the company, derive minutes and total fare.

Staging is a narrow transformation (filter + projection): no shuffle, and
the validity predicate is pushed into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.schemas import COMPANY_BY_LICENCE, OTHER_COMPANY, RAW_TRIP_COLUMNS


def company_of(licence: Column | str = "hvfhs_license_num", mapping: Mapping[str, str] = COMPANY_BY_LICENCE) -> Column:
    """Company name for a licence code; exact match only, anything else (NULL too) is Other."""
    c = F.col(licence) if isinstance(licence, str) else licence
    expr = None
    for code, name in mapping.items():
        expr = F.when(c == F.lit(code), F.lit(name)) if expr is None else expr.when(c == F.lit(code), F.lit(name))
    return expr.otherwise(F.lit(OTHER_COMPANY))


def valid_trip() -> Column:
    """Predicate of a valid trip: both times present, positive distance and base fare.

    Evaluates to NULL (not valid) when a compared value is NULL.
    """
    return (
        F.col("pickup_datetime").isNotNull()
        & F.col("dropoff_datetime").isNotNull()
        & (F.col("trip_miles") > 0)
        & (F.col("base_passenger_fare") > 0)
    )


def valid_trips(raw: DataFrame) -> DataFrame:
    return raw.where(valid_trip())


def duration_minutes() -> Column:
    """Reported seconds as minutes, rounded half up to 2 places (double arithmetic)."""
    return F.round(F.col("trip_time") / 60.0, 2)


def total_fare() -> Column:
    """Base fare + tolls + sales tax + congestion surcharge + airport fee (NULL fee as 0).

    Tips and the black-car fund are not part of the fare. Any other NULL
    term makes the total NULL.
    """
    s = (
        F.col("base_passenger_fare")
        + F.col("tolls")
        + F.col("sales_tax")
        + F.col("congestion_surcharge")
        + F.coalesce(F.col("airport_fee"), F.lit(0.0))
    )
    return F.round(s, 2)


def stg_trips(raw: DataFrame, *extra: str) -> DataFrame:
    """Staged trips (18 columns) from the raw trip table; repeats are kept. ``extra`` names columns to carry along."""
    return valid_trips(raw).select(
        company_of().alias("company"),
        F.col("pulocationid").alias("pickup_zone_id"),
        F.col("dolocationid").alias("dropoff_zone_id"),
        "pickup_datetime",
        "dropoff_datetime",
        "trip_miles",
        F.col("trip_time").alias("trip_duration_seconds"),
        duration_minutes().alias("trip_duration_minutes"),
        "base_passenger_fare",
        "tolls",
        "sales_tax",
        "congestion_surcharge",
        "airport_fee",
        "tips",
        "driver_pay",
        total_fare().alias("total_fare"),
        "shared_request_flag",
        "wav_request_flag",
        *extra,
    )


def stg_zones(raw_zones: DataFrame) -> DataFrame:
    """Staged zones: rows with an id, renamed; no dedup, text untouched."""
    return raw_zones.where(F.col("locationid").isNotNull()).select(
        F.col("locationid").alias("zone_id"),
        "borough",
        F.col("zone").alias("zone_name"),
        "service_zone",
    )


def rejection_reason() -> Column:
    """The first staging rule a raw row breaks, or NULL for a valid row."""
    return (
        F.when(F.col("pickup_datetime").isNull(), F.lit("missing_pickup_time"))
        .when(F.col("dropoff_datetime").isNull(), F.lit("missing_dropoff_time"))
        .when(F.coalesce(F.col("trip_miles") <= 0, F.lit(True)), F.lit("bad_distance"))
        .when(F.coalesce(F.col("base_passenger_fare") <= 0, F.lit(True)), F.lit("bad_fare"))
    )


def rejected_trips(raw: DataFrame) -> DataFrame:
    """Raw rows that staging drops, unchanged, with the first rule each breaks.

    Staged rows plus rejected rows equal raw rows: the reason is NULL exactly
    when the validity predicate is true.
    """
    reason = rejection_reason()
    return raw.select(*RAW_TRIP_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def stg_trips_with_times(raw: DataFrame) -> DataFrame:
    """Staged trips plus the request and driver-arrival times (for waiting-time reports)."""
    staged = valid_trips(raw).select(
        company_of().alias("company"),
        F.col("pulocationid").alias("pickup_zone_id"),
        F.col("dolocationid").alias("dropoff_zone_id"),
        "request_datetime",
        "on_scene_datetime",
        *[c for c in RAW_TRIP_COLUMNS if c not in ("hvfhs_license_num", "pulocationid", "dolocationid",
                                                    "request_datetime", "on_scene_datetime", "trip_time")],
        F.col("trip_time").alias("trip_duration_seconds"),
        duration_minutes().alias("trip_duration_minutes"),
        total_fare().alias("total_fare"),
    )
    return staged
