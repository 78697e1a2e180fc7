"""The trip fact: staged trips with both zone roles, time dimensions, speed, tip share and a trip id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.operators.broadcast import DEFAULT_MAX_BROADCAST_ROWS
from faregrid.operators.enrich import day_number, day_type, in_city, speed_mph, tip_percentage
from faregrid.operators.numbering import with_row_number
from faregrid.schemas import FACT_COLUMNS, UNKNOWN_BOROUGH

# Fact columns without the id, in output order; also the tie-breaking order of the numbering.
FACT_BODY = [c for c in FACT_COLUMNS if c != "trip_id"]
# The numbering sorts by pickup time, pickup zone, drop-off zone, then every other column.
TRIP_ID_ORDER = ["pickup_zone_id", "dropoff_zone_id"] + [
    c for c in FACT_BODY if c not in ("pickup_datetime", "pickup_zone_id", "dropoff_zone_id")
]


def joined_trips(stg: DataFrame, zones: DataFrame, sunday: int = 1, extra: tuple[str, ...] = ()) -> DataFrame:
    """Staged trips joined to both zone roles, with every fact column but the id.

    This is the fact before its borough filter; a repeated zone id has
    multiplied trips here. The zone lookup is counted once and broadcast to
    both joins when it is small; otherwise the joins are left to a shuffle.
    ``extra`` names further columns of ``stg`` to carry along.
    """
    small = zones.count() <= DEFAULT_MAX_BROADCAST_ROWS
    joined = stg
    for role in ("pickup", "dropoff"):
        dim = zones.select(
            F.col("zone_id").alias(f"{role}_zone_id"),
            F.col("zone_name").alias(f"{role}_zone"),
            F.col("borough").alias(f"_{role}_borough"),
        )
        joined = joined.join(F.broadcast(dim) if small else dim, f"{role}_zone_id", "left")
    dow = day_number("pickup_datetime", sunday)
    derived = {
        "pickup_borough": F.coalesce(F.col("_pickup_borough"), F.lit(UNKNOWN_BOROUGH)),
        "dropoff_borough": F.coalesce(F.col("_dropoff_borough"), F.lit(UNKNOWN_BOROUGH)),
        "trip_date": F.to_date("pickup_datetime"),
        "day_of_week": dow,
        "pickup_hour": F.hour("pickup_datetime"),
        "month_name": F.monthname("pickup_datetime"),
        "day_type": day_type(dow),
        "avg_speed_mph": speed_mph(),
        "tip_percentage": tip_percentage(),
    }
    # One projection builds every fact column, so the plan is analysed once.
    return joined.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in FACT_BODY], *extra)


def with_trip_id(joined: DataFrame) -> DataFrame:
    """Number joined trips 1, 2, ... by pickup time, pickup zone, drop-off zone, then every other column."""
    return with_row_number(joined, "pickup_datetime", TRIP_ID_ORDER, "trip_id")


def fct_trips(stg: DataFrame, zones: DataFrame, with_id: bool = True, sunday: int = 1) -> DataFrame:
    """The fact: in-city trips only, numbered before the filter so ids keep their gaps.

    ``with_id=False`` skips the numbering (and its exchange) for analyses
    that never look at the id.
    """
    body = joined_trips(stg, zones, sunday)
    if not with_id:
        return body.where(in_city())
    numbered = with_trip_id(body)
    return numbered.where(in_city()).select(*FACT_COLUMNS)


def storage_month() -> F.Column:
    """Month of the pickup date: the storage-only partition column of the written fact."""
    return F.date_format("trip_date", "yyyy-MM")
