"""Joining staged trips to the zone dimension in its two roles, pickup and drop-off."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.operators.broadcast import DEFAULT_MAX_BROADCAST_ROWS, broadcast_if_small
from faregrid.schemas import UNKNOWN_BOROUGH


def _zone_role(zones: DataFrame, role: str) -> DataFrame:
    return zones.select(
        F.col("zone_id").alias(f"{role}_zone_id"),
        F.col("zone_name").alias(f"{role}_zone"),
        F.col("borough").alias(f"{role}_borough_raw"),
    )


def join_zone(
    trips: DataFrame,
    zones: DataFrame,
    role: str,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    broadcast: bool | None = None,
) -> DataFrame:
    """Left join on ``<role>_zone_id = zone_id``; adds ``<role>_zone`` and ``<role>_borough``.

    A repeated zone id multiplies the trip, no match keeps it, and a missing
    or NULL borough becomes Unknown. The dimension is broadcast when its
    row count is below the limit (or when the caller already checked it and
    passes ``broadcast=True``), so trip rows are never shuffled for it.
    """
    dim = _zone_role(zones, role)
    if broadcast is None:
        dim = broadcast_if_small(dim, max_broadcast_rows)
    elif broadcast:
        dim = F.broadcast(dim)
    joined = trips.join(dim, f"{role}_zone_id", "left")
    return joined.withColumn(
        f"{role}_borough", F.coalesce(F.col(f"{role}_borough_raw"), F.lit(UNKNOWN_BOROUGH))
    ).drop(f"{role}_borough_raw")


def join_both_zones(trips: DataFrame, zones: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Both zone roles, with one size check of the dimension shared by the two joins."""
    small = zones.count() <= max_broadcast_rows
    return join_zone(join_zone(trips, zones, "pickup", broadcast=small), zones, "dropoff", broadcast=small)


def unmatched_zone_trips(stg: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per (trip end, zone id) whose id matches no staged zone; a NULL id forms its own row.

    The trips are first reduced to counts per (end, id) - at most a few
    hundred rows - and only those counts meet the zone ids, so no trip row is
    shuffled for the join.
    """
    ends = stg.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("trip_end"), F.col("pickup_zone_id").alias("zone_id")),
                F.struct(F.lit("dropoff").alias("trip_end"), F.col("dropoff_zone_id").alias("zone_id")),
            )
        ).alias("e")
    ).select("e.trip_end", "e.zone_id")
    counts = ends.groupBy("trip_end", "zone_id").agg(F.count(F.lit(1)).alias("trips"))
    known = zones.select("zone_id").where(F.col("zone_id").isNotNull()).distinct()
    return counts.join(known, "zone_id", "left_anti").select("trip_end", "zone_id", "trips")
