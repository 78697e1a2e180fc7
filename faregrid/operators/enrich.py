"""Row-level derivations of the trip fact: borough defaults, time dimensions, speed, tip share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.schemas import EXCLUDED_BOROUGHS, UNKNOWN_BOROUGH


def day_number(ts: Column | str = "pickup_datetime", sunday: int = 1) -> Column:
    """Day of week, Sunday 1 to Saturday 7; ``sunday=0`` numbers Sunday 0 to Saturday 6."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.dayofweek(c) - F.lit(1 - sunday)


def day_type(dow: Column | str = "day_of_week") -> Column:
    """Weekend for day numbers 1 and 7, Weekday otherwise."""
    c = F.col(dow) if isinstance(dow, str) else dow
    return F.when(c.isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def with_time_dimensions(df: DataFrame, sunday: int = 1) -> DataFrame:
    """trip_date, day_of_week, pickup_hour, month_name (``Jan``) and day_type from the pickup time."""
    dow = day_number("pickup_datetime", sunday)
    return df.withColumns(
        {
            "trip_date": F.to_date("pickup_datetime"),
            "day_of_week": dow,
            "pickup_hour": F.hour("pickup_datetime"),
            "month_name": F.monthname("pickup_datetime"),
            "day_type": day_type(dow),
        }
    )


def _decimal(column: str, places: int) -> Column:
    """The decimal value of a double column, so that a quotient is rounded half up from its exact value."""
    return F.col(column).try_cast(f"decimal({12 + places},{places})")


def speed_mph() -> Column:
    """Miles per hour from the rounded minutes; NULL unless minutes > 0."""
    return F.when(
        F.col("trip_duration_minutes") > 0,
        F.round(_decimal("trip_miles", 6) * 60 / _decimal("trip_duration_minutes", 2), 2).cast("double"),
    )


def tip_percentage() -> Column:
    """Tips as a percent of the total fare when the fare is positive, else 0."""
    return F.when(
        F.col("total_fare") > 0, F.round(_decimal("tips", 6) * 100 / _decimal("total_fare", 2), 2).cast("double")
    ).otherwise(F.lit(0.0))


def in_city(ends: Sequence[str] = ("pickup", "dropoff"), excluded: Sequence[str] = EXCLUDED_BOROUGHS) -> Column:
    """Predicate: the borough at each named end is a city borough (exact text)."""
    cond = None
    for end in ends:
        c = ~F.col(f"{end}_borough").isin(*excluded)
        cond = c if cond is None else cond & c
    return cond


def in_city_trips(df: DataFrame, ends: Sequence[str] = ("pickup", "dropoff")) -> DataFrame:
    return df.where(in_city(ends))
