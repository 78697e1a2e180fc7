"""Reports for planning supply: a forecast of hourly demand, and how many trips are under way at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The patterns of demand, from broad to fine: each corrects what the ones before it expect.
PATTERNS = (("hour",), ("weekday",), ("weekday", "hour"), ("pickup_borough", "hour"), ("pickup_borough", "weekday"))

#: A minute and a second in the microseconds in which times are compared.
MINUTE = 60_000_000


def _hours(start: dt.date, end: dt.date) -> Column:
    """Every full hour from ``start`` up to, but not including, ``end``."""
    first, after = (F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz") for day in (start, end))
    return F.explode(F.sequence(first, after - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("hour_start")


def _with_week_hour(rows: DataFrame, time: str) -> DataFrame:
    return rows.withColumns({"weekday": F.dayofweek(time), "hour": F.hour(time)})


def hourly_demand_forecast(fct: DataFrame, year: int = 2023, month: int = 12, evidence: float = 100.0) -> DataFrame:
    """Expected trips per pickup borough and hour of a month, learned from the months of the year before it.

    A borough's mean per hour is multiplied by factors for the hour of day, the weekday and their combinations. A factor is
    the number of trips seen over the number expected so far, both raised by ``evidence`` trips: with few trips
    it stays near 1, with many it follows them. Hours without trips count in every mean. The trips are read once, to
    count them per borough and hour of the week; everything after that works on these few rows.
    """
    start, first = dt.date(year, 1, 1), dt.date(year, month, 1)
    after = dt.date(year + month // 12, month % 12 + 1, 1)
    known = fct.where((F.col("pickup_datetime") >= F.lit(start)) & (F.col("pickup_datetime") < F.lit(first)))
    keys = ["pickup_borough", "weekday", "hour"]
    trips = _with_week_hour(known, "pickup_datetime").groupBy(*keys).agg(F.count("*").alias("trips"))
    boroughs = trips.select("pickup_borough").distinct()
    hours = _with_week_hour(boroughs.select("pickup_borough", _hours(start, first)), "hour_start").groupBy(*keys).agg(F.count("*").alias("hours"))
    profile = hours.join(trips, keys, "left").fillna(0, ["trips"])

    borough = Window.partitionBy("pickup_borough")
    profile = profile.withColumn("expected", F.col("hours") * F.sum("trips").over(borough) / F.sum("hours").over(borough))
    for pattern in PATTERNS:
        alike = Window.partitionBy(*pattern)
        factor = (F.sum("trips").over(alike) + evidence) / (F.sum("expected").over(alike) + evidence)
        profile = profile.withColumn("expected", F.col("expected") * factor)
    return (
        _with_week_hour(boroughs.select("pickup_borough", _hours(first, after)), "hour_start")
        .join(profile, keys)
        .select("pickup_borough", "hour_start", (F.col("expected") / F.col("hours")).alias("predicted_trips"))
    )


def trips_under_way(fct: DataFrame) -> DataFrame:
    """Per pickup borough and clock minute: the most trips under way at one moment, and their mean number.

    A trip is under way from its pickup to just before its drop-off. Each start counts up and each end counts down;
    these changes are added up per moment before anything is sorted, so a busy borough costs no more than its number of distinct
    moments. Running totals are taken within each minute, and the trips carried into a minute come from the
    minutes' sums. Minutes without a change, but with trips under way, are filled in.
    """
    lasting = fct.where("dropoff_datetime > pickup_datetime")
    change = F.explode(F.array(F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("step")), F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("step"))))
    moments = lasting.select("pickup_borough", change.alias("change")).groupBy("pickup_borough", "change.at").agg(F.sum("change.step").alias("step"))
    minute = F.date_trunc("minute", "at").cast("timestamp_ntz")
    within = Window.partitionBy("pickup_borough", "minute").orderBy("at")
    minutes = (
        moments.withColumn("minute", minute)
        .withColumns({"level": F.sum("step").over(within), "late": F.timestamp_diff("MICROSECOND", F.col("minute"), F.col("at"))})
        .groupBy("pickup_borough", "minute")
        .agg(F.max("level").alias("top"), F.sum("step").alias("net"), F.sum(F.col("step") * (MINUTE - F.col("late"))).alias("area"), F.min("late").alias("first"))
    )
    # One row per minute with a change, so a borough's rows are bounded by the calendar, not by its trips.
    calendar = Window.partitionBy("pickup_borough").orderBy("minute")
    carried = F.coalesce(F.sum("net").over(calendar.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    minutes = minutes.withColumns({"carried": carried, "next": F.lead("minute").over(calendar)})
    changing = minutes.select(
        "pickup_borough", "minute",
        F.when(F.col("first") > 0, F.greatest("carried", F.col("carried") + F.col("top"))).otherwise(F.col("carried") + F.col("top")).alias("peak_trips"),
        (F.col("carried") + F.col("area") / MINUTE).alias("avg_trips"),
    )
    one = F.expr("INTERVAL 1 MINUTE")
    staying = F.col("carried") + F.col("net")
    steady = minutes.where((staying > 0) & (F.col("next") > F.col("minute") + one)).select(
        "pickup_borough", F.explode(F.sequence(F.col("minute") + one, F.col("next") - one, one)).alias("minute"),
        staying.alias("peak_trips"), staying.cast("double").alias("avg_trips"),
    )
    return changing.where("avg_trips > 0").unionByName(steady)
