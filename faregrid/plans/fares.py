"""Reports on fare levels: fares adjusted for trip length, and fare percentiles of any period from daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.functions.exact import exact_total
from faregrid.sources.tables import TableStore

#: Size of a quantile sketch. Its rank error is about 0.2 %, whatever the number of fares and of merged sketches.
SKETCH_SIZE = 2000


def distance_adjusted_fares(fct: DataFrame) -> DataFrame:
    """Each pickup borough's mean fare next to what trips of the same length cost citywide.

    Lengths are whole miles. The expected fare of a borough is the citywide mean of each length, weighted by the borough's
    own trips. Both come from one table of sums per borough and mile; trips are read once and never joined.
    """
    fares = fct.where("total_fare IS NOT NULL").groupBy("pickup_borough", F.floor("trip_miles").alias("miles"))
    cells = fares.agg(F.count("*").alias("trips"), exact_total("total_fare").cast("double").alias("fares"))
    length = Window.partitionBy("miles")
    expected = F.col("trips") * F.sum("fares").over(length) / F.sum("trips").over(length)
    total = F.sum("trips")
    means = cells.withColumn("expected", expected).groupBy("pickup_borough").agg(
        total.alias("trips"), (F.sum("fares") / total).alias("avg_fare"), (F.sum("expected") / total).alias("expected_fare")
    )
    return means.withColumn("fare_index", F.col("avg_fare") / F.nullif(F.col("expected_fare"), F.lit(0.0)) * 100)


def write_daily_fares(fct: DataFrame, store: TableStore) -> DataFrame:
    """Store a quantile sketch of the fares of each day and pickup borough; its size is bounded however many fares there are."""
    daily = fct.where("total_fare IS NOT NULL").groupBy("trip_date", "pickup_borough")
    return store.replace_table(daily.agg(F.kll_sketch_agg_double("total_fare", SKETCH_SIZE).alias("fares")), "marts", "daily_fares")


def fare_percentiles(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """Low, middle and high fares per pickup borough for periods of whole days, from the daily sketches alone.

    ``periods`` has period_start and period_end, both included. A period without fares gives no row.
    """
    days = periods.distinct().select("*", F.explode(F.sequence("period_start", "period_end")).alias("trip_date"))
    merged = daily.join(days, "trip_date").groupBy("period_start", "period_end", "pickup_borough").agg(F.kll_merge_agg_double("fares").alias("fares"))
    shares = {"p10_fare": 0.1, "median_fare": 0.5, "p90_fare": 0.9}
    return merged.select(
        "period_start", "period_end", "pickup_borough", F.kll_sketch_get_n_double("fares").alias("fares"),
        *[F.kll_sketch_get_quantile_double("fares", F.lit(share)).alias(name) for name, share in shares.items()],
    )


def calendar_periods(daily: DataFrame) -> DataFrame:
    """Every calendar month and year that holds a day of ``daily``."""
    days = daily.select("trip_date").distinct()
    start, following = F.trunc("trip_date", "year"), F.trunc("trip_date", "year") + F.expr("INTERVAL 1 YEAR")
    months = days.select(F.trunc("trip_date", "month").alias("period_start"), F.last_day("trip_date").alias("period_end"))
    return months.unionByName(days.select(start.alias("period_start"), F.date_sub(following.cast("date"), 1).alias("period_end"))).distinct()
