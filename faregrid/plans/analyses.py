"""Analytical reports on the trip fact: demand, pricing, tipping and driver pay.

Every function takes the fact (with or without ``trip_id``) and returns a
small aggregated DataFrame; numbers are rounded half up to two places and
formatting is a separate last step (``*_display``). Presentation order is
applied with ``orderBy`` on the aggregated rows, which is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.functions.exact import exact_mean, exact_percent, exact_quotient, exact_sum, exact_total, pct, round2
from faregrid.functions.formatting import format_count, format_money, format_percent, format_price, hour_label
from faregrid.operators.aggregates import mean_of_ratios, share_within
from faregrid.operators.broadcast import broadcast_if_small
from faregrid.operators.enrich import in_city_trips
from faregrid.operators.ranking import rank_gap, top_k_per_group, top_k_with_ties
from faregrid.operators.sketches import approx_distinct, approx_percentile, exact_percentile
from faregrid.plans.marts import month_of, route_revenue

__all__ = ["route_revenue"]

def _rows() -> F.Column:
    return F.count(F.lit(1))


def _exact_diff_sum(a: str, b: str) -> F.Column:
    """Exact sum of ``a - b`` over rows where both are present, rounded.

    The difference of two amounts in whole cents is itself whole cents to
    within rounding noise, so it takes the exact integer path.
    """
    return exact_sum(F.col(a) - F.col(b))


# --- revenue and pricing -------------------------------------------------------------


def company_revenue(fct: DataFrame) -> DataFrame:
    """Trips, gross fare revenue, platform revenue (fare minus driver pay) and mean fare per company."""
    return fct.groupBy("company").agg(
        _rows().alias("total_trips"),
        exact_sum("total_fare").alias("gross_revenue"),
        _exact_diff_sum("total_fare", "driver_pay").alias("platform_revenue"),
        exact_mean("total_fare").alias("avg_fare_per_trip"),
    )


def company_revenue_display(report: DataFrame) -> DataFrame:
    """Company revenue with gross and platform revenue as dollar text."""
    return report.select(
        "company",
        "total_trips",
        format_money("gross_revenue").alias("gross_revenue"),
        format_money("platform_revenue").alias("platform_revenue"),
        "avg_fare_per_trip",
    )


def _fare_sums(fct: DataFrame, keys: list[str]) -> DataFrame:
    return fct.groupBy(*keys).agg(
        _rows().alias("total_trips"), exact_total("total_fare").alias("_fare_sum"), F.count("total_fare").alias("_fare_n")
    )


def _mean(sum_col: str, n_col: str) -> F.Column:
    return exact_quotient(F.col(sum_col), F.col(n_col))


def _overall_mean(sum_col: str, n_col: str) -> F.Column:
    whole = Window.partitionBy()
    return exact_quotient(F.sum(sum_col).over(whole), F.sum(n_col).over(whole))


def borough_fare_vs_market(fct: DataFrame) -> DataFrame:
    """Mean fare per pickup borough next to the mean over all trips, cheapest borough first.

    The market mean is derived from the per-borough exact sums and counts,
    so the fact is scanned once.
    """
    g = _fare_sums(fct, ["pickup_borough"])
    return g.select(
        "pickup_borough",
        round2(_mean("_fare_sum", "_fare_n")).alias("avg_fare"),
        "total_trips",
        round2(_overall_mean("_fare_sum", "_fare_n")).alias("total_avg_fare"),
    ).orderBy(F.col("avg_fare").asc_nulls_last(), "pickup_borough")


def company_market_position(fct: DataFrame) -> DataFrame:
    """Each company's share of trips, platform margin and fare premium over the cheapest company."""
    g = fct.groupBy("company").agg(
        _rows().alias("_rows"),
        exact_total("total_fare").alias("_fare_sum"),
        F.count("total_fare").alias("_fare_n"),
        exact_total(F.col("total_fare") - F.col("driver_pay")).alias("_platform"),
    )
    whole = Window.partitionBy()
    mean = _mean("_fare_sum", "_fare_n").cast("double")
    cheapest = F.min(mean).over(whole)
    return g.select(
        "company",
        pct(F.col("_rows"), F.sum("_rows").over(whole)).alias("trip_share_pct"),
        exact_percent(F.col("_platform"), F.col("_fare_sum")).alias("platform_margin_pct"),
        round2((mean - cheapest) / F.nullif(cheapest, F.lit(0.0)) * 100.0).alias("fare_premium_pct"),
    )


def underpriced_boroughs(fct: DataFrame) -> DataFrame:
    """Per pickup borough: share of trips, gap of its mean fare to the market mean, and a below-market flag."""
    g = _fare_sums(fct, ["pickup_borough"])
    whole = Window.partitionBy()
    own = _mean("_fare_sum", "_fare_n")
    market = _overall_mean("_fare_sum", "_fare_n")
    return g.select(
        "pickup_borough",
        pct(F.col("total_trips"), F.sum("total_trips").over(whole)).alias("trip_share_pct"),
        round2(own - market).alias("fare_gap"),
        (own < market).alias("below_market"),
    )


def route_yield_rank_gap(fct: DataFrame) -> DataFrame:
    """Borough routes ranked by revenue per mile and per hour, and where the two ranks disagree."""
    report = route_revenue(fct).select("pickup_borough", "dropoff_borough", "rev_per_mile", "rev_per_hour")
    return rank_gap(report, "rev_per_mile", "rev_per_hour", "mile_rank", "hour_rank")


# --- demand -------------------------------------------------------------------------


def hourly_demand(fct: DataFrame) -> DataFrame:
    """Trip volume per pickup hour on a 12-hour clock, busiest hour first."""
    g = fct.groupBy("pickup_hour").agg(_rows().alias("trip_volume"))
    return g.orderBy(F.col("trip_volume").desc(), "pickup_hour").select(
        hour_label("pickup_hour").alias("hour_of_day"), "trip_volume"
    )


def day_type_demand(fct: DataFrame) -> DataFrame:
    """Trip volume per pickup borough and day type, with the borough's share of that day type."""
    g = in_city_trips(fct, ("pickup",)).groupBy("pickup_borough", "day_type").agg(_rows().alias("trip_volume"))
    return share_within(g, "trip_volume", ["day_type"], "pct_of_day_week").orderBy(
        "pickup_borough", "day_type", F.col("trip_volume").desc()
    )


def hourly_demand_by_borough(fct: DataFrame) -> DataFrame:
    """Trips per pickup borough, day type and hour of day."""
    return fct.groupBy("pickup_borough", "day_type", "pickup_hour").agg(_rows().alias("trips"))


def monthly_company_share(fct: DataFrame) -> DataFrame:
    """Each company's trips and share of the month's trips, month by month."""
    g = fct.groupBy(month_of().alias("month"), "company").agg(_rows().alias("trips"))
    return share_within(g, "trips", ["month"], "share_pct").orderBy("month", "company")


def top_zone_routes(fct: DataFrame, k: int = 20) -> DataFrame:
    """The busiest zone-to-zone routes by trips: standard rank at most ``k``, ties at the cut kept."""
    g = fct.groupBy("pickup_zone_id", "dropoff_zone_id").agg(_rows().alias("trips"))
    return top_k_with_ties(g, "trips", k, "route_rank").orderBy("route_rank", "pickup_zone_id", "dropoff_zone_id")


def top_pickup_zones_by_borough(fct: DataFrame, k: int = 5) -> DataFrame:
    """The busiest pickup zones within each pickup borough (standard rank at most ``k``)."""
    g = fct.groupBy("pickup_borough", "pickup_zone_id").agg(_rows().alias("trips"))
    return top_k_per_group(g, ["pickup_borough"], "trips", k, "zone_rank").orderBy(
        "pickup_borough", "zone_rank", "pickup_zone_id"
    )


def busiest_hour_per_borough(fct: DataFrame) -> DataFrame:
    """The pickup hour with the most trips in each borough (smallest hour on a tie)."""
    g = fct.groupBy("pickup_borough", "pickup_hour").agg(_rows().alias("trips"))
    w = Window.partitionBy("pickup_borough").orderBy(F.col("trips").desc(), F.col("pickup_hour").asc())
    return g.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("pickup_borough", "pickup_hour", "trips")


def day_type_share_shift(fct: DataFrame) -> DataFrame:
    """Each borough's share of weekday and of weekend trips, and the shift between them."""
    g = fct.groupBy("pickup_borough").agg(
        F.count_if(F.col("day_type") == "Weekday").alias("_wd"),
        F.count_if(F.col("day_type") == "Weekend").alias("_we"),
    )
    whole = Window.partitionBy()
    weekday = pct(F.col("_wd"), F.sum("_wd").over(whole))
    weekend = pct(F.col("_we"), F.sum("_we").over(whole))
    return g.select(
        "pickup_borough", weekday.alias("weekday_pct"), weekend.alias("weekend_pct")
    ).withColumn("shift_pct", round2(F.col("weekend_pct") - F.col("weekday_pct")))


def zone_flow_balance(fct: DataFrame) -> DataFrame:
    """Pickups against drop-offs per zone id; positive net means more vehicles leave than arrive.

    Trips are counted once per zone pair, and each pair then counts for both of its ends.
    """
    pairs = fct.groupBy("pickup_zone_id", "dropoff_zone_id").agg(_rows().alias("n"))
    none = F.lit(0).cast("long")
    ends = F.array(
        F.struct(F.col("pickup_zone_id").alias("zone_id"), F.col("n").alias("pickups"), none.alias("dropoffs")),
        F.struct(F.col("dropoff_zone_id").alias("zone_id"), none.alias("pickups"), F.col("n").alias("dropoffs")),
    )
    both = pairs.select(F.inline(ends)).where("zone_id IS NOT NULL").groupBy("zone_id")
    return both.agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs")).withColumn(
        "net", F.col("pickups") - F.col("dropoffs")
    )


def speed_by_hour(fct: DataFrame) -> DataFrame:
    """Mean trip speed per pickup borough and hour, a congestion profile."""
    return fct.groupBy("pickup_borough", "pickup_hour").agg(
        exact_mean("avg_speed_mph").alias("avg_speed_mph"), _rows().alias("trips")
    )


def daily_revenue_series(fct: DataFrame) -> DataFrame:
    """Daily trips, fare revenue, tips and driver pay per company."""
    return fct.groupBy("trip_date", "company").agg(
        _rows().alias("trips"),
        exact_sum("total_fare").alias("revenue"),
        exact_sum("tips").alias("tips"),
        exact_sum("driver_pay").alias("driver_pay"),
    )


def rolling_weekly_trips(fct: DataFrame) -> DataFrame:
    """Daily trips per company, gaps filled with 0, with a trailing seven-day total and mean.

    Daily counts are small (companies x days); each day is followed by the empty days
    before the company's next one, and the trailing window runs over that calendar.
    """
    daily = fct.groupBy("company", "trip_date").agg(_rows().alias("_trips"))
    following = F.lead("trip_date").over(Window.partitionBy("company").orderBy("trip_date"))
    last_empty = F.coalesce(F.date_sub(following, 1), F.col("trip_date"))
    filled = daily.withColumn("_last", last_empty).select(
        "company", F.col("trip_date").alias("_day"), "_trips", F.explode(F.sequence("trip_date", "_last")).alias("trip_date")
    ).withColumn("trips", F.when(F.col("trip_date") == F.col("_day"), F.col("_trips")).otherwise(F.lit(0)))
    w = Window.partitionBy("company").orderBy("trip_date").rowsBetween(-6, 0)
    return filled.withColumn("trips_7d", F.sum("trips").over(w)).select(
        "company", "trip_date", "trips", "trips_7d", round2(F.col("trips_7d") / 7.0).alias("avg_7d")
    )


def monthly_growth(fct: DataFrame) -> DataFrame:
    """Month-over-month change in trips per company, with the month's revenue."""
    g = fct.groupBy("company", month_of().alias("month")).agg(
        _rows().alias("trips"), exact_sum("total_fare").alias("revenue")
    )
    w = Window.partitionBy("company").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_trips = F.lag("trips").over(w)
    p = F.when(prev_month == F.add_months(F.col("month"), -1), prev_trips)
    return g.select(
        "company", "month", "trips", "revenue", round2((F.col("trips") - p) * 100.0 / p.cast("double")).alias("trips_change_pct")
    )


def request_flag_rates(fct: DataFrame) -> DataFrame:
    """Shared-ride and wheelchair-accessible request rates per company (flag exactly ``Y``)."""
    g = fct.groupBy("company").agg(
        _rows().alias("trips"),
        F.count_if(F.col("shared_request_flag") == "Y").alias("shared_requests"),
        F.count_if(F.col("wav_request_flag") == "Y").alias("wav_requests"),
    )
    return g.withColumns(
        {"shared_pct": pct(F.col("shared_requests"), F.col("trips")), "wav_pct": pct(F.col("wav_requests"), F.col("trips"))}
    )


# --- tipping ------------------------------------------------------------------------


def _tip_measures() -> list[F.Column]:
    tipped = F.col("tips") > 0
    n_tipped = F.count_if(F.coalesce(tipped, F.lit(False)))
    return [
        exact_mean(F.when(tipped, F.col("tips"))).alias("avg_tip"),
        n_tipped.alias("riders_that_tipped"),
        _rows().alias("total_riders"),
        pct(n_tipped, _rows()).alias("pct_of_tippers"),
    ]


def tips_by_company(fct: DataFrame) -> DataFrame:
    """How often and how much riders tip, per company ("riders" are trips)."""
    return fct.groupBy("company").agg(*_tip_measures())


def tips_by_borough(fct: DataFrame) -> DataFrame:
    """How often and how much riders tip, per pickup borough, highest mean tip first."""
    g = in_city_trips(fct, ("pickup",)).groupBy(F.col("pickup_borough").alias("borough")).agg(*_tip_measures())
    return g.orderBy(F.col("avg_tip").desc_nulls_last(), "borough")


def tips_by_borough_display(report: DataFrame) -> DataFrame:
    """Tips by borough with dollar, percent and thousands formatting."""
    return report.select(
        "borough",
        format_price("avg_tip").alias("avg_tip"),
        format_count("riders_that_tipped").alias("riders_that_tipped"),
        format_count("total_riders").alias("total_riders"),
        format_percent("pct_of_tippers").alias("pct_of_tippers"),
    )


def tip_rate_by_hour(fct: DataFrame) -> DataFrame:
    """Share of tipped trips and mean tip per pickup hour."""
    tipped = F.col("tips") > 0
    n = F.count_if(F.coalesce(tipped, F.lit(False)))
    return fct.groupBy("pickup_hour").agg(
        _rows().alias("trips"),
        n.alias("tipped"),
        pct(n, _rows()).alias("pct_tipped"),
        exact_mean(F.when(tipped, F.col("tips"))).alias("avg_tip"),
    )


# --- driver pay ---------------------------------------------------------------------


def driver_share(fct: DataFrame) -> DataFrame:
    """Mean of each trip's driver pay as a percent of its fare, per company (a mean of ratios)."""
    g = fct.groupBy("company").agg(mean_of_ratios(F.col("driver_pay") * 100.0, "total_fare").alias("pct_to_driver"))
    return g.orderBy(F.col("pct_to_driver").desc_nulls_last(), "company")


def driver_earnings(fct: DataFrame) -> DataFrame:
    """Driver pay per mile and per hour of trip, per pickup borough; tips are not pay."""
    g = in_city_trips(fct, ("pickup",)).groupBy(F.col("pickup_borough").alias("borough")).agg(
        mean_of_ratios("driver_pay", "trip_miles").alias("avg_pay_per_mile"),
        mean_of_ratios("driver_pay", "trip_duration_minutes", 60.0).alias("avg_pay_per_hour"),
    )
    return g.orderBy(F.col("avg_pay_per_mile").desc_nulls_last(), "borough")


def borough_pay_rank_gap(fct: DataFrame) -> DataFrame:
    """Pickup boroughs ranked by driver pay per mile and per hour, and where the two disagree."""
    return rank_gap(driver_earnings(fct), "avg_pay_per_mile", "avg_pay_per_hour", "mile_rank", "hour_rank")


# --- percentiles and distinct counts --------------------------------------------------


def distance_percentile(fct: DataFrame, p: float = 0.05) -> DataFrame:
    """Exact ``p`` quantile of trip distance (linear interpolation), the basis of the route cut-off."""
    return exact_percentile(fct, "trip_miles", p, "p05_trip_miles", "trips")


def distance_percentile_approx(fct: DataFrame, p: float = 0.05) -> DataFrame:
    """Approximate ``p`` quantile of trip distance with bounded rank error, and the exact count."""
    return fct.agg(approx_percentile("trip_miles", p).alias("p05_trip_miles"), F.count("trip_miles").alias("trips"))


def median_fare_by_borough_approx(fct: DataFrame) -> DataFrame:
    """Approximate median total fare per pickup borough, with the exact number of fares."""
    return fct.groupBy("pickup_borough").agg(
        F.count("total_fare").alias("fares"), approx_percentile("total_fare", 0.5).alias("median_fare")
    )


def approx_distinct_routes(fct: DataFrame) -> DataFrame:
    """Approximate number of distinct zone-to-zone routes per company, with its exact trip count."""
    return fct.groupBy("company").agg(
        _rows().alias("trips"), approx_distinct(["pickup_zone_id", "dropoff_zone_id"]).alias("approx_routes")
    )


# --- service: waiting times and airport trips ------------------------------------------


def _minutes_mean(seconds: F.Column) -> F.Column:
    """Exact mean of whole seconds expressed in minutes, rounded half up to 2 places."""
    total = F.sum(seconds).cast("decimal(30,0)")
    return round2(total / (F.count(seconds) * F.lit(60)).cast("decimal(30,0)"))


def pickup_waits(trips: DataFrame) -> DataFrame:
    """Rider waiting times per pickup borough and company.

    ``trips`` are fact-population trips (valid, both ends in the city) that
    still carry the request and driver-arrival times. ``avg_wait_min`` is
    the mean time from request to pickup and ``avg_arrival_min`` from
    request to driver arrival, each over the trips where both times exist
    and are in order; trips counts every row.
    """
    to_pickup = F.timestamp_diff("SECOND", F.col("request_datetime"), F.col("pickup_datetime"))
    to_arrival = F.timestamp_diff("SECOND", F.col("request_datetime"), F.col("on_scene_datetime"))
    return trips.groupBy("pickup_borough", "company").agg(
        _rows().alias("trips"),
        _minutes_mean(F.when(to_pickup >= 0, to_pickup)).alias("avg_wait_min"),
        _minutes_mean(F.when(to_arrival >= 0, to_arrival)).alias("avg_arrival_min"),
    )


def airport_trip_share(fct: DataFrame, zones: DataFrame) -> DataFrame:
    """Per company: trips, trips that start or end in an airport service zone, and their shares of
    trips and of fare revenue.

    Airport zone ids are distinct ids from the (small) zone lookup, joined
    by broadcast after a size check, so a repeated zone id cannot multiply
    trips here.
    """
    airport_ids = broadcast_if_small(
        zones.where(F.col("service_zone") == "Airports").select("zone_id").distinct()
    )
    flagged = fct
    for end in ("pickup", "dropoff"):
        flagged = flagged.join(
            airport_ids.select(F.col("zone_id").alias(f"{end}_zone_id"), F.lit(True).alias(f"_{end}_airport")),
            f"{end}_zone_id",
            "left",
        )
    is_airport = F.coalesce(F.col("_pickup_airport"), F.lit(False)) | F.coalesce(F.col("_dropoff_airport"), F.lit(False))
    g = flagged.groupBy("company").agg(
        _rows().alias("trips"),
        F.count_if(is_airport).alias("airport_trips"),
        exact_total(F.when(is_airport, F.col("total_fare"))).alias("_airport_fare"),
        exact_total("total_fare").alias("_fare"),
    )
    return g.select(
        "company",
        "trips",
        "airport_trips",
        pct(F.col("airport_trips"), F.col("trips")).alias("airport_trip_pct"),
        round2(F.col("_airport_fare")).alias("airport_revenue"),
        exact_percent(F.col("_airport_fare"), F.col("_fare")).alias("airport_revenue_pct"),
    )


def monthly_route_trend(fct: DataFrame) -> DataFrame:
    """Revenue per mile and per hour of each borough route month by month, with the route's rank
    by revenue per mile within its month (standard rank, NULLs last).

    Shows whether the most profitable borough pairs stay on top; the
    ranking window runs over the aggregated routes of one month.
    """
    revenue = F.col("total_fare") + F.col("tips")
    g = fct.groupBy(month_of().alias("month"), "pickup_borough", "dropoff_borough").agg(
        _rows().alias("total_trips"),
        mean_of_ratios(revenue, "trip_miles").alias("rev_per_mile"),
        mean_of_ratios(revenue, "trip_duration_minutes", 60.0).alias("rev_per_hour"),
    )
    w = Window.partitionBy("month").orderBy(F.col("rev_per_mile").desc_nulls_last())
    return g.withColumn("mile_rank", F.rank().over(w))


# --- fare parts and shared rides ----------------------------------------------------


def fare_component_breakdown(trips: DataFrame) -> DataFrame:
    """Shares of the total fare by component, per company and pickup borough.

    ``trips`` are fact rows with their sales_tax and airport_fee. Shares use only rows with a total fare.
    """
    parts = {
        "base_fare_pct": "base_passenger_fare",
        "tolls_pct": "tolls",
        "sales_tax_pct": "sales_tax",
        "congestion_surcharge_pct": "congestion_surcharge",
        "airport_fee_pct": "airport_fee",
    }
    priced = F.col("total_fare").isNotNull()
    sums = trips.groupBy("company", "pickup_borough").agg(
        _rows().alias("total_trips"),
        exact_total("total_fare").alias("_total"),
        *[exact_total(F.when(priced, F.coalesce(F.col(c), F.lit(0.0)))).alias(c) for c in parts.values()],
    )
    share = lambda c: (F.col(c).cast("decimal(24,6)") * 100) / F.nullif(F.col("_total").cast("decimal(20,6)"), F.lit(0).cast("decimal(20,6)"))
    return sums.select(
        "company", "pickup_borough", "total_trips", round2("_total").alias("total_revenue"), *[round2(share(c)).alias(name) for name, c in parts.items()]
    )


def shared_match_rate(trips: DataFrame) -> DataFrame:
    """How often shared-ride requests are matched, per month and company; ``trips`` are fact rows with shared_match_flag."""
    asked = F.col("shared_request_flag") == "Y"
    return (
        trips.groupBy(month_of().alias("month"), "company")
        .agg(F.count_if(asked).alias("shared_requests"), F.count_if(asked & (F.col("shared_match_flag") == "Y")).alias("matched_requests"))
        .withColumn("match_pct", pct(F.col("matched_requests"), F.col("shared_requests")))
    )
