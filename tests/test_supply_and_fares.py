"""Planning and fare-level reports against brute force, and the laws that their results must keep."""

import datetime as dt
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from faregrid import jobs
from faregrid.plans import fares, supply
from faregrid.sources.tables import TableStore

DECEMBER = dt.datetime(2023, 12, 1)


def _actual_and_mean(fact):
    """Trips per borough and hour of December, and each borough's mean per hour before."""
    actual, before = defaultdict(int), defaultdict(int)
    for borough, at in fact.select("pickup_borough", "pickup_datetime").where("year(pickup_datetime) = 2023").collect():
        if at >= DECEMBER:
            actual[borough, at.replace(minute=0, second=0, microsecond=0)] += 1
        else:
            before[borough] += 1
    return actual, {borough: n / 8016 for borough, n in before.items()}


def test_forecast_beats_the_mean_and_never_sees_december(spark, sf_mid):
    fact = jobs.fact(spark, sf_mid).select("pickup_borough", "pickup_datetime").checkpoint()
    rows = supply.hourly_demand_forecast(fact).collect()
    actual, mean = _actual_and_mean(fact)
    assert len(rows) == len({(r.pickup_borough, r.hour_start) for r in rows}) == 744 * len(mean)
    assert all(r.predicted_trips >= 0 and r.hour_start.month == 12 for r in rows)
    squares = sum((r.predicted_trips - actual[r.pickup_borough, r.hour_start]) ** 2 for r in rows)
    assert squares < sum((mean[r.pickup_borough] - actual[r.pickup_borough, r.hour_start]) ** 2 for r in rows)

    doubled = fact.unionByName(fact.where(F.col("pickup_datetime") >= F.lit(DECEMBER)))
    again = {(r.pickup_borough, r.hour_start): r.predicted_trips for r in supply.hourly_demand_forecast(doubled).collect()}
    assert all(again[r.pickup_borough, r.hour_start] == pytest.approx(r.predicted_trips, rel=1e-9) for r in rows)


def _under_way(trips):
    """Brute force: the level after every change, minute by minute."""
    out = {}
    for borough in {t[0] for t in trips}:
        own = [(a, b) for x, a, b in trips if x == borough and a and b and b > a]
        minutes = {a.replace(second=0, microsecond=0) + dt.timedelta(minutes=i) for a, b in own for i in range(int((b - a).total_seconds() // 60) + 2)}
        for minute in minutes:
            end = minute + dt.timedelta(minutes=1)
            touching = [(a, b) for a, b in own if a < end and b > minute]
            if touching:
                moments = {max(a, minute) for a, _ in touching}
                peak = max(sum(a <= t < b for a, b in touching) for t in moments)
                out[borough, minute] = peak, sum((min(b, end) - max(a, minute)).total_seconds() for a, b in touching) / 60
    return out


def test_trips_under_way_equal_brute_force(spark):
    rng = random.Random(4)
    start = dt.datetime(2023, 5, 1, 23, 50)
    trips = []
    for _ in range(400):
        at = start + dt.timedelta(seconds=rng.randint(0, 3000))
        trips.append((rng.choice("AAB"), at, at + dt.timedelta(seconds=rng.choice([-60, 0, 1, 60, 300, 900, 9000]))))
    # Over midnight for two days, within one second, on full minutes, and with something missing.
    trips += [("C", start, start + dt.timedelta(days=2)), ("C", start + dt.timedelta(microseconds=5), start + dt.timedelta(microseconds=9)),
              ("D", start, start + dt.timedelta(minutes=1)), ("D", start + dt.timedelta(minutes=1), start + dt.timedelta(minutes=2)), ("D", None, start), ("D", start, None)]
    fact = spark.createDataFrame(trips, "pickup_borough string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    found = {(r.pickup_borough, r.minute): (r.peak_trips, r.avg_trips) for r in supply.trips_under_way(fact).collect()}
    expected = _under_way(trips)
    assert found.keys() == expected.keys()
    for key, (peak, mean) in expected.items():
        assert found[key] == (peak, pytest.approx(mean, abs=1e-9))
    assert supply.trips_under_way(fact.limit(0)).collect() == []


def test_minutes_add_up_to_the_time_of_all_trips(spark, sf_small):
    fact = jobs.fact(spark, sf_small).where("dropoff_datetime > pickup_datetime")
    minutes = F.timestamp_diff("SECOND", F.col("pickup_datetime"), F.col("dropoff_datetime")) / 60
    time = {r[0]: r[1] for r in fact.groupBy("pickup_borough").agg(F.sum(minutes)).collect()}
    busy = jobs.trips_under_way(spark, sf_small)
    assert busy.where("avg_trips <= 0 OR avg_trips > peak_trips + 1e-9").count() == 0
    assert {r[0]: r[1] for r in busy.groupBy("pickup_borough").agg(F.sum("avg_trips")).collect()} == pytest.approx(time)


def test_distance_adjusted_fares(spark, sf_small):
    # Made-up trips: short ones cost 10 in A and 20 in B, the long one in B costs 50; lengths without a total don't count.
    trips = [("A", 0.4, 10.0), ("A", 0.9, 10.0), ("B", 0.5, 20.0), ("B", 1.0, 50.0), ("C", 0.5, None)]
    fact = spark.createDataFrame(trips, "pickup_borough string, trip_miles double, total_fare double")
    rows = {r.pickup_borough: tuple(r)[1:] for r in fares.distance_adjusted_fares(fact).collect()}
    short = 40 / 3
    assert rows == {"A": (2, 10.0, pytest.approx(short), pytest.approx(75.0)), "B": (2, 35.0, pytest.approx((short + 50) / 2), pytest.approx(7000 / (short + 50)))}
    assert fares.distance_adjusted_fares(fact.where("pickup_borough = 'B'")).first().fare_index == pytest.approx(100.0)
    paid, expected = jobs.distance_adjusted_fares(spark, sf_small).agg(F.sum(F.expr("trips * avg_fare")), F.sum(F.expr("trips * expected_fare"))).first()
    assert paid == pytest.approx(expected)


def test_percentiles_of_any_period_come_from_the_stored_days(spark, sf_mid):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-wh-"))
    fact = jobs.fact(spark, sf_mid).select("trip_date", "pickup_borough", "total_fare").checkpoint()
    daily = fares.write_daily_fares(fact, store)
    days = [(dt.date(2023, 1, 1), dt.date(2023, 12, 31)), (dt.date(2023, 2, 27), dt.date(2023, 3, 2)), (dt.date(2023, 7, 4), dt.date(2023, 7, 4)), (dt.date(1990, 1, 1), dt.date(1990, 1, 2))]
    periods = spark.createDataFrame(days + days[:1], "period_start date, period_end date")
    rows = fact.where("total_fare IS NOT NULL").collect()
    found = fares.fare_percentiles(daily, periods).collect()
    assert {(r.period_start, r.period_end, r.pickup_borough) for r in found} == {(a, b, r.pickup_borough) for a, b in days for r in rows if a <= r.trip_date <= b}
    for r in found:
        own = [x.total_fare for x in rows if r.period_start <= x.trip_date <= r.period_end and x.pickup_borough == r.pickup_borough]
        assert r.fares == len(own)
        for share, value in ((0.1, r.p10_fare), (0.5, r.median_fare), (0.9, r.p90_fare)):
            assert value in own
            assert sum(x < value for x in own) <= (share + 0.01) * len(own) and sum(x <= value for x in own) >= (share - 0.01) * len(own)


def test_calendar_periods(spark):
    days = spark.createDataFrame([(dt.date(2024, 2, 3),), (dt.date(2024, 2, 9),), (dt.date(2023, 12, 31),)], "trip_date date")
    found = sorted(tuple(map(str, r)) for r in fares.calendar_periods(days).collect())
    assert found == [("2023-01-01", "2023-12-31"), ("2023-12-01", "2023-12-31"), ("2024-01-01", "2024-12-31"), ("2024-02-01", "2024-02-29")]
