"""Reports on the hand-built folder; every expected value is worked out by hand from its five fact rows."""

import datetime as dt

import pytest
from handmade import write_landing

from faregrid import jobs


@pytest.fixture(scope="module")
def landing(spark):
    return write_landing(spark)


@pytest.fixture(scope="module")
def rows(spark, landing):
    def collected(job, keys, values):
        found = job(spark, landing).collect()
        result = {tuple(r[k] for k in keys.split()): tuple(r[v] for v in values.split()) for r in found}
        assert len(result) == len(found)
        return result

    return collected


def test_company_market_position(rows):
    # Fares less pay: Uber 4.75 + 2 of 21.75, Lyft 12 of 40, Other 1 of 5. Mean fares 10.875, 40 and 5.
    assert rows(jobs.company_market_position, "company", "trip_share_pct platform_margin_pct fare_premium_pct") == {
        ("Uber",): (60.0, 31.03, 117.5), ("Lyft",): (20.0, 30.0, 700.0), ("Other",): (20.0, 20.0, 0.0),
    }


def test_underpriced_boroughs(rows):
    # The market mean is 66.75 / 4 = 16.6875; the only Bronx trip has no fare.
    assert rows(jobs.underpriced_boroughs, "pickup_borough", "trip_share_pct fare_gap below_market") == {
        ("Manhattan",): (40.0, -5.81, True), ("Queens",): (20.0, 23.31, False),
        ("Brooklyn",): (20.0, -11.69, True), ("Bronx",): (20.0, None, None),
    }


def test_hourly_demand_by_borough(rows):
    assert rows(jobs.hourly_demand_by_borough, "pickup_borough day_type pickup_hour", "trips") == {
        ("Manhattan", "Weekend", 0): (1,), ("Manhattan", "Weekend", 12): (1,), ("Queens", "Weekday", 18): (1,),
        ("Bronx", "Weekday", 8): (1,), ("Brooklyn", "Weekday", 23): (1,),
    }


def test_monthly_company_share(rows):
    shares = rows(jobs.monthly_company_share, "company", "trips share_pct")
    assert shares == {("Uber",): (3, 75.0), ("Lyft",): (1, 25.0), ("Other",): (1, 100.0)}


def test_top_zone_routes_keep_ties(rows):
    assert rows(jobs.top_zone_routes, "pickup_zone_id dropoff_zone_id", "trips route_rank") == {
        (4, 4): (2, 1), (2, 5): (1, 2), (3, 3): (1, 2), (5, 6): (1, 2),
    }


def test_top_pickup_zones_by_borough(rows):
    assert rows(jobs.top_pickup_zones_by_borough, "pickup_borough pickup_zone_id", "trips zone_rank") == {
        ("Manhattan", 4): (2, 1), ("Queens", 2): (1, 1), ("Bronx", 3): (1, 1), ("Brooklyn", 5): (1, 1),
    }


def test_busiest_hour_takes_the_first_of_a_tie(rows):
    assert rows(jobs.busiest_hour_per_borough, "pickup_borough", "pickup_hour trips") == {
        ("Manhattan",): (0, 1), ("Queens",): (18, 1), ("Bronx",): (8, 1), ("Brooklyn",): (23, 1),
    }


def test_day_type_share_shift(rows):
    assert rows(jobs.day_type_share_shift, "pickup_borough", "weekday_pct weekend_pct shift_pct") == {
        ("Manhattan",): (0.0, 100.0, 100.0), **{(b,): (33.33, 0.0, -33.33) for b in ("Queens", "Bronx", "Brooklyn")},
    }


def test_zone_flow_balance(rows):
    assert rows(jobs.zone_flow_balance, "zone_id", "pickups dropoffs net") == {
        (2,): (1, 0, 1), (3,): (1, 1, 0), (4,): (2, 2, 0), (5,): (1, 1, 0), (6,): (0, 1, -1),
    }


def test_speed_by_hour(rows):
    assert rows(jobs.speed_by_hour, "pickup_borough pickup_hour", "avg_speed_mph trips") == {
        ("Manhattan", 0): (12.0, 1), ("Manhattan", 12): (None, 1), ("Queens", 18): (20.0, 1),
        ("Bronx", 8): (12.0, 1), ("Brooklyn", 23): (35.93, 1),
    }


def test_daily_revenue_series(rows):
    assert rows(jobs.daily_revenue_series, "trip_date company", "trips revenue tips driver_pay") == {
        (dt.date(2023, 1, 1), "Uber"): (1, 13.75, 2.75, 9.0), (dt.date(2023, 1, 2), "Lyft"): (1, 40.0, 0.0, 28.0),
        (dt.date(2023, 1, 7), "Uber"): (1, 8.0, 0.0, 6.0), (dt.date(2023, 1, 9), "Uber"): (1, None, 2.0, 10.0),
        (dt.date(2023, 2, 1), "Other"): (1, 5.0, 1.0, 4.0),
    }


def test_rolling_weekly_trips_fill_gaps(rows):
    found = rows(jobs.rolling_weekly_trips, "company trip_date", "trips trips_7d avg_7d")
    uber = [found[("Uber", dt.date(2023, 1, day))] for day in range(1, 10)]
    assert uber == [(1, 1, 0.14), *[(0, 1, 0.14)] * 5, (1, 2, 0.29), (0, 1, 0.14), (1, 2, 0.29)]
    assert len(found) == 11


def test_tip_rate_by_hour(rows):
    assert rows(jobs.tip_rate_by_hour, "pickup_hour", "trips tipped pct_tipped avg_tip") == {
        (0,): (1, 1, 100.0, 2.75), (8,): (1, 1, 100.0, 2.0), (12,): (1, 0, 0.0, None), (18,): (1, 0, 0.0, None), (23,): (1, 1, 100.0, 1.0),
    }


def test_request_flags_and_airports_that_never_occur(rows):
    assert rows(jobs.request_flag_rates, "company", "trips shared_requests wav_requests shared_pct wav_pct")[("Uber",)] == (3, 0, 0, 0.0, 0.0)
    assert rows(jobs.airport_trip_share, "company", "trips airport_trips airport_trip_pct")[("Uber",)] == (3, 0, 0.0)


def test_pickup_waits_of_trips_that_start_at_once(rows):
    waits = rows(jobs.pickup_wait_by_borough, "pickup_borough company", "trips avg_wait_min avg_arrival_min")
    assert waits[("Manhattan", "Uber")] == (2, 0.0, 0.0) and len(waits) == 4


def test_monthly_route_trend(rows):
    # Revenue holds tips: (16.5 / 2 + 8 / 1) / 2 a mile; the trip of 0 minutes has no hourly revenue.
    trend = rows(jobs.monthly_route_trend, "pickup_borough dropoff_borough", "total_trips rev_per_mile rev_per_hour mile_rank")
    assert trend == {
        ("Manhattan", "Manhattan"): (2, 8.13, 99.0, 1), ("Queens", "Brooklyn"): (1, 4.0, 80.0, 2),
        ("Bronx", "Bronx"): (1, None, None, 3), ("Brooklyn", "Staten Island"): (1, 6.0, 215.57, 1),
    }


def test_rank_gaps(rows):
    routes = rows(jobs.route_yield_rank_gap, "pickup_borough dropoff_borough", "mile_rank hour_rank")
    assert routes[("Manhattan", "Manhattan")] == (1, 2) and routes[("Brooklyn", "Staten Island")] == (2, 1)
    # Pay a mile 5.25, 2.8, 3.33, 4; pay an hour 54, 56, 40, 143.71.
    assert rows(jobs.borough_pay_rank_gap, "borough", "mile_rank hour_rank") == {
        ("Manhattan",): (1, 3), ("Brooklyn",): (2, 1), ("Bronx",): (3, 4), ("Queens",): (4, 2),
    }
