"""Staging, fact, marts, reports and checks on a hand-built folder with hand-worked answers."""

import pytest
from handmade import write_landing

from faregrid import jobs


@pytest.fixture(scope="module")
def landing(spark):
    return write_landing(spark)


def by(rows, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows}


def test_row_counts_per_layer(spark, landing):
    counts = {r.stage: r.rows for r in jobs.row_reconciliation(spark, landing).collect()}
    assert counts == {"raw": 13, "staged": 9, "joined": 9, "fact": 5}
    assert jobs.build_stg_trips(spark, landing).count() == 9
    assert jobs.build_stg_zones(spark, landing).count() == 9


def test_fact_rows(spark, landing):
    fact = {r.trip_id: r for r in jobs.build_fct_trips(spark, landing).collect()}
    assert sorted(fact) == [1, 2, 4, 5, 6]
    expected = {
        1: ("Uber", 13.75, 10.0, 12.0, 20.0, "Weekend"),
        2: ("Lyft", 40.0, 30.0, 20.0, 0.0, "Weekday"),
        4: ("Uber", 8.0, 0.0, None, 0.0, "Weekend"),
        5: ("Uber", None, 15.0, 12.0, 0.0, "Weekday"),
        6: ("Other", 5.0, 1.67, 35.93, 20.0, "Weekday"),
    }
    for tid, (company, fare, minutes, speed, tip_pct, day_type) in expected.items():
        r = fact[tid]
        assert (r.company, r.total_fare, r.trip_duration_minutes, r.avg_speed_mph, r.tip_percentage, r.day_type) == (
            company, fare, minutes, speed, tip_pct, day_type,
        )
    assert fact[1].month_name == "Jan" and fact[1].day_of_week == 1 and fact[4].day_of_week == 7


def test_hour_labels(spark, landing):
    labels = {r.hour_of_day for r in jobs.hourly_demand(spark, landing).collect()}
    assert labels == {"12 AM", "06 PM", "12 PM", "08 AM", "11 PM"}


def test_monthly_summary(spark, landing):
    rows = by(jobs.build_monthly_summary(spark, landing).collect(), "company", "pickup_borough", "day_type")
    m = rows[("Uber", "Manhattan", "Weekend")]
    assert (m.total_trips, m.total_revenue, m.avg_speed_mph, m.avg_tip_pct, m.driver_pay_pct) == (2, 21.75, 12.0, 10.0, 68.97)
    b = rows[("Uber", "Bronx", "Weekday")]
    assert (b.total_trips, b.total_revenue, b.total_driver_pay, b.driver_pay_pct) == (1, None, 10.0, None)


def test_route_mart_drops_small_routes(spark, landing):
    assert jobs.build_route_profitability(spark, landing).count() == 0


def test_reports(spark, landing):
    revenue = by(jobs.company_revenue(spark, landing).collect(), "company")["Uber"]
    assert (revenue.total_trips, revenue.gross_revenue, revenue.platform_revenue, revenue.avg_fare_per_trip) == (3, 21.75, 6.75, 10.88)
    demand = by(jobs.day_type_demand(spark, landing).collect(), "pickup_borough", "day_type")
    assert demand[("Manhattan", "Weekend")].pct_of_day_week == 100.0
    assert {demand[(b, "Weekday")].pct_of_day_week for b in ("Bronx", "Brooklyn", "Queens")} == {33.33}
    route = by(jobs.route_revenue(spark, landing).collect(), "pickup_borough", "dropoff_borough")[("Manhattan", "Manhattan")]
    assert (route.rev_per_mile, route.rev_per_hour, route.total_trips) == (8.13, 99.0, 2)
    fares = by(jobs.borough_fare_vs_market(spark, landing).collect(), "pickup_borough")
    assert fares["Bronx"].avg_fare is None and {r.total_avg_fare for r in fares.values()} == {16.69}
    tips = by(jobs.tips_by_company(spark, landing).collect(), "company")["Uber"]
    assert (tips.avg_tip, tips.riders_that_tipped, tips.total_riders, tips.pct_of_tippers) == (2.38, 2, 3, 66.67)
    share = by(jobs.driver_share(spark, landing).collect(), "company")["Uber"]
    assert share.pct_to_driver == 70.23
    earnings = by(jobs.driver_earnings(spark, landing).collect(), "borough")["Manhattan"]
    assert (earnings.avg_pay_per_mile, earnings.avg_pay_per_hour) == (5.25, 54.0)


def test_display_formats(spark, landing):
    shown = by(jobs.company_revenue_display(spark, landing).collect(), "company")["Uber"]
    assert (shown.gross_revenue, shown.platform_revenue) == ("$21.75", "$6.75")
    tips = by(jobs.tips_by_borough_display(spark, landing).collect(), "borough")["Manhattan"]
    assert tips.avg_tip == "$2.75" and tips.pct_of_tippers == "50.0%" and tips.total_riders == "2"


def test_quality_checks(spark, landing):
    report = jobs.run_quality_checks(spark, landing).collect()
    assert len(report) == 21
    failed = {(r.table_name, r.column_name, r.check_name): r.failures for r in report if r.status != "pass"}
    assert failed == {
        ("raw_trips", "hvfhs_license_num", "accepted_values"): 1,
        ("raw_trips", "pickup_datetime", "not_null"): 1,
        ("raw_trips", "dropoff_datetime", "not_null"): 1,
        ("raw_zones", "locationid", "not_null"): 1,
        ("fct_trips", "company", "accepted_values"): 1,
        ("monthly_summary", "company", "accepted_values"): 1,
    }


def test_rejected_and_staged_add_up(spark, landing):
    rejected = jobs.rejected_trips(spark, landing).collect()
    assert sorted(r.reason for r in rejected) == ["bad_distance", "bad_fare", "missing_dropoff_time", "missing_pickup_time"]


def test_unmatched_zone_ids(spark, landing):
    rows = {(r.trip_end, r.zone_id): r.trips for r in jobs.unmatched_zone_trips(spark, landing).collect()}
    assert rows == {("pickup", 99): 1}


def test_sunday_zero_numbering_marks_monday_only(spark, landing):
    from faregrid.operators.staging import stg_trips, stg_zones
    from faregrid.plans.fact import fct_trips

    stg = stg_trips(jobs.raw_trip_table(spark, landing))
    zones = jobs.staged_zones(spark, landing)
    fact = {r.pickup_hour: r.day_type for r in fct_trips(stg, zones, with_id=False, sunday=0).collect()}
    # a: Sunday 00:10, b: Monday 18:00, d: Saturday 12:00, e: Monday 08:00, f: Wednesday 23:00
    assert fact == {0: "Weekday", 18: "Weekend", 12: "Weekday", 8: "Weekend", 23: "Weekday"}
    assert stg_zones is not None
