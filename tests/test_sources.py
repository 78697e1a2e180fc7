"""Loading: conforming older files, typed tables, full reloads and the landing listing."""

import datetime as dt
import os
import tempfile

from handmade import write_landing
from pyspark.sql import functions as F

from faregrid import jobs
from faregrid.schemas import RAW_TRIPS

# Made-up older-layout rows: text times with NaT, 32-bit ids, spaces kept.
LEGACY = [
    ("HV0005", "B00002", None, "2023-03-01 10:00:00", "NaT", "2023-03-01 10:05:00", "2023-03-01 10:20:00",
     4, 5, 3.5, 900, 15.0, 0.0, 0.4, 1.3, 2.75, 0.0, 11.0, "N", "N", " ", "N", "N"),
    ("HV0003", "B00003", "B00003", None, None, "NaT", "2023-03-02 11:00:00",
     2, 2, 1.0, 300, 7.0, 0.0, 0.2, 0.6, 0.0, 1.0, 5.0, "Y", "N", "N", "N", "N"),
]


def test_conform_legacy(spark):
    folder = write_landing(spark, legacy_rows=LEGACY)
    rows = jobs.conform_legacy_trips(spark, folder)
    assert rows.schema == RAW_TRIPS
    got = sorted(rows.collect(), key=lambda r: r.dispatching_base_num)
    assert got[0].pickup_datetime == dt.datetime(2023, 3, 1, 10, 5) and got[0].on_scene_datetime is None
    assert got[0].pulocationid == 4 and got[0].airport_fee is None and got[0].access_a_ride_flag == " "
    assert got[1].pickup_datetime is None and got[1].request_datetime is None
    loaded = jobs.load_raw_trips(spark, folder)
    assert loaded.count() == 13 + 2


def test_zone_text_kept(spark):
    folder = write_landing(spark)
    zones = jobs.load_raw_zones(spark, folder).collect()
    assert len(zones) == 10 and any(r.borough == "N/A" for r in zones) and any(r.locationid is None for r in zones)


def test_load_audit_adds_up(spark, sf_small):
    audit = {r.source: r.rows_loaded for r in jobs.load_audit(spark, sf_small).collect()}
    raw = jobs.load_raw_trips(spark, sf_small).count()
    assert audit["raw_trips"] + audit["legacy_trips"] == raw
    assert set(audit) == {"raw_trips", "legacy_trips", "raw_zones"}


def test_staged_plus_rejected_equals_raw(spark, sf_small):
    raw = jobs.raw_trip_table(spark, sf_small).count()
    assert jobs.build_stg_trips(spark, sf_small).count() + jobs.rejected_trips(spark, sf_small).count() == raw


def test_laws_on_reports(spark, sf_small):
    fact_rows = jobs.fact(spark, sf_small).count()
    assert jobs.company_revenue(spark, sf_small).agg(F.sum("total_trips")).first()[0] == fact_rows
    assert jobs.hourly_demand(spark, sf_small).agg(F.sum("trip_volume")).first()[0] == fact_rows
    assert jobs.build_monthly_summary(spark, sf_small).agg(F.sum("total_trips")).first()[0] == fact_rows
    routes = {(r[0], r[1]): tuple(r[2:]) for r in jobs.route_revenue(spark, sf_small).collect()}
    for r in jobs.build_route_profitability(spark, sf_small).collect():
        assert routes[(r.pickup_borough, r.dropoff_borough)] == (r.rev_per_mile, r.rev_per_hour, r.total_trips)
    for r in jobs.day_type_demand(spark, sf_small).groupBy("day_type").agg(F.sum("pct_of_day_week")).collect():
        assert abs(r[1] - 100) < 0.1


def test_zone_lookup_from_csv(spark):
    from faregrid.sources.files import read_zones

    folder = tempfile.mkdtemp(prefix="run-csv-")
    path = os.path.join(folder, "taxi_zone_lookup.csv")
    # Made-up lookup rows in the CSV layout, with mixed-case header names and N/A text.
    with open(path, "w") as f:
        f.write('"LocationID","Borough","Zone","service_zone"\n')
        f.write('1,"EWR","Airport One","EWR"\n')
        f.write('2,"Queens"," Spaced Zone ","Boro Zone"\n')
        f.write('265,"N/A","Outside","N/A"\n')
    zones = read_zones(spark, path)
    assert [f.dataType.simpleString() for f in zones.schema.fields] == ["bigint", "string", "string", "string"]
    rows = sorted(tuple(r) for r in zones.collect())
    assert rows == [(1, "EWR", "Airport One", "EWR"), (2, "Queens", " Spaced Zone ", "Boro Zone"), (265, "N/A", "Outside", "N/A")]


def test_preview_rows_come_from_staged_trips(spark, sf_small):
    from collections import Counter

    preview = [tuple(r) for r in jobs.preview_staged_trips(spark, sf_small).collect()]
    staged = Counter(
        tuple(r)
        for r in jobs.build_stg_trips(spark, sf_small)
        .select("company", "total_fare", "trip_miles", "trip_duration_minutes")
        .collect()
    )
    assert len(preview) == 50
    assert not Counter(preview) - staged
