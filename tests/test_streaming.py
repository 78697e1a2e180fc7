"""Streaming jobs: reruns add nothing, new files are picked up, results equal the batch answers."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from support import write_single_file

from faregrid import streaming
from faregrid.landing import LandingFolder
from faregrid.schemas import RAW_TRIP_COLUMNS
from faregrid.sources.tables import TableStore
from faregrid.streaming import jobs

LISTING = "landing_id long, file_name string, landed_at timestamp_ntz, size_bytes long"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ingest_listing_once(spark):
    folder = tempfile.mkdtemp(prefix="run-listing-")
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-wh-"))
    landing = LandingFolder((), (), "", os.path.join(folder, "listing-*.parquet"))
    # Made-up listing rows: a repeated name, an unfinished copy and a stray name.
    first = [
        (1, "fhvhv_tripdata_2023-01.parquet", dt.datetime(2024, 1, 5), 10),
        (2, "fhvhv_tripdata_2023-01.parquet", dt.datetime(2024, 1, 4), None),
        (3, "fhvhv_tripdata_2023-02.PARQUET", dt.datetime(2024, 1, 4), 10),
        (4, "taxi_zone_lookup.csv", dt.datetime(2024, 1, 4), 10),
    ]
    write_single_file(spark.createDataFrame(first, LISTING), os.path.join(folder, "listing-1.parquet"))
    got = _rows(streaming.ingest_landed_files(spark, landing, store))
    assert got == sorted([("fhvhv_tripdata_2023-01.parquet", 2, dt.datetime(2024, 1, 4)),
                          ("taxi_zone_lookup.csv", 4, dt.datetime(2024, 1, 4))], key=repr)
    assert _rows(streaming.ingest_landed_files(spark, landing, store)) == got
    later = [(5, "fhvhv_tripdata_2023-03.parquet", dt.datetime(2024, 2, 1), 10),
             (6, "fhvhv_tripdata_2023-01.parquet", dt.datetime(2024, 2, 1), 10)]
    write_single_file(spark.createDataFrame(later, LISTING), os.path.join(folder, "listing-2.parquet"))
    again = _rows(streaming.ingest_landed_files(spark, landing, store))
    assert len(again) == 3 and ("fhvhv_tripdata_2023-03.parquet", 5, dt.datetime(2024, 2, 1)) in again


def test_listing_record_survives_stops_and_lost_rows(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-listing-")
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-wh-"))
    path = os.path.join(folder, "landed_files.parquet")
    landing = LandingFolder((), (), "", path)
    # Made-up listings: the second one is written in place of the first and has lost its rows.
    january, march = [(i, f"fhvhv_tripdata_2023-0{i}.parquet", dt.datetime(2024, 1, i), 1) for i in (1, 3)]
    write_single_file(spark.createDataFrame([january], LISTING), path)
    first = _rows(streaming.ingest_landed_files(spark, landing, store))
    write_single_file(spark.createDataFrame([march, march], LISTING), path)

    def stop(rows):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(jobs, "_first_landings", stop)
        with pytest.raises(Exception, match="stopped"):
            streaming.ingest_landed_files(spark, landing, store)
    both = _rows(streaming.ingest_landed_files(spark, landing, store))
    assert len(both) == 2 and set(first) < set(both)
    assert _rows(streaming.ingest_landed_files(spark, landing, store)) == both


def _split_landing(spark, src):
    """Copy the trip file and zone file of ``src`` so trips can arrive in two files."""
    folder = tempfile.mkdtemp(prefix="run-trips-")
    shutil.copy(os.path.join(src, "legacy_trips.parquet"), os.path.join(folder, "legacy_trips.parquet"))
    shutil.copy(os.path.join(src, "raw_zones.parquet"), os.path.join(folder, "raw_zones.parquet"))
    trips = spark.read.parquet(os.path.join(src, "raw_trips.parquet"))
    early = trips.where(F.col("pickup_datetime") >= dt.datetime(2023, 6, 1))
    late = trips.where(~(F.col("pickup_datetime") >= dt.datetime(2023, 6, 1)) | F.col("pickup_datetime").isNull())
    write_single_file(early, os.path.join(folder, "trips-1.parquet"))
    landing = LandingFolder((os.path.join(folder, "trips-*.parquet"),), (os.path.join(folder, "legacy_trips.parquet"),),
                            os.path.join(folder, "raw_zones.parquet"), "")
    return folder, landing, late


def test_dedup_stream(spark, sf_small):
    folder, landing, late = _split_landing(spark, sf_small)
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-wh-"))
    streaming.dedup_trip_stream(spark, landing, store)
    # The second file repeats rows of the first and brings its own repeats.
    write_single_file(late.unionByName(late.limit(5)), os.path.join(folder, "trips-2.parquet"))
    out = streaming.dedup_trip_stream(spark, landing, store)
    again = streaming.dedup_trip_stream(spark, landing, store)
    distinct = spark.read.parquet(os.path.join(folder, "trips-*.parquet")).select(*RAW_TRIP_COLUMNS).distinct()
    assert out.count() == again.count() == distinct.count()
    assert _rows(out) == _rows(distinct)


def test_land_trip_files_once(spark, sf_small):
    folder, landing, late = _split_landing(spark, sf_small)
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-wh-"))
    first = streaming.ingest_new_files(spark, landing, store).count()
    assert streaming.ingest_new_files(spark, landing, store).count() == first
    write_single_file(late, os.path.join(folder, "trips-2.parquet"))
    after = streaming.ingest_new_files(spark, landing, store)
    assert after.count() == first + late.count()
    assert _rows(after) == _rows(landing.raw_trips(spark))


def test_small_batches_give_the_same_counts(spark, sf_small):
    folder, landing, late = _split_landing(spark, sf_small)
    write_single_file(late, os.path.join(folder, "trips-2.parquet"))
    one_file_batches = streaming.streaming_hourly_volume(
        spark, landing, TableStore(spark, tempfile.mkdtemp(prefix="run-wh-")), max_files_per_trigger=1
    )
    all_at_once = streaming.streaming_hourly_volume(spark, landing, TableStore(spark, tempfile.mkdtemp(prefix="run-wh-")))
    assert _rows(one_file_batches) == _rows(all_at_once)
