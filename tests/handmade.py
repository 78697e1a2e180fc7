"""A hand-built landing folder whose expected results are worked out by hand.

All rows are made up for the tests. Zones: 1 EWR, 2 Queens, 3 Bronx,
4 Manhattan, 5 Brooklyn, 6 Staten Island, 7 Unknown, 8 N/A, 9 with a NULL
borough, and one row with a NULL id. Trips a-f plus seven altered copies of
row a (three survive staging but leave the fact, four fail staging):
13 raw rows, 9 staged rows, 5 fact rows.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from faregrid.schemas import RAW_TRIPS, RAW_ZONES

LEGACY_LAYOUT = T.StructType(
    [
        T.StructField("hvfhs_license_num", T.StringType()),
        T.StructField("dispatching_base_num", T.StringType()),
        T.StructField("originating_base_num", T.StringType()),
        T.StructField("request_datetime", T.StringType()),
        T.StructField("on_scene_datetime", T.StringType()),
        T.StructField("pickup_datetime", T.StringType()),
        T.StructField("dropoff_datetime", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("trip_miles", T.DoubleType()),
        T.StructField("trip_time", T.IntegerType()),
        T.StructField("base_passenger_fare", T.DoubleType()),
        T.StructField("tolls", T.DoubleType()),
        T.StructField("bcf", T.DoubleType()),
        T.StructField("sales_tax", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("tips", T.DoubleType()),
        T.StructField("driver_pay", T.DoubleType()),
        T.StructField("shared_request_flag", T.StringType()),
        T.StructField("shared_match_flag", T.StringType()),
        T.StructField("access_a_ride_flag", T.StringType()),
        T.StructField("wav_request_flag", T.StringType()),
        T.StructField("wav_match_flag", T.StringType()),
    ]
)

LISTING = T.StructType(
    [
        T.StructField("landing_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)

ZONES = [
    (1, "EWR", "Airport One", "EWR"),
    (2, "Queens", "Q Zone", "Boro Zone"),
    (3, "Bronx", "B Zone", "Boro Zone"),
    (4, "Manhattan", "M Zone", "Yellow Zone"),
    (5, "Brooklyn", "K Zone", "Boro Zone"),
    (6, "Staten Island", "S Zone", "Boro Zone"),
    (7, "Unknown", "NV", "N/A"),
    (8, "N/A", "NA", "N/A"),
    (9, None, "No Borough", "Boro Zone"),
    (None, "Queens", "No Id", "Boro Zone"),
]


def trip(licence, pickup, pu, do, miles, secs, base, tolls, tax, cong, airport, tips, pay, dropoff="same"):
    drop = pickup + dt.timedelta(seconds=secs) if dropoff == "same" and pickup is not None else dropoff
    if dropoff == "same" and pickup is None:
        drop = None
    return (
        licence, "B00001", "B00001", pickup, pickup, pickup, drop, pu, do, miles, secs, base, tolls, 0.5, tax,
        cong, airport, tips, pay, "N", "N", "N", "N", "N",
    )


def at(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def trips() -> list[tuple]:
    rows = [
        trip("HV0003", at("2023-01-01 00:10"), 4, 4, 2.0, 600, 10.0, 0.0, 1.0, 2.75, 0.0, 2.75, 9.0),  # a
        trip("HV0005", at("2023-01-02 18:00"), 2, 5, 10.0, 1800, 30.0, 6.5, 3.5, 0.0, None, 0.0, 28.0),  # b
        trip("HV0003", at("2023-01-03 09:00"), 4, 1, 15.0, 1800, 50.0, 0.0, 0.0, 0.0, 0.0, 0.0, 35.0),  # c
        trip("HV0003", at("2023-01-07 12:00"), 4, 4, 1.0, 0, 8.0, 0.0, 0.0, 0.0, 0.0, 0.0, 6.0),  # d
        trip("HV0003", at("2023-01-09 08:00"), 3, 3, 3.0, 900, 12.0, None, 1.0, 0.0, 0.0, 2.0, 10.0),  # e
        trip("HV0004", at("2023-02-01 23:59"), 5, 6, 1.0, 100, 5.0, 0.0, 0.0, 0.0, 0.0, 1.0, 4.0),  # f
    ]
    moved = at("2023-02-02 10:00")
    base = dict(licence="HV0003", pickup=moved, pu=4, do=4, miles=2.0, secs=600, base=10.0, tolls=0.0, tax=1.0,
                cong=2.75, airport=0.0, tips=2.75, pay=9.0)
    for change in [dict(pu=99), dict(pu=8, do=9), dict(do=7), dict(miles=0.0), dict(base=-5.0)]:
        rows.append(trip(**{**base, **change}))
    no_pickup = list(trip(**base))
    no_pickup[5] = None
    rows.append(tuple(no_pickup))
    no_dropoff = list(trip(**base))
    no_dropoff[6] = None
    rows.append(tuple(no_dropoff))
    return rows


def write_landing(spark: SparkSession, legacy_rows: list[tuple] | None = None, listing_rows: list[tuple] | None = None) -> str:
    """Write the hand-built tables to a fresh folder and return it."""
    folder = tempfile.mkdtemp(prefix="run-landing-")
    spark.createDataFrame(trips(), RAW_TRIPS).coalesce(1).write.parquet(os.path.join(folder, "raw_trips.parquet"))
    spark.createDataFrame(legacy_rows or [], LEGACY_LAYOUT).coalesce(1).write.parquet(
        os.path.join(folder, "legacy_trips.parquet")
    )
    spark.createDataFrame(ZONES, RAW_ZONES).coalesce(1).write.parquet(os.path.join(folder, "raw_zones.parquet"))
    spark.createDataFrame(listing_rows or [], LISTING).coalesce(1).write.parquet(
        os.path.join(folder, "landed_files.parquet")
    )
    return folder
