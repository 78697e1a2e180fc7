"""Late trips and republished files on a few made-up landings."""

import datetime as dt

from pyspark.sql import types as T

from faregrid.plans.landings import late_arrival_profile, republished_file_changes
from faregrid.schemas import RAW_TRIPS

FILED = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("landed_at", T.TimestampNTZType()), *RAW_TRIPS.fields])


def _filed(spark, rows):
    place = [f.name for f in FILED.fields]
    out = []
    for name, landed, pickup, pay in rows:
        row = [None] * len(place)
        row[0], row[1] = name, landed
        row[place.index("pickup_datetime")], row[place.index("driver_pay")] = pickup, pay
        out.append(tuple(row))
    return spark.createDataFrame(out, FILED)


def test_late_trips_and_republished_rows(spark):
    jan, feb = "fhvhv_tripdata_2023-01.parquet", "fhvhv_tripdata_2023-02.parquet"
    first, second, again = dt.datetime(2023, 2, 5), dt.datetime(2023, 3, 5), dt.datetime(2023, 6, 1)
    trip = dt.datetime(2023, 1, 10)
    filed = _filed(spark, [
        (jan, first, trip, 1.0), (jan, first, trip, 1.0), (jan, first, trip, 2.0),
        (jan, again, trip, 1.0), (jan, again, trip, 3.0), (jan, again, None, None),
        (feb, second, trip, 5.0), (feb, second, dt.datetime(2023, 2, 3), 5.0), (feb, second, None, 5.0),
        (jan + ".part", first, trip, 1.0),
    ])
    late = {r.pickup_month: tuple(r)[1:] for r in late_arrival_profile(filed).collect()}
    assert late == {
        dt.date(2023, 1, 1): (4, 1, 25.0, 1, second),
        dt.date(2023, 2, 1): (1, 0, 0.0, 0, second),
    }
    changes = [tuple(r) for r in republished_file_changes(filed).collect()]
    assert changes == [(jan, again, 1, 2, 2)]
