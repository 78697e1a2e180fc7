"""Declared schemas and the business constants of the trip model.

The raw trip table has 24 columns; every column is nullable because the
feed is dirty. Times carry no time zone, so they are ``timestamp_ntz`` and
no session time zone can shift them.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TRIPS = T.StructType(
    [
        T.StructField("hvfhs_license_num", T.StringType()),
        T.StructField("dispatching_base_num", T.StringType()),
        T.StructField("originating_base_num", T.StringType()),
        T.StructField("request_datetime", T.TimestampNTZType()),
        T.StructField("on_scene_datetime", T.TimestampNTZType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("pulocationid", T.LongType()),
        T.StructField("dolocationid", T.LongType()),
        T.StructField("trip_miles", T.DoubleType()),
        T.StructField("trip_time", T.LongType()),
        T.StructField("base_passenger_fare", T.DoubleType()),
        T.StructField("tolls", T.DoubleType()),
        T.StructField("bcf", T.DoubleType()),
        T.StructField("sales_tax", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
        T.StructField("tips", T.DoubleType()),
        T.StructField("driver_pay", T.DoubleType()),
        T.StructField("shared_request_flag", T.StringType()),
        T.StructField("shared_match_flag", T.StringType()),
        T.StructField("access_a_ride_flag", T.StringType()),
        T.StructField("wav_request_flag", T.StringType()),
        T.StructField("wav_match_flag", T.StringType()),
    ]
)

# A trip row with the name of the file that brought it.
FILED_TRIPS = T.StructType([T.StructField("source_file", T.StringType()), *RAW_TRIPS.fields])

RAW_TRIP_COLUMNS = [f.name for f in RAW_TRIPS.fields]

# The four time columns of a trip record.
TIME_COLUMNS = ["request_datetime", "on_scene_datetime", "pickup_datetime", "dropoff_datetime"]

RAW_ZONES = T.StructType(
    [
        T.StructField("locationid", T.LongType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

STG_TRIP_COLUMNS = [
    "company", "pickup_zone_id", "dropoff_zone_id", "pickup_datetime", "dropoff_datetime",
    "trip_miles", "trip_duration_seconds", "trip_duration_minutes", "base_passenger_fare",
    "tolls", "sales_tax", "congestion_surcharge", "airport_fee", "tips", "driver_pay",
    "total_fare", "shared_request_flag", "wav_request_flag",
]

STG_ZONE_COLUMNS = ["zone_id", "borough", "zone_name", "service_zone"]

FACT_COLUMNS = [
    "trip_id", "company", "pickup_zone_id", "pickup_zone", "pickup_borough",
    "dropoff_zone_id", "dropoff_zone", "dropoff_borough", "pickup_datetime",
    "dropoff_datetime", "trip_date", "day_of_week", "pickup_hour", "month_name", "day_type",
    "trip_miles", "trip_duration_minutes", "base_passenger_fare", "total_fare", "tips",
    "driver_pay", "tolls", "congestion_surcharge", "avg_speed_mph", "tip_percentage",
    "shared_request_flag", "wav_request_flag",
]

# Licence codes of the two named operators, mapped to company names; any
# other value (other case, spaces, NULL) is reported as "Other".
COMPANY_BY_LICENCE = {"HV0003": "Uber", "HV0005": "Lyft"}
OTHER_COMPANY = "Other"

# Borough labels that are not a city borough; trips starting or ending there
# are kept out of the fact.
EXCLUDED_BOROUGHS = ("N/A", "EWR", "Unknown")
UNKNOWN_BOROUGH = "Unknown"

# Route mart cut-offs: more than this many trips, mean distance above this.
ROUTE_MIN_TRIPS = 10
ROUTE_MIN_MILES = 0.7

# Names of the published trip files, of one month's and of the zone lookup file.
TRIP_FILES = "fhvhv_tripdata_*.parquet"
TRIP_FILE_PATTERN = "fhvhv_tripdata_{year:04d}-{month:02d}.parquet"
ZONE_FILE_NAME = "taxi_zone_lookup.csv"
