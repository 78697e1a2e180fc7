"""The five models under names that any session can read: staging as views, the fact and marts as tables.

Staging views are stored in the catalog as SQL text over the raw tables, so they follow every reload and outlive the
session that made them; with a catalog that is kept (such as a Hive metastore) they outlive the application too.
"""

from __future__ import annotations

from faregrid.schemas import COMPANY_BY_LICENCE, OTHER_COMPANY
from faregrid.sources.tables import TableStore

_COMPANY = " ".join(f"WHEN '{code}' THEN '{name}'" for code, name in COMPANY_BY_LICENCE.items())

#: The staging models in Spark SQL; they select the same rows and columns as ``operators.staging``.
STAGING_VIEWS = {
    "stg_trips": f"""
        SELECT
            CASE hvfhs_license_num {_COMPANY} ELSE '{OTHER_COMPANY}' END AS company,
            pulocationid AS pickup_zone_id,
            dolocationid AS dropoff_zone_id,
            pickup_datetime,
            dropoff_datetime,
            trip_miles,
            trip_time AS trip_duration_seconds,
            ROUND(trip_time / 60.0D, 2) AS trip_duration_minutes,
            base_passenger_fare,
            tolls,
            sales_tax,
            congestion_surcharge,
            airport_fee,
            tips,
            driver_pay,
            ROUND(base_passenger_fare + tolls + sales_tax + congestion_surcharge + COALESCE(airport_fee, 0.0D), 2) AS total_fare,
            shared_request_flag,
            wav_request_flag
        FROM raw.raw_trips
        WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND trip_miles > 0 AND base_passenger_fare > 0
    """,
    "stg_zones": """
        SELECT locationid AS zone_id, borough, zone AS zone_name, service_zone
        FROM raw.raw_zones
        WHERE locationid IS NOT NULL
    """,
}
MARTS = ("fct_trips", "monthly_summary", "route_profitability")


def publish_all(store: TableStore) -> None:
    """Register the store's raw tables and marts, and create or replace the staging views."""
    for table in ("raw_trips", "raw_zones"):
        store.publish("raw", table)
    store.spark.sql("CREATE DATABASE IF NOT EXISTS staging")
    for name, query in STAGING_VIEWS.items():
        store.spark.sql(f"CREATE OR REPLACE VIEW staging.{name} AS {query}")
    for name in MARTS:
        store.publish("marts", name)
