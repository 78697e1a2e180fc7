"""Publishing: nothing untested is published, names outlive the session, and reruns give the same tables."""

import tempfile

import pytest
from handmade import write_landing

from faregrid import jobs
from faregrid.landing import LandingFolder
from faregrid.operators.staging import stg_trips, stg_zones


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def landing(spark):
    return LandingFolder.at(write_landing(spark))


def test_models_are_read_by_name_in_another_session(spark, sf_small):
    found = {(r.layer, r.name): (r.kind, r.rows) for r in jobs.publish_models(spark, sf_small).collect()}
    raw, zones = jobs.raw_trip_table(spark, sf_small), LandingFolder.at(sf_small).raw_zones(spark)
    staged, fact = stg_trips(raw), jobs.fact(spark, sf_small)
    assert found == {
        ("STAGING", "stg_trips"): ("view", staged.count()), ("STAGING", "stg_zones"): ("view", stg_zones(zones).count()),
        ("MARTS", "fct_trips"): ("table", fact.count()), ("MARTS", "monthly_summary"): ("table", jobs.build_monthly_summary(spark, sf_small).count()),
        ("MARTS", "route_profitability"): ("table", jobs.build_route_profitability(spark, sf_small).count()),
    }
    # The views' SQL selects exactly what staging does.
    other = spark.newSession()
    assert other.table("Staging.STG_TRIPS").columns == staged.columns
    assert _rows(other.table("staging.stg_trips")) == _rows(staged) and _rows(other.table("staging.stg_zones")) == _rows(stg_zones(zones))
