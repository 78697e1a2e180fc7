"""Results do not depend on the session's time zone or ANSI setting."""

from faregrid import jobs

NAMES = ["company_revenue", "hourly_demand", "trips_outside_period", "duration_disagreement", "monthly_growth",
         "build_stg_trips", "pickup_wait_by_borough"]


def _run(spark, src):
    out = {}
    for name in NAMES:
        out[name] = sorted((tuple(r) for r in getattr(jobs, name)(spark, src).collect()), key=repr)
    fact = jobs.fact(spark, src, with_id=True).select("trip_id", "pickup_datetime", "trip_date", "pickup_hour", "day_type")
    out["fact"] = sorted(tuple(r) for r in fact.collect())
    return out


def test_time_zone_and_ansi_do_not_matter(spark, sf_small):
    keys = ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")
    saved = {k: spark.conf.get(k) for k in keys}
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.set("spark.sql.ansi.enabled", "true")
        baseline = _run(spark, sf_small)
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert _run(spark, sf_small) == baseline
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
