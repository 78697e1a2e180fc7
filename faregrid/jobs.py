"""Ready-to-run jobs: each takes a SparkSession and a landing folder and returns a DataFrame.

The landing folder holds the current-layout trip file(s), the older-layout
trip file(s), the zone lookup and the landing listing (see
``faregrid.landing.LandingFolder``). Report jobs build the fact lazily from
the raw files, so Catalyst prunes each one to the columns it needs; jobs
that must persist a table write it under the warehouse derived from the
session's checkpoint folder (one folder per job) and return the table as
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid import streaming
from faregrid.landing import LandingFolder, MonthlyFolder
from faregrid.operators.enrich import in_city
from faregrid.operators.staging import rejected_trips as _rejected_rows
from faregrid.operators.staging import stg_trips, stg_trips_with_times, stg_zones
from faregrid.operators.zones import unmatched_zone_trips as _unmatched
from faregrid.plans import analyses, audits, checked, fares, landings, learning, marts, refresh, reporting, republished, supply
from faregrid.plans.fact import fct_trips, joined_trips
from faregrid.plans.quality_suite import run_declared_checks
from faregrid.sources.landing import pending_months as _pending
from faregrid.sources.releases import Releases
from faregrid.sources.tables import TableStore, ensure_checkpoint_dir, warehouse_for


def _landing(source_dir: str) -> LandingFolder:
    return LandingFolder.at(source_dir)


def staged_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_trips(_landing(source_dir).raw_trips(spark))


def staged_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return stg_zones(_landing(source_dir).raw_zones(spark))


def fact(spark: SparkSession, source_dir: str, with_id: bool = False) -> DataFrame:
    """The trip fact built from the landing folder (lazily; no table written)."""
    return fct_trips(staged_trips(spark, source_dir), staged_zones(spark, source_dir), with_id=with_id)


# --- reports on the fact ---------------------------------------------------------------


def company_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.company_revenue(fact(spark, source_dir))


def company_revenue_display(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.company_revenue_display(analyses.company_revenue(fact(spark, source_dir)))


def hourly_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.hourly_demand(fact(spark, source_dir))


def day_type_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.day_type_demand(fact(spark, source_dir))


def route_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.route_revenue(fact(spark, source_dir))


def borough_fare_vs_market(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.borough_fare_vs_market(fact(spark, source_dir))


def tips_by_company(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.tips_by_company(fact(spark, source_dir))


def tips_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.tips_by_borough(fact(spark, source_dir))


def tips_by_borough_display(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.tips_by_borough_display(analyses.tips_by_borough(fact(spark, source_dir)))


def driver_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.driver_share(fact(spark, source_dir))


def driver_earnings(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.driver_earnings(fact(spark, source_dir))


def company_market_position(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.company_market_position(fact(spark, source_dir))


def underpriced_boroughs(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.underpriced_boroughs(fact(spark, source_dir))


def route_yield_rank_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.route_yield_rank_gap(fact(spark, source_dir))


def borough_pay_rank_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.borough_pay_rank_gap(fact(spark, source_dir))


def hourly_demand_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.hourly_demand_by_borough(fact(spark, source_dir))


def monthly_company_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.monthly_company_share(fact(spark, source_dir))


def top_zone_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.top_zone_routes(fact(spark, source_dir))


def top_pickup_zones_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.top_pickup_zones_by_borough(fact(spark, source_dir))


def busiest_hour_per_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.busiest_hour_per_borough(fact(spark, source_dir))


def day_type_share_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.day_type_share_shift(fact(spark, source_dir))


def zone_flow_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.zone_flow_balance(fact(spark, source_dir))


def speed_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.speed_by_hour(fact(spark, source_dir))


def daily_revenue_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.daily_revenue_series(fact(spark, source_dir))


def rolling_weekly_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.rolling_weekly_trips(fact(spark, source_dir))


def monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.monthly_growth(fact(spark, source_dir))


def request_flag_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.request_flag_rates(fact(spark, source_dir))


def tip_rate_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.tip_rate_by_hour(fact(spark, source_dir))


# --- loading and models written as tables -----------------------------------------------


def _store(spark: SparkSession, source_dir: str, job: str) -> TableStore:
    """The tables of one job over one landing folder.

    Each job keeps its own folder, so jobs run side by side never replace
    files that another job's returned DataFrame still reads.
    """
    return TableStore(spark, f"{warehouse_for(spark, source_dir)}/{job}")


def conform_legacy_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return _landing(source_dir).legacy_trips(spark)


def load_raw_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the raw tables, report the rows of each file, and return the trip table."""
    landing, store = _landing(source_dir), _store(spark, source_dir, "load_raw_trips")
    refresh.load_raw_zones(spark, landing, store)
    trips = refresh.load_raw_trips(spark, landing, store)
    refresh.report_loaded_files(landing, store)
    return trips


def load_monthly_files(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the raw tables from a folder of published monthly files; trip rows with the file each came from."""
    return refresh.load_monthly_files(spark, MonthlyFolder(folder), _store(spark, folder, "load_monthly_files"))


def checked_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the models only if all checks pass; the published monthly summary."""
    releases = Releases(spark, _store(spark, source_dir, "checked_refresh").root)
    checked.checked_refresh(spark, _landing(source_dir), releases)
    return releases.current().read("marts", "monthly_summary")


def publish_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staging views and marts in the catalog; the rows that another session reads by name."""
    return refresh.publish_models(spark, _landing(source_dir), _store(spark, source_dir, "publish_models"))


def load_raw_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.load_raw_zones(spark, _landing(source_dir), _store(spark, source_dir, "load_raw_zones"))


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.load_audit(spark, _landing(source_dir))


def build_stg_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged_trips(spark, source_dir)


def build_stg_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged_zones(spark, source_dir)


def build_fct_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store(spark, source_dir, "build_fct_trips")
    return refresh.write_fact(staged_trips(spark, source_dir), staged_zones(spark, source_dir), store)


def build_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.write_monthly_summary(fact(spark, source_dir), _store(spark, source_dir, "build_monthly_summary"))


def build_route_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store(spark, source_dir, "build_route_profitability")
    written = refresh.write_route_profitability(fact(spark, source_dir), store)
    return written.orderBy(F.col("rev_per_mile").desc_nulls_last(), "pickup_borough", "dropoff_borough")


def run_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 21 declared checks on the loaded raw tables, the written fact and both marts."""
    landing, store = _landing(source_dir), _store(spark, source_dir, "run_quality_checks")
    zones_raw = refresh.load_raw_zones(spark, landing, store)
    trips_raw = refresh.load_raw_trips(spark, landing, store)
    fct = refresh.write_fact(stg_trips(trips_raw), stg_zones(zones_raw), store)
    tables = {
        "raw_trips": trips_raw,
        "raw_zones": zones_raw,
        "fct_trips": fct,
        "monthly_summary": refresh.write_monthly_summary(fct, store),
        "route_profitability": refresh.write_route_profitability(fct, store),
    }
    return run_declared_checks(tables)


def daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """One full refresh; returns the check report (the command-line entry fails on error checks)."""
    return refresh.daily_refresh(spark, _landing(source_dir), _store(spark, source_dir, "daily_refresh")).report


# --- audits -------------------------------------------------------------------------------


def raw_trip_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return _landing(source_dir).raw_trips(spark)


def raw_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.raw_null_counts(raw_trip_table(spark, source_dir))


def duplicate_trip_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_trip_rows(raw_trip_table(spark, source_dir))


def duplicate_zone_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_zone_ids(_landing(source_dir).raw_zones(spark))


def unexpected_licence_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.unexpected_licence_values(raw_trip_table(spark, source_dir))


def trips_outside_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.trips_outside_period(raw_trip_table(spark, source_dir))


def duration_disagreement(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duration_disagreement(staged_trips(spark, source_dir))


def row_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.row_reconciliation(raw_trip_table(spark, source_dir), staged_zones(spark, source_dir))


def rejected_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows staging drops, with the first rule each breaks, written as their own table."""
    store = _store(spark, source_dir, "rejected_trips")
    return store.replace_table(_rejected_rows(raw_trip_table(spark, source_dir)), "audit", "rejected_trips")


def unmatched_zone_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return _unmatched(staged_trips(spark, source_dir), staged_zones(spark, source_dir))


def preview_staged_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return reporting.preview(staged_trips(spark, source_dir))


def pending_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return _pending(_landing(source_dir).listing(spark))


# --- incremental (streaming) jobs -------------------------------------------------------


def ingest_trip_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return streaming.ingest_landed_files(spark, _landing(source_dir), _store(spark, source_dir, "ingest_trip_files"))


def land_trip_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of every trip file landed so far, each file appended once (a rerun adds nothing)."""
    return streaming.ingest_new_files(spark, _landing(source_dir), _store(spark, source_dir, "land_trip_files"))


def streaming_hourly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store(spark, source_dir, "streaming_hourly_volume")
    return streaming.streaming_hourly_volume(spark, _landing(source_dir), store)


def incremental_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    zones = staged_zones(spark, source_dir)
    store = _store(spark, source_dir, "incremental_monthly_summary")
    return streaming.incremental_monthly_summary(spark, _landing(source_dir), store, zones)


def dedup_trip_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return streaming.dedup_trip_stream(spark, _landing(source_dir), _store(spark, source_dir, "dedup_trip_stream"))


def pickup_wait_by_borough(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rider waiting times per pickup borough and company over the fact's trips."""
    raw = raw_trip_table(spark, source_dir)
    stg = stg_trips_with_times(raw)
    trips = joined_trips(stg, staged_zones(spark, source_dir), extra=("request_datetime", "on_scene_datetime"))
    return analyses.pickup_waits(trips.where(in_city()))


def monthly_route_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.monthly_route_trend(fact(spark, source_dir))


def airport_trip_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.airport_trip_share(fact(spark, source_dir), staged_zones(spark, source_dir))


# --- percentiles, distinct counts and models -------------------------------------------


def distance_percentile(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.distance_percentile(fact(spark, source_dir))


def distance_percentile_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.distance_percentile_approx(fact(spark, source_dir))


def median_fare_by_borough_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.median_fare_by_borough_approx(fact(spark, source_dir))


def approx_distinct_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.approx_distinct_routes(fact(spark, source_dir))


def _numbered_fact(spark: SparkSession, source_dir: str, columns: list[str]) -> DataFrame:
    """Trip ids and the given columns of the fact, checkpointed to the shared checkpoint folder.

    Training reads its input several times; the reliable checkpoint cuts the
    lineage once so the numbering is not recomputed per pass, and it never
    overwrites the published fact table.
    """
    ensure_checkpoint_dir(spark)
    return fact(spark, source_dir, with_id=True).select("trip_id", *columns).checkpoint(eager=True)


def tip_likelihood_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the tip model on non-held-out trips, save it, and score the held-out trips."""
    fct = _numbered_fact(spark, source_dir, learning.TIP_COLUMNS)
    model = learning.train_tip_model(fct)
    model.write().overwrite().save(_store(spark, source_dir, "tip_likelihood_model").path("models", "tip_likelihood"))
    return learning.score_tip_model(model, fct)


def fare_estimate_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the fare model on non-held-out trips, save it, and score the held-out trips."""
    fct = _numbered_fact(spark, source_dir, learning.FARE_COLUMNS)
    model = learning.train_fare_model(fct)
    model.write().overwrite().save(_store(spark, source_dir, "fare_estimate_model").path("models", "fare_estimate"))
    return learning.score_fare_model(model, fct)


def _fact_with(spark: SparkSession, source_dir: str, *extra: str) -> DataFrame:
    """The fact's rows with further columns of their raw trips."""
    trips = joined_trips(stg_trips_with_times(raw_trip_table(spark, source_dir)), staged_zones(spark, source_dir), extra=extra)
    return trips.where(in_city())


def fare_component_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the total fare is made of, per company and pickup borough."""
    return analyses.fare_component_breakdown(_fact_with(spark, source_dir, "sales_tax", "airport_fee"))


def hourly_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """December's expected hourly trips per pickup borough, learned from the months before."""
    return supply.hourly_demand_forecast(fact(spark, source_dir))


def trips_under_way(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many trips are under way at once, per pickup borough and minute."""
    return supply.trips_under_way(fact(spark, source_dir))


def distance_adjusted_fares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each borough's mean fare against what trips of the same length cost citywide."""
    return fares.distance_adjusted_fares(fact(spark, source_dir))


def fare_percentiles_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fare percentiles of every calendar month and year, from stored daily summaries."""
    daily = fares.write_daily_fares(fact(spark, source_dir), _store(spark, source_dir, "fare_percentiles_any_period"))
    return fares.fare_percentiles(daily, fares.calendar_periods(daily))


def shared_match_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often shared-ride requests are matched, per month and company."""
    return analyses.shared_match_rate(_fact_with(spark, source_dir, "shared_match_flag"))


def apply_republished_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly summary after every monthly file's newest landing, corrected files included."""
    filed, zones = spark.read.parquet(f"{source_dir}/filed_trips.parquet"), _landing(source_dir).raw_zones(spark)
    return republished.apply_landings(filed, zones, _store(spark, source_dir, "apply_republished_files"))


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many trips of each pickup month arrive in later files."""
    return landings.late_arrival_profile(spark.read.parquet(f"{source_dir}/filed_trips.parquet"))


def republished_file_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What changed in trip files that were published again."""
    return landings.republished_file_changes(spark.read.parquet(f"{source_dir}/filed_trips.parquet"))
