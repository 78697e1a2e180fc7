"""Streaming jobs. See the package docstring for the delivery guarantees."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.landing import LandingFolder
from faregrid.operators.enrich import in_city, speed_mph, tip_percentage, with_time_dimensions
from faregrid.operators.staging import company_of, stg_trips, valid_trip
from faregrid.operators.zones import join_both_zones
from faregrid.plans.marts import MONTHLY_KEYS, month_of, monthly_measures
from faregrid.schemas import RAW_TRIP_COLUMNS
from faregrid.sources.landing import expected_files
from faregrid.sources.tables import TableStore


def _overwrite_into(store: TableStore, layer: str, name: str, shape: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that replaces the table with the batch's complete result."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = shape(batch) if shape else batch
        out.write.mode("overwrite").parquet(store.path(layer, name))

    return write


# Version of the streaming state layout; a change of any stateful query's
# shape bumps it so an old checkpoint is never resumed by new code.
STATE_VERSION = "v1"


def _checkpoint(store: TableStore, name: str) -> str:
    return store.path("_streams", f"{STATE_VERSION}/{name}")


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


LANDED = "file_name string, landing_id long, landed_at timestamp_ntz"


def _listing_version(spark: SparkSession, path: str) -> str:
    """Changes when a file of the listing is added or written anew."""
    files = spark.read.format("binaryFile").load(path).select(F.xxhash64("path", "modificationTime").alias("file"))
    return str(files.agg(F.sum(F.col("file").cast("decimal(38,0)"))).first()[0])


def ingest_landed_files(
    spark: SparkSession, landing: LandingFolder, store: TableStore, year: int = 2023, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Record each expected file once, with its earliest listing row, from a stream of the listing.

    Expected names are the twelve monthly trip files of ``year`` and the zone file, matched exactly.
    Each micro-batch writes the first listing row of its names to a folder of its own, named by the batch, and
    touches no other: a batch that is replayed after a stop writes the same folder again, and names
    recorded earlier stay even if the listing has lost them. A file stream reads every path once, so a
    listing that was written anew under the same path starts a new stream, which adds to the same record.
    """
    listing = landing.stream_listing(spark, LANDED, max_files_per_trigger).where(F.col("file_name").isin(*expected_files(year)))
    version, record = _listing_version(spark, landing.listing_file), store.path("landing", f"{STATE_VERSION}/seen_files")

    def write(batch: DataFrame, batch_id: int) -> None:
        _first_landings(batch).coalesce(1).write.mode("overwrite").parquet(f"{record}/listing={version}/batch={batch_id}")

    _run(listing.writeStream.foreachBatch(write), _checkpoint(store, f"seen_files/{version}"))
    return _first_landings(spark.read.schema(LANDED).parquet(record))


def _first_landings(rows: DataFrame) -> DataFrame:
    """The earliest row of each file name; on a tie, the one with the smallest landing id."""
    first = rows.groupBy("file_name").agg(F.min(F.struct("landed_at", "landing_id")).alias("first"))
    return first.select("file_name", "first.landing_id", "first.landed_at")


def streaming_hourly_volume(
    spark: SparkSession, landing: LandingFolder, store: TableStore, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Hourly trip counts per company of valid trips, maintained as trip files arrive.

    No watermark: a late trip (even months late) still updates its hour, so
    the result always equals the batch count. The state is one row per
    (hour, company) with trips, bounded by the time span, not the volume.
    """
    trips = landing.stream_trips(spark, max_files_per_trigger=max_files_per_trigger).where(valid_trip()).select(company_of().alias("company"), "pickup_datetime")
    counts = trips.groupBy(F.window("pickup_datetime", "1 hour"), "company").agg(F.count(F.lit(1)).alias("trips"))
    def shape(batch: DataFrame) -> DataFrame:
        return batch.select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "company", "trips"
        )

    _run(
        counts.writeStream.outputMode("complete").foreachBatch(_overwrite_into(store, "marts", "hourly_volume", shape)),
        _checkpoint(store, "hourly_volume"),
    )
    return store.read("marts", "hourly_volume")


def incremental_monthly_summary(
    spark: SparkSession,
    landing: LandingFolder,
    store: TableStore,
    zones: DataFrame,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The monthly mart kept current from the trip stream instead of rebuilt.

    Staging, both zone joins (stream-static, zones broadcast when small),
    the fact's derivations and its borough filter run on each micro-batch;
    the state keeps exact decimal sums and counts per mart key, so a late
    trip updates its month and the rounded measures equal a batch rebuild.
    """
    stg = stg_trips(landing.stream_trips(spark, max_files_per_trigger=max_files_per_trigger))
    joined = join_both_zones(stg, zones)
    fact = with_time_dimensions(joined).withColumns({"avg_speed_mph": speed_mph(), "tip_percentage": tip_percentage()})
    fact = fact.where(in_city())
    summary = fact.withColumn("month", month_of()).groupBy(*MONTHLY_KEYS).agg(*monthly_measures())
    _run(
        summary.writeStream.outputMode("complete").foreachBatch(_overwrite_into(store, "marts", "monthly_summary_incremental")),
        _checkpoint(store, "monthly_summary"),
    )
    return store.read("marts", "monthly_summary_incremental")


def row_key(cols: Sequence[str], schema: T.StructType) -> Column:
    """A 256-bit digest identifying a row by all ``cols`` (NULL equal to NULL, text exact).

    Each value is encoded as ``N`` for NULL or ``V<length>:<text>``, which
    is unambiguous, and ``-0.0`` is folded into ``0.0`` as Spark's grouping
    does. The dedup state keeps 64 hex characters per distinct row instead
    of the whole row.
    """
    parts = []
    for c in cols:
        v = F.col(c)
        if isinstance(schema[c].dataType, (T.DoubleType, T.FloatType)):
            v = F.when(v == 0, F.lit(0.0)).otherwise(v)
        s = v.cast("string")
        parts.append(F.when(s.isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), F.length(s).cast("string"), F.lit(":"), s)))
    return F.sha2(F.concat(*parts), 256)


def dedup_trip_stream(
    spark: SparkSession, landing: LandingFolder, store: TableStore, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One row per distinct raw trip row, however far apart its copies arrive.

    The stream keeps the digest of every row seen (state grows with the
    number of distinct rows, which the output does too) and appends new
    distinct rows through the exactly-once file sink.
    """
    raw = landing.stream_trips(spark, include_legacy=False, max_files_per_trigger=max_files_per_trigger)
    keyed = raw.withColumn("_row_key", row_key(RAW_TRIP_COLUMNS, raw.schema))
    distinct = keyed.dropDuplicates(["_row_key"]).drop("_row_key")
    out = store.path("streams", f"{STATE_VERSION}/distinct_raw_trips")
    _run(distinct.writeStream.format("parquet").option("path", out).outputMode("append"), _checkpoint(store, "dedup"))
    return spark.read.parquet(out).select(*RAW_TRIP_COLUMNS)


def ingest_new_files(
    spark: SparkSession, landing: LandingFolder, store: TableStore, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append the rows of each newly landed trip file to the landed trip table, exactly once.

    The file source remembers every file name it has processed (in the
    checkpoint), so a rerun skips files already landed and picks up new
    ones; the file sink's commit log makes the append exactly-once. Rows
    are kept as they are (both layouts conformed, no dedup).
    """
    trips = landing.stream_trips(spark, max_files_per_trigger=max_files_per_trigger)
    out = store.path("landing", f"{STATE_VERSION}/trips")
    _run(trips.writeStream.format("parquet").option("path", out).outputMode("append"), _checkpoint(store, "land_trips"))
    return spark.read.parquet(out).select(*RAW_TRIP_COLUMNS)
