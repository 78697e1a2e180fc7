"""Layouts of a landing folder: where the trip files, zone lookup and listing are.

``LandingFolder`` knows the folder by tables of trips in the current and the older layout.
``MonthlyFolder`` takes the feed as it is published: one trip file a month and the zone
lookup, under their own names, each trip file in whatever layout it was written.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.schemas import FILED_TRIPS, RAW_TRIPS, TRIP_FILES, ZONE_FILE_NAME
from faregrid.sources.files import SOURCE_FILE, conform_schema, read_legacy_trips, read_trips, read_zones, source_file


def _stream_files(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    """A stream of the files at ``path``: a file, a folder of part files or a glob of either.

    By default the file source skips files older than a week before the newest one; here none is skipped.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file source takes a plain path for a folder; as a pattern it may be a single file too.
    return reader.parquet(path if re.search(r"[*?\[{]", path) else f"{path[:-1]}[{path[-1]}]")


@dataclass(frozen=True)
class LandingFolder:
    """Paths of one landing folder.

    ``trip_files`` are in the current 24-column layout and are scanned
    together; ``legacy_trip_files`` are in the older layout and are
    conformed before the union.
    """

    trip_files: tuple[str, ...]
    legacy_trip_files: tuple[str, ...]
    zone_file: str
    listing_file: str

    @classmethod
    def at(cls, folder: str) -> "LandingFolder":
        """The usual names; trip tables added later (``raw_trips-2.parquet``) belong to the folder too."""
        folder = folder.rstrip("/")
        return cls(
            trip_files=(f"{folder}/raw_trips*.parquet",),
            legacy_trip_files=(f"{folder}/legacy_trips*.parquet",),
            zone_file=f"{folder}/raw_zones.parquet",
            listing_file=f"{folder}/landed_files.parquet",
        )

    def raw_trips(self, spark: SparkSession) -> DataFrame:
        """All trip rows in the raw schema: current files plus conformed older files, no dedup."""
        parts = []
        if self.trip_files:
            parts.append(read_trips(spark, list(self.trip_files)))
        if self.legacy_trip_files:
            parts.append(read_legacy_trips(spark, list(self.legacy_trip_files)))
        if not parts:
            raise FileNotFoundError("no trip files in the landing folder")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def loadable_trips(self, spark: SparkSession) -> DataFrame | None:
        """The rows of all trip files that exist, with the file each came from; None without any."""
        found = []
        for path in (*self.trip_files, *self.legacy_trip_files):
            try:
                scan = spark.read.parquet(path) if path in self.legacy_trip_files else read_trips(spark, path)
            except AnalysisException:
                continue
            found.append(conform_schema(scan.withColumn("source_file", source_file()), FILED_TRIPS))
        return reduce(DataFrame.unionByName, found) if found else None

    def current_trips(self, spark: SparkSession) -> DataFrame:
        return read_trips(spark, list(self.trip_files))

    def legacy_trips(self, spark: SparkSession) -> DataFrame:
        return read_legacy_trips(spark, list(self.legacy_trip_files))

    def raw_zones(self, spark: SparkSession) -> DataFrame:
        return read_zones(spark, self.zone_file)

    def listing(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.listing_file)

    def stream_listing(self, spark: SparkSession, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The columns of ``schema`` of the landing listing, as a stream of its files."""
        return _stream_files(spark, self.listing_file, schema, max_files_per_trigger)

    def stream_trips(self, spark: SparkSession, include_legacy: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
        """Trip rows of both layouts as one stream of files in the raw schema.

        New files landing in the folders are picked up by later runs; the
        older layout is conformed inside the stream.
        """
        parts = [_stream_files(spark, p, RAW_TRIPS, max_files_per_trigger) for p in self.trip_files]
        if include_legacy:
            for p in self.legacy_trip_files:
                file_schema = spark.read.parquet(p).schema
                parts.append(conform_schema(_stream_files(spark, p, file_schema, max_files_per_trigger), RAW_TRIPS))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


@dataclass(frozen=True)
class MonthlyFolder:
    """A folder of monthly trip files and the zone lookup under the names they are published with.

    Every ``fhvhv_tripdata_*.parquet`` belongs to the feed, and nothing else does: case, spaces and
    suffixes count, so an unfinished ``.part`` copy is left out. A trip file may also be a folder of part files.
    """

    folder: str

    @property
    def zone_file(self) -> str:
        return f"{self.folder.rstrip('/')}/{ZONE_FILE_NAME}"

    def trip_files(self, spark: SparkSession) -> list[str]:
        """Names of the trip files in the folder, found by Spark, so any storage that it reads will do."""
        try:
            listing = spark.read.format("binaryFile").load(f"{self.folder.rstrip('/')}/{TRIP_FILES}").select("path")
        except AnalysisException:
            return []
        names = listing.select(F.regexp_extract("path", SOURCE_FILE, 1).alias("name")).distinct()
        return sorted(row["name"] for row in names.collect())

    def loadable_trips(self, spark: SparkSession) -> DataFrame | None:
        """The rows of all trip files in the declared schema, with the file each came from; None without any.

        Each file's footer tells its layout. Files of one layout are read in one scan, so the plan grows with the
        number of layouts, not of files.
        """
        layouts: dict[str, list[str]] = {}
        for name in self.trip_files(spark):
            path = f"{self.folder.rstrip('/')}/{name}"
            layouts.setdefault(spark.read.parquet(path).schema.json(), []).append(path)
        if not layouts:
            return None
        scans = [spark.read.schema(spark.read.parquet(paths[0]).schema).parquet(*paths) for paths in layouts.values()]
        return reduce(DataFrame.unionByName, [conform_schema(scan.withColumn("source_file", source_file()), FILED_TRIPS) for scan in scans])

    def raw_zones(self, spark: SparkSession) -> DataFrame:
        return read_zones(spark, self.zone_file)


def landing_at(spark: SparkSession, folder: str) -> LandingFolder | MonthlyFolder:
    """The folder as a feed of monthly files if it holds any, else as tables of trips."""
    monthly = MonthlyFolder(folder)
    return monthly if monthly.trip_files(spark) else LandingFolder.at(folder)
