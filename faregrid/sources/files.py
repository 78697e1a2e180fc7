"""Scans of trip and zone files, and conforming any file layout to the declared schema.

Monthly trip files drift: older files use mixed-case names, 32-bit integers,
time columns stored as text with ``NaT`` for a missing value, and lack
``airport_fee``. Files of the current layout are scanned together with the
declared schema (one scan, pushdown and pruning intact); files of another
layout are scanned with their own footer schema and conformed column by
column in a single ``select``, so the conversion stays inside whole-stage
codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.schemas import RAW_TRIPS, RAW_ZONES, TIME_COLUMNS

# Text that older files use for a missing time.
MISSING_TIME_TEXT = "NaT"
# The last part of a path that names a Parquet file, or a folder of part files.
SOURCE_FILE = r"([^/]+\.parquet)(?:/[^/]*)?$"


def source_file() -> Column:
    """Name of the file that a scanned row came from; for a folder of part files, the folder's name."""
    name = F.regexp_extract("_metadata.file_path", SOURCE_FILE, 1)
    # The path is written as in a URL, where a plus sign stands for itself.
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_trips(spark: SparkSession, paths: str | Sequence[str], glob: str | None = None) -> DataFrame:
    """Scan trip files of the current layout with the declared 24-column schema.

    ``paths`` may be files or folders; ``glob`` restricts a folder scan to
    matching file names (for example ``fhvhv_tripdata_*.parquet``).
    """
    reader = spark.read.schema(RAW_TRIPS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(*_as_list(paths))


def _time_from_any(c: Column, source_type: T.DataType) -> Column:
    if isinstance(source_type, T.StringType):
        return F.nullif(c, F.lit(MISSING_TIME_TEXT)).try_cast(T.TimestampNTZType())
    return c.cast(T.TimestampNTZType())


def conform_schema(df: DataFrame, schema: T.StructType = RAW_TRIPS) -> DataFrame:
    """Land ``df`` in ``schema``: names matched without regard to case, values cast.

    A column the file lacks becomes a typed NULL. Integer columns widen
    without change of value, text times are parsed, everything else is cast
    to the declared type. Extra source columns are dropped.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    out = []
    for target in schema.fields:
        source = by_lower.get(target.name.lower())
        if source is None:
            out.append(F.lit(None).cast(target.dataType).alias(target.name))
            continue
        c = F.col(f"`{source.name}`")
        if isinstance(target.dataType, T.TimestampNTZType):
            c = _time_from_any(c, source.dataType)
        elif source.dataType != target.dataType:
            c = c.cast(target.dataType)
        out.append(c.alias(target.name))
    return df.select(*out)


def read_legacy_trips(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Scan older-layout trip files and conform them to the 24-column raw schema."""
    return conform_schema(spark.read.parquet(*_as_list(paths)), RAW_TRIPS)


def read_zones(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Scan the zone lookup (CSV with a header, or Parquet) into the declared schema.

    Text is kept as it is: ``N/A`` stays text, spaces and case are untouched.
    """
    if path.lower().endswith(".csv"):
        raw = (
            spark.read.option("header", True)
            .option("inferSchema", infer)
            .option("nullValue", "")
            .csv(path)
        )
    else:
        raw = spark.read.parquet(path)
    return conform_schema(raw, RAW_ZONES)
