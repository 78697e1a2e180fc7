"""Helpers shared by the tests: a local session, DuckDB views, and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb

LANDING_TABLES = ("raw_trips", "legacy_trips", "raw_zones", "landed_files")


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def odd_dir() -> str | None:
    """The small copy of the tables with NULLs and repeats, next to the scale folders, if present."""
    path = os.path.join(os.path.dirname(os.path.abspath(data_dir().rstrip("/"))), "odd")
    alt = os.path.join(data_dir(), "odd")
    for p in (alt, path):
        if os.path.isdir(p):
            return p
    return None


def make_spark(cores: int = 4):
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="run-")
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("faregrid-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def diff(spark_rows, duck_rows_, limit: int = 5) -> list[str]:
    a, b = normalize(spark_rows), normalize(duck_rows_)
    if a == b:
        return []
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return [f"rows {len(a)} vs {len(b)}", f"only spark: {only_a}", f"only reference: {only_b}"]


def write_single_file(df, path: str) -> str:
    """Write a small DataFrame as one Parquet file (as landing files arrive), microsecond times."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    table = pa.Table.from_pandas(df.toPandas(), preserve_index=False)
    pq.write_table(table, path, coerce_timestamps="us", allow_truncated_timestamps=True)
    return path
