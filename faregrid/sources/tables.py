"""Table storage: typed Parquet tables under one warehouse folder, published in the catalog.

A ``TableStore`` keeps each table at ``<root>/<layer>/<name>``. Writing goes
through Spark's file commit protocol, and every job writes a table in one
Spark job, so a run stopped half way and started again rewrites the same
table from its sources. The root must be a folder every executor can reach;
by default it is derived from the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint folder. Only a local session
    with neither set gets a private folder of its own (and it is registered
    as the checkpoint folder so ``DataFrame.checkpoint`` works); a cluster
    session without a shared folder is an error rather than a silent write
    to one machine's disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    own = tempfile.mkdtemp(prefix="faregrid-checkpoint-")
    spark.sparkContext.setCheckpointDir(own)
    return own


def warehouse_for(spark: SparkSession, source_dir: str) -> str:
    """A warehouse folder for tables built from one landing folder.

    Tables built from different landing folders never overwrite each other,
    and a rerun over the same folder reuses (and replaces) the same tables.
    """
    place = source_dir if re.match(r"[A-Za-z][\w+.-]*:", source_dir) else os.path.abspath(source_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/faregrid-warehouse/{tag}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder; return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root


class TableStore:
    """Parquet tables under ``root``, one folder per layer (raw, staging, marts, ...)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Rows and schema written by the last replace of each table.
        self.rows_written: dict[str, int] = {}
        self.schemas: dict[str, T.StructType] = {}

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def exists(self, layer: str, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(layer, name)).schema
            return True
        except AnalysisException:
            return False

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def ensure_table(self, layer: str, name: str, schema: T.StructType) -> bool:
        """Create an empty typed table if it is absent; leave an existing one alone.

        Returns True when the table was created.
        """
        if self.exists(layer, name):
            return False
        self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(layer, name))
        return True

    def replace_table(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace the table's rows and schema with ``df`` in one write; return the table as read back.

        The number of rows written is kept in ``rows_written["<layer>.<name>"]``;
        it is counted from the written files' Parquet footers, so no data is
        read again.
        """
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(layer, name))
        # With its schema given, a table without rows (and so without part files) can be read too.
        table = self.spark.read.schema(df.schema).parquet(self.path(layer, name))
        self.rows_written[f"{layer}.{name}"] = table.count()
        self.schemas[f"{layer}.{name}"] = df.schema
        return table

    def replace_partitions(self, df: DataFrame, layer: str, name: str, by: str) -> None:
        """Replace the parts of the table whose value of ``by`` occurs in ``df``; the others stay."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(by).parquet(self.path(layer, name))

    def publish(self, layer: str, name: str) -> str:
        """Register the table in the catalog as ``<layer>.<name>`` for SQL users.

        An earlier registration is replaced; its files stay. A table that owns its data is left alone (an error).
        """
        qualified = f"`{layer}`.`{name}`"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{self.root}/{layer}'")
        if self.spark.catalog.tableExists(f"{layer}.{name}"):
            if self.spark.catalog.getTable(f"{layer}.{name}").tableType != "EXTERNAL":
                raise ValueError(f"{layer}.{name} exists and owns its data; publishing would delete it")
            self.spark.sql(f"DROP TABLE {qualified}")
        # A partitioned table without rows has no file that would tell its schema.
        schema = None if self.exists(layer, name) else self.schemas.get(f"{layer}.{name}")
        self.spark.catalog.createTable(f"{layer}.{name}", path=self.path(layer, name), source="parquet", schema=schema)
        if any(column.isPartition for column in self.spark.catalog.listColumns(f"{layer}.{name}")):
            self.spark.catalog.recoverPartitions(f"{layer}.{name}")
        return f"{layer}.{name}"
