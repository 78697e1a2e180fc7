"""The table store: typed empty tables, replacing contents, and publishing to the catalog."""

import tempfile

import pytest

from pyspark.sql import types as T

from faregrid.sources.tables import TableStore

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def test_ensure_replace_and_publish(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-wh-"))
    assert store.ensure_table("scratch", "kv", SCHEMA) is True
    assert store.ensure_table("scratch", "kv", SCHEMA) is False
    assert store.read("scratch", "kv").count() == 0
    # Made-up rows for the test.
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], SCHEMA)
    written = store.replace_table(df, "scratch", "kv")
    assert written.count() == 3 and store.rows_written["scratch.kv"] == 3
    name = store.publish("scratch", "kv")
    assert spark.table(name).count() == 3
    store.replace_table(df.limit(1), "scratch", "kv")
    store.publish("scratch", "kv")
    assert spark.table(name).count() == 1


def test_published_partitioned_table_has_its_rows(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-publish-"))
    rows = spark.createDataFrame([(1, "2023-01"), (2, "2023-02")], "n int, month string")
    for _ in range(2):
        store.replace_table(rows, "lake", "by_month", partition_by=["month"])
        store.publish("lake", "by_month")
        assert spark.table("lake.by_month").count() == 2
    empty = store.replace_table(rows.limit(0), "lake", "nothing", partition_by=["month"])
    assert empty.count() == 0 and empty.columns == ["n", "month"]
    store.publish("lake", "nothing")
    assert spark.table("lake.nothing").count() == 0


def test_publish_leaves_tables_with_their_own_data(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-publish-"))
    rows = spark.range(3)
    store.replace_table(rows, "lake", "owned", None)
    spark.sql("CREATE DATABASE IF NOT EXISTS lake")
    rows.write.mode("overwrite").saveAsTable("lake.owned")
    with pytest.raises(ValueError):
        store.publish("lake", "owned")
    assert spark.table("lake.owned").count() == 3
    spark.sql("DROP TABLE lake.owned")
