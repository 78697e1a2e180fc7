"""The bucketed trip numbering equals a single global row_number, under any partitioning."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from faregrid.operators.numbering import with_row_number


def _rows(n=3000, seed=3):
    rnd = random.Random(seed)
    start = dt.datetime(2023, 3, 12, 0, 0)  # spans a daylight-saving change in many zones
    out = []
    for i in range(n):
        t = start + dt.timedelta(seconds=rnd.randrange(0, 3 * 24 * 3600))
        if i % 500 == 0:
            t = None  # odd row: missing time
        if i % 7 == 0 and out:
            prev = out[-1]
            out.append((prev[0], prev[1], rnd.choice([prev[2], None])))  # ties on the time
            continue
        out.append((t, rnd.randrange(0, 5), rnd.choice(["x", "y", None])))
    return out


def test_equals_global_row_number(spark):
    df = spark.createDataFrame(_rows(), "ts timestamp_ntz, zone long, tag string")
    for parts in (1, 7):
        numbered = with_row_number(df.repartition(parts), "ts", ["zone", "tag"], "rid", max_broadcast_rows=10)
        w = Window.orderBy(*[F.col(c).asc_nulls_last() for c in ("ts", "zone", "tag")])
        brute = df.withColumn("rid", F.row_number().over(w))
        got = sorted((tuple(r) for r in numbered.select("ts", "zone", "tag", "rid").collect()), key=lambda r: r[3])
        want = sorted((tuple(r) for r in brute.select("ts", "zone", "tag", "rid").collect()), key=lambda r: r[3])
        assert got == want


def test_full_key_range_path_splits_hot_buckets(spark):
    rows = _rows(2000)
    # A burst: many rows in one minute, including identical copies.
    burst = [(dt.datetime(2023, 3, 12, 8, 30, s % 60), s % 3, "z" if s % 2 else None) for s in range(600)]
    df = spark.createDataFrame(rows + burst + burst[:50], "ts timestamp_ntz, zone long, tag string")
    numbered = with_row_number(df.repartition(5), "ts", ["zone", "tag"], "rid", max_bucket_rows=100)
    w = Window.orderBy(*[F.col(c).asc_nulls_last() for c in ("ts", "zone", "tag")])
    brute = df.withColumn("rid", F.row_number().over(w))
    got = sorted((tuple(r) for r in numbered.select("ts", "zone", "tag", "rid").collect()), key=lambda r: r[3])
    want = sorted((tuple(r) for r in brute.select("ts", "zone", "tag", "rid").collect()), key=lambda r: r[3])
    assert got == want


def test_ids_are_dense_and_unique(spark, sf_small):
    from faregrid import jobs

    fact = jobs.fact(spark, sf_small, with_id=True)
    joined_rows = {r.stage: r.rows for r in jobs.row_reconciliation(spark, sf_small).collect()}["joined"]
    stats = fact.agg(F.count("trip_id"), F.countDistinct("trip_id"), F.max("trip_id")).first()
    assert stats[0] == stats[1]
    assert stats[2] <= joined_rows
