"""Exact sums and means agree with Python's Decimal arithmetic on mixed inputs."""

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from faregrid.functions.exact import exact_mean, exact_sum


def _half_up(d: Decimal) -> float:
    return float(d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_sums_and_means_match_decimal(spark):
    values = {
        "cents": [1.005, 2.10, 0.3, -4.25, None, 1234567.89, 0.01, 0.01, 0.01],
        "thousandths": [1.001, 2.002, 3.003, 0.0005 + 0.0005, 7.125, None],
        "longer": [0.123456, 1.0000001, 2.5, -0.333333, 99.99],
        "huge": [3.0e13, 1.5e13, 0.25],
        "ties": [21.29, 21.30],
    }
    rows = [(k, v) for k, vs in values.items() for v in vs] + [("empty", None)]
    df = spark.createDataFrame(rows, "k string, x double")
    got = {r.k: (r.s, r.m) for r in df.groupBy("k").agg(exact_sum("x").alias("s"), exact_mean("x").alias("m")).collect()}
    for k, vs in values.items():
        present = [Decimal(repr(v)) for v in vs if v is not None]
        total = sum(present, Decimal(0))
        assert got[k] == (_half_up(total), _half_up(total / len(present))), k
    assert got["empty"] == (None, None)


def test_result_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 20000).select((F.col("id") % 997 / 100.0 + F.lit(0.005)).alias("x"))
    one = df.coalesce(1).agg(exact_mean("x")).first()[0]
    many = df.repartition(13).agg(exact_mean("x")).first()[0]
    assert one == many


def test_mean_of_many_rows_is_rounded_once(spark):
    # 10,000 values of 0.02 and 10,001 of 0.01 have a mean just below 0.015.
    values = spark.range(20001).selectExpr("CASE WHEN id < 10000 THEN 0.02D ELSE 0.01D END AS x")
    assert values.agg(exact_mean("x")).first()[0] == 0.01
