"""Approximate percentiles and distinct counts stay within their stated error, checked by brute force."""

from pyspark.sql import functions as F

from faregrid import jobs


def test_distance_percentile_rank_bound(spark, sf_mid):
    fact = jobs.fact(spark, sf_mid)
    values = sorted(r[0] for r in fact.select("trip_miles").where("trip_miles is not null").collect())
    n = len(values)
    row = jobs.distance_percentile_approx(spark, sf_mid).first()
    assert row.trips == n
    ranks = [i + 1 for i, v in enumerate(values) if v == row.p05_trip_miles]
    assert any(abs(r - 0.05 * n) <= 0.01 * n for r in ranks)


def test_exact_percentile_interpolates(spark, sf_small):
    fact = jobs.fact(spark, sf_small)
    values = sorted(r[0] for r in fact.select("trip_miles").where("trip_miles is not null").collect())
    h = 0.05 * (len(values) - 1)
    lo, hi = int(h), min(int(h) + 1, len(values) - 1)
    want = values[lo] + (values[hi] - values[lo]) * (h - lo)
    got = jobs.distance_percentile(spark, sf_small).first()
    assert abs(got.p05_trip_miles - want) < 1e-9 and got.trips == len(values)


def test_median_fare_rank_bound(spark, sf_mid):
    fact = jobs.fact(spark, sf_mid)
    got = {r.pickup_borough: r for r in jobs.median_fare_by_borough_approx(spark, sf_mid).collect()}
    per = {}
    for r in fact.select("pickup_borough", "total_fare").where("total_fare is not null").collect():
        per.setdefault(r[0], []).append(r[1])
    for borough, fares in per.items():
        fares.sort()
        n = len(fares)
        row = got[borough]
        assert row.fares == n
        ranks = [i + 1 for i, v in enumerate(fares) if v == row.median_fare]
        assert any(abs(r - 0.5 * n) <= 0.01 * n for r in ranks)


def test_distinct_routes_within_five_percent(spark, sf_mid):
    fact = jobs.fact(spark, sf_mid)
    exact = {
        r.company: r.n
        for r in fact.groupBy("company").agg(F.countDistinct("pickup_zone_id", "dropoff_zone_id").alias("n")).collect()
    }
    for r in jobs.approx_distinct_routes(spark, sf_mid).collect():
        assert abs(r.approx_routes - exact[r.company]) <= 0.05 * exact[r.company]


def test_exact_percentile_with_hot_value_in_any_partitioning(spark):
    import random

    from faregrid.operators.sketches import exact_percentile

    rnd = random.Random(11)
    values = [round(rnd.uniform(0, 50), 3) for _ in range(4000)] + [7.25] * 2000 + [None] * 30
    df = spark.createDataFrame([(v,) for v in values], "x double")
    clean = sorted(v for v in values if v is not None)
    for p in (0.0, 0.05, 0.33, 0.5, 0.999, 1.0):
        h = p * (len(clean) - 1)
        lo, hi = int(h), min(int(h) + 1, len(clean) - 1)
        want = clean[lo] + (clean[hi] - clean[lo]) * (h - lo)
        for parts in (1, 7):
            got = exact_percentile(df.repartition(parts), "x", p, "v", "n").first()
            assert got.n == len(clean) and abs(got.v - want) < 1e-9
