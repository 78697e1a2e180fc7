"""Held-out quality of the two models, against the trivial predictors they must beat."""

import math
import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from faregrid import jobs
from faregrid.plans import learning
from faregrid.sources.tables import warehouse_for


def test_tip_model_beats_base_rate(spark, sf_mid):
    scored = jobs.tip_likelihood_model(spark, sf_mid)
    fact = jobs.fact(spark, sf_mid, with_id=True).where("tips is not null")
    train = fact.where("trip_id % 10 != 0")
    rate = train.agg(F.avg((F.col("tips") > 0).cast("double"))).first()[0]
    rows = scored.join(fact.select("trip_id", (F.col("tips") > 0).cast("double").alias("y")), "trip_id").collect()
    assert rows and all(0.0 <= r.tip_probability <= 1.0 for r in rows)
    eps = 1e-15

    def loss(p, y):
        p = min(max(p, eps), 1 - eps)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model_loss = sum(loss(r.tip_probability, r.y) for r in rows) / len(rows)
    base_loss = sum(loss(rate, r.y) for r in rows) / len(rows)
    assert model_loss < base_loss
    assert os.path.isdir(warehouse_for(spark, sf_mid) + "/tip_likelihood_model/models/tip_likelihood")


def test_fare_model_halves_median_error(spark, sf_mid):
    scored = jobs.fare_estimate_model(spark, sf_mid)
    fact = jobs.fact(spark, sf_mid, with_id=True).where("total_fare is not null")
    median = fact.where("trip_id % 10 != 0").agg(F.percentile("total_fare", 0.5)).first()[0]
    rows = scored.join(fact.select("trip_id", "total_fare"), "trip_id").collect()
    mae = sum(abs(r.predicted_fare - r.total_fare) for r in rows) / len(rows)
    base = sum(abs(median - r.total_fare) for r in rows) / len(rows)
    assert mae <= base / 2
    # Every tree looks at one feature per column, however many categories a column has.
    model = PipelineModel.load(warehouse_for(spark, sf_mid) + "/fare_estimate_model/models/fare_estimate")
    assert model.stages[-1].numFeatures == len(learning.FARE_COLUMNS) - 1
