"""Two Spark ML models on the fact: tip likelihood and fare estimate.

Rows whose ``trip_id`` is divisible by ten are held out; the models learn
only from the others. Features are assembled with Spark ML transformers
(indexing, one-hot encoding, imputation), so training and scoring are
distributed like any other job, and the fitted pipeline is saved so it can
score new trips later.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 10

# Inputs of the tip model (never tips or tip_percentage): where the trip runs, how fast, how
# expensive and how late. Fewer, informative inputs keep the model from fitting noise on small data.
TIP_NUMERIC = ["avg_speed_mph", "total_fare", "pickup_hour", "late_evening"]
TIP_CATEGORICAL = ["pickup_borough", "dropoff_borough"]
# Columns of the fact that the tip model reads.
TIP_COLUMNS = ["tips", *(c for c in TIP_NUMERIC if c != "late_evening"), *TIP_CATEGORICAL]
# Regularization strengths tried on a validation split of the training rows.
TIP_REG_GRID = [0.003, 0.01, 0.03, 0.1, 0.3]

# Inputs the fare model may use (no fare parts, tips or driver pay).
FARE_NUMERIC = ["trip_miles", "trip_duration_minutes", "pickup_hour", "day_of_week"]
FARE_CATEGORICAL = ["company", "pickup_borough", "dropoff_borough", "day_type"]
FARE_COLUMNS = ["total_fare", *FARE_NUMERIC, *FARE_CATEGORICAL]


def is_holdout() -> F.Column:
    return (F.col("trip_id") % HOLDOUT_MODULUS) == 0


def _indexed_features(numeric: list[str], categorical: list[str]) -> list:
    """One feature per column. Trees split categories by themselves, so they need no column for each category."""
    imputed = [f"{c}_filled" for c in numeric]
    indexed = [f"{c}_idx" for c in categorical]
    return [
        Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
        StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + indexed, outputCol="features"),
    ]


def _features(numeric: list[str], categorical: list[str]) -> list:
    imputed = [f"{c}_filled" for c in numeric]
    indexed = [f"{c}_idx" for c in categorical]
    encoded = [f"{c}_vec" for c in categorical]
    return [
        *_indexed_features(numeric, categorical)[:-1],
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + encoded, outputCol="features"),
    ]


def _prepare(fct: DataFrame, numeric: list[str]) -> DataFrame:
    # Pickups from 22:00 tip more often; a linear hour term cannot express the jump.
    derived = {"late_evening": (F.col("pickup_hour") >= 22).cast("double")}
    return fct.withColumns({c: derived.get(c, F.col(c)).cast("double") for c in numeric})


def train_tip_model(fct: DataFrame) -> PipelineModel:
    """Logistic regression of ``tips > 0`` on place, speed, fare and hour (training rows only).

    The regularization strength is chosen by log loss on a validation split
    of the training rows, so small data gets a model close to the base rate
    and large data a sharper one.
    """
    rows = _prepare(fct.where(F.col("tips").isNotNull()), TIP_NUMERIC).withColumn(
        "label", (F.col("tips") > 0).cast("double")
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50)
    search = TrainValidationSplit(
        estimator=Pipeline(stages=_features(TIP_NUMERIC, TIP_CATEGORICAL) + [lr]),
        estimatorParamMaps=ParamGridBuilder().addGrid(lr.regParam, TIP_REG_GRID).build(),
        evaluator=MulticlassClassificationEvaluator(metricName="logLoss", labelCol="label"),
        trainRatio=0.8,
        seed=7,
    )
    return search.fit(rows.where(~is_holdout())).bestModel


def score_tip_model(model: PipelineModel, fct: DataFrame) -> DataFrame:
    """``trip_id`` and the predicted probability of a tip for held-out rows with known tips."""
    rows = _prepare(fct.where(F.col("tips").isNotNull() & is_holdout()), TIP_NUMERIC)
    scored = model.transform(rows)
    return scored.select("trip_id", vector_to_array("probability")[1].alias("tip_probability"))


def train_fare_model(fct: DataFrame) -> PipelineModel:
    """Gradient-boosted trees estimating total fare from route, distance, duration and time."""
    rows = _prepare(fct.where(F.col("total_fare").isNotNull()), FARE_NUMERIC).withColumn("label", F.col("total_fare"))
    rows = rows.where(~is_holdout())
    features = Pipeline(stages=_indexed_features(FARE_NUMERIC, FARE_CATEGORICAL)).fit(rows)
    # Each category, and the place for unknown ones, needs a bin of its own.
    categories = max(len(labels) for labels in features.stages[1].labelsArray) + 1
    trees = GBTRegressor(
        featuresCol="features", labelCol="label", maxIter=40, maxDepth=5, maxBins=max(32, categories), lossType="absolute", seed=7
    )
    return PipelineModel([*features.stages, trees.fit(features.transform(rows).select("features", "label"))])


def score_fare_model(model: PipelineModel, fct: DataFrame) -> DataFrame:
    """``trip_id`` and the predicted fare for held-out rows with a known fare."""
    rows = _prepare(fct.where(F.col("total_fare").isNotNull() & is_holdout()), FARE_NUMERIC)
    return model.transform(rows).select("trip_id", F.col("prediction").alias("predicted_fare"))
