"""Fare estimates before a trip, learned from past trips."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.layout import cached
from quarry.operators.models import training_layout

#: What is known before departure. Trees split the zones by number, so a zone may be new or missing.
_KNOWN = {
    "distance": "coalesce(nanvl(trip_distance, null), 0)",
    "hour": "hour(tpep_pickup_datetime)",
    "weekday": "weekday(tpep_pickup_datetime)",
    "passengers": "coalesce(nanvl(passenger_count, null), 1)",
    "from_zone": "coalesce(PULocationID, -1)",
    "to_zone": "coalesce(DOLocationID, -1)",
}
FARE_COLUMNS = ("tpep_pickup_datetime", "passenger_count", "trip_distance", "PULocationID", "DOLocationID")


def fit_fare_model(trips: DataFrame, trees: int = 12, depth: int = 10, seed: int = 42) -> PipelineModel:
    """Learn fares from FARE_COLUMNS and fare_amount of past trips, whose fares are positive.

    The forest learns the logarithm of the fare, so that rare huge fares do not move the others.
    """
    known = ", ".join(f"CAST({sql} AS DOUBLE) AS _{name}" for name, sql in _KNOWN.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {known} FROM __THIS__"),
        VectorAssembler(inputCols=[f"_{name}" for name in _KNOWN], outputCol="_features"),
        RandomForestRegressor(
            featuresCol="_features", labelCol="log_fare", predictionCol="log_estimate",
            numTrees=trees, maxDepth=depth, maxBins=128, minInstancesPerNode=5, seed=seed,
        ),
    ]
    rows = trips.select(*FARE_COLUMNS, F.ln("fare_amount").alias("log_fare"))
    with cached(training_layout(rows)) as rows:
        return Pipeline(stages=stages).fit(rows)


def estimate_fares(trips: DataFrame, model: PipelineModel) -> DataFrame:
    """The trips with estimated_fare, in dollars."""
    found = model.transform(trips).withColumn("estimated_fare", F.round(F.exp("log_estimate"), 2))
    return found.select(*trips.columns, "estimated_fare")
