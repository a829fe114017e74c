"""Synchronous gradient descent: every step adds up the gradients of all rows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.measures import is_finite
from quarry.operators.layout import cached
from quarry.operators.vectors import vector_reduce


def descend(matrix: DataFrame, width: int, steps: int = 20, rate: float = 1.0) -> DataFrame:
    """Fit a logistic classifier to (features, label) rows and report every step.

    One row per step, 0 being the start with all weights 0: weights, intercept,
    and the mean loss and accuracy with them. Rows whose features are not
    `width` finite numbers, or whose label is not 0 or 1, are left out; without
    any others the result is empty.

    Each task reduces its rows to one vector of sums, and Spark adds these up, so a
    step moves one short vector per task however many rows there are.
    """
    features = F.col("features").cast("array<double>").alias("features")
    usable = matrix.select(features, F.col("label").cast("double").alias("label")).where(
        F.col("label").isin(0.0, 1.0)
        & (F.size("features") == width)
        & F.forall("features", lambda x: F.coalesce(is_finite(x), F.lit(False)))
    )
    weights, reports = np.zeros(width + 1), []
    with cached(usable) as rows:
        for step in range(steps + 1):
            sums = rows.mapInArrow(partial(_sums, weights=weights), "sums array<double>")
            total = vector_reduce(sums, "sums", width + 4, (), "sum", "total").first().total
            if not total or not total[-1]:
                break
            *gradient, loss, hits, n = total
            reports.append((step, weights[:-1].tolist(), float(weights[-1]), loss / n, hits / n))
            weights = weights - rate * np.array(gradient) / n
    schema = "step int, weights array<double>, intercept double, loss double, accuracy double"
    return matrix.sparkSession.createDataFrame(reports, schema)


def _sums(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Gradient by weight and intercept, loss, right answers and rows, summed over a task."""
    total = np.zeros(len(weights) + 3)
    for batch in batches:
        x = batch["features"].flatten().to_numpy().reshape(batch.num_rows, -1) if batch.num_rows else np.zeros((0, len(weights) - 1))
        label = batch["label"].to_numpy()
        z = x @ weights[:-1] + weights[-1]
        error = (1 + np.tanh(z / 2)) / 2 - label
        loss = np.logaddexp(0, z) - label * z
        total += [*(error @ x), error.sum(), loss.sum(), ((z > 0) == (label == 1)).sum(), len(z)]
    yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["sums"])
