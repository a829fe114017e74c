"""Gradient and feature-matrix jobs: element-wise reductions over array columns.

`gradient_shards` holds one 16-element gradient per (step, worker) delivery;
repeated deliveries are copies and count once, and invalid ones are set aside.
`feature_matrix` holds labelled 50-element float feature arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.descent import descend
from quarry.operators.layout import materialize
from quarry.operators.vectors import (
    checked_width,
    rejected_deliveries,
    round_elements,
    valid_deliveries,
    vector_reduce,
    with_vector_total,
)
from quarry.plans.duckdb_sql import round_text
from quarry.sources.files import read_table

GRADIENT_WIDTH = 16
FEATURE_WIDTH = 50


def load_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gradient_shards")


def load_valid_gradients(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Valid distinct deliveries; when `rejects_path` is given, the invalid ones
    (shard_id, step, worker_id, reason) are first written there as Parquet."""
    deliveries = load_gradients(spark, data_dir)
    if rejects_path is not None:
        rejected_deliveries(deliveries, "grad", GRADIENT_WIDTH).write.mode("overwrite").parquet(rejects_path)
    return valid_deliveries(deliveries, "grad", GRADIENT_WIDTH)


def step_sums(valid: DataFrame) -> DataFrame:
    """step, num_shards and grad_sum over valid distinct deliveries."""
    return vector_reduce(
        valid, "grad", GRADIENT_WIDTH, ["step"], "sum", "grad_sum",
        extra=[F.count(F.lit(1)).alias("num_shards")],
    ).select("step", "num_shards", "grad_sum")


# Valid distinct deliveries, as a DuckDB CTE.
_VALID_CTE = f"""
WITH dedup AS (SELECT DISTINCT ON (shard_id) * FROM gradient_shards),
valid AS (
  SELECT * FROM dedup
  WHERE grad IS NOT NULL AND len(grad) = {GRADIENT_WIDTH} AND len(list_filter(grad, lambda x: x IS NULL)) = 0
)
"""


def gradient_sum_by_step(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Per training step: distinct valid deliveries and their element-wise gradient sum."""
    return step_sums(load_valid_gradients(spark, data_dir, rejects_path))


# Per-position reductions in DuckDB: unnest with the position, reduce, re-list in order.
_POSITIONS_CTE = """
, positions AS (
  SELECT shard_id, step, unnest(range(len(grad))) AS pos, unnest(grad) AS x FROM valid
)
"""

GRADIENT_SUM_BY_STEP_SQL = _VALID_CTE + _POSITIONS_CTE + """
, per_pos AS (SELECT step, pos, sum(x) AS s FROM positions GROUP BY step, pos)
SELECT p.step, n.num_shards, list(CAST(p.s AS DOUBLE) ORDER BY p.pos) AS grad_sum
FROM per_pos p JOIN (SELECT step, count(*) AS num_shards FROM valid GROUP BY step) n ON p.step = n.step
GROUP BY p.step, n.num_shards
"""


def gradient_min_max_by_step(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Per training step: element-wise minimum and maximum of the valid gradients."""
    valid = load_valid_gradients(spark, data_dir, rejects_path)
    mins = [F.min(F.col("grad")[i]) for i in range(GRADIENT_WIDTH)]
    maxs = [F.max(F.col("grad")[i]) for i in range(GRADIENT_WIDTH)]
    return valid.groupBy("step").agg(F.array(*mins).alias("grad_min"), F.array(*maxs).alias("grad_max"))


GRADIENT_MIN_MAX_BY_STEP_SQL = _VALID_CTE + _POSITIONS_CTE + """
SELECT step, list(mn ORDER BY pos) AS grad_min, list(mx ORDER BY pos) AS grad_max
FROM (SELECT step, pos, min(x) AS mn, max(x) AS mx FROM positions GROUP BY step, pos)
GROUP BY step
"""


def gradient_allreduce_rows(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Every valid distinct delivery with its step's element-wise gradient sum.

    The distinct deliveries and the per-step sums are each computed once (checkpointed,
    which also cuts their lineage). The sums are broadcast to the deliveries when their
    rows and bytes are within bounds, so a step holding most deliveries is never shuffled.
    """
    valid = materialize(load_valid_gradients(spark, data_dir, rejects_path))
    return with_vector_total(valid, "grad", GRADIENT_WIDTH, ["step"], "grad_total").select(
        "shard_id", "step", "worker_id", "grad", "grad_total"
    )


GRADIENT_ALLREDUCE_ROWS_SQL = _VALID_CTE + _POSITIONS_CTE + """
, totals AS (
  SELECT step, list(s ORDER BY pos) AS grad_total
  FROM (SELECT step, pos, sum(x) AS s FROM positions GROUP BY step, pos) GROUP BY step
)
SELECT v.shard_id, v.step, v.worker_id, v.grad, t.grad_total FROM valid v JOIN totals t ON v.step = t.step
"""


def gradient_total_all_steps(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Element-wise sum of every valid distinct delivery; num_shards 0 and a null sum
    when there is none."""
    totals = vector_reduce(
        load_valid_gradients(spark, data_dir, rejects_path), "grad", GRADIENT_WIDTH, (), "sum", "grad_sum",
        extra=[F.count(F.lit(1)).alias("num_shards")],
    )
    return totals.select(
        "num_shards", F.when(F.col("num_shards") > 0, F.col("grad_sum")).alias("grad_sum")
    )


GRADIENT_TOTAL_ALL_STEPS_SQL = _VALID_CTE + _POSITIONS_CTE + """
SELECT (SELECT count(*) FROM valid) AS num_shards,
       (SELECT list(s ORDER BY pos) FROM (SELECT pos, sum(x) AS s FROM positions GROUP BY pos)) AS grad_sum
"""


def gradient_rejected_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct deliveries set aside as invalid: shard_id, step, worker_id and reason."""
    return rejected_deliveries(load_gradients(spark, data_dir), "grad", GRADIENT_WIDTH)


GRADIENT_REJECTED_DELIVERIES_SQL = f"""
WITH dedup AS (SELECT DISTINCT ON (shard_id) * FROM gradient_shards)
SELECT shard_id, step, worker_id,
       CASE WHEN grad IS NULL THEN 'null'
            WHEN len(grad) <> {GRADIENT_WIDTH} THEN 'length ' || CAST(len(grad) AS VARCHAR)
            ELSE 'null element' END AS reason
FROM dedup
WHERE grad IS NULL OR len(grad) <> {GRADIENT_WIDTH} OR len(list_filter(grad, lambda x: x IS NULL)) > 0
"""


def feature_sum_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: rows and the element-wise sum of the 50 feature values (as doubles),
    rounded half-up to 4 places. A row of another length fails the job."""
    matrix = read_table(spark, data_dir, "feature_matrix")
    checked = matrix.select("label", checked_width("features", FEATURE_WIDTH).alias("features"))
    sums = vector_reduce(
        checked, "features", FEATURE_WIDTH, ["label"], "sum", "feature_sum",
        extra=[F.count(F.lit(1)).alias("num_rows")],
    )
    return sums.select("label", "num_rows", round_elements("feature_sum", 4).alias("feature_sum"))


FEATURE_SUM_BY_LABEL_SQL = f"""
WITH positions AS (
  SELECT label, unnest(range(len(features))) AS pos, CAST(unnest(features) AS DOUBLE) AS x FROM feature_matrix
), per_pos AS (SELECT label, pos, sum(x) AS s FROM positions GROUP BY label, pos)
SELECT p.label, n.num_rows, list({round_text('p.s', 4)} ORDER BY p.pos) AS feature_sum
FROM per_pos p JOIN (SELECT label, count(*) AS num_rows FROM feature_matrix GROUP BY label) n
  ON p.label = n.label
GROUP BY p.label, n.num_rows
"""


def gradient_descent_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty synchronous steps of a linear classifier over the labelled matrix, each reported."""
    return descend(read_table(spark, data_dir, "feature_matrix"), FEATURE_WIDTH, steps=20)
