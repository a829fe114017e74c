"""Curve-metric jobs over a fixed score column: the first feature of feature_matrix.

The score is features[0] as a double and the label is the table's label, so
the areas can be checked against a known answer without training a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import curves as C
from quarry.sources.files import read_table


def load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """score = features[0] as double, and label, for every feature_matrix row."""
    matrix = read_table(spark, data_dir, "feature_matrix")
    return matrix.select(F.col("features")[0].cast("double").alias("score"), F.col("label"))


def auc_roc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve, one point per distinct score."""
    return C.auc_roc_exact(load_scores(spark, data_dir), "score", "label")


AUC_ROC_EXACT_SQL = """
WITH c AS (
  SELECT CAST(features[1] AS DOUBLE) AS score, count(*) FILTER (WHERE label <> 0) AS pos,
         count(*) FILTER (WHERE label = 0) AS neg
  FROM feature_matrix GROUP BY 1
), r AS (SELECT *, sum(pos) OVER (ORDER BY score DESC) AS cum_pos FROM c)
SELECT CASE WHEN sum(pos) * sum(neg) > 0 THEN
         CAST(sum(CAST(neg AS HUGEINT) * (2 * cum_pos - pos)) AS DOUBLE)
         / (2.0 * CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) END AS auc_roc
FROM r
"""


def auc_pr_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the precision-recall curve, one point per distinct score."""
    return C.auc_pr_exact(load_scores(spark, data_dir), "score", "label")


def auc_roc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve with at most about 1000 score bins."""
    return C.auc_roc_binned(load_scores(spark, data_dir), "score", "label", 1000)


def auc_pr_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the precision-recall curve with at most about 1000 score bins."""
    return C.auc_pr_binned(load_scores(spark, data_dir), "score", "label", 1000)
