"""Curve areas and running totals against brute force and Spark's evaluator."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import spark_rows
from quarry.operators import curves as C
from quarry.operators import layout
from quarry.operators.models import area_under
from quarry.operators.ranking import running_totals
from quarry.plans import curves as jobs


@pytest.fixture
def fixed_scores(spark):
    return spark.createDataFrame(
        list(zip([0.9, 0.9, 0.7, 0.4, 0.2, 0.1], [1, 0, 1, 0, 1, 0])), "score double, label int"
    )


def test_exact_areas_on_known_scores(fixed_scores):
    assert math.isclose(C.auc_roc_exact(fixed_scores, "score", "label").first().auc_roc, 11 / 18, rel_tol=1e-12)
    assert math.isclose(C.auc_pr_exact(fixed_scores, "score", "label").first().auc_pr, 49 / 90, rel_tol=1e-12)


def test_binned_equals_exact_with_few_distinct_scores(fixed_scores):
    assert math.isclose(C.auc_roc_binned(fixed_scores, "score", "label").first().auc_roc, 11 / 18, rel_tol=1e-12)
    assert math.isclose(C.auc_pr_binned(fixed_scores, "score", "label").first().auc_pr, 49 / 90, rel_tol=1e-12)


def test_exact_areas_agree_with_the_evaluator(spark, sf001):
    scores = jobs.load_scores(spark, sf001).select("score", F.col("label").cast("double").alias("label"))
    for metric, job, col in (("areaUnderROC", jobs.auc_roc_exact, "auc_roc"), ("areaUnderPR", jobs.auc_pr_exact, "auc_pr")):
        exact = job(spark, sf001).first()[col]
        assert math.isclose(exact, area_under(scores, metric, "score", "label", 0), rel_tol=1e-12)


def test_binned_areas_are_close_to_exact(spark, sf01):
    assert abs(jobs.auc_roc_binned(spark, sf01).first()[0] - jobs.auc_roc_exact(spark, sf01).first()[0]) < 0.005
    assert abs(jobs.auc_pr_binned(spark, sf01).first()[0] - jobs.auc_pr_exact(spark, sf01).first()[0]) < 0.005


def test_one_class_gives_null(spark):
    df = spark.createDataFrame([(0.5, 1), (0.2, 1)], "score double, label int")
    assert C.auc_roc_exact(df, "score", "label").first().auc_roc is None


@pytest.mark.parametrize("descending", [True, False])
def test_running_totals_match_a_window(spark, descending):
    # A hot group, repeated values, NaN and null in the order column.
    rows = [("hot", float(i % 23), 1) for i in range(300)] + [
        ("hot", float("nan"), 2), ("hot", None, 5), ("cold", 1.0, 1), ("cold", 1.0, 3), (None, 2.0, 4)]
    df = spark.createDataFrame(rows, "g string, v double, m long")
    got = running_totals(df, ["g"], "v", ["m"], descending=descending, buckets=5)
    key = F.col("v").desc() if descending else F.col("v").asc()
    brute = df.withColumn("cum_m", F.sum("m").over(Window.partitionBy("g").orderBy(key)))
    assert spark_rows(got) == spark_rows(brute.select(got.columns))


@pytest.mark.parametrize("buckets", [3, 200])
def test_running_totals_with_tree_and_bucketizer_buckets(spark, buckets):
    # 200 cut points go through the Bucketizer path, 3 through the comparison tree.
    rows = [("g", float((i * 37) % 997), 1) for i in range(3000)] + [("g", float("nan"), 7), ("g", None, 2)]
    df = spark.createDataFrame(rows, "g string, v double, m long")
    got = running_totals(df, ["g"], "v", ["m"], descending=True, buckets=buckets)
    brute = df.withColumn("cum_m", F.sum("m").over(Window.partitionBy("g").orderBy(F.col("v").desc())))
    assert spark_rows(got) == spark_rows(brute.select(got.columns))


def test_tasks_of_running_totals_stay_small_as_rows_grow(spark, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_PARTITION", 100)
    got = running_totals(spark.range(10_000).withColumn("m", F.lit(1)), [], "id", ["m"], descending=False)
    assert got.rdd.getNumPartitions() == 100
    assert max(r.num_rows for r in layout.partition_profile(got).collect()) < 1000
    assert got.where("cum_m != id + 1").count() == 0


def test_empty_inputs(spark):
    from quarry.operators.ranking import rank_in_group

    empty = spark.createDataFrame([], "score double, label int")
    assert C.auc_roc_exact(empty, "score", "label").first().auc_roc is None
    assert C.auc_pr_exact(empty, "score", "label").first().auc_pr is None
    assert rank_in_group(spark.createDataFrame([], "g string, v double"), "g", "v").collect() == []


def test_binned_areas_with_heavy_scores_and_rare_labels(spark):
    # Made-up scores: 40,000 rows, three quarters of them on ten scores, positives common or rare.
    rows = spark.range(40_000).select(
        F.when(F.col("id") % 4 > 0, 0.5 + (F.col("id") % 10) / 1000).otherwise(F.rand(1)).alias("score"), F.rand(2).alias("r")
    )
    for rate in (0.3, 0.0005):
        df = rows.select("score", (F.col("r") < rate * (0.5 + F.col("score"))).cast("int").alias("label")).cache()
        assert C.binned_counts(df, "score", "label").count() <= 1001
        assert abs(C.auc_roc_binned(df, "score", "label").first()[0] - C.auc_roc_exact(df, "score", "label").first()[0]) < 0.005
        assert abs(C.auc_pr_binned(df, "score", "label").first()[0] - C.auc_pr_exact(df, "score", "label").first()[0]) < 0.005
