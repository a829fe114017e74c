"""Fitted models depend on the training rows, not on how they are laid out."""

from pyspark.sql import functions as F

from quarry.operators import models as M


def test_forest_is_the_same_from_any_partitions(spark):
    # Made-up records in which the label follows from x with noise.
    rows = spark.range(2000).select("id", (F.col("id") % 97).cast("double").alias("x"), (F.col("id") % 5).cast("string").alias("c"))
    rows = rows.withColumn("label", ((F.col("x") + F.pmod(F.xxhash64("id"), F.lit(40))) > 60).cast("double"))
    scores = []
    for n in (1, 7):
        model = M.fit_pipeline(rows.repartition(n), ["c"], ["x"], M.forest_classifier(trees=10))
        scored = M.score(model, rows).select("id", M.positive_probability().alias("p"))
        scores.append({r.id: r.p for r in scored.collect()})
    assert scores[0] == scores[1]


def test_training_partitions_follow_the_rows(spark):
    assert [M.training_partitions(n) for n in (0, 40_000, 1_600_001, 10**9)] == [16, 16, 17, 10_000]
    rows = spark.range(50)
    assert M.training_layout(rows, 3).rdd.getNumPartitions() == 3
    assert M.training_layout(rows).rdd.getNumPartitions() == 16


def test_folds_share_one_layout_of_the_rows(spark, monkeypatch):
    # Made-up records in which the label follows from x with noise.
    rows = spark.range(400).select("id", (F.col("id") % 97).cast("double").alias("x"), (F.col("id") % 5).cast("string").alias("c"))
    rows = rows.withColumn("label", ((F.col("x") + F.pmod(F.xxhash64("id"), F.lit(40))) > 60).cast("double"))
    laid_out, layout = [], M.training_layout
    monkeypatch.setattr(M, "training_layout", lambda *args: laid_out.append(args) or layout(*args))
    areas = M.cross_validated_areas(rows, "id", ["c"], ["x"], [0.01, 0.1], max_iter=3, folds=3, partitions=2)
    assert len(laid_out) == 1
    assert all(0.8 < area <= 1 for area in areas.values())
