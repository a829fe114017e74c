"""Model tuning, fairness rates and synchronous gradient descent."""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quarry.operators.descent import descend
from quarry.operators.models import rates_by_group
from quarry.plans import census, vectors


def test_tuning_chooses_one_penalty_and_saves_its_model(spark, sf01, tmp_path):
    rows = census.tune_income_model(spark, sf01, f"{tmp_path}/model").collect()
    chosen = [r for r in rows if r.chosen]
    assert [r.reg_param for r in rows] == [0.0001, 0.001, 0.01, 0.1] and len(chosen) == 1
    assert chosen[0].mean_auc_roc == max(r.mean_auc_roc for r in rows) >= 0.82
    assert chosen[0].test_auc_roc >= 0.82 and all(r.test_auc_roc is None for r in rows if not r.chosen)
    _, test = census.keyed_train_test(spark, sf01)
    saved = PipelineModel.load(f"{tmp_path}/model")
    assert saved.stages[-1].getOrDefault("regParam") == chosen[0].reg_param
    assert saved.transform(test).where("prediction = 1").count() > 0


def test_rates_by_group_on_made_up_predictions(spark):
    scored = spark.createDataFrame(
        [("a", 1, 1.0), ("a", 1, 0.0), ("a", 0, 1.0), ("a", 0, 0.0), ("a", 0, 0.0), ("b", 0, 1.0)],
        "kind string, label int, prediction double",
    )
    got = {r.group_value: tuple(r)[2:] for r in rates_by_group(scored, ["kind"]).collect()}
    assert got == {"a": (5, 2, 2, 0.5, 1 / 3), "b": (1, 0, 1, None, 1.0)}


def test_fairness_counts_agree_between_attributes(spark, sf001):
    rows = census.income_model_fairness(spark, sf001)
    totals = rows.groupBy("attribute").agg(*[F.sum(c) for c in ("num_records", "actual_positive", "predicted_positive")])
    sex, race = (tuple(r)[1:] for r in totals.collect())
    assert sex == race and sex[0] > 0


def test_descent_matches_numpy(spark, sf001):
    matrix = spark.read.parquet(f"{sf001}/feature_matrix.parquet").toPandas()
    x, y = np.array(matrix.features.tolist(), np.float64), matrix.label.to_numpy()
    weights, bias = np.zeros(50), 0.0
    for row in vectors.gradient_descent_training(spark, sf001).orderBy("step").collect():
        z = x @ weights + bias
        assert np.allclose(row.weights, weights) and np.isclose(row.intercept, bias)
        assert np.isclose(row.loss, np.mean(np.log(1 + np.exp(z)) - y * z))
        assert np.isclose(row.accuracy, np.mean((z > 0) == (y == 1)))
        error = 1 / (1 + np.exp(-z)) - y
        weights, bias = weights - error @ x / len(x), bias - error.mean()
    assert row.step == 20


def test_descent_leaves_unusable_rows_out(spark):
    bad = [([1.0], 1), ([1.0, None], 1), ([1.0, float("nan")], 0), (None, 1), ([1.0, 2.0], 2), ([1.0, 2.0], None)]
    schema = "features array<float>, label int"
    assert descend(spark.createDataFrame(bad, schema), 2).collect() == []
    good = [([1.0, 0.0], 1), ([0.0, 1e6], 0)]
    rows = descend(spark.createDataFrame(bad + good, schema).repartition(5), 2, steps=2).collect()
    assert rows[1].weights == [0.25, -250000.0] and rows[1].intercept == 0.0 and rows[1].accuracy == 1.0
