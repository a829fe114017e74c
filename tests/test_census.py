"""Census preparation, category indexes, feature stages, splits and classifiers."""

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from helpers import duck, duck_rows, spark_rows, sql_pairs
from quarry.operators import features as FE
from quarry.operators import models as MO
from quarry.plans import census as jobs


def test_indexes_and_one_hot_blocks_follow_fitted_frequencies(spark):
    fit = spark.createDataFrame([("b",), ("b",), ("c",), ("a",)], "v string")
    apply = spark.createDataFrame([(1, "b"), (2, "a"), (3, "c"), (4, "zz"), (5, None)], "id int, v string")
    model = Pipeline(stages=[FE.index_categories(["v"]), FE.one_hot(["v"])]).fit(fit)
    rows = model.transform(apply).select("id", "v_idx", FE.as_array("v_ohe").alias("o")).orderBy("id").collect()
    assert [r.v_idx for r in rows] == [0.0, 1.0, 2.0, 3.0, 3.0]
    assert [list(r.o) for r in rows] == [[1, 0, 0], [0, 1, 0], [0, 0, 1], [0, 0, 0], [0, 0, 0]]


def test_scaling_divides_by_sample_deviation_and_zeroes_constants(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    model = Pipeline(stages=[FE.assemble_features([], ["a", "b"]), FE.scale_features()]).fit(df)
    got = [list(r[0]) for r in model.transform(df).select(FE.as_array("features")).collect()]
    assert got == [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0]]


def test_category_indexes_break_ties_by_value(spark):
    df = spark.createDataFrame([("x", "?"), ("y", "?"), ("x", "b"), ("y", "a")], "c1 string, c2 string")
    got = {(r.column_name, r.value): (r.frequency, r.value_index) for r in FE.category_indexes(df, ["c1", "c2"]).collect()}
    assert got == {
        ("c1", "x"): (2, 0), ("c1", "y"): (2, 1),
        ("c2", "?"): (2, 0), ("c2", "a"): (1, 1), ("c2", "b"): (1, 2),
    }


def test_keyed_split_is_layout_independent(spark, sf001):
    a = jobs.census_split_keyed(spark, sf001)
    b = jobs.load_census(spark, sf001).repartition(7).select(
        "record_id", MO.keyed_split("record_id", 42, 80).alias("split"))
    assert spark_rows(a) == spark_rows(b)


def test_random_split_is_complete_and_near_weights(spark, sf01):
    split = jobs.census_split_random(spark, sf01)
    total = split.count()
    train = split.where(F.col("split") == "train").count()
    assert split.select("record_id").distinct().count() == total
    assert abs(train / total - 0.8) < 0.01


def test_train_test_split_is_disjoint_and_complete(spark, sf001):
    df = jobs.load_census(spark, sf001)
    train, test = MO.train_test_split(df, (0.8, 0.2), 42)
    ids = [r.record_id for r in train.select("record_id").collect() + test.select("record_id").collect()]
    assert len(ids) == len(set(ids)) == df.count()


def test_raw_features_width_is_sum_of_vocabularies_plus_numerics(spark, sf001):
    width = {len(r.features) for r in jobs.census_raw_features(spark, sf001).collect()}
    k = jobs.census_category_indexes(spark, sf001).count()
    assert width == {k + 6}


def test_scaled_features_against_a_brute_force_scaling(spark, sf001):
    import numpy as np

    raw = np.array([r.features for r in jobs.census_raw_features(spark, sf001).orderBy("record_id").collect()])
    scaled = np.array([r.features for r in jobs.census_scaled_features(spark, sf001).orderBy("record_id").collect()])
    std = raw.std(axis=0, ddof=1)
    expected = np.where(std > 0, raw / np.where(std > 0, std, 1), 0.0)
    assert np.allclose(scaled, expected, rtol=1e-9, atol=1e-12)


def test_class_distribution_covers_every_record(spark, sf001):
    rows = jobs.income_class_distribution(spark, sf001).collect()
    assert sum(r["count"] for r in rows) == jobs.load_census(spark, sf001).count()
    assert abs(sum(r.percentage for r in rows) - 100) < 0.02


def test_join_strategies_give_the_same_rows(spark, sf001):
    from helpers import plan_text

    plain = jobs.age_category_join(spark, sf001)
    broadcast = jobs.age_category_join_broadcast(spark, sf001)
    assert spark_rows(plain) == spark_rows(broadcast)
    plan = plan_text(broadcast)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("name,job,sql", sql_pairs(jobs), ids=lambda v: v if isinstance(v, str) and len(v) < 60 else "")
def test_census_jobs_match_duckdb(spark, sf001, name, job, sql):
    if name == "census_csv_read":
        pytest.skip("reads a text file; covered in test_sources")
    assert spark_rows(job(spark, sf001)) == duck_rows(duck(sf001), sql)


def test_models_score_test_rows_and_clear_the_auc_floor(spark, sf01):
    from quarry.operators.curves import auc_roc_exact

    keyed = jobs.census_split_keyed(spark, sf01).where("split = 'test'")
    for job in (jobs.income_logistic_scores, jobs.income_forest_scores):
        scores = job(spark, sf01)
        assert spark_rows(scores.select("record_id")) == spark_rows(keyed.select("record_id"))
        bad = scores.where((F.col("probability") < 0) | (F.col("probability") > 1)).count()
        assert bad == 0
        mismatched = scores.where(F.col("prediction") != (F.col("probability") > 0.5).cast("double")).count()
        assert mismatched == 0
        assert auc_roc_exact(scores, "probability", "label").first().auc_roc >= 0.82


def test_model_stages_and_coefficients(spark, sf001):
    stages = [r.stage for r in jobs.income_model_stages(spark, sf001).orderBy("stage_index").collect()]
    assert stages == ["StringIndexerModel", "OneHotEncoderModel", "VectorAssembler", "StandardScalerModel",
                      "LogisticRegressionModel"]
    coefs = jobs.income_logistic_coefficients(spark, sf001).collect()
    assert coefs[-1].term == "intercept"
    assert len({c.term for c in coefs}) == len(coefs)


def test_coefficients_reproduce_the_scores(spark, sf001):
    import math

    from quarry.operators.features import as_array
    from quarry.sources.schemas import CENSUS_CATEGORICAL, CENSUS_NUMERIC

    coefs = jobs.income_logistic_coefficients(spark, sf001).orderBy("term_index").collect()
    intercept = coefs[0].coefficient
    weights = [c.coefficient for c in coefs[1:]]
    train, test = jobs.keyed_train_test(spark, sf001)
    model = MO.fit_pipeline(train, CENSUS_CATEGORICAL, CENSUS_NUMERIC, MO.logistic_classifier(20, 0.01))
    scored = model.transform(test).select(
        "record_id", as_array("features").alias("x"), MO.positive_probability().alias("p")).collect()
    for row in scored:
        margin = intercept + sum(w * x for w, x in zip(weights, row.x))
        assert math.isclose(1 / (1 + math.exp(-margin)), row.p, rel_tol=1e-9, abs_tol=1e-12)


def test_model_comparison_from_text_records(spark, sf01, tmp_path):
    from quarry.sources.files import write_csv

    path = str(tmp_path / "census")
    write_csv(jobs.load_census(spark, sf01), path, header=False)
    rows = {r.model: r for r in jobs.compare_income_models(spark, path).collect()}
    assert set(rows) == {"logistic_regression", "random_forest"}
    assert all(r.auc_roc >= 0.82 and 0 < r.auc_pr <= 1 for r in rows.values())
    winner = max(rows.values(), key=lambda r: (r.auc_roc, r.model == "logistic_regression"))
    assert [m for m, r in rows.items() if r.best] == [winner.model]


def test_numeric_profile_matches_numpy(spark, sf001):
    import numpy as np

    from quarry.sources.schemas import CENSUS_NUMERIC

    records = jobs.load_census(spark, sf001).select(*CENSUS_NUMERIC).toPandas()
    got = {r.column_name: r for r in jobs.census_numeric_profile(spark, sf001).collect()}
    for c in CENSUS_NUMERIC:
        values = records[c].to_numpy(dtype="float64")
        assert got[c]["count"] == len(values)
        assert np.isclose(got[c].mean, values.mean(), rtol=1e-12)
        assert np.isclose(got[c].stddev, values.std(ddof=1), rtol=1e-9)
