"""Element-wise reductions, delivery validation and the gradient jobs."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from helpers import duck, duck_rows, spark_rows, sql_pairs
from quarry.operators import vectors as V
from quarry.plans import vectors as jobs


def test_element_wise_reductions(spark):
    df = spark.createDataFrame([("a", [1.0, 2.0]), ("a", [3.0, 4.0]), ("b", [5.0, -1.0])], "g string, v array<double>")
    got = {r.g: list(r.v_sum) for r in V.vector_reduce(df, "v", 2, ["g"]).collect()}
    assert got == {"a": [4.0, 6.0], "b": [5.0, -1.0]}
    assert list(V.vector_reduce(df, "v", 2, [], "max").first().v_max) == [5.0, 4.0]
    assert list(V.vector_reduce(df, "v", 2, [], "min").first().v_min) == [1.0, -1.0]


def test_unequal_lengths_fail_the_job(spark):
    df = spark.createDataFrame([([1.0, 2.0],), ([3.0],)], "v array<double>")
    checked = df.select(V.checked_width("v", 2).alias("v"))
    with pytest.raises((PySparkException, CapturedException)):
        V.vector_reduce(checked, "v", 2).collect()


def test_invalid_deliveries_are_set_aside_once(spark):
    rows = [
        (1, 0, 0, [1.0, 2.0]), (1, 0, 0, [1.0, 2.0]),  # a repeated delivery
        (2, 0, 1, None), (3, 0, 2, [1.0]), (4, 1, 0, [1.0, None]), (5, 1, 1, [0.5, 0.5]),
    ]
    df = spark.createDataFrame(rows, "shard_id long, step int, worker_id int, grad array<double>")
    assert sorted(r.shard_id for r in V.valid_deliveries(df, "grad", 2).collect()) == [1, 5]
    reasons = {r.shard_id: r.reason for r in V.rejected_deliveries(df, "grad", 2).collect()}
    assert reasons == {2: "null", 3: "length 1", 4: "null element"}


@pytest.mark.parametrize("name,job,sql", sql_pairs(jobs), ids=lambda v: v if isinstance(v, str) and len(v) < 60 else "")
def test_vector_jobs_match_duckdb(spark, sf001, name, job, sql):
    assert spark_rows(job(spark, sf001)) == duck_rows(duck(sf001), sql)


@pytest.mark.parametrize("name", ["gradient_sum_by_step", "gradient_allreduce_rows", "gradient_rejected_deliveries"])
def test_vector_jobs_match_duckdb_on_odd_rows(spark, odd_dir, name):
    job, sql = getattr(jobs, name), getattr(jobs, name.upper() + "_SQL")
    assert spark_rows(job(spark, odd_dir)) == duck_rows(duck(odd_dir), sql)


def test_allreduce_rows_share_their_step_total(spark, sf001):
    rows = jobs.gradient_allreduce_rows(spark, sf001).collect()
    per_step = {}
    for r in rows:
        per_step.setdefault(r.step, set()).add(tuple(r.grad_total))
    assert all(len(v) == 1 for v in per_step.values())


def test_vector_total_per_group_and_overall(spark):
    df = spark.createDataFrame([("a", [1.0, 2.0]), ("a", [3.0, 4.0]), ("b", [5.0, -1.0])], "g string, v array<double>")
    by_group = {(r.g, tuple(r.v)): list(r.v_total) for r in V.with_vector_total(df, "v", 2, ["g"]).collect()}
    assert by_group == {("a", (1.0, 2.0)): [4.0, 6.0], ("a", (3.0, 4.0)): [4.0, 6.0], ("b", (5.0, -1.0)): [5.0, -1.0]}
    overall = {list(r.v_total) == [9.0, 5.0] for r in V.with_vector_total(df, "v", 2).collect()}
    assert overall == {True}


def test_synthetic_table_is_reproducible_and_labelled_by_rule(spark):
    a = V.synthetic_labelled_table(spark, 500, 5, seed=3, partitions=4)
    b = V.synthetic_labelled_table(spark, 500, 5, seed=3, partitions=4)
    assert spark_rows(a) == spark_rows(b)
    rows = a.collect()
    assert len(rows) == 500 and all(len(r.features) == 5 for r in rows)
    assert all(r.label == int(r.features[0] + r.features[1] > 0) for r in rows)
    assert dict(a.dtypes)["features"] == "array<float>"


def test_batch_jobs_can_set_aside_rejects(spark, odd_dir, tmp_path):
    path = str(tmp_path / "rejects")
    sums = jobs.gradient_sum_by_step(spark, odd_dir, rejects_path=path)
    assert spark_rows(sums) == spark_rows(jobs.gradient_sum_by_step(spark, odd_dir))
    written = spark.read.parquet(path)
    assert spark_rows(written) == spark_rows(jobs.gradient_rejected_deliveries(spark, odd_dir))
    assert written.count() > 0


def test_vector_total_of_an_empty_input(spark):
    empty = spark.createDataFrame([], "g string, v array<double>")
    assert V.with_vector_total(empty, "v", 2).collect() == []
    assert V.with_vector_total(empty, "v", 2, ["g"]).collect() == []
