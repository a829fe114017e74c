"""Streaming jobs survive a stop and restart without losing or repeating rows."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from helpers import duck, duck_rows, spark_rows
from quarry.plans import trips as trip_jobs
from quarry.plans import vectors as vector_jobs
from quarry.sources.files import read_table
from quarry.streaming import gradients as G
from quarry.streaming import trips as S
from quarry.streaming.published import Publisher, read_newest


def _waves(spark, data_dir, table, landing):
    first, second = read_table(spark, data_dir, table).randomSplit([0.5, 0.5], seed=3)
    return [lambda: first.repartition(2).write.mode("append").parquet(landing),
            lambda: second.repartition(2).write.mode("append").parquet(landing)]


def _run(spark, data_dir, table, base, start, extra_restart=True):
    landing = f"{base}/landing"
    for land in _waves(spark, data_dir, table, landing):
        land()
        start(landing).awaitTermination()
    if extra_restart:
        # A restart with no new files must change nothing.
        start(landing).awaitTermination()


def test_summary_stream_equals_batch_after_restarts(spark, sf001, tmp_path):
    zones = read_table(spark, sf001, "taxi_zones")
    base = str(tmp_path)
    _run(spark, sf001, "taxi_trips", base,
         lambda src: S.borough_summary_stream(spark, src, zones, f"{base}/out", f"{base}/ck", max_files_per_trigger=1))
    got = S.read_summary_table(spark, f"{base}/out")
    assert spark_rows(got) == duck_rows(duck(sf001), trip_jobs.BOROUGH_TRIP_SUMMARY_STREAM_SQL)


def test_hourly_stream_equals_batch(spark, sf001, tmp_path):
    base = str(tmp_path)
    _run(spark, sf001, "taxi_trips", base,
         lambda src: S.hourly_counts_stream(spark, src, f"{base}/out", f"{base}/ck"))
    assert spark_rows(S.read_summary_table(spark, f"{base}/out")) == spark_rows(trip_jobs.hourly_trip_profile(spark, sf001))


def test_clean_sink_appends_each_row_once(spark, sf001, tmp_path):
    zones = read_table(spark, sf001, "taxi_zones")
    base = str(tmp_path)
    _run(spark, sf001, "taxi_trips", base,
         lambda src: S.clean_trips_sink(spark, src, zones, f"{base}/out", f"{base}/ck", max_files_per_trigger=1))
    assert spark_rows(S.read_sink(spark, f"{base}/out")) == spark_rows(trip_jobs.clean_trips(spark, sf001))


def test_gradient_stream_counts_late_repeats_once(spark, odd_dir, tmp_path):
    base = str(tmp_path)
    _run(spark, odd_dir, "gradient_shards", base,
         lambda src: G.step_sums_stream(spark, src, f"{base}/sums", f"{base}/ck", max_files_per_trigger=1))
    assert spark_rows(G.read_step_sums(spark, f"{base}/sums")) == spark_rows(vector_jobs.gradient_sum_by_step(spark, odd_dir))
    rejects = G.read_rejects(spark, f"{base}/sums").select("shard_id", "step", "worker_id", "reason")
    assert spark_rows(rejects) == spark_rows(vector_jobs.gradient_rejected_deliveries(spark, odd_dir))


def test_a_failed_batch_leaves_the_last_summary(spark, sf001, tmp_path, monkeypatch):
    base, landing = str(tmp_path), f"{tmp_path}/landing"
    first, second = _waves(spark, sf001, "taxi_trips", landing)
    first()
    S.hourly_counts_stream(spark, landing, f"{base}/out", f"{base}/ck").awaitTermination()
    before = spark_rows(S.read_summary_table(spark, f"{base}/out"))

    def publish_and_fail(self, result, batch_id):
        # The write itself breaks off, in the middle of its rows.
        broken = result.withColumn("num_trips", F.when(F.col("pickup_hour") == 12, F.raise_error(F.lit("stopped"))).otherwise(F.col("num_trips")))
        publish(self, broken, batch_id)

    second()
    publish = Publisher.publish
    monkeypatch.setattr(Publisher, "publish", publish_and_fail)
    with pytest.raises(StreamingQueryException):
        S.hourly_counts_stream(spark, landing, f"{base}/out", f"{base}/ck").awaitTermination()
    assert spark_rows(S.read_summary_table(spark, f"{base}/out")) == before
    monkeypatch.undo()
    S.hourly_counts_stream(spark, landing, f"{base}/out", f"{base}/ck").awaitTermination()
    assert spark_rows(S.read_summary_table(spark, f"{base}/out")) == spark_rows(trip_jobs.hourly_trip_profile(spark, sf001))


def test_large_results_are_written_by_many_tasks(spark, tmp_path):
    totals = Publisher(str(tmp_path), one_file=False)
    totals.publish(spark.range(100).repartition(4), 0)
    assert len(list(tmp_path.glob("batch=0/*.parquet"))) == 4
    spark.range(7).write.parquet(f"{tmp_path}/batch=1")
    (tmp_path / "batch=1/_SUCCESS").unlink()
    assert read_newest(spark, str(tmp_path)).count() == 100
