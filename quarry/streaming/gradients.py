"""Streaming per-step gradient sums over arriving delivery files.

Deliveries are deduplicated on shard_id as they arrive (streaming state holds
the ids seen so far, with no watermark, so a late repeat is still recognised
and a late first delivery is still counted). Each micro-batch then:

- adds its per-step sums to the totals so far and publishes the new totals, and
- writes its invalid deliveries (shard_id, step, worker_id, reason) to
  `rejects/batch=<id>`.

Both writes replace their batch folder, and the totals build on those of the
batch before, so a batch replayed after a failure leaves the same files as a
clean run. `read_step_sums` reads the newest totals alone, however many batches
there were; gradient values are multiples of 1/16, so they equal a batch
computation exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.vectors import deduplicate, invalid_reason, is_valid_vector, vector_reduce
from quarry.sources.schemas import GRADIENT_SCHEMA
from quarry.streaming.published import Publisher, read_newest


def gradient_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Gradient deliveries read as a stream of Parquet files under a declared schema."""
    reader = spark.readStream.schema(GRADIENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _write_batch(out_dir: str, width: int):
    totals = Publisher(f"{out_dir}/totals", one_file=False)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Two outputs read the batch: keep it so the batch plan runs once.
        batch.persist()
        try:
            partials = vector_reduce(
                batch.where(is_valid_vector("grad", width)), "grad", width, ["step"], "sum", "grad_sum",
                extra=[F.count(F.lit(1)).alias("num_shards")],
            )
            if batch_id:
                before = read_newest(batch.sparkSession, totals.path, partials.schema, before=batch_id)
                partials = _added_up(before.unionByName(partials), width)
            totals.publish(partials, batch_id)
            reason = invalid_reason("grad", width)
            rejects = batch.where(reason.isNotNull()).select(
                "shard_id", "step", "worker_id", reason.alias("reason")
            )
            rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects/batch={batch_id}")
        finally:
            batch.unpersist()

    return write


def step_sums_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    width: int = 16,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start maintaining per-step gradient sums under `out_dir`."""
    deliveries = deduplicate(gradient_stream(spark, source_dir, max_files_per_trigger), "shard_id")
    writer = (
        deliveries.writeStream.outputMode("append")
        .foreachBatch(_write_batch(out_dir, width))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


_REJECTS_SCHEMA = "shard_id bigint, step int, worker_id int, reason string, batch bigint"


def read_step_sums(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-step totals: step, num_shards, grad_sum."""
    return read_newest(spark, f"{out_dir}/totals").select("step", "num_shards", "grad_sum")


def _added_up(sums: DataFrame, width: int) -> DataFrame:
    counts = [F.sum("num_shards").alias("num_shards")]
    return vector_reduce(sums, "grad_sum", width, ["step"], "sum", "grad_sum", extra=counts)


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Deliveries set aside so far: shard_id, step, worker_id, reason."""
    return spark.read.schema(_REJECTS_SCHEMA).parquet(f"{out_dir}/rejects").drop("batch")
