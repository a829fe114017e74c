"""Streaming trip jobs: trip files arrive in a folder and results stay current.

Every job records its progress in a checkpoint folder, so a stopped job picks
up exactly where it left off: files already read are not read again, and the
state of running aggregates is restored.

- Summaries keep running aggregates as streaming state and, after every
  micro-batch, publish the complete result (see `quarry.streaming.published`).
  Replaying a batch after a failure writes the same complete result again.
- The clean-trip sink appends each micro-batch to a Parquet folder through
  Spark's file sink, whose commit log makes every batch land exactly once.

No watermark is set: late trips are never dropped. The aggregation state is
one row per output group (boroughs x trip lengths, or 24 hours), so it stays
small however many trips flow through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import trips as T
from quarry.operators.cleaning import filter_valid_strict
from quarry.sources.schemas import TRIP_SCHEMA
from quarry.streaming.published import Publisher, read_newest


def trip_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trip records read as a stream of Parquet files under a declared schema."""
    reader = spark.readStream.schema(TRIP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _start_complete(result: DataFrame, table_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        result.writeStream.outputMode("complete")
        .foreachBatch(Publisher(table_path).publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def borough_summary_stream(
    spark: SparkSession,
    source_dir: str,
    zones: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the flagship borough and trip-length summary over arriving trip files.

    `zones` is a static lookup (broadcast after a size check). The complete
    summary is kept at `table_path`; read it with `read_summary_table`.
    With `available_now`, the query processes every file present and stops.
    """
    trips = trip_stream(spark, source_dir, max_files_per_trigger)
    summary = T.clean_trips(trips, zones).groupBy("pickup_borough", "trip_category").agg(
        *T.trip_measures(*T.ALL_MEASURES)
    )
    return _start_complete(summary, table_path, checkpoint, available_now)


def hourly_counts_stream(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start trips and average fare per pickup hour over arriving strict-valid trips."""
    trips = trip_stream(spark, source_dir, max_files_per_trigger)
    hourly = T.enrich_trips(filter_valid_strict(trips), "strict").groupBy("pickup_hour").agg(
        *T.trip_measures("num_trips", "avg_fare")
    )
    return _start_complete(hourly, table_path, checkpoint, available_now)


def clean_trips_sink(
    spark: SparkSession,
    source_dir: str,
    zones: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending clean, enriched, zone-labelled trips to a Parquet folder."""
    trips = trip_stream(spark, source_dir, max_files_per_trigger)
    writer = (
        T.clean_trips(trips, zones)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_summary_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest complete result written by a summary stream."""
    return read_newest(spark, table_path)


def read_sink(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows committed by the clean-trip sink (uncommitted files are ignored)."""
    return spark.read.parquet(out_dir)
