"""Visits of users, kept up to date while their events arrive as a stream.

Each micro-batch is first reduced to the visits within it. These are merged with the stored
visits of the days concerned, and only those days are rewritten. So an event may come late
by any time and still extend a visit, or join two into one, while no state has to be kept.
The changes of a batch appear all at once. A batch that is repeated after a
failure starts from the table before it, so it counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quarry.operators.layout import materialize
from quarry.operators.runs import merge_runs, runs_of
from quarry.sources.dated import DatedTable
from quarry.sources.schemas import EVENT_SCHEMA

_VISITS = (
    StructType().add("user_id", "long").add("run_start", "timestamp_ntz").add("run_end", "timestamp_ntz")
    .add("num", "long").add("start_day", "date")
)


def _table(spark: SparkSession, path: str) -> DatedTable:
    return DatedTable(spark, path, _VISITS, "start_day", until="run_end")


def user_sessions_stream(
    spark: SparkSession,
    source_dir: str,
    path: str,
    checkpoint: str,
    gap: str = "30 minutes",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start keeping the visits of all users under `path`; a visit ends once a user is away for `gap`."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(source_dir).select("user_id", "ts").where("user_id is not null and ts is not null")
    table = _table(spark, path)

    def add(batch: DataFrame, batch_id: int) -> None:
        new = materialize(runs_of(batch, ["user_id"], "ts", gap))
        reach = F.expr(f"interval {gap}")
        around = F.array(*map(F.to_date, (F.col("run_start") - reach, F.col("run_start"), F.col("run_end"), F.col("run_end") + reach)))
        days = [row.day for row in new.select(F.explode(around).alias("day")).distinct().collect()]
        near = [folder for folder in table.folders(batch_id) if any(folder.day <= day <= folder.until for day in days)]
        merged = merge_runs(table.read(near).drop("start_day").unionByName(new), ["user_id"], gap)
        table.replace(merged.withColumn("start_day", F.to_date("run_start")), [folder.day for folder in near], batch_id)

    writer = events.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """The visits so far: user_id, session_start, session_end and num_events."""
    return _table(spark, path).read().select(
        "user_id", F.col("run_start").alias("session_start"), F.col("run_end").alias("session_end"), F.col("num").alias("num_events")
    )
