"""End-to-end summary jobs: read inputs, summarise, write the results.

The flagship job answers "what revenue does each pickup borough earn per trip
length?". It reads trips from Parquet and the zone lookup from a headed CSV
file, validates and enriches the trips, attaches the pickup borough, and
writes the summary twice: as Parquet partitioned by borough (for readers that
want one borough) and as one headed CSV file (for people).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from quarry.operators import trips as T
from quarry.operators.layout import cached, materialize
from quarry.sources.files import (
    read_csv_declared,
    read_parquet,
    read_partition,
    write_partitioned_parquet,
    write_single_csv,
)
from quarry.sources.schemas import ZONE_SCHEMA

SUMMARY_SCHEMA = StructType(
    [
        StructField("pickup_borough", StringType(), True),
        StructField("trip_category", StringType(), True),
        StructField("num_trips", LongType(), True),
        StructField("total_revenue", DoubleType(), True),
        StructField("avg_fare", DoubleType(), True),
        StructField("avg_tip_pct", DoubleType(), True),
        StructField("avg_distance", DoubleType(), True),
    ]
)

LENIENT_SUMMARY_SCHEMA = StructType(SUMMARY_SCHEMA.fields[:-1])


def run_borough_trip_summary(
    spark: SparkSession,
    trips_path: str,
    zones_csv_path: str,
    parquet_out: str,
    csv_out: str,
) -> DataFrame:
    """Compute the borough and trip-length summary and write it as Parquet and CSV.

    Both outputs are replaced. The summary is computed once and checkpointed
    (see `materialize`); both writes and the returned DataFrame read that
    copy, so the trip scan runs once and its lineage is cut. Rows come back
    ordered by borough, then revenue descending.
    """
    trips = read_parquet(spark, trips_path)
    zones = read_csv_declared(spark, zones_csv_path, ZONE_SCHEMA)
    summary = materialize(T.borough_summary(T.clean_trips(trips, zones)))
    write_partitioned_parquet(summary, parquet_out, "pickup_borough")
    ordered = summary.orderBy("pickup_borough", F.col("total_revenue").desc())
    write_single_csv(ordered, csv_out)
    return ordered


def read_borough_summary_all(spark: SparkSession, parquet_path: str) -> DataFrame:
    """The whole partitioned summary, with the partition column typed and in place.

    Partition folders cannot tell an empty borough name from a missing one, so
    an empty name reads back as null.
    """
    df = spark.read.schema(SUMMARY_SCHEMA).parquet(parquet_path)
    return df.select(*SUMMARY_SCHEMA.fieldNames())


def read_borough_summary(spark: SparkSession, parquet_path: str, borough: str = T.UNKNOWN) -> DataFrame:
    """The summary rows of one pickup borough, reading only that borough's folder."""
    df = read_partition(spark, parquet_path, SUMMARY_SCHEMA, "pickup_borough", borough)
    return df.select(*SUMMARY_SCHEMA.fieldNames())


def run_lenient_borough_summary(
    spark: SparkSession,
    trips_path: str,
    zones_csv_path: str,
    csv_out: str,
    on_ready: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Lenient-profile summary, written as one headed CSV file (replaced).

    The summary is cached while it is shown (through `on_ready`, for example
    ``lambda df: df.show()``) and written, then released. The returned rows
    are read back from the CSV file, ordered by revenue descending.
    """
    trips = read_parquet(spark, trips_path)
    zones = read_csv_declared(spark, zones_csv_path, ZONE_SCHEMA)
    summary = T.lenient_summary(trips, zones)
    with cached(summary) as kept:
        if on_ready is not None:
            on_ready(kept)
        write_single_csv(kept, csv_out)
    written = read_csv_declared(spark, csv_out, LENIENT_SUMMARY_SCHEMA)
    return written.orderBy(F.col("total_revenue").desc())
