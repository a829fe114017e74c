"""Readers and writers for Parquet and CSV.

Readers return lazy DataFrames, so column pruning and filters reach the scan.
Writers replace earlier output. Paths may be any Hadoop-compatible URI.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` in a folder of one-Parquet-per-table tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from a folder holding `<name>.parquet` per table."""
    return read_parquet(spark, table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with the schema embedded in its files.

    Timestamps written without a zone come back as ``timestamp_ntz``, so their
    wall-clock value is kept whatever the session time zone.
    """
    return spark.read.parquet(path)


def read_csv_declared(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    header: bool = True,
    mode: str = "PERMISSIVE",
    enforce_schema: bool = True,
) -> DataFrame:
    """Read CSV under a declared schema.

    Columns bind by position; the header line, when present, is skipped and
    its names are not checked. In PERMISSIVE mode a cell that does not parse as
    its column type becomes null. Leading and trailing spaces inside values are
    kept.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("mode", mode)
        .option("enforceSchema", enforce_schema)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    names: Sequence[str],
    header: bool = False,
    ignore_leading_white_space: bool = False,
    sampling_ratio: float = 1.0,
) -> DataFrame:
    """Read CSV, inferring column types from the text and naming columns by position.

    Inference needs an extra pass over the data. On large inputs either
    declare a schema or infer from a fraction of the rows (`sampling_ratio`),
    accepting that a rare wider value outside the sample then fails to parse.
    """
    df = (
        spark.read.option("header", header)
        .option("inferSchema", True)
        .option("samplingRatio", sampling_ratio)
        .option("ignoreLeadingWhiteSpace", ignore_leading_white_space)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return df.toDF(*names)


def write_partitioned_parquet(df: DataFrame, path: str, by: str | Sequence[str]) -> None:
    """Replace `path` with Parquet output, one folder per value of `by`."""
    by = [by] if isinstance(by, str) else list(by)
    df.write.mode("overwrite").partitionBy(*by).parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = True, quote_all: bool = False) -> None:
    """Replace `path` with CSV part files written in parallel, one per partition.

    Spaces around values are written as they are.
    """
    (
        df.write.mode("overwrite")
        .option("header", header)
        .option("quoteAll", quote_all)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_single_csv(
    df: DataFrame, path: str, header: bool = True, quote_all: bool = False
) -> None:
    """Replace `path` with one CSV part file; meant for small summaries.

    The rows are merged into one task without a shuffle, so only use this for
    results whose size is bounded. Spaces around values are written as they are.
    """
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", header)
        .option("quoteAll", quote_all)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def read_partition(
    spark: SparkSession, path: str, schema: StructType | str, column: str, value: str
) -> DataFrame:
    """Read the rows of one partition value from a partitioned Parquet folder.

    The filter is on the partition column, so Spark lists and reads only that
    value's folder. Passing the full schema, partition column included, keeps
    the partition column's declared type instead of an inferred one.
    """
    from pyspark.sql import functions as F

    return spark.read.schema(schema).parquet(path).where(F.col(column) == F.lit(value))
