"""Small generated lookups and named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def inline_lookup(spark: SparkSession, n: int = 100, prefix: str = "category_") -> DataFrame:
    """`n` rows: id 0..n-1 (bigint) and category = prefix followed by the id."""
    return spark.range(n).select(
        F.col("id"), F.concat(F.lit(prefix), F.col("id").cast("string")).alias("category")
    )


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword and run `query`.

    A temporary view of the same name is replaced.

    SQL and DataFrame calls reach the same optimizer, so the result plans like
    the equivalent method calls.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
