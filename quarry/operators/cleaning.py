"""Projection, validity filters, defaults, trimming and data-quality profiles."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.functions.measures import percentage


def project(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Keep the given columns or aliased expressions."""
    return df.select(*cols)


def rename_for_role(dim: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Narrow a dimension to the mapped columns, renamed for one role (e.g. pickup)."""
    return dim.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def _all_positive(cols: Iterable[str]) -> Column:
    cond = None
    for c in cols:
        term = F.col(c) > F.lit(0)
        cond = term if cond is None else cond & term
    return cond


# Columns that must be positive for a trip to count as valid.
STRICT_POSITIVE = ("fare_amount", "trip_distance", "total_amount", "passenger_count")
LENIENT_POSITIVE = ("fare_amount", "trip_distance")


def strict_validity() -> Column:
    """Fare, distance, total and passenger count all > 0 (null fails, NaN passes)."""
    return _all_positive(STRICT_POSITIVE)


def lenient_validity() -> Column:
    """Fare and distance > 0 (null fails, NaN passes)."""
    return _all_positive(LENIENT_POSITIVE)


def filter_valid_strict(df: DataFrame) -> DataFrame:
    """Keep trips whose fare, distance, total and passenger count are all positive."""
    return df.where(strict_validity())


def filter_valid_lenient(df: DataFrame) -> DataFrame:
    """Keep trips whose fare and distance are positive."""
    return df.where(lenient_validity())


def filter_above(df: DataFrame, col: str, threshold: float) -> DataFrame:
    """Keep rows whose `col` is strictly above `threshold` (NaN counts as above)."""
    return df.where(F.col(col) > F.lit(threshold))


def exclude_values(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Drop rows whose `col` is one of `values`, and rows where it is null."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls (and NaN, for floating columns) with per-column defaults."""
    return df.fillna(dict(defaults))


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from every string column; leave others alone.

    Only the space character is removed: tabs and other white space stay.
    """
    return df.select(
        *[
            F.trim(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def row_count(df: DataFrame, name: str = "num_rows") -> DataFrame:
    """One row holding the number of rows (0 for an empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def null_profile(df: DataFrame) -> DataFrame:
    """One row with the null count of every column, under the column's name.

    NaN is not null and is not counted. Counts are 0 on an empty input.
    """
    return df.agg(
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in df.columns]
    )


def filter_audit(df: DataFrame, predicate: Column, places: int = 1) -> DataFrame:
    """Rows before and after a filter, in one pass.

    original_rows, valid_rows (predicate true), removed_rows and removed_pct
    (rounded half-up; null when the input is empty).
    """
    audit = df.agg(
        F.count(F.lit(1)).alias("original_rows"),
        F.count(F.when(predicate, F.lit(1))).alias("valid_rows"),
    )
    return audit.select(
        "original_rows",
        "valid_rows",
        (F.col("original_rows") - F.col("valid_rows")).alias("removed_rows"),
        percentage(F.col("original_rows") - F.col("valid_rows"), "original_rows", places).alias(
            "removed_pct"
        ),
    )


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """count and percentage (of all rows, 2 places) per label value, null included.

    The total comes from a window over the grouped result, which has one row
    per label value.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(label, "count", percentage(F.col("count"), total).alias("percentage"))
