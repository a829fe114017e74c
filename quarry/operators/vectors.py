"""Element-wise reductions of fixed-length numeric arrays across rows.

A reduction by group is one aggregation with one aggregate per position, so
Spark combines map-side and shuffles one partial row per group and
partition; no row is exploded and no group is gathered into one task.

Gradient deliveries are deduplicated on their id (repeats are exact copies)
and validated before reducing; invalid ones are set aside with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from quarry.operators.layout import materialize

_REDUCERS = {"sum": F.sum, "min": F.min, "max": F.max}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_vector(col: str | Column, width: int) -> Column:
    """True when the array is not null, has exactly `width` elements and no null element."""
    c = _col(col)
    return c.isNotNull() & (F.size(c) == F.lit(width)) & (F.size(F.array_compact(c)) == F.lit(width))


def invalid_reason(col: str | Column, width: int) -> Column:
    """Why an array fails `is_valid_vector`: 'null', 'length <n>', 'null element'; null if valid."""
    c = _col(col)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.size(c) != F.lit(width), F.concat(F.lit("length "), F.size(c).cast("string")))
        .when(F.size(F.array_compact(c)) != F.lit(width), F.lit("null element"))
    )


def checked_width(col: str | Column, width: int) -> Column:
    """The array itself, failing the query when a row has another length."""
    c = _col(col)
    return F.when(
        F.size(c) != F.lit(width),
        F.raise_error(F.concat(F.lit(f"expected arrays of length {width}, got "), F.size(c).cast("string"))),
    ).otherwise(c)


def vector_reduce(
    df: DataFrame,
    col: str,
    width: int,
    by: Sequence[str] = (),
    fn: str = "sum",
    out: str | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Element-wise `fn` (sum, min or max) of `col` over rows, per group of `by`.

    All arrays must have `width` elements (see `is_valid_vector`). The result
    is an array<double> in position order; `extra` aggregates ride along in
    the same pass. With no `by`, one row for the whole input.
    """
    reducer = _REDUCERS[fn]
    values = [reducer(F.col(col)[i].cast("double")) for i in range(width)]
    return df.groupBy(*by).agg(F.array(*values).alias(out or f"{col}_{fn}"), *extra)


def with_vector_total(
    df: DataFrame,
    col: str,
    width: int,
    by: Sequence[str] = (),
    out: str | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Give every row the element-wise sum of `col` over its group, as an all-reduce does.

    The sums are aggregated map-side, computed once, and joined back on `by`
    (broadcast after a size check, so a group holding most rows is never
    shuffled). With no `by`, the single total (`width` numbers) is attached as
    a literal column, so no join is needed at all.
    """
    out = out or f"{col}_total"
    totals = materialize(vector_reduce(df, col, width, by, "sum", out))
    if not by:
        row = totals.first()
        values = None if row is None or row[out] is None else list(row[out])
        if values is None:
            return df.withColumn(out, F.lit(None).cast("array<double>"))
        return df.withColumn(out, F.array(*[F.lit(v).cast("double") for v in values]))
    joined = df.join(broadcast_if_small(totals, max_broadcast_rows), list(by), "inner")
    return joined.select(*df.columns, out)


def synthetic_labelled_table(
    spark: SparkSession,
    rows: int,
    features: int = 50,
    dtype: str = "float",
    seed: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """A labelled matrix of standard-normal features: row_id, features, label.

    label = 1 when features[0] + features[1] > 0. Generated by Spark in
    parallel, reproducible for a fixed seed and partition count.
    """
    n = partitions or spark.sparkContext.defaultParallelism
    values = [F.randn(seed + i).cast(dtype) for i in range(features)]
    table = spark.range(0, rows, numPartitions=n).select(
        F.col("id").alias("row_id"), F.array(*values).alias("features")
    )
    return table.withColumn(
        "label", (F.col("features")[0] + F.col("features")[1] > F.lit(0)).cast("int")
    )


def deduplicate(df: DataFrame, key: str) -> DataFrame:
    """One row per `key`, for inputs whose repeated keys are exact copies.

    Copies are dropped map-side before the shuffle, so a heavily repeated key
    does not pile up in one task.
    """
    return df.dropDuplicates([key])


def valid_deliveries(df: DataFrame, col: str = "grad", width: int = 16, key: str = "shard_id") -> DataFrame:
    """Distinct deliveries whose vector is valid.

    Repeats are identical copies, so the validity filter runs before the
    deduplication shuffle (Spark cannot move it there itself, as it reads a
    non-key column) and invalid rows are never shuffled.
    """
    return deduplicate(df.where(is_valid_vector(col, width)), key)


def rejected_deliveries(
    df: DataFrame,
    col: str = "grad",
    width: int = 16,
    key: str = "shard_id",
    keep: Sequence[str] = ("shard_id", "step", "worker_id"),
) -> DataFrame:
    """Distinct deliveries set aside, with `keep` columns and the reason."""
    reason = invalid_reason(col, width)
    rejected = df.where(reason.isNotNull()).select(*dict.fromkeys([*keep, key]), reason.alias("reason"))
    return deduplicate(rejected, key).select(*keep, "reason")


def round_elements(col: str | Column, places: int) -> Column:
    """Every element of a double array rounded half-up to `places`."""
    return F.transform(_col(col), lambda x: F.round(x, places))
