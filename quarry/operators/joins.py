"""Equi-joins to lookups, with broadcasting only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

# Largest lookup, in rows and in bytes, that is copied whole to every task. Beyond
# it the join falls back to a shuffle join and adaptive execution picks the strategy.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64_000_000


def _width(field: StructField) -> Column:
    """About the bytes that a value takes."""
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(field.name), F.lit(0)) + F.lit(8)
    if isinstance(field.dataType, ArrayType):
        return F.greatest(F.size(field.name), F.lit(0)) * F.lit(8) + F.lit(16)
    return F.lit(8)


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Mark `df` for broadcasting when it is within both bounds.

    Rows and bytes are summed up where they are, so each task sends one row. The
    sums compute `df` once more; materialize it first when that is costly.
    """
    width = sum((_width(field) for field in df.schema.fields), F.lit(0))
    rows, size = df.agg(F.count("*"), F.sum(width)).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df


def lookup_left(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join lookup attributes onto facts, keeping unmatched facts.

    A bounded lookup is broadcast, so the fact side is never shuffled (and a
    hot key on the fact side costs nothing extra). Duplicate lookup keys would
    multiply fact rows; lookups are expected to be unique on `on`. The fact
    columns keep their order, followed by the lookup's other columns.
    """
    keys = [on] if isinstance(on, str) else list(on)
    joined = fact.join(broadcast_if_small(dim, max_broadcast_rows), keys, "left")
    return joined.select(*fact.columns, *[c for c in dim.columns if c not in keys])


def join_inner(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], strategy: str | None = None
) -> DataFrame:
    """Inner equi-join.

    `strategy` None leaves the choice to Spark (which broadcasts a side below
    its auto-broadcast threshold); "merge" forces a shuffle sort-merge join;
    "broadcast" broadcasts `right` if it is small enough.
    """
    if strategy is None:
        return left.join(right, on, "inner")
    if strategy == "broadcast":
        return left.join(broadcast_if_small(right), on, "inner")
    return left.join(right.hint(strategy), on, "inner")


def join_inner_broadcast(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Inner equi-join that copies a bounded `right` to every task; the probe is not shuffled."""
    return left.join(broadcast_if_small(right, max_rows), on, "inner")


def count_unmatched(joined: DataFrame, col: str, name: str = "null_count") -> DataFrame:
    """One row: rows where the joined attribute `col` is null (no match, or a null value)."""
    return joined.agg(F.count(F.when(F.col(col).isNull(), F.lit(1))).alias(name))
