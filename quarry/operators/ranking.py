"""Ordering, ranking, group averages and top-k.

A window partitioned by a group key sends every row of a group to one task,
which breaks down when one group holds a large share of the data (one pickup
borough can hold a third of all trips). The operators here avoid that:

- `running_totals` computes ordered running sums inside each group by first
  cutting the value range into buckets, summing inside (group, bucket)
  windows, and adding the totals of the earlier buckets. No task ever holds
  more than one bucket of one group.
- `rank_in_group` ranks every row through those running sums over distinct
  values, so repeated values cost one row each.
- `top_per_group` filters on a rank window, which Spark plans as a partial
  per-partition limit before the shuffle.
- `with_group_average` joins a pre-aggregated average back instead of using a
  whole-group window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.measures import exact_mean, is_finite
from quarry.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from quarry.operators.layout import materialize, partitions_for, repartition_by_key

_BUCKET = "__bucket"


def sort_rows(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Global sort; ascending keys put nulls first, descending keys put them last."""
    return df.orderBy(*keys)


def top_k(df: DataFrame, k: int, *order: str | Column) -> DataFrame:
    """The first `k` rows in `order` (planned as a top-k, not a full sort)."""
    return df.orderBy(*order).limit(k)


def preview(df: DataFrame, n: int, *order: str | Column) -> DataFrame:
    """The first `n` rows, in `order` when one is given."""
    return (df.orderBy(*order) if order else df).limit(n)


def with_range_bucket(df: DataFrame, value: str, bounds: Sequence[float], out: str) -> DataFrame:
    """Add `out`, the number of the ascending `bounds` that are <= `value`, as an int column.

    Null gives -1. NaN lies above every bound, as in Spark's ordering.
    """
    bounds = list(bounds)
    if not bounds:
        return df.withColumn(out, F.when(F.col(value).isNull(), F.lit(-1)).otherwise(F.lit(0)))
    tmp_in, tmp_out = f"{out}__in", f"{out}__raw"
    splits = [float("-inf")] + bounds + [float("inf")]
    staged = df.withColumn(tmp_in, F.coalesce(F.col(value).cast("double"), F.lit(0.0)))
    # NaN lands in the extra bucket after the last one, as it sorts above +inf.
    bucketed = Bucketizer(splits=splits, inputCol=tmp_in, outputCol=tmp_out, handleInvalid="keep").transform(staged)
    return bucketed.withColumn(
        out, F.when(F.col(value).isNull(), F.lit(-1)).otherwise(F.col(tmp_out).cast("int"))
    ).drop(tmp_in, tmp_out)


def value_bounds(df: DataFrame, col: str, buckets: int) -> list[float]:
    """Approximate quantile cut points of `col`, deduplicated and ascending.

    At most `buckets - 1` numbers come back to the Spark driver, whatever the input size.
    """
    if buckets <= 1:
        return []
    finite = df.select(F.col(col).cast("double").alias(col)).where(is_finite(col))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = finite.approxQuantile(col, probs, 1.0 / (4 * buckets))
    return sorted(set(cuts))


def _null_safe_on(left: str, right: str, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    measures: Sequence[str],
    descending: bool = True,
    buckets: int | None = None,
    prefix: str = "cum_",
) -> DataFrame:
    """Add `prefix + m` = running sum of each measure within `by`, in `order`.

    The sum is inclusive and covers every row whose `order` value comes before
    or ties with the current row's (Spark's ordering: NaN is largest; nulls
    come first ascending and last descending). Input is typically one row per
    (group, value); it works on any input. The input is read three times
    (cut points, in-bucket sums, bucket totals), so it is materialized once.
    `order` must be numeric. `buckets` defaults to four per partition and at
    least 64. Partitions grow in number with the rows, so each window task holds
    a slice of the same size of even the largest group.
    """
    by = list(by)
    df = materialize(df)
    partitions = partitions_for(df)
    bounds = value_bounds(df, order, buckets or max(64, 4 * partitions))
    bucketed = with_range_bucket(df, order, bounds, _BUCKET)

    key = F.col(order).desc() if descending else F.col(order).asc()
    inner = Window.partitionBy(*by, _BUCKET).orderBy(key)
    with_inner = repartition_by_key(bucketed, partitions, *by, _BUCKET).select(
        "*", *[F.sum(m).over(inner).alias(f"__in_{m}") for m in measures]
    )

    bucket_key = F.col(_BUCKET).desc() if descending else F.col(_BUCKET).asc()
    earlier = (
        Window.partitionBy(*by).orderBy(bucket_key).rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = bucketed.groupBy(*by, _BUCKET).agg(*[F.sum(m).alias(f"__tot_{m}") for m in measures])
    offsets = totals.select(
        *by,
        _BUCKET,
        *[F.coalesce(F.sum(f"__tot_{m}").over(earlier), F.lit(0)).alias(f"__off_{m}") for m in measures],
    )

    # At most (groups x buckets) offset rows: broadcast them when that is small.
    joined = with_inner.alias("l").join(
        broadcast_if_small(offsets).alias("r"),
        _null_safe_on("l", "r", by) & (F.col(f"l.{_BUCKET}") == F.col(f"r.{_BUCKET}")),
        "inner",
    )
    return joined.select(
        *[F.col(f"l.{c}") for c in df.columns],
        *[(F.col(f"l.__in_{m}") + F.col(f"r.__off_{m}")).alias(f"{prefix}{m}") for m in measures],
    )


def rank_in_group(
    df: DataFrame,
    by: str | Sequence[str],
    order: str,
    out: str = "rank",
    buckets: int | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add `out` = 1 + number of rows in the same group with a larger `order` value.

    Equal values share a rank and leave a gap after them, as SQL RANK() with a
    descending order does. Works for groups of any size: rows are first
    reduced to one per distinct (group, value). The rank table is broadcast
    back to the rows when it has at most `max_broadcast_rows` rows; otherwise
    both sides are shuffled on (group, value).
    """
    by = [by] if isinstance(by, str) else list(by)
    counts = df.groupBy(*by, order).agg(F.count(F.lit(1)).alias("__n"))
    ranked = running_totals(counts, by, order, ["__n"], descending=True, buckets=buckets)
    ranks = materialize(
        ranked.select(*by, order, (F.col("cum___n") - F.col("__n") + F.lit(1)).cast("int").alias(out))
    )
    joined = df.alias("l").join(
        broadcast_if_small(ranks, max_broadcast_rows).alias("r"),
        _null_safe_on("l", "r", by + [order]),
        "inner",
    )
    return joined.select(*[F.col(f"l.{c}") for c in df.columns], F.col(f"r.{out}"))


def top_per_group(
    df: DataFrame, by: str | Sequence[str], order: str, n: int, out: str = "rank"
) -> DataFrame:
    """Rows ranked `n` or better within their group by descending `order`, with the rank.

    Ties share a rank, so a group can yield more than `n` rows. Spark applies
    the rank limit per input partition before shuffling, so each group sends
    only its leading rows across the network.
    """
    by = [by] if isinstance(by, str) else list(by)
    w = Window.partitionBy(*by).orderBy(F.col(order).desc())
    return df.withColumn(out, F.rank().over(w)).where(F.col(out) <= F.lit(n))


def group_average(
    df: DataFrame, by: str | Sequence[str], col: str, out: str, places: int = 2
) -> DataFrame:
    """One row per group: exact mean of `col`, rounded half-up."""
    by = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*by).agg(exact_mean(col, places).alias(out))


def with_group_average(
    df: DataFrame,
    by: str | Sequence[str],
    col: str,
    out: str,
    places: int = 2,
) -> DataFrame:
    """Add `out` = the exact mean of `col` over the row's whole group, rounded.

    The averages are aggregated map-side and computed once. They are broadcast
    back if there are few enough, so that the rows are not shuffled.
    """
    by = [by] if isinstance(by, str) else list(by)
    averages = broadcast_if_small(materialize(group_average(df, by, col, out, places)))
    joined = df.alias("l").join(averages.alias("r"), _null_safe_on("l", "r", by), "left")
    return joined.select(*[F.col(f"l.{c}") for c in df.columns], F.col(f"r.{out}"))
