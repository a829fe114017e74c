"""Areas under the ROC and precision-recall curves, computed as DataFrame jobs.

The exact curves need, for every distinct score from the highest down, the
number of positives and negatives scoring at least that much. Rows are first
reduced to one per distinct score (map-side, so a score shared by a third of
the rows is one row), then `running_totals` accumulates the counts in range
buckets, so no task ever sorts the whole score column.

The binned variants merge neighbouring scores until at most about `bins` points
are left, each with an equal share of the positives and negatives together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.layout import materialize
from quarry.operators.ranking import running_totals

_BIG = "decimal(38,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def curve_counts(df: DataFrame, score: str | Column, label: str | Column, buckets: int | None = None) -> DataFrame:
    """One row per distinct score: pos, neg, and cum_pos, cum_neg = counts scoring >= it.

    Rows with a null score or label are left out; any non-zero label is positive.
    """
    counts = (
        df.select(_col(score).cast("double").alias("score"), _col(label).alias("label"))
        .where(F.col("score").isNotNull() & F.col("label").isNotNull())
        .groupBy("score")
        .agg(
            F.count(F.when(F.col("label") != 0, F.lit(1))).alias("pos"),
            F.count(F.when(F.col("label") == 0, F.lit(1))).alias("neg"),
        )
    )
    return running_totals(counts, [], "score", ["pos", "neg"], descending=True, buckets=buckets)


def auc_roc_exact(df: DataFrame, score: str | Column, label: str | Column, buckets: int | None = None) -> DataFrame:
    """One row, auc_roc: trapezoidal area under the ROC curve over every distinct score.

    The curve runs from (0, 0) through one point per distinct score to (1, 1).
    The area is an integer sum divided once, so it does not depend on the
    order in which partitions are added. Null when a class is absent.
    """
    return _roc_area(curve_counts(df, score, label, buckets))


def _roc_area(points: DataFrame) -> DataFrame:
    twice_area = F.col("neg").cast(_BIG) * (F.lit(2) * F.col("cum_pos") - F.col("pos")).cast(_BIG)
    sums = points.agg(
        F.sum(twice_area).alias("num"),
        F.sum("pos").alias("p"),
        F.sum("neg").alias("n"),
    )
    den = F.lit(2.0) * F.col("p").cast("double") * F.col("n").cast("double")
    return sums.select(
        F.when(den > 0, F.col("num").cast("double") / den).alias("auc_roc")
    )


def auc_pr_exact(df: DataFrame, score: str | Column, label: str | Column, buckets: int | None = None) -> DataFrame:
    """One row, auc_pr: trapezoidal area under the precision-recall curve.

    One point per distinct score, in descending order; the curve starts at
    recall 0 with the first point's precision. Null without positives.
    """
    return _pr_area(curve_counts(df, score, label, buckets))


def _pr_area(points: DataFrame) -> DataFrame:
    prev_pos = F.col("cum_pos") - F.col("pos")
    prev_all = prev_pos + F.col("cum_neg") - F.col("neg")
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    prev_precision = F.when(prev_all == 0, precision).otherwise(prev_pos / prev_all)
    sums = points.agg(
        F.sum(F.col("pos") * (precision + prev_precision) / F.lit(2.0)).alias("num"),
        F.sum("pos").alias("p"),
    )
    return sums.select(F.when(F.col("p") > 0, F.col("num") / F.col("p")).alias("auc_pr"))


def binned_counts(df: DataFrame, score: str | Column, label: str | Column, bins: int = 1000) -> DataFrame:
    """`curve_counts` with neighbouring scores merged into at most about `bins` points.

    Up to `bins` distinct scores stay as they are. Beyond that, a score belongs
    to the point in which its middle row falls when every point gets the same
    share of the positives plus the same share of the negatives. A score that
    many rows have, or one with a rare positive, thus has a point of its own.
    """
    points = materialize(curve_counts(df, score, label))
    scores, pos, neg = points.agg(F.count("*"), F.sum("pos"), F.sum("neg")).first()
    if scores <= bins:
        return points

    def share(name: str, total: int) -> Column:
        return (F.col(f"cum_{name}") - F.col(name) / 2) / F.lit(max(total, 1))

    point = F.floor((share("pos", pos) + share("neg", neg)) * F.lit(bins / 2))
    sums = [F.sum("pos").alias("pos"), F.sum("neg").alias("neg")]
    tops = [F.max("cum_pos").alias("cum_pos"), F.max("cum_neg").alias("cum_neg")]
    return points.groupBy(point.alias("point")).agg(*sums, *tops)


def auc_roc_binned(df: DataFrame, score: str | Column, label: str | Column, bins: int = 1000) -> DataFrame:
    """One row, auc_roc, from at most about `bins` points (see `binned_counts`)."""
    return _roc_area(binned_counts(df, score, label, bins))


def auc_pr_binned(df: DataFrame, score: str | Column, label: str | Column, bins: int = 1000) -> DataFrame:
    """One row, auc_pr, from at most about `bins` points (see `binned_counts`)."""
    return _pr_area(binned_counts(df, score, label, bins))
