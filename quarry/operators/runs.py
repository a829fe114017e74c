"""Runs: stretches of rows that follow each other within a gap, such as visits of a user."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def runs_of(points: DataFrame, keys: Sequence[str], at: str, gap: str) -> DataFrame:
    """`keys`, run_start, run_end and num of every run: a point joins the run before it if at
    most `gap` (an interval such as "30 minutes") lies between them."""
    spans = points.select(*keys, F.col(at).alias("run_start"), F.col(at).alias("run_end"), F.lit(1).cast("long").alias("num"))
    return merge_runs(spans, keys, gap)


def merge_runs(spans: DataFrame, keys: Sequence[str], gap: str) -> DataFrame:
    """Join spans (run_start, run_end, num) of the same `keys` that overlap or lie within `gap`.

    Spans are merged within each day first. What is left of a busy key then fits into one task.
    """
    daily = spans.withColumn("_day", F.to_date("run_start"))
    return _merged(_merged(daily, [*keys, "_day"], gap), list(keys), gap)


def _merged(spans: DataFrame, groups: list[str], gap: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy("run_start", "run_end")
    before = F.max("run_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("run_start") > before + F.expr(f"interval {gap}"), F.lit(False))
    numbered = spans.withColumn("_apart", apart.cast("int")).withColumn("_run", F.sum("_apart").over(order))
    found = numbered.groupBy(*groups, "_run").agg(
        F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"), F.sum("num").alias("num")
    )
    return found.drop("_run")
