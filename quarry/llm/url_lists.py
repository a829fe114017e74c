"""URL filters: what dated block and allow lists said about each page when it was fetched.

Lists come as dated entries that add or remove a pattern. Each stretch from an
addition to the next removal is a validity interval, and a capture is judged by
the intervals that hold its fetch date, so later changes of a list do not touch
earlier captures.

A pattern is a host, which also stands for the hosts below it, or a host with
the first parts of a path. Every capture looks up the few patterns that could
match it, by equality on the pattern and the month, so no list is scanned for
each capture, and captures with the same URL and date are judged once.

Null URLs and texts that are no URL match nothing. An entry that adds and one
that removes the same pattern on one day count as an addition. Entries without a
pattern or date are ignored. Captures without a date match nothing. Columns of the
captures that are named like those added here are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PARTS = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#@]+)(?::[0-9]*)?([^?#]*)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list_name, pattern, verdict, valid_from, valid_to) out of entries with list_name,
    pattern, verdict ("block" or "allow"), action ("add" or "remove") and entry_date.
    valid_to is the first day on which the entry no longer holds, or null."""
    key = ["list_name", "pattern", "verdict"]
    pattern = F.regexp_replace(F.lower(F.trim("pattern")), "/+$", "")
    days = (
        entries.withColumn("pattern", pattern)
        .where("pattern <> '' and entry_date is not null and action in ('add', 'remove')")
        .groupBy(*key, F.to_date("entry_date").alias("valid_from"))
        .agg(F.max(F.col("action") == "add").alias("added"))
    )
    following = F.lead("valid_from").over(Window.partitionBy(*key).orderBy("valid_from"))
    return days.withColumn("valid_to", following).where("added").drop("added")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The captures (with url and fetched_on) and blocked, decided_by and n_entries.

    Of the entries that hold on the day, the one with the longest pattern decides;
    between equals, a block does. `decided_by` is its list and pattern, and
    `n_entries` counts all that hold.
    """
    captures = captures.drop("blocked", "decided_by", "n_entries")
    intervals = validity_intervals(entries)
    seen = captures.select("url", F.to_date("fetched_on").alias("day")).where("url is not null and day is not null").distinct()
    months = [row.month for row in seen.select(F.trunc("day", "month").alias("month")).distinct().collect()]
    deepest = intervals.agg(F.max(F.size(F.split("pattern", "/")))).first()[0] or 1

    # An interval is looked up in months that have captures, and in no others.
    holds = F.filter(
        F.lit(months).cast("array<date>"),
        lambda month: (month >= F.trunc("valid_from", "month")) & (F.col("valid_to").isNull() | (month < F.col("valid_to"))),
    )
    monthly = intervals.withColumn("month", F.explode(holds))

    names = seen.select("url", "day", F.trunc("day", "month").alias("month"), F.explode(_patterns(F.col("url"), deepest)).alias("pattern"))
    holding = names.join(monthly, ["pattern", "month"]).where("day >= valid_from and (valid_to is null or day < valid_to)")
    rank = F.struct(
        F.length("pattern").alias("length"),
        (F.col("verdict") == "block").alias("blocked"),
        F.concat_ws(":", "list_name", "pattern").alias("decided_by"),
    )
    verdicts = holding.groupBy("url", "day").agg(F.max(rank).alias("best"), F.count("*").alias("n_entries"))

    judged = captures.alias("c").join(
        verdicts.alias("v"), (F.col("c.url") == F.col("v.url")) & (F.to_date("c.fetched_on") == F.col("v.day")), "left"
    )
    return judged.select(
        "c.*",
        F.coalesce("v.best.blocked", F.lit(False)).alias("blocked"),
        F.col("v.best.decided_by").alias("decided_by"),
        F.coalesce("v.n_entries", F.lit(0)).alias("n_entries"),
    )


def _patterns(url: Column, deepest: int) -> Column:
    """Every pattern that would match a URL, with as many parts as the deepest one has."""
    url = F.concat(F.lower(F.regexp_extract(url, "^[^/]*//[^/?#]*", 0)), F.regexp_replace(url, "^[^/]*//[^/?#]*", ""))
    host = F.rtrim(F.regexp_extract(url, _PARTS, 1), F.lit("."))
    path = F.filter(F.split(F.lower(F.regexp_extract(url, _PARTS, 2)), "/"), lambda part: part != "")
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    if deepest > 1:
        depth = F.least(F.size(path), F.lit(deepest - 1))
        paths = F.transform(F.sequence(F.lit(0), depth), lambda i: F.array_join(F.concat(F.array(host), F.slice(path, F.lit(1), i)), "/"))
        hosts = F.array_union(hosts, paths)
    return F.filter(hosts, lambda name: name != "")
