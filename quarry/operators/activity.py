"""Reports on what users did, from a table of events: errors before purchases, signups that buy, active users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.instants import day_number
from quarry.sources.dated import DatedTable

#: Sketches of 2^14 registers miss the true count by under 1 percent in most cases.
SKETCH_PRECISION = 14


def last_errors_before(events: DataFrame, event_type: str = "purchase") -> DataFrame:
    """Every event of a type with its user's latest error before it: event_id, user_id, ts, value,
    last_error_id and last_error_ts. Of errors at one instant, the one with the greatest id counts.

    Users are split by day. An event without an earlier error on its day takes the last one of
    the days before, of which each user has one row a day.
    """
    known = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    events = events.select("event_id", "user_id", "ts", "value", "event_type", F.to_date("ts").alias("day"))
    wanted, errors = events.where(F.col("event_type") == event_type), events.where((F.col("event_type") == "error") & known)
    error = F.struct("ts", "event_id")

    # An event comes before the errors of its own instant, which are not before it.
    day = Window.partitionBy("user_id", "day").orderBy("ts", "is_error").rowsBetween(Window.unboundedPreceding, 0)
    marked = wanted.where(known).withColumn("is_error", F.lit(0)).union(errors.withColumn("is_error", F.lit(1)))
    marked = marked.withColumn("today", F.max(F.when(F.col("is_error") == 1, error)).over(day)).where("is_error = 0")

    days = errors.groupBy("user_id", "day").agg(F.max(error).alias("latest"))
    days = days.union(wanted.where(known).select("user_id", "day", F.lit(None)).distinct())
    days = days.groupBy("user_id", "day").agg(F.max("latest").alias("latest"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("user_id", "day", F.max("latest").over(earlier).alias("earlier"))

    found = marked.join(days, ["user_id", "day"], "left").withColumn("error", F.coalesce("today", "earlier"))
    unknown = wanted.where(~known).withColumn("error", F.lit(None).cast(found.schema["error"].dataType))
    columns = ["event_id", "user_id", "ts", "value", "error"]
    found = found.select(*columns).union(unknown.select(*columns))
    return found.select(*columns[:4], F.col("error.event_id").alias("last_error_id"), F.col("error.ts").alias("last_error_ts"))


def conversion_by_day(events: DataFrame, steps: Sequence[str], days: int = 7) -> DataFrame:
    """How many attempts reach each of `steps`, one after the other and within `days` of the first.

    Every event of the first step is an attempt. One row per date of the first step, with a
    column named after each step. Users are split into stretches of `days`; an event
    is also shown to the stretch before its own, from which attempts may reach it.
    """
    step = F.array_position(F.array(*map(F.lit, steps)), F.col("event_type")).cast("int") - 1
    stretch = F.floor(day_number("ts") / days)
    rows = events.where(F.col("event_type").isin(*steps)).where("user_id is not null and ts is not null")
    rows = rows.select("user_id", "ts", step.alias("step"), stretch.alias("own"))
    shown = F.when(F.col("step") == 0, F.array("own")).otherwise(F.array("own", F.col("own") - 1))
    rows = rows.select("user_id", "ts", "step", F.explode(shown).alias("stretch"))

    # From the last event to the first. At one instant later steps come last, so earlier ones do not see them.
    later = Window.partitionBy("user_id", "stretch").orderBy(F.desc("ts"), "step").rowsBetween(Window.unboundedPreceding, -1)
    following = "following"
    rows = rows.withColumn(following, F.lit(None).cast("array<timestamp_ntz>"))
    for i in range(len(steps) - 1, 0, -1):
        reached = F.min(F.when(F.col("step") == i, F.concat(F.array("ts"), F.coalesce(following, F.array())))).over(later)
        rows = rows.withColumn(following, F.when(F.col("step") == i - 1, reached).otherwise(F.col(following)))
    in_time = F.col("ts") + F.expr(f"interval {days} days")
    counts = [F.count_if(F.get(following, F.lit(i - 1)) <= in_time).alias(steps[i]) for i in range(1, len(steps))]
    return rows.where("step = 0").groupBy(F.to_date("ts").alias("date")).agg(F.count("*").alias(steps[0]), *counts)


def daily_users(events: DataFrame) -> DataFrame:
    """A sketch of the different users of each date: active_date and users."""
    known = events.where("user_id is not null and ts is not null")
    return known.groupBy(F.to_date("ts").alias("active_date")).agg(F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("users"))


def store_daily_users(events: DataFrame, path: str) -> DatedTable:
    """Add the users of `events` to the sketches stored under `path`, one for each date.

    Only dates with events are rewritten. Events that are added again change nothing.
    """
    new = daily_users(events)
    table = DatedTable(events.sparkSession, path, new.schema, "active_date")
    dates = {row.active_date for row in new.select("active_date").collect()}
    stored = table.read([folder for folder in table.folders() if folder.day in dates])
    both = stored.unionByName(new).groupBy("active_date").agg(F.hll_union_agg("users").alias("users"))
    table.replace(both, dates)
    return table


def active_users(daily: DataFrame, ranges: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """About how many different users were active on each date and within the `ranges` of days that end with it.

    `daily` has the sketches of `daily_users`. Each is sent to the dates whose ranges it lies in.
    """
    later = F.explode(F.sequence(F.lit(0), F.lit(max(ranges) - 1))).alias("age")
    sent = daily.select("users", "active_date", later).select("users", "age", F.date_add("active_date", F.col("age")).alias("active_date"))
    counts = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("users")))).alias(f"users_{n}d") for n in ranges
    ]
    # A date without events only receives sketches of other dates.
    return sent.groupBy("active_date").agg(F.min("age").alias("least"), *counts).where("least = 0").drop("least")
