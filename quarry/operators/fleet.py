"""Fleet reports over the trip feed: intake, zone balance, trips under way and odd fares.

The feed resends some trips, with the same trip_id and the same values. Reports
that count trips drop these copies first; only the columns that a report needs
are shuffled for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, StringType, StructField, StructType

from quarry.functions.instants import microseconds
from quarry.functions.measures import exact_sum_rounded, percentage
from quarry.operators.cleaning import filter_valid_strict
from quarry.operators.joins import broadcast_if_small
from quarry.operators.layout import materialize, partitions_for, repartition_by_key
from quarry.operators.ranking import running_totals
from quarry.operators.runs import runs_of
from quarry.sources.dated import DatedTable

PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"

#: A trip is accepted when all of these are positive.
CHECKED_COLUMNS = ("fare_amount", "trip_distance", "total_amount", "passenger_count")


def distinct_trips(trips: DataFrame, *columns: str) -> DataFrame:
    """Each strict-valid trip once: trip_id and `columns`."""
    valid = filter_valid_strict(trips).select("trip_id", *columns)
    return repartition_by_key(valid, partitions_for(valid), "trip_id").dropDuplicates(["trip_id"])


def failed_checks(columns: tuple[str, ...] = CHECKED_COLUMNS) -> Column:
    """The names of those of `columns` that are not positive; null fails, NaN passes."""
    return F.array_compact(F.array(*[F.when(~F.coalesce(F.col(c) > 0, F.lit(False)), F.lit(c)) for c in columns]))


def zone_lookup_gaps(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup zones without a borough, with the strict-valid rows and the revenue concerned.

    `in_lookup` tells a zone that has no borough in the lookup from one that is missing there.
    """
    by_zone = filter_valid_strict(trips).groupBy("PULocationID").agg(
        F.count("*").alias("num_trips"), exact_sum_rounded("total_amount").alias("total_revenue")
    )
    return (
        by_zone.join(zones, F.col("PULocationID") == F.col("LocationID"), "left")
        .where(F.col("Borough").isNull())
        .select("PULocationID", F.col("LocationID").isNotNull().alias("in_lookup"), "num_trips", "total_revenue")
    )


def _hour_start(ts: str) -> Column:
    # Built from its parts, as truncation would pass through the session's time zone.
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def zone_taxi_balance(trips: DataFrame) -> DataFrame:
    """Pickups, dropoffs and the running balance of taxis per zone and hour.

    The running balance needs the hours of a zone in one task, but only one row for each.
    """
    moves = F.explode(
        F.array(
            F.struct(F.col("PULocationID").alias("zone_id"), _hour_start(PICKUP).alias("hour_start"), F.lit(1).alias("out")),
            F.struct(F.col("DOLocationID").alias("zone_id"), _hour_start(DROPOFF).alias("hour_start"), F.lit(0).alias("out")),
        )
    )
    hours = (
        distinct_trips(trips, "PULocationID", "DOLocationID", PICKUP, DROPOFF)
        .select(moves.alias("move"))
        .select("move.*")
        .where("zone_id is not null")
        .groupBy("zone_id", "hour_start")
        .agg(F.sum("out").alias("pickups"), F.sum(1 - F.col("out")).alias("dropoffs"))
    )
    so_far = Window.partitionBy("zone_id").orderBy("hour_start")
    return hours.withColumn("balance", F.sum(F.col("dropoffs") - F.col("pickups")).over(so_far))


def fleet_peak_by_day(trips: DataFrame) -> DataFrame:
    """The greatest number of trips under way on each day with a pickup, and its first instant.

    A trip is under way from its pickup up to, but not at, its dropoff. Pickups
    add one and dropoffs take one away; a running total over all instants thus
    carries trips over midnight. Each day has its midnight among the instants.
    """
    events = F.explode(
        F.array(
            F.struct(F.col(PICKUP).alias("at"), F.lit(1).alias("change"), F.lit(1).alias("pickups")),
            F.struct(F.col(DROPOFF).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("pickups")),
            F.struct(
                F.to_date(PICKUP).cast("timestamp_ntz").alias("at"), F.lit(0).alias("change"), F.lit(0).alias("pickups")
            ),
        )
    )
    instants = (
        distinct_trips(trips, PICKUP, DROPOFF)
        .where(F.col(DROPOFF) > F.col(PICKUP))
        .select(events.alias("event"))
        .select("event.*")
        .groupBy("at")
        .agg(F.sum("change").alias("change"), F.sum("pickups").alias("pickups"))
        .withColumn("instant", microseconds("at"))
    )
    under_way = running_totals(instants, [], "instant", ["change"], descending=False)
    busiest = F.max(F.struct("cum_change", -F.col("instant"), "at"))
    return (
        under_way.groupBy(F.to_date("at").alias("service_date"))
        .agg(busiest.alias("busiest"), F.sum("pickups").alias("pickups"))
        .where("pickups > 0")
        .select("service_date", F.col("busiest.cum_change").alias("peak_trips"), F.col("busiest.at").alias("peak_at"))
    )


def route_fare_outliers(trips: DataFrame) -> DataFrame:
    """Trips whose fare lies over 1.5 interquartile ranges outside the quartiles of their route.

    Fares are counted per route and cent before the quartiles are taken, so a busy
    route costs as much as it has different fares. In whole cents the quartiles
    and limits are exact. Resent copies are dropped from the outliers at the end.
    """
    route = ["PULocationID", "DOLocationID"]
    usable = F.col("DOLocationID").isNotNull() & ~F.isnan("fare_amount")
    cents = F.rint(F.col("fare_amount") * 100)
    counts = (
        distinct_trips(trips.where(usable), *route, "fare_amount").groupBy(*route, cents.alias("cents")).count()
    )
    quartiles = F.percentile("cents", [0.25, 0.5, 0.75], F.col("count"))
    routes = counts.groupBy(*route).agg(F.sum("count").alias("route_trips"), quartiles.alias("q"))
    reach = 1.5 * (F.col("q")[2] - F.col("q")[0])
    limits = materialize(
        routes.select(
            *route,
            "route_trips",
            (F.col("q")[1] / 100).alias("route_median_fare"),
            (F.col("q")[0] - reach).alias("low"),
            (F.col("q")[2] + reach).alias("high"),
        )
    )
    fares = filter_valid_strict(trips).where(usable).select("trip_id", *route, "fare_amount")
    return (
        fares.join(broadcast_if_small(limits), route)
        .where((cents < F.col("low")) | (cents > F.col("high")))
        .dropDuplicates(["trip_id"])
        .select("trip_id", *route, "fare_amount", "route_trips", "route_median_fare")
    )


def shared_rides(trips: DataFrame, minutes: int = 10) -> DataFrame:
    """Per pickup zone, its trips of at most two passengers and the most pairs of them that could share a taxi.

    Trips can share if they go to the same zone and leave at most `minutes` apart. Where
    each trip leaves that soon after the one before, neighbours pair off, and of an odd
    number one is left. So the pairs follow from the lengths of such runs.
    """
    route = ["PULocationID", "DOLocationID"]
    usable = trips.where((F.col("passenger_count") <= 2) & F.col("DOLocationID").isNotNull())
    runs = runs_of(distinct_trips(usable, *route, PICKUP), route, PICKUP, f"{minutes} minutes")
    zones = runs.groupBy("PULocationID").agg(F.sum("num").alias("num_trips"), F.sum(F.floor(F.col("num") / 2)).alias("shared_pairs"))
    return zones.withColumn("saved_pct", percentage("shared_pairs", "num_trips"))


def accepted_trips(spark: SparkSession, path: str, schema: StructType) -> DatedTable:
    """The accepted trips stored under `path`, kept by pickup date; `schema` is that of the feed."""
    return DatedTable(spark, path, StructType([*schema, StructField("pickup_date", DateType())]), "pickup_date")


def rejected_trips(spark: SparkSession, path: str, schema: StructType) -> DatedTable:
    """The trips set aside under `path`, kept by pickup date, with the columns that failed."""
    more = [StructField("pickup_date", DateType()), StructField("failed_columns", ArrayType(StringType()))]
    return DatedTable(spark, path, StructType([*schema, *more]), "pickup_date")


def take_in_feed(trips: DataFrame, accepted_path: str, rejected_path: str) -> DataFrame:
    """Store the trips of the feed, each once, and return a tally per pickup date.

    Accepted trips replace those at `accepted_path` (see `accepted_trips`). Rejected ones
    replace those at `rejected_path`, with the names of the columns that failed in
    `failed_columns`. Either table changes as a whole, so one that cannot be written stays
    as it was. The tally is read from what was stored.
    """
    spark = trips.sparkSession
    dated = trips.withColumns({"pickup_date": F.to_date(PICKUP), "failed_columns": failed_checks()})
    accepted = dated.where(F.size("failed_columns") == 0).drop("failed_columns").dropDuplicates(["trip_id"])
    rejected = dated.where(F.size("failed_columns") > 0).dropDuplicates(["trip_id"])
    stored = accepted_trips(spark, accepted_path, trips.schema)
    aside = rejected_trips(spark, rejected_path, trips.schema)
    stored.replace(accepted)
    aside.replace(rejected)

    stored, aside = stored.read().groupBy("pickup_date"), aside.read().groupBy("pickup_date")
    stored = stored.agg(F.count("*").alias("accepted"), exact_sum_rounded("total_amount").alias("revenue"))
    aside = aside.agg(F.count("*").alias("rejected"))
    rows = dated.groupBy("pickup_date").agg(F.count("*").alias("num_rows"))
    n_accepted, n_rejected = (F.coalesce(c, F.lit(0)) for c in ("accepted", "rejected"))
    return rows.join(stored, "pickup_date", "left").join(aside, "pickup_date", "left").select(
        "pickup_date",
        "num_rows",
        (F.col("num_rows") - n_accepted - n_rejected).alias("resent_rows"),
        n_accepted.alias("accepted_trips"),
        n_rejected.alias("rejected_trips"),
        F.coalesce("revenue", F.lit(0.0)).alias("accepted_revenue"),
    )
