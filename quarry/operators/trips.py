"""Trip-feed operators: enrichment, zone labelling and the standard reports.

Two validity profiles exist side by side:

- strict: fare, distance, total and passenger count all positive; four trip
  lengths; weekend and airport flags.
- lenient: fare and distance positive; three trip lengths.

The same 3-mile trip is 'Medium' under strict and 'Short' under lenient.

Reports read one of three stages, and the stage matters for tip averages:

- enriched (before the zone lookup): a null tip percentage is left out of its mean;
- joined (after the lookup, before defaults): unmatched boroughs are null;
- clean (after defaults): boroughs and zones are 'Unknown' when missing and
  a missing tip percentage counts as 0.

Every measure is exact over the stored cent values and rounded half-up.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.measures import (
    exact_mean,
    exact_mean_sql,
    exact_sum,
    exact_sum_rounded,
    exact_sum_rounded_sql,
    exact_sum_sql,
    percentage,
)
from quarry.functions.trips import (
    distance_band3,
    distance_band4,
    fare_tier,
    is_airport_trip,
    is_weekend,
    pickup_hour,
    tip_pct,
)
from quarry.operators.cleaning import (
    exclude_values,
    fill_defaults,
    filter_above,
    filter_valid_lenient,
    filter_valid_strict,
    rename_for_role,
)
from quarry.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small, lookup_left
from quarry.operators.layout import materialize
from quarry.operators.ranking import group_average, top_k, top_per_group, with_group_average
from quarry.sources.lookups import sql_over_views

UNKNOWN = "Unknown"

# How the zone lookup's columns are renamed for each role a zone plays in a trip.
PICKUP_ROLE = {"LocationID": "PULocationID", "Borough": "pickup_borough", "Zone": "pickup_zone"}
PICKUP_BOROUGH_ROLE = {"LocationID": "PULocationID", "Borough": "pickup_borough"}
DROPOFF_BOROUGH_ROLE = {"LocationID": "DOLocationID", "Borough": "dropoff_borough"}

# Boroughs left out of the per-borough trip rankings.
RANKING_EXCLUDED_BOROUGHS = (UNKNOWN, "EWR")


def enrich_trips(df: DataFrame, profile: str = "strict") -> DataFrame:
    """Add tip_pct, trip_category and pickup_hour (and, for strict, is_weekend and
    is_airport_trip) in one projection."""
    if profile not in ("strict", "lenient"):
        raise ValueError(f"unknown profile {profile!r}")
    cols = {
        "tip_pct": tip_pct(),
        "trip_category": distance_band4() if profile == "strict" else distance_band3(),
        "pickup_hour": pickup_hour(),
    }
    if profile == "strict":
        cols["is_weekend"] = is_weekend()
        cols["is_airport_trip"] = is_airport_trip()
    return df.withColumns(cols)


def with_zone(
    trips: DataFrame,
    zones: DataFrame,
    role: Mapping[str, str] = PICKUP_ROLE,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join zone attributes for one role, keeping every trip and its column order.

    The zone lookup is broadcast after a size check, so trips are never
    shuffled for the lookup and a hot pickup zone costs nothing extra.
    """
    return lookup_left(trips, rename_for_role(zones, role), role["LocationID"], max_broadcast_rows)


def enriched_strict(trips: DataFrame) -> DataFrame:
    """Strict-valid trips with the strict enrichment."""
    return enrich_trips(filter_valid_strict(trips), "strict")


def enriched_lenient(trips: DataFrame) -> DataFrame:
    """Lenient-valid trips with the lenient enrichment."""
    return enrich_trips(filter_valid_lenient(trips), "lenient")


def joined_strict(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Strict enriched trips with pickup borough and zone, before defaults (nulls kept)."""
    return with_zone(enriched_strict(trips), zones, PICKUP_ROLE)


def clean_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Strict-valid, enriched, zone-labelled trips with defaults filled.

    Missing pickup borough or zone becomes 'Unknown'; a null or NaN tip_pct becomes 0.0.
    """
    return fill_defaults(
        joined_strict(trips, zones),
        {"pickup_borough": UNKNOWN, "pickup_zone": UNKNOWN, "tip_pct": 0.0},
    )


def trip_measures(*names: str) -> list:
    """Aggregate columns by name: num_trips, total_revenue, avg_fare, avg_tip_pct, avg_distance."""
    available = {
        "num_trips": F.count(F.lit(1)).alias("num_trips"),
        "total_revenue": exact_sum_rounded("total_amount").alias("total_revenue"),
        "avg_fare": exact_mean("fare_amount").alias("avg_fare"),
        "avg_tip_pct": exact_mean("tip_pct").alias("avg_tip_pct"),
        "avg_distance": exact_mean("trip_distance").alias("avg_distance"),
    }
    return [available[n] for n in names]


ALL_MEASURES = ("num_trips", "total_revenue", "avg_fare", "avg_tip_pct", "avg_distance")


def revenue_by_category(enriched: DataFrame) -> DataFrame:
    """All five measures per trip_category, revenue descending (tips averaged unfilled)."""
    return (
        enriched.groupBy("trip_category")
        .agg(*trip_measures(*ALL_MEASURES))
        .orderBy(F.col("total_revenue").desc())
    )


def hourly_profile(enriched: DataFrame) -> DataFrame:
    """num_trips and avg_fare per pickup hour, ascending; empty hours are absent."""
    return (
        enriched.groupBy("pickup_hour")
        .agg(*trip_measures("num_trips", "avg_fare"))
        .orderBy("pickup_hour")
    )


def hourly_revenue_by_borough(clean: DataFrame) -> DataFrame:
    """Trips, revenue and average fare per (pickup_borough, pickup_hour)."""
    return (
        clean.groupBy("pickup_borough", "pickup_hour")
        .agg(*trip_measures("num_trips", "total_revenue", "avg_fare"))
        .orderBy("pickup_borough", "pickup_hour")
    )


def weekend_hourly_profile(enriched: DataFrame) -> DataFrame:
    """num_trips and avg_fare per (is_weekend, pickup_hour)."""
    return (
        enriched.groupBy("is_weekend", "pickup_hour")
        .agg(*trip_measures("num_trips", "avg_fare"))
        .orderBy("is_weekend", "pickup_hour")
    )


def revenue_by_borough(joined: DataFrame) -> DataFrame:
    """num_trips, total_revenue and avg_tip_pct per pickup borough, before defaults.

    Unmatched trips form a null-borough group. Revenue descending.
    """
    return (
        joined.groupBy("pickup_borough")
        .agg(*trip_measures("num_trips", "total_revenue", "avg_tip_pct"))
        .orderBy(F.col("total_revenue").desc())
    )


def borough_summary(clean: DataFrame) -> DataFrame:
    """All five measures per (pickup_borough, trip_category), 'Unknown' included.

    Sorted by borough, then revenue descending.
    """
    return (
        clean.groupBy("pickup_borough", "trip_category")
        .agg(*trip_measures(*ALL_MEASURES))
        .orderBy("pickup_borough", F.col("total_revenue").desc())
    )


def lenient_summary(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Lenient profile end to end: revenue, fare and tip per pickup borough and category.

    Revenue descending.
    """
    joined = with_zone(enriched_lenient(trips), zones, PICKUP_BOROUGH_ROLE)
    filled = fill_defaults(joined, {"pickup_borough": UNKNOWN, "tip_pct": 0.0})
    return (
        filled.groupBy("pickup_borough", "trip_category")
        .agg(*trip_measures("num_trips", "total_revenue", "avg_fare", "avg_tip_pct"))
        .orderBy(F.col("total_revenue").desc())
    )


# Known-borough breakdown, as a query over the `trips` and `zones` views. The
# measures are the exact sums and means of quarry.functions.measures.
KNOWN_BOROUGH_BREAKDOWN_QUERY = f"""
SELECT pickup_borough,
       trip_category,
       count(*) AS num_trips,
       {exact_sum_rounded_sql("total_amount")} AS total_revenue,
       {exact_mean_sql("fare_amount")} AS avg_fare,
       {exact_mean_sql("tip_pct")} AS avg_tip_pct
FROM trips
WHERE pickup_borough <> 'Unknown' AND fare_amount > 0
GROUP BY pickup_borough, trip_category
ORDER BY pickup_borough, total_revenue DESC
"""


def known_borough_breakdown(spark: SparkSession, clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Per known pickup borough and trip length: trips, revenue, fare and tip.

    Written as SQL over the named views `trips` and `zones` (replacing any
    temporary views of those names in the session); ordered by borough, then
    revenue descending.
    """
    return sql_over_views(spark, KNOWN_BOROUGH_BREAKDOWN_QUERY, trips=clean, zones=zones)


def filtered_revenue(clean: DataFrame, min_fare: float = 5) -> DataFrame:
    """Unrounded exact total revenue per pickup borough over fares above `min_fare`."""
    return (
        filter_above(clean, "fare_amount", min_fare)
        .groupBy("pickup_borough")
        .agg(exact_sum("total_amount").alias("total"))
    )


def filtered_revenue_sql(spark: SparkSession, clean: DataFrame, min_fare: float = 5) -> DataFrame:
    """`filtered_revenue` written as a query string over the `trips` view."""
    query = (
        f"SELECT pickup_borough, {exact_sum_sql('total_amount')} AS total "
        f"FROM trips WHERE fare_amount > {float(min_fare)!r} GROUP BY pickup_borough"
    )
    return sql_over_views(spark, query, trips=clean)


def top_trips(clean: DataFrame, k: int = 10) -> DataFrame:
    """The `k` trips with the highest total, largest first; trip_id breaks ties."""
    return top_k(clean, k, F.col("total_amount").desc(), F.col("trip_id").asc()).select(
        "tpep_pickup_datetime",
        "pickup_borough",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
    )


def busiest_hours(clean: DataFrame, k: int = 10) -> DataFrame:
    """The `k` pickup hours with the most trips, with their average fare; hour breaks ties."""
    hourly = clean.groupBy("pickup_hour").agg(*trip_measures("num_trips", "avg_fare"))
    return top_k(hourly, k, F.col("num_trips").desc(), F.col("pickup_hour").asc())


def top_trips_per_borough(
    clean: DataFrame, n: int = 5, excluded: Iterable[str] = RANKING_EXCLUDED_BOROUGHS
) -> DataFrame:
    """The `n` costliest trips per known borough (ties share a rank), beside the
    borough's average fare over all its eligible trips.

    The rank filter runs as a per-partition limit before the shuffle; the
    average is aggregated separately and broadcast back (one row per borough).
    """
    eligible = filter_above(exclude_values(clean, "pickup_borough", excluded), "fare_amount", 0)
    ranked = top_per_group(eligible, "pickup_borough", "total_amount", n, "rank_in_borough")
    averages = materialize(group_average(eligible, "pickup_borough", "fare_amount", "borough_avg_fare"))
    return (
        ranked.join(broadcast_if_small(averages), "pickup_borough", "inner")
        .select(
            "pickup_borough",
            "pickup_zone",
            "trip_distance",
            "fare_amount",
            "total_amount",
            F.col("rank_in_borough").cast("int").alias("rank_in_borough"),
            "borough_avg_fare",
        )
        .orderBy("pickup_borough", "rank_in_borough")
    )


def borough_average_fare_per_trip(clean: DataFrame) -> DataFrame:
    """Every trip with its pickup borough's exact average fare.

    Boroughs come from the size-checked zone lookup, so the per-borough
    averages are few and are broadcast back to the trips.
    """
    trips = clean.select("trip_id", "pickup_borough", "fare_amount")
    return with_group_average(trips, "pickup_borough", "fare_amount", "borough_avg_fare")


def top_zones_per_borough(clean: DataFrame, n: int = 3) -> DataFrame:
    """The `n` highest-revenue pickup zones per borough, ranked with gaps for ties."""
    zones = clean.groupBy("pickup_borough", "pickup_zone").agg(
        *trip_measures("num_trips", "total_revenue")
    )
    ranked = top_per_group(zones, "pickup_borough", "total_revenue", n, "zone_rank")
    return ranked.select(
        "pickup_borough",
        "pickup_zone",
        "num_trips",
        "total_revenue",
        F.col("zone_rank").cast("int").alias("zone_rank"),
    ).orderBy("pickup_borough", "zone_rank", "pickup_zone")


def airport_share_by_borough(clean: DataFrame) -> DataFrame:
    """Per pickup borough: trips, airport trips and their percentage."""
    counts = clean.groupBy("pickup_borough").agg(
        F.count(F.lit(1)).alias("num_trips"),
        F.count(F.when(F.col("is_airport_trip"), F.lit(1))).alias("airport_trips"),
    )
    return counts.withColumn("airport_pct", percentage("airport_trips", "num_trips")).orderBy(
        "pickup_borough"
    )


def with_fare_tier(clean: DataFrame, tier=None) -> DataFrame:
    """trip_id, fare_amount and a fare tier (the built-in rule unless `tier` is given)."""
    tier = fare_tier() if tier is None else tier
    return clean.select("trip_id", "fare_amount", tier.alias("fare_tier"))


def fare_tier_mix(clean: DataFrame) -> DataFrame:
    """Trips and revenue per (pickup_borough, fare_tier)."""
    return (
        clean.withColumn("fare_tier", fare_tier())
        .groupBy("pickup_borough", "fare_tier")
        .agg(*trip_measures("num_trips", "total_revenue"))
        .orderBy("pickup_borough", "fare_tier")
    )


def borough_flows(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per (pickup_borough, dropoff_borough).

    The zone lookup is applied a second time in the dropoff role; an unknown
    or missing dropoff zone gives 'Unknown'.
    """
    with_dropoff = fill_defaults(
        with_zone(clean, zones, DROPOFF_BOROUGH_ROLE), {"dropoff_borough": UNKNOWN}
    )
    return (
        with_dropoff.groupBy("pickup_borough", "dropoff_borough")
        .agg(*trip_measures("num_trips", "total_revenue"))
        .orderBy("pickup_borough", "dropoff_borough")
    )


def fare_pivot(
    clean: DataFrame, values: Iterable[str] = ("Short", "Medium", "Long", "Very Long")
) -> DataFrame:
    """Average fare per borough (rows, sorted) and trip length (columns).

    The trip lengths are listed, so Spark needs no extra job to discover them.
    Empty cells are null.
    """
    return (
        clean.groupBy("pickup_borough")
        .pivot("trip_category", list(values))
        .agg(exact_mean("fare_amount"))
        .orderBy("pickup_borough")
    )
