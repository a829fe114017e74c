"""Trip jobs: each reads `taxi_trips` (and `taxi_zones`) from a folder of tables.

Every job is a function (spark, data_dir) -> DataFrame. Beside most jobs is a
`*_SQL` constant: the same result restated as DuckDB SQL over the same tables,
registered as views under their table names. Tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.udfs import fare_tier_pandas, fare_tier_udf
from quarry.operators import trips as T
from quarry.operators.cleaning import (
    filter_audit,
    filter_valid_lenient,
    filter_valid_strict,
    null_profile,
    rename_for_role,
    row_count,
    strict_validity,
)
from quarry.operators.joins import count_unmatched
from quarry.operators.layout import compact, partition_profile, repartition_by_key
from quarry.operators.ranking import preview, rank_in_group
from quarry.plans.duckdb_sql import mean2, pct, round_text, sum2
from quarry.sources.files import read_table

# Every column of the trip feed, in stored order (for DuckDB's explicit lists).
TRIP_COLUMNS = (
    "trip_id, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, "
    "trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, "
    "fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, "
    "total_amount, congestion_surcharge, Airport_fee"
)


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_trips")


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zones")


def load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.clean_trips(load_trips(spark, data_dir), load_zones(spark, data_dir))


# ---------------------------------------------------------------- DuckDB stages

_STRICT = "fare_amount > 0 AND trip_distance > 0 AND total_amount > 0 AND passenger_count > 0"
_LENIENT = "fare_amount > 0 AND trip_distance > 0"
_TIP_PCT = f"{round_text('tip_amount / fare_amount * 100')} AS tip_pct"
_BAND4 = (
    "CASE WHEN trip_distance < 1 THEN 'Short' WHEN trip_distance < 5 THEN 'Medium' "
    "WHEN trip_distance < 15 THEN 'Long' ELSE 'Very Long' END AS trip_category"
)
_BAND3 = (
    "CASE WHEN trip_distance < 5 THEN 'Short' WHEN trip_distance < 15 THEN 'Medium' "
    "ELSE 'Long' END AS trip_category"
)
_HOUR = "CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour"
_WEEKEND = "dayofweek(tpep_pickup_datetime) IN (0, 6) AS is_weekend"
_AIRPORT = "(PULocationID IN (132, 138) OR DOLocationID IN (132, 138)) AS is_airport_trip"
_FARE_TIER = (
    "CASE WHEN fare_amount < 5 THEN 'Low' WHEN fare_amount < 15 THEN 'Standard' "
    "WHEN fare_amount < 30 THEN 'High' ELSE 'Premium' END"
)

# Strict-valid trips enriched, zone-joined (nulls kept) and filled, as CTEs.
_STAGES_SQL = f"""
WITH enriched AS (
  SELECT *, {_TIP_PCT}, {_BAND4}, {_HOUR}, {_WEEKEND}, {_AIRPORT}
  FROM taxi_trips WHERE {_STRICT}
), joined AS (
  SELECT e.*, z.Borough AS pickup_borough, z.Zone AS pickup_zone
  FROM enriched e LEFT JOIN taxi_zones z ON e.PULocationID = z.LocationID
), clean AS (
  SELECT * REPLACE (
    CASE WHEN tip_pct IS NULL OR isnan(tip_pct) THEN 0.0 ELSE tip_pct END AS tip_pct,
    coalesce(pickup_borough, 'Unknown') AS pickup_borough,
    coalesce(pickup_zone, 'Unknown') AS pickup_zone)
  FROM joined
)
"""


# ---------------------------------------------------------------- scans and profiles


def trip_parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip feed read from Parquet with its embedded schema, unchanged."""
    return load_trips(spark, data_dir)


TRIP_PARQUET_SCAN_SQL = "SELECT * FROM taxi_trips"


def trip_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored trip rows, repeated records included."""
    return row_count(load_trips(spark, data_dir))


TRIP_ROW_COUNT_SQL = "SELECT count(*) AS num_rows FROM taxi_trips"


def trip_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every trip column, in one row."""
    return null_profile(load_trips(spark, data_dir))


TRIP_NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"count(*) - count({c}) AS {c}" for c in TRIP_COLUMNS.split(", ")
) + " FROM taxi_trips"


def trip_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first `n` records in feed order (smallest trip ids)."""
    return preview(load_trips(spark, data_dir), n, F.col("trip_id").asc())


TRIP_PREVIEW_SQL = "SELECT * FROM taxi_trips ORDER BY trip_id LIMIT 5"


def valid_trips_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose fare, distance, total and passenger count are all positive."""
    return filter_valid_strict(load_trips(spark, data_dir))


VALID_TRIPS_STRICT_SQL = f"SELECT * FROM taxi_trips WHERE {_STRICT}"


def valid_trips_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose fare and distance are positive."""
    return filter_valid_lenient(load_trips(spark, data_dir))


VALID_TRIPS_LENIENT_SQL = f"SELECT * FROM taxi_trips WHERE {_LENIENT}"


def strict_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept and removed by the strict validity rule, in one pass."""
    return filter_audit(load_trips(spark, data_dir), strict_validity())


STRICT_FILTER_AUDIT_SQL = f"""
SELECT original_rows, valid_rows, original_rows - valid_rows AS removed_rows,
       {pct('original_rows - valid_rows', 'original_rows', 1)} AS removed_pct
FROM (SELECT count(*) AS original_rows, count(*) FILTER (WHERE {_STRICT}) AS valid_rows
      FROM taxi_trips)
"""


def enriched_trips_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict-valid trips with tip_pct, four-band trip_category, pickup_hour and flags."""
    return T.enriched_strict(load_trips(spark, data_dir))


ENRICHED_TRIPS_STRICT_SQL = _STAGES_SQL + "SELECT * FROM enriched"


def enriched_trips_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient-valid trips with tip_pct, three-band trip_category and pickup_hour."""
    return T.enriched_lenient(load_trips(spark, data_dir))


ENRICHED_TRIPS_LENIENT_SQL = (
    f"SELECT *, {_TIP_PCT}, {_BAND3}, {_HOUR} FROM taxi_trips WHERE {_LENIENT}"
)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict-valid, enriched trips with pickup borough and zone, defaults filled."""
    return load_clean(spark, data_dir)


CLEAN_TRIPS_SQL = _STAGES_SQL + "SELECT * FROM clean"


def unmatched_pickup_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict-valid trips left without a pickup borough by the zone lookup."""
    joined = T.joined_strict(load_trips(spark, data_dir), load_zones(spark, data_dir))
    return count_unmatched(joined, "pickup_borough", "null_borough_trips")


UNMATCHED_PICKUP_COUNT_SQL = (
    _STAGES_SQL + "SELECT count(*) FILTER (WHERE pickup_borough IS NULL) AS null_borough_trips FROM joined"
)


def trip_resend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct trips and resent copies per pickup borough, over all records of the feed."""
    zones = read_table(spark, data_dir, "taxi_zones")
    trips = read_table(spark, data_dir, "taxi_trips").select("trip_id", "PULocationID")
    located = T.with_zone(trips, zones).select(
        "trip_id", F.coalesce("pickup_borough", F.lit("Unknown")).alias("pickup_borough")
    )
    return located.groupBy("pickup_borough").agg(
        F.count("*").alias("num_rows"),
        F.countDistinct("trip_id").alias("distinct_trips"),
        (F.count("*") - F.countDistinct("trip_id")).alias("resent_copies"),
    )


TRIP_RESEND_PROFILE_SQL = """
SELECT coalesce(z.Borough, 'Unknown') AS pickup_borough, count(*) AS num_rows,
       count(DISTINCT t.trip_id) AS distinct_trips, count(*) - count(DISTINCT t.trip_id) AS resent_copies
FROM taxi_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY 1
"""


def pickup_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup narrowed and renamed for the pickup role."""
    return rename_for_role(load_zones(spark, data_dir), T.PICKUP_ROLE)


PICKUP_ZONE_LOOKUP_SQL = (
    "SELECT LocationID AS PULocationID, Borough AS pickup_borough, Zone AS pickup_zone FROM taxi_zones"
)


# ---------------------------------------------------------------- fare tiers


def fare_tiers_builtin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare tier of every clean trip with built-in expressions (null/NaN -> Premium)."""
    return T.with_fare_tier(load_clean(spark, data_dir))


FARE_TIERS_BUILTIN_SQL = _STAGES_SQL + f"SELECT trip_id, fare_amount, {_FARE_TIER} AS fare_tier FROM clean"


def fare_tiers_row_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare tier through a row-at-a-time Python UDF (null -> Unknown, NaN -> Premium)."""
    return T.with_fare_tier(load_clean(spark, data_dir), fare_tier_udf("fare_amount"))


FARE_TIERS_ROW_UDF_SQL = (
    _STAGES_SQL
    + f"SELECT trip_id, fare_amount, CASE WHEN fare_amount IS NULL THEN 'Unknown' ELSE {_FARE_TIER} END"
    " AS fare_tier FROM clean"
)


def fare_tiers_vectorized_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare tier through a vectorized pandas UDF (null and NaN -> Unknown)."""
    return T.with_fare_tier(load_clean(spark, data_dir), fare_tier_pandas("fare_amount"))


FARE_TIERS_VECTORIZED_UDF_SQL = (
    _STAGES_SQL
    + "SELECT trip_id, fare_amount, CASE WHEN fare_amount IS NULL OR isnan(fare_amount) THEN 'Unknown' "
    f"ELSE {_FARE_TIER} END AS fare_tier FROM clean"
)


# ---------------------------------------------------------------- reports


def revenue_by_trip_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five measures per four-band trip length over strict-valid trips, tips unfilled."""
    return T.revenue_by_category(T.enriched_strict(load_trips(spark, data_dir)))


REVENUE_BY_TRIP_CATEGORY_SQL = _STAGES_SQL + f"""
SELECT trip_category, count(*) AS num_trips, {sum2('total_amount')} AS total_revenue,
       {mean2('fare_amount')} AS avg_fare, {mean2('tip_pct')} AS avg_tip_pct,
       {mean2('trip_distance')} AS avg_distance
FROM enriched GROUP BY trip_category ORDER BY total_revenue DESC
"""


def hourly_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and average fare per pickup hour over strict-valid trips."""
    return T.hourly_profile(T.enriched_strict(load_trips(spark, data_dir)))


HOURLY_TRIP_PROFILE_SQL = _STAGES_SQL + f"""
SELECT pickup_hour, count(*) AS num_trips, {mean2('fare_amount')} AS avg_fare
FROM enriched GROUP BY pickup_hour ORDER BY pickup_hour
"""


def weekend_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and average fare per pickup hour, weekdays and weekends apart."""
    return T.weekend_hourly_profile(T.enriched_strict(load_trips(spark, data_dir)))


WEEKEND_HOURLY_PROFILE_SQL = _STAGES_SQL + f"""
SELECT is_weekend, pickup_hour, count(*) AS num_trips, {mean2('fare_amount')} AS avg_fare
FROM enriched GROUP BY is_weekend, pickup_hour
"""


def hourly_revenue_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and average fare per pickup borough and pickup hour over clean trips."""
    return T.hourly_revenue_by_borough(load_clean(spark, data_dir))


HOURLY_REVENUE_BY_BOROUGH_SQL = _STAGES_SQL + f"""
SELECT pickup_borough, pickup_hour, count(*) AS num_trips, {sum2('total_amount')} AS total_revenue,
       {mean2('fare_amount')} AS avg_fare
FROM clean GROUP BY pickup_borough, pickup_hour ORDER BY pickup_borough, pickup_hour
"""


def revenue_by_pickup_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and average tip per pickup borough before defaults (null group kept)."""
    return T.revenue_by_borough(T.joined_strict(load_trips(spark, data_dir), load_zones(spark, data_dir)))


REVENUE_BY_PICKUP_BOROUGH_SQL = _STAGES_SQL + f"""
SELECT pickup_borough, count(*) AS num_trips, {sum2('total_amount')} AS total_revenue,
       {mean2('tip_pct')} AS avg_tip_pct
FROM joined GROUP BY pickup_borough ORDER BY total_revenue DESC
"""

_SUMMARY_SQL = f"""
SELECT pickup_borough, trip_category, count(*) AS num_trips,
       {sum2('total_amount')} AS total_revenue, {mean2('fare_amount')} AS avg_fare,
       {mean2('tip_pct')} AS avg_tip_pct, {mean2('trip_distance')} AS avg_distance
FROM clean GROUP BY pickup_borough, trip_category
"""

# The flagship summary (written and read back by the borough summary job).
BOROUGH_TRIP_SUMMARY_SQL = _STAGES_SQL + _SUMMARY_SQL + " ORDER BY pickup_borough, total_revenue DESC"

# The flagship summary's rows for the 'Unknown' pickup borough.
BOROUGH_SUMMARY_READBACK_SQL = (
    _STAGES_SQL + "SELECT * FROM (" + _SUMMARY_SQL + ") WHERE pickup_borough = 'Unknown'"
)

# The flagship summary kept up to date by the streaming job.
BOROUGH_TRIP_SUMMARY_STREAM_SQL = _STAGES_SQL + _SUMMARY_SQL


def known_borough_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known borough and trip length, as SQL over the named views."""
    return T.known_borough_breakdown(spark, load_clean(spark, data_dir), load_zones(spark, data_dir))


KNOWN_BOROUGH_BREAKDOWN_SQL = _STAGES_SQL + f"""
SELECT pickup_borough, trip_category, count(*) AS num_trips,
       {sum2('total_amount')} AS total_revenue, {mean2('fare_amount')} AS avg_fare,
       {mean2('tip_pct')} AS avg_tip_pct
FROM clean WHERE pickup_borough <> 'Unknown' AND fare_amount > 0
GROUP BY pickup_borough, trip_category ORDER BY pickup_borough, total_revenue DESC
"""

# Lenient profile summary (computed by the lenient summary job).
LENIENT_BOROUGH_SUMMARY_SQL = f"""
WITH lenient AS (
  SELECT t.*, {_TIP_PCT.replace('tip_amount', 't.tip_amount').replace('fare_amount', 't.fare_amount')},
         {_BAND3}, z.Borough AS zb
  FROM taxi_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
  WHERE {_LENIENT}
), filled AS (
  SELECT coalesce(zb, 'Unknown') AS pickup_borough, trip_category, total_amount, fare_amount,
         CASE WHEN tip_pct IS NULL OR isnan(tip_pct) THEN 0.0 ELSE tip_pct END AS tip_pct
  FROM lenient
)
SELECT pickup_borough, trip_category, count(*) AS num_trips,
       {sum2('total_amount')} AS total_revenue, {mean2('fare_amount')} AS avg_fare,
       {mean2('tip_pct')} AS avg_tip_pct
FROM filled GROUP BY pickup_borough, trip_category ORDER BY total_revenue DESC
"""


def borough_revenue_fare_above_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded revenue per pickup borough over clean trips with fares above 5.

    The same result is available as a query string (`filtered_revenue_sql`);
    both forms plan to the same aggregate.
    """
    return T.filtered_revenue(load_clean(spark, data_dir), 5)


BOROUGH_REVENUE_FARE_ABOVE_5_SQL = (
    _STAGES_SQL + f"SELECT pickup_borough, {sum2('total_amount')} AS total FROM clean "
    "WHERE fare_amount > 5 GROUP BY pickup_borough"
)


def borough_revenue_fare_above_3000(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded revenue per pickup borough over outlier fares above 3000."""
    return T.filtered_revenue(load_clean(spark, data_dir), 3000)


BOROUGH_REVENUE_FARE_ABOVE_3000_SQL = (
    _STAGES_SQL + f"SELECT pickup_borough, {sum2('total_amount')} AS total FROM clean "
    "WHERE fare_amount > 3000 GROUP BY pickup_borough"
)


def busiest_pickup_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pickup hours with the most clean trips, with their average fare."""
    return T.busiest_hours(load_clean(spark, data_dir), 10)


BUSIEST_PICKUP_HOURS_SQL = _STAGES_SQL + f"""
SELECT pickup_hour, count(*) AS num_trips, {mean2('fare_amount')} AS avg_fare
FROM clean GROUP BY pickup_hour ORDER BY num_trips DESC, pickup_hour LIMIT 10
"""


def top_trips_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten clean trips with the highest total amount."""
    return T.top_trips(load_clean(spark, data_dir), 10)


TOP_TRIPS_BY_TOTAL_SQL = _STAGES_SQL + """
SELECT tpep_pickup_datetime, pickup_borough, trip_distance, fare_amount, tip_amount, total_amount
FROM clean ORDER BY total_amount DESC, trip_id LIMIT 10
"""


def top_trips_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five costliest trips per known borough, beside the borough's average fare."""
    return T.top_trips_per_borough(load_clean(spark, data_dir), 5)


TOP_TRIPS_PER_BOROUGH_SQL = _STAGES_SQL + f"""
, eligible AS (
  SELECT * FROM clean WHERE pickup_borough NOT IN ('Unknown', 'EWR') AND fare_amount > 0
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY pickup_borough ORDER BY total_amount DESC) AS INTEGER)
         AS rank_in_borough FROM eligible
), averages AS (
  SELECT pickup_borough, {mean2('fare_amount')} AS borough_avg_fare FROM eligible GROUP BY pickup_borough
)
SELECT r.pickup_borough, pickup_zone, trip_distance, fare_amount, total_amount, rank_in_borough,
       borough_avg_fare
FROM ranked r JOIN averages a ON r.pickup_borough = a.pickup_borough
WHERE rank_in_borough <= 5 ORDER BY r.pickup_borough, rank_in_borough
"""


def trip_rank_in_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean trip ranked by total amount within its pickup borough.

    Ranks come from running counts over distinct (borough, total) values, so a
    borough holding most of the trips is still spread over many tasks.
    """
    clean = load_clean(spark, data_dir).select("trip_id", "pickup_borough", "total_amount")
    return rank_in_group(clean, "pickup_borough", "total_amount", "rank_in_borough")


TRIP_RANK_IN_BOROUGH_SQL = _STAGES_SQL + """
SELECT trip_id, pickup_borough, total_amount,
       CAST(rank() OVER (PARTITION BY pickup_borough ORDER BY total_amount DESC) AS INTEGER)
       AS rank_in_borough
FROM clean
"""


def borough_average_fare_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean trip beside its pickup borough's average fare."""
    return T.borough_average_fare_per_trip(load_clean(spark, data_dir))


BOROUGH_AVERAGE_FARE_PER_TRIP_SQL = _STAGES_SQL + f"""
SELECT c.trip_id, c.pickup_borough, c.fare_amount, a.borough_avg_fare
FROM clean c JOIN (SELECT pickup_borough, {mean2('fare_amount')} AS borough_avg_fare
                   FROM clean GROUP BY pickup_borough) a ON c.pickup_borough = a.pickup_borough
"""


def top_zones_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest-revenue pickup zones per borough, ranked with gaps for ties."""
    return T.top_zones_per_borough(load_clean(spark, data_dir), 3)


TOP_ZONES_PER_BOROUGH_SQL = _STAGES_SQL + f"""
, zones AS (
  SELECT pickup_borough, pickup_zone, count(*) AS num_trips, {sum2('total_amount')} AS total_revenue
  FROM clean GROUP BY pickup_borough, pickup_zone
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY pickup_borough ORDER BY total_revenue DESC) AS INTEGER)
         AS zone_rank FROM zones
)
SELECT * FROM ranked WHERE zone_rank <= 3
"""


def airport_trips_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clean trips touching an airport zone, per pickup borough."""
    return T.airport_share_by_borough(load_clean(spark, data_dir))


AIRPORT_TRIPS_BY_BOROUGH_SQL = _STAGES_SQL + f"""
SELECT pickup_borough, num_trips, airport_trips, {pct('airport_trips', 'num_trips')} AS airport_pct
FROM (SELECT pickup_borough, count(*) AS num_trips,
             count(*) FILTER (WHERE is_airport_trip) AS airport_trips
      FROM clean GROUP BY pickup_borough)
"""


def fare_tier_mix_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup borough and fare tier."""
    return T.fare_tier_mix(load_clean(spark, data_dir))


FARE_TIER_MIX_BY_BOROUGH_SQL = _STAGES_SQL + f"""
SELECT pickup_borough, {_FARE_TIER} AS fare_tier, count(*) AS num_trips,
       {sum2('total_amount')} AS total_revenue
FROM clean GROUP BY ALL
"""


def borough_flow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue between each pickup and dropoff borough."""
    zones = load_zones(spark, data_dir)
    return T.borough_flows(T.clean_trips(load_trips(spark, data_dir), zones), zones)


BOROUGH_FLOW_COUNTS_SQL = _STAGES_SQL + f"""
SELECT c.pickup_borough, coalesce(z.Borough, 'Unknown') AS dropoff_borough, count(*) AS num_trips,
       {sum2('c.total_amount')} AS total_revenue
FROM clean c LEFT JOIN taxi_zones z ON c.DOLocationID = z.LocationID
GROUP BY ALL
"""


def borough_fare_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average fare with boroughs as rows and the four trip lengths as columns."""
    return T.fare_pivot(load_clean(spark, data_dir))


BOROUGH_FARE_PIVOT_SQL = _STAGES_SQL + ", ".join(
    [f"SELECT pickup_borough"]
    + [
        f"{mean2(f'CASE WHEN trip_category = {label!r} THEN fare_amount END')} AS \"{label}\""
        for label in ("Short", "Medium", "Long", "Very Long")
    ]
) + " FROM clean GROUP BY pickup_borough ORDER BY pickup_borough"


# ---------------------------------------------------------------- layout


def clean_trips_by_borough_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips hash-partitioned by pickup borough into 50 partitions."""
    return repartition_by_key(load_clean(spark, data_dir), 50, "pickup_borough")


def clean_trips_compacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips merged down to at most four partitions without a shuffle."""
    return compact(load_clean(spark, data_dir), 4)


def trip_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per non-empty partition of clean trips, to expose skew."""
    return partition_profile(load_clean(spark, data_dir))
