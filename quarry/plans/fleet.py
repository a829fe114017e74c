"""Fleet jobs: each reads `taxi_trips` (and `taxi_zones`) from a folder of tables.

The `*_SQL` constants restate the results in DuckDB SQL over the same tables, for tests.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import fares, fleet
from quarry.operators.models import train_test_split
from quarry.plans.duckdb_sql import pct, sum2
from quarry.sources.files import read_table

_VALID = "fare_amount > 0 AND trip_distance > 0 AND total_amount > 0 AND passenger_count > 0"
_TRIPS_CTE = f"WITH trips AS (SELECT DISTINCT ON (trip_id) * FROM taxi_trips WHERE {_VALID})"


def zone_lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones that leave trips without a borough, to repair the zone lookup."""
    return fleet.zone_lookup_gaps(read_table(spark, data_dir, "taxi_trips"), read_table(spark, data_dir, "taxi_zones"))


ZONE_LOOKUP_GAPS_SQL = f"""
SELECT PULocationID, LocationID IS NOT NULL AS in_lookup, count(*) AS num_trips, {sum2('total_amount')} AS total_revenue
FROM taxi_trips LEFT JOIN taxi_zones ON PULocationID = LocationID
WHERE {_VALID} AND Borough IS NULL GROUP BY ALL
"""


def zone_taxi_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where taxis pile up or run short: the balance of every zone, hour by hour."""
    return fleet.zone_taxi_balance(read_table(spark, data_dir, "taxi_trips"))


ZONE_TAXI_BALANCE_SQL = _TRIPS_CTE + """
, moves AS (
  SELECT PULocationID AS zone_id, date_trunc('hour', tpep_pickup_datetime) AS hour_start, 1 AS p, 0 AS d FROM trips
  UNION ALL
  SELECT DOLocationID, date_trunc('hour', tpep_dropoff_datetime), 0, 1 FROM trips WHERE DOLocationID IS NOT NULL
), hours AS (SELECT zone_id, hour_start, sum(p) AS pickups, sum(d) AS dropoffs FROM moves GROUP BY ALL)
SELECT *, sum(dropoffs - pickups) OVER (PARTITION BY zone_id ORDER BY hour_start) AS balance FROM hours
"""


def fleet_peak_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many taxis are needed at once: each day's most trips under way, and when."""
    return fleet.fleet_peak_by_day(read_table(spark, data_dir, "taxi_trips"))


FLEET_PEAK_BY_DAY_SQL = _TRIPS_CTE + """
, runs AS (
  SELECT tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime
), instants AS (SELECT a AS t FROM runs UNION SELECT CAST(CAST(a AS DATE) AS TIMESTAMP) FROM runs),
starts AS (SELECT a, sum(count(*)) OVER (ORDER BY a) AS n FROM runs GROUP BY a),
ends AS (SELECT b, sum(count(*)) OVER (ORDER BY b) AS n FROM runs GROUP BY b),
under_way AS (
  SELECT t, coalesce(starts.n, 0) - coalesce(ends.n, 0) AS n
  FROM instants ASOF LEFT JOIN starts ON t >= a ASOF LEFT JOIN ends ON t >= b
)
SELECT CAST(t AS DATE) AS service_date, max(n) AS peak_trips, arg_min(t, (-n, t)) AS peak_at FROM under_way GROUP BY 1
"""


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a fare far from what their route usually costs: meter faults and overcharging."""
    return fleet.route_fare_outliers(read_table(spark, data_dir, "taxi_trips"))


ROUTE_FARE_OUTLIERS_SQL = _TRIPS_CTE + """
, fares AS (
  SELECT *, round(fare_amount * 100) AS cents FROM trips WHERE DOLocationID IS NOT NULL AND NOT isnan(fare_amount)
), routes AS (
  SELECT PULocationID, DOLocationID, count(*) AS n, quantile_cont(cents, 0.25) AS q1,
         quantile_cont(cents, 0.5) AS q2, quantile_cont(cents, 0.75) AS q3
  FROM fares GROUP BY ALL
)
SELECT trip_id, PULocationID, DOLocationID, fare_amount, n AS route_trips, q2 / 100 AS route_median_fare
FROM fares JOIN routes USING (PULocationID, DOLocationID)
WHERE cents < q1 - 1.5 * (q3 - q1) OR cents > q3 + 1.5 * (q3 - q1)
"""


def trip_feed_intake(spark: SparkSession, data_dir: str, accepted_path: str, rejected_path: str) -> DataFrame:
    """Store the feed's trips by pickup date, set invalid ones aside, and tally each day."""
    return fleet.take_in_feed(read_table(spark, data_dir, "taxi_trips"), accepted_path, rejected_path)


TRIP_FEED_INTAKE_SQL = f"""
WITH trips AS (
  SELECT *, coalesce({_VALID}, false) AS valid, row_number() OVER (PARTITION BY trip_id) AS copy FROM taxi_trips
)
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS num_rows,
       count(*) FILTER (WHERE copy > 1) AS resent_rows,
       count(*) FILTER (WHERE copy = 1 AND valid) AS accepted_trips,
       count(*) FILTER (WHERE copy = 1 AND NOT valid) AS rejected_trips,
       coalesce(CAST(sum(CAST(round(total_amount * 100) AS HUGEINT)) FILTER (WHERE copy = 1 AND valid) AS DOUBLE) / 100, 0)
         AS accepted_revenue
FROM trips GROUP BY 1
"""


def shared_ride_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many trips of each zone sharing could save: two parties to one zone within ten minutes."""
    return fleet.shared_rides(read_table(spark, data_dir, "taxi_trips"))


SHARED_RIDE_POTENTIAL_SQL = _TRIPS_CTE + f"""
, rides AS (
  SELECT PULocationID, DOLocationID, tpep_pickup_datetime AS t,
         lag(t) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY t) AS before
  FROM trips WHERE passenger_count <= 2 AND DOLocationID IS NOT NULL
), runs AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR t - before > INTERVAL 10 MINUTES)
            OVER (PARTITION BY PULocationID, DOLocationID ORDER BY t) AS run FROM rides
), lengths AS (SELECT PULocationID, DOLocationID, run, count(*) AS n FROM runs GROUP BY ALL),
zones AS (SELECT PULocationID, sum(n) AS num_trips, sum(n // 2) AS shared_pairs FROM lengths GROUP BY 1)
SELECT *, {pct('shared_pairs', 'num_trips')} AS saved_pct FROM zones
"""


def trip_fare_estimates(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """What the held-out trips should have cost, by a model that is learned from the others and saved."""
    trips = read_table(spark, data_dir, "taxi_trips").where(~F.isnan("fare_amount"))
    trips = fleet.distinct_trips(trips, "fare_amount", *fares.FARE_COLUMNS)
    train, test = train_test_split(trips, key="trip_id")
    fares.fit_fare_model(train).write().overwrite().save(model_path)
    estimated = fares.estimate_fares(test, PipelineModel.load(model_path))
    return estimated.select("trip_id", "fare_amount", "estimated_fare")
