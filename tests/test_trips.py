"""Trip pipeline: stage semantics on hand-built rows, plans, and DuckDB comparisons."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from helpers import duck, duck_rows, plan_text, spark_rows, sql_pairs
from quarry.operators import trips as T
from quarry.plans import trips as jobs
from quarry.sources.schemas import TRIP_SCHEMA


# Trips and zones below are made up for the tests.
def _trip(trip_id, pu, do=1, fare=10.0, dist=2.0, tip=1.0, total=None, pax=1.0, hour=10):
    values = dict.fromkeys(TRIP_SCHEMA.fieldNames())
    values.update(
        trip_id=trip_id, VendorID=1, tpep_pickup_datetime=datetime(2024, 1, 8, hour),
        tpep_dropoff_datetime=datetime(2024, 1, 8, hour, 30), passenger_count=pax, trip_distance=dist,
        PULocationID=pu, DOLocationID=do, payment_type=1, fare_amount=fare, tip_amount=tip,
        total_amount=total if total is not None else fare + (tip or 0.0),
    )
    return tuple(values[c] for c in TRIP_SCHEMA.fieldNames())


@pytest.fixture
def zones(spark):
    return spark.createDataFrame(
        [(1, "North", "A", "x"), (2, None, "B", "x"), (3, "EWR", "C", "x"), (4, "Unknown", "NV", None)],
        "LocationID int, Borough string, Zone string, service_zone string",
    )


def test_tip_average_depends_on_the_stage(spark, zones):
    # One borough: tip_pct 20 and a null tip. Before filling, the mean skips the null;
    # after filling, the null counts as 0.
    trips = spark.createDataFrame([_trip(1, 1, tip=2.0), _trip(2, 1, tip=None)], TRIP_SCHEMA)
    before = T.revenue_by_borough(T.joined_strict(trips, zones)).first()
    after = T.borough_summary(T.clean_trips(trips, zones)).first()
    assert before.avg_tip_pct == 20.0 and after.avg_tip_pct == 10.0


def test_unmatched_and_null_borough_both_count(spark, zones):
    trips = spark.createDataFrame([_trip(1, 99), _trip(2, 2), _trip(3, 1), _trip(4, 4)], TRIP_SCHEMA)
    joined = T.joined_strict(trips, zones)
    assert joined.count() == 4
    assert joined.where(F.col("pickup_borough").isNull()).count() == 2
    clean = {r.trip_id: (r.pickup_borough, r.pickup_zone) for r in T.clean_trips(trips, zones).collect()}
    assert clean == {1: ("Unknown", "Unknown"), 2: ("Unknown", "B"), 3: ("North", "A"), 4: ("Unknown", "NV")}


def test_top_trips_per_borough_keeps_ties_and_averages_all(spark, zones):
    totals = [9, 8, 7, 6, 5, 5, 4]
    trips = spark.createDataFrame(
        [_trip(i, 1, fare=float(t), tip=0.0) for i, t in enumerate(totals)] + [_trip(50, 3, fare=50.0)],
        TRIP_SCHEMA,
    )
    got = T.top_trips_per_borough(T.clean_trips(trips, zones), 5).collect()
    assert [r.rank_in_borough for r in got] == [1, 2, 3, 4, 5, 5]
    assert {r.pickup_borough for r in got} == {"North"}
    assert got[0].borough_avg_fare == round(sum(totals) / 7, 2)


def test_three_mile_trip_band_depends_on_profile(spark):
    trips = spark.createDataFrame([_trip(1, 1, dist=3.0)], TRIP_SCHEMA)
    assert T.enriched_strict(trips).first().trip_category == "Medium"
    assert T.enriched_lenient(trips).first().trip_category == "Short"


def test_rank_in_borough_matches_a_window_rank_with_a_hot_group(spark, zones):
    # Most trips share one borough and many share a total, to exercise buckets and ties.
    rows = [_trip(i, 1 if i % 10 else 3, fare=float(i % 37), tip=0.5) for i in range(1, 400)]
    clean = T.clean_trips(spark.createDataFrame(rows, TRIP_SCHEMA), zones)
    from quarry.operators.ranking import rank_in_group
    from pyspark.sql import Window

    got = rank_in_group(clean, "pickup_borough", "total_amount", "r", buckets=8)
    brute = clean.withColumn(
        "r", F.rank().over(Window.partitionBy("pickup_borough").orderBy(F.col("total_amount").desc()))
    )
    cols = ["trip_id", "pickup_borough", "total_amount", "r"]
    assert sorted(got.select(cols).collect()) == sorted(brute.select(cols).collect())


def test_zone_lookup_is_broadcast_without_shuffling_trips(spark, sf001):
    plan = plan_text(jobs.clean_trips(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_top_trips_per_borough_limits_before_the_shuffle(spark, sf001):
    plan = plan_text(jobs.top_trips_per_borough(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_filters_reach_the_parquet_scan(spark, sf001):
    plan = plan_text(jobs.valid_trips_strict(spark, sf001))
    assert "PushedFilters: [IsNotNull(fare_amount)" in plan and "GreaterThan(fare_amount,0.0)" in plan
    narrow = plan_text(jobs.hourly_trip_profile(spark, sf001))
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,passenger_count:double,trip_distance" in narrow
    assert "VendorID" not in narrow


def test_query_string_and_method_calls_agree(spark, sf001):
    clean = jobs.load_clean(spark, sf001)
    assert spark_rows(T.filtered_revenue(clean, 5)) == spark_rows(T.filtered_revenue_sql(spark, clean, 5))


def test_busiest_hours_and_top_trips_are_ordered(spark, sf001):
    hours = jobs.busiest_pickup_hours(spark, sf001).collect()
    assert len(hours) == 10 and [h.num_trips for h in hours] == sorted((h.num_trips for h in hours), reverse=True)
    top = jobs.top_trips_by_total(spark, sf001).collect()
    assert [t.total_amount for t in top] == sorted((t.total_amount for t in top), reverse=True)


def test_fare_tier_udfs_agree_with_builtin_on_clean_trips(spark, sf001):
    builtin = spark_rows(jobs.fare_tiers_builtin(spark, sf001))
    assert spark_rows(jobs.fare_tiers_row_udf(spark, sf001)) == builtin
    assert spark_rows(jobs.fare_tiers_vectorized_udf(spark, sf001)) == builtin


def test_udf_plans_evaluate_python(spark, sf001):
    row_plan = plan_text(jobs.fare_tiers_row_udf(spark, sf001))
    batch_plan = plan_text(jobs.fare_tiers_vectorized_udf(spark, sf001))
    assert "BatchEvalPython" in row_plan and "ArrowEvalPython" in batch_plan


@pytest.mark.parametrize("name,job,sql", sql_pairs(jobs), ids=lambda v: v if isinstance(v, str) and len(v) < 60 else "")
def test_trip_jobs_match_duckdb(spark, sf001, name, job, sql):
    assert spark_rows(job(spark, sf001)) == duck_rows(duck(sf001), sql)


@pytest.mark.parametrize("name", ["clean_trips", "borough_flow_counts", "top_trips_per_borough", "trip_rank_in_borough"])
def test_trip_jobs_match_duckdb_on_odd_rows(spark, odd_dir, name):
    job, sql = getattr(jobs, name), getattr(jobs, name.upper() + "_SQL")
    assert spark_rows(job(spark, odd_dir)) == duck_rows(duck(odd_dir), sql)


def test_running_total_windows_are_split_by_value_bucket(spark):
    from quarry.operators.ranking import running_totals

    df = spark.createDataFrame([("hot", float(i), 1) for i in range(100)], "g string, v double, n long")
    specs = [line for line in plan_text(running_totals(df, ["g"], "v", ["n"])).splitlines() if "windowspecdefinition" in line]
    assert specs
    # The in-bucket sums partition by (group, bucket); only the small bucket totals window by group alone.
    assert any("windowspecdefinition(g#" in s.replace(" ", "") and "__bucket" in s.split("windowspecdefinition")[1].split(",")[1] for s in specs)
