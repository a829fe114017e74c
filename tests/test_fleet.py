"""Fleet reports: DuckDB comparisons and made-up trips with overlaps, copies and odd dates."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from helpers import duck, duck_rows, spark_rows, sql_pairs
from quarry.operators import fares, fleet, layout
from quarry.plans import fleet as jobs
from quarry.sources.schemas import TRIP_SCHEMA


# Trips below are made up for the tests.
def trips_of(spark, *trips):
    rows = []
    for values in trips:
        row = dict.fromkeys(TRIP_SCHEMA.fieldNames())
        row |= dict(PULocationID=1, DOLocationID=2, fare_amount=10.0, trip_distance=1.0, total_amount=12.0, passenger_count=1.0)
        row |= dict(tpep_pickup_datetime=datetime(2024, 1, 1, 9), tpep_dropoff_datetime=datetime(2024, 1, 1, 10))
        rows.append(tuple((row | values).values()))
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def ride(trip_id, start, end, **more):
    return {"trip_id": trip_id, "tpep_pickup_datetime": start, "tpep_dropoff_datetime": end, **more}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name, job, sql", [p for p in sql_pairs(jobs) if p[0] != "trip_feed_intake"])
def test_jobs_match_duckdb(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert spark_rows(job(spark, data_dir)) == duck_rows(duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_feed_intake_stores_each_trip_once(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    con, stored = duck(data_dir), f"{tmp_path}/accepted"
    for _ in range(2):
        tally = jobs.trip_feed_intake(spark, data_dir, stored, f"{tmp_path}/rejected")
        assert spark_rows(tally) == duck_rows(con, jobs.TRIP_FEED_INTAKE_SQL)
        feed = spark.read.parquet(f"{data_dir}/taxi_trips.parquet").schema
        kept = fleet.accepted_trips(spark, stored, feed).read()
        totals = tally.selectExpr("sum(accepted_trips)", "sum(rejected_trips)").first()
        assert kept.count() == kept.select("trip_id").distinct().count() == totals[0]
        assert fleet.rejected_trips(spark, f"{tmp_path}/rejected", feed).read().count() == totals[1]


def test_feed_intake_names_every_failed_column(spark, tmp_path):
    bad = {"trip_id": 1, "fare_amount": -1.0, "passenger_count": None}
    trips = trips_of(spark, bad, bad, {"trip_id": 2, "total_amount": float("nan")})
    tally = fleet.take_in_feed(trips, f"{tmp_path}/a", f"{tmp_path}/r").first()
    assert (tally.num_rows, tally.resent_rows, tally.accepted_trips, tally.rejected_trips) == (3, 1, 1, 1)
    assert tally.accepted_revenue != tally.accepted_revenue
    rejected = fleet.rejected_trips(spark, f"{tmp_path}/r", TRIP_SCHEMA).read()
    assert rejected.first().failed_columns == ["fare_amount", "passenger_count"]


def test_a_failed_intake_leaves_the_earlier_trips(spark, tmp_path):
    fleet.take_in_feed(trips_of(spark, {"trip_id": 1}), f"{tmp_path}/a", f"{tmp_path}/r")
    broken = trips_of(spark, {"trip_id": 2}, {"trip_id": 3}).withColumn(
        "extra", F.when(F.col("trip_id") == 3, F.raise_error(F.lit("disk full")).cast("double")).otherwise(0.0)
    )
    with pytest.raises(Exception, match="disk full"):
        fleet.take_in_feed(broken, f"{tmp_path}/a", f"{tmp_path}/r")
    assert [r.trip_id for r in fleet.accepted_trips(spark, f"{tmp_path}/a", TRIP_SCHEMA).read().collect()] == [1]


def test_rides_pair_off_within_ten_minutes(spark):
    def leave(trip_id, minute, **more):
        start = datetime(2024, 1, 1, 23, 50) + timedelta(minutes=minute)
        return ride(trip_id, start, start, **more)

    trips = [leave(i, minute) for i, minute in enumerate([0, 10, 20, 31, 50])]  # runs of three, one and one
    trips += [leave(4, 50), leave(6, 0, passenger_count=3.0), leave(7, 0, DOLocationID=9), leave(8, 5, DOLocationID=9)]
    got = [tuple(r) for r in fleet.shared_rides(trips_of(spark, *trips)).collect()]
    assert got == [(1, 7, 2, 28.57)]


def test_fares_are_estimated_well_before_the_trip(spark, sf001, tmp_path):
    found = jobs.trip_fare_estimates(spark, sf001, f"{tmp_path}/model").toPandas()
    typical = duck(sf001).sql("SELECT median(fare_amount) FROM taxi_trips WHERE fare_amount > 0 AND trip_distance > 0").fetchall()[0][0]
    error, plain = (found.estimated_fare - found.fare_amount).abs().median(), (typical - found.fare_amount).abs().median()
    assert len(found) > 5000 and found.estimated_fare.between(0, 1e6).all() and error <= 0.5 * plain
    model = PipelineModel.load(f"{tmp_path}/model")
    new = trips_of(spark, {"trip_id": 1, "PULocationID": 999, "DOLocationID": None, "passenger_count": None})
    assert 3 < fares.estimate_fares(new, model).first().estimated_fare < 30


def test_peak_counts_trips_carried_over_midnight(spark):
    evening, night, morning = datetime(2024, 1, 1, 23), datetime(2024, 1, 2, 1), datetime(2024, 1, 2, 8)
    rides = [
        ride(1, evening, night), ride(1, evening, night), ride(2, evening, night),
        ride(3, night, morning),  # starts as the others end
        ride(4, morning, morning),  # never under way
        ride(5, datetime(2024, 1, 5, 9), datetime(2024, 1, 6, 9)),  # no trip starts on the 6th
    ]
    got = [tuple(r) for r in fleet.fleet_peak_by_day(trips_of(spark, *rides)).orderBy("service_date").collect()]
    assert got == [
        (date(2024, 1, 1), 2, evening),
        (date(2024, 1, 2), 2, datetime(2024, 1, 2)),
        (date(2024, 1, 5), 1, datetime(2024, 1, 5, 9)),
    ]


def test_copies_are_dropped_by_more_tasks_for_more_trips(spark, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_PARTITION", 10)
    trips = trips_of(spark, *[{"trip_id": i % 90} for i in range(100)])
    found = fleet.distinct_trips(trips)
    assert found.rdd.getNumPartitions() == 10
    assert sorted(r.trip_id for r in found.collect()) == list(range(90))


def test_a_fare_at_the_limit_is_no_outlier(spark):
    fares = [10.0, 10.0, 10.2, 10.2, 10.5, 10.51]
    trips = [{"trip_id": i, "fare_amount": fare} for i, fare in enumerate(fares)]
    # Quartiles 10.05 and 10.425: the upper limit is 10.9875.
    trips += [{"trip_id": 10, "fare_amount": 99.0}, {"trip_id": 10, "fare_amount": 99.0}]
    got = fleet.route_fare_outliers(trips_of(spark, *trips)).collect()
    assert [(r.trip_id, r.route_trips, r.route_median_fare) for r in got] == [(10, 7, 10.2)]


def test_empty_feed(spark, tmp_path):
    none = trips_of(spark, {}).limit(0)
    for report in (fleet.shared_rides, fleet.zone_taxi_balance, fleet.fleet_peak_by_day, fleet.route_fare_outliers):
        assert report(none).collect() == []
    assert fleet.take_in_feed(none, f"{tmp_path}/a", f"{tmp_path}/r").collect() == []
