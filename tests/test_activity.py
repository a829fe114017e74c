"""Event reports: DuckDB comparisons, and made-up events with ties, gaps and busy users."""

from datetime import datetime, timedelta

import pytest

from helpers import duck, duck_rows, spark_rows, sql_pairs
from quarry.operators import activity
from quarry.plans import activity as jobs
from quarry.sources.schemas import EVENT_SCHEMA
from quarry.streaming.sessions import read_sessions, user_sessions_stream

START = datetime(2024, 1, 1)


# Events below are made up for the tests.
def events_of(spark, *events):
    rows = [(i, START + timedelta(hours=hours), user, kind, 1.0, None) for i, (user, kind, hours) in enumerate(events)]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name, job, sql", sql_pairs(jobs))
def test_jobs_match_duckdb(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert spark_rows(job(spark, data_dir)) == duck_rows(duck(data_dir), sql)


def test_errors_count_only_before_the_purchase(spark):
    events = events_of(
        spark, (1, "error", 1), (1, "error", 1), (1, "error", 80), (1, "purchase", 80), (1, "purchase", 500), (2, "purchase", 3)
    )
    found = {r.event_id: r.last_error_id for r in activity.last_errors_before(events).collect()}
    assert found == {3: 1, 4: 2, 5: None}


def test_steps_must_follow_each_other_within_the_time(spark):
    week = 7 * 24
    events = events_of(
        spark,
        (1, "signup", 0), (1, "view", 0), (1, "click", 1), (1, "purchase", 2),  # the view comes at the very instant
        (2, "signup", 0), (2, "view", 1), (2, "click", 2), (2, "purchase", week),
        (3, "signup", 0), (3, "view", 1), (3, "click", 2), (3, "purchase", week + 0.01),
        (4, "signup", 0), (4, "click", 1), (4, "view", 2), (4, "purchase", 3),
    )
    found = activity.conversion_by_day(events, ["signup", "view", "click", "purchase"]).collect()
    assert [tuple(r)[1:] for r in found] == [(4, 3, 2, 1)]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_active_users_are_close_to_the_exact_numbers(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    exact = duck(data_dir).sql("""
        WITH e AS (SELECT DISTINCT CAST(ts AS DATE) AS d, user_id FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL)
        SELECT a.d, count(DISTINCT b.user_id) FILTER (WHERE b.d = a.d), count(DISTINCT b.user_id) FILTER (WHERE a.d - b.d < 7),
               count(DISTINCT b.user_id)
        FROM (SELECT DISTINCT d FROM e) a JOIN e b ON a.d - b.d BETWEEN 0 AND 29 GROUP BY 1""").fetchall()
    for _ in range(2):  # the same events again change nothing
        found = {r[0]: tuple(r)[1:] for r in jobs.active_users_by_day(spark, data_dir, f"{tmp_path}/users").collect()}
        assert len(found) == len(exact)
        for day, *counts in exact:
            assert all(abs(a - b) <= max(1, 0.05 * b) for a, b in zip(found[day], counts))


def test_later_days_add_to_the_stored_summaries(spark, tmp_path):
    first, second = events_of(spark, (1, "view", 0), (2, "view", 1)), events_of(spark, (2, "view", 2), (3, "view", 30))
    activity.store_daily_users(first, f"{tmp_path}/users")
    daily = activity.store_daily_users(second, f"{tmp_path}/users").read()
    assert [tuple(r)[1:] for r in activity.active_users(daily, (1, 7)).orderBy("active_date").collect()] == [(2, 2), (1, 3)]


def test_late_events_join_visits_after_a_restart(spark, tmp_path):
    def arrive(*events):
        events_of(spark, *events).write.mode("append").parquet(f"{tmp_path}/in")
        query = user_sessions_stream(spark, f"{tmp_path}/in", f"{tmp_path}/visits", f"{tmp_path}/progress")
        query.awaitTermination()
        rows = read_sessions(spark, f"{tmp_path}/visits").orderBy("user_id", "session_start").collect()
        return [(r.user_id, (r.session_start - START).total_seconds() / 3600, (r.session_end - START).total_seconds() / 3600, r.num_events) for r in rows]

    # A visit over midnight, and two visits forty minutes apart.
    assert arrive((1, "view", 23.8), (1, "view", 24.2), (2, "view", 1), (2, "view", 1.7)) == [(1, 23.8, 24.2, 2), (2, 1, 1, 1), (2, 1.7, 1.7, 1)]
    assert arrive((1, "view", 24.5), (3, "view", 900)) == [(1, 23.8, 24.5, 3), (2, 1, 1, 1), (2, 1.7, 1.7, 1), (3, 900, 900, 1)]
    assert arrive((2, "view", 1.3)) == [(1, 23.8, 24.5, 3), (2, 1, 1.7, 3), (3, 900, 900, 1)]


def test_no_events(spark, tmp_path):
    none = events_of(spark, (1, "view", 0)).limit(0)
    assert activity.last_errors_before(none).count() == activity.conversion_by_day(none, ["a", "b"]).count() == 0
    assert activity.active_users(activity.store_daily_users(none, f"{tmp_path}/users").read()).count() == 0
