"""Jobs over `events`: each reads the table from a folder of tables.

The `*_SQL` constants restate the results in DuckDB SQL over the same tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import activity
from quarry.operators.records import typed_fields
from quarry.sources.files import read_table

USER_SESSIONS_SQL = """
WITH e AS (SELECT user_id, ts, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS before
           FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
runs AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR ts - before > INTERVAL 30 MINUTES)
                   OVER (PARTITION BY user_id ORDER BY ts) AS run FROM e)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS num_events FROM runs GROUP BY user_id, run
"""


def purchase_last_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last error that each buyer met before a purchase."""
    return activity.last_errors_before(read_table(spark, data_dir, "events"))


PURCHASE_LAST_ERRORS_SQL = """
WITH errors AS (
  SELECT user_id, ts, max(event_id) AS last_error_id FROM events
  WHERE event_type = 'error' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
)
SELECT p.event_id, p.user_id, p.ts, p.value, errors.last_error_id, errors.ts AS last_error_ts
FROM (SELECT * FROM events WHERE event_type = 'purchase') p
ASOF LEFT JOIN errors ON p.user_id = errors.user_id AND p.ts > errors.ts
"""


def signup_conversion_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many signups of each day lead to a view, a click and a purchase within a week."""
    found = activity.conversion_by_day(read_table(spark, data_dir, "events"), ["signup", "view", "click", "purchase"], days=7)
    return found.toDF("signup_date", "signups", "viewed", "clicked", "purchased")


SIGNUP_CONVERSION_BY_DAY_SQL = """
WITH e AS (SELECT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT row_number() OVER () AS attempt, user_id, ts FROM e WHERE event_type = 'signup'),
v AS (SELECT s.*, e.ts AS view_ts FROM s ASOF LEFT JOIN (SELECT * FROM e WHERE event_type = 'view') e
      ON s.user_id = e.user_id AND s.ts < e.ts),
c AS (SELECT v.*, e.ts AS click_ts FROM v ASOF LEFT JOIN (SELECT * FROM e WHERE event_type = 'click') e
      ON v.user_id = e.user_id AND v.view_ts < e.ts),
p AS (SELECT c.*, e.ts AS buy_ts FROM c ASOF LEFT JOIN (SELECT * FROM e WHERE event_type = 'purchase') e
      ON c.user_id = e.user_id AND c.click_ts < e.ts)
SELECT CAST(ts AS DATE) AS signup_date, count(*) AS signups,
       count(*) FILTER (WHERE view_ts <= ts + INTERVAL 7 DAYS) AS viewed,
       count(*) FILTER (WHERE click_ts <= ts + INTERVAL 7 DAYS) AS clicked,
       count(*) FILTER (WHERE buy_ts <= ts + INTERVAL 7 DAYS) AS purchased
FROM p GROUP BY 1
"""


def active_users_by_day(spark: SparkSession, data_dir: str, summaries_path: str) -> DataFrame:
    """About how many users were active in the day, week and month up to each date, from stored daily summaries."""
    return activity.active_users(activity.store_daily_users(read_table(spark, data_dir, "events"), summaries_path).read())


def event_typed_props(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with the number k of its JSON properties, or with what is wrong with them."""
    return typed_fields(read_table(spark, data_dir, "events"), "props", {"k": "bigint"})


EVENT_TYPED_PROPS_SQL = """
SELECT * EXCLUDE (props, kind), CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN CAST(props ->> '$.k' AS BIGINT) END AS k,
       CASE WHEN props IS NULL THEN 'missing' WHEN NOT json_valid(props) THEN 'unreadable'
            WHEN kind IS NULL OR kind NOT IN ('BIGINT', 'UBIGINT') THEN 'k' END AS fault
FROM (SELECT *, CASE WHEN json_valid(props) THEN json_type(props, '$.k') END AS kind FROM events)
"""
