"""Queries on how the audience returns, over both logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsewatch.functions import HISTORY_START, resolve_as_of, to_datetime
from pulsewatch.operators import engagement
from pulsewatch.plans.common import load_activity

_ACTIVE_DAYS = """
rows AS (SELECT 'feed' AS service, user_id, CAST(time AS DATE) AS day FROM feed_actions
         UNION ALL SELECT 'msg', user_id, CAST(time AS DATE) FROM message_actions),
known AS (SELECT * FROM rows WHERE user_id IS NOT NULL AND day < DATE '2026-12-31'),
act AS (SELECT DISTINCT * FROM (SELECT * FROM known UNION ALL SELECT 'app', user_id, day FROM known)),
services AS (SELECT unnest(['feed', 'msg', 'app']) AS service)
"""

ACTIVE_USERS_ROLLING_SQL = f"""
WITH {_ACTIVE_DAYS},
days AS (SELECT CAST(unnest(generate_series(DATE '2026-11-19', DATE '2026-12-30', INTERVAL 1 DAY)) AS DATE) AS day),
counts AS (
  SELECT s.service, d.day,
    count(DISTINCT user_id) FILTER (WHERE a.day = d.day) AS dau,
    count(DISTINCT user_id) FILTER (WHERE a.day > d.day - 7) AS wau,
    count(DISTINCT user_id) AS mau
  FROM services s CROSS JOIN days d
  LEFT JOIN act a ON a.service = s.service AND a.day BETWEEN d.day - 27 AND d.day AND a.day >= DATE '2026-11-19'
  GROUP BY ALL)
SELECT service, day, dau, wau, mau, CASE WHEN mau > 0 THEN dau / mau END AS stickiness FROM counts
"""

USER_FLOW_WEEKLY_SQL = f"""
WITH {_ACTIVE_DAYS},
firsts AS (SELECT service, user_id, min(day) AS first_day FROM act GROUP BY ALL),
weeks AS (SELECT DATE '2026-12-31' - 7 * CAST(unnest(range(1, 7)) AS INTEGER) AS week_start),
seen AS (
  SELECT a.service, w.week_start, a.user_id, first_day, bool_or(day >= week_start) AS now, bool_or(day < week_start) AS before
  FROM act a JOIN weeks w ON a.day BETWEEN w.week_start - 7 AND w.week_start + 6 JOIN firsts USING (service, user_id)
  GROUP BY ALL)
SELECT s.service, w.week_start, count(*) FILTER (WHERE now) AS active,
  count(*) FILTER (WHERE now AND first_day >= w.week_start) AS arrived,
  count(*) FILTER (WHERE now AND before) AS stayed,
  count(*) FILTER (WHERE now AND NOT before AND first_day < w.week_start) AS returned,
  count(*) FILTER (WHERE before AND NOT now) AS lost
FROM services s CROSS JOIN weeks w LEFT JOIN seen ON seen.service = s.service AND seen.week_start = w.week_start GROUP BY ALL
"""

AUDIENCE_ANY_RANGE_SQL = """
WITH rows AS (
  SELECT 'feed' AS service, user_id, source, os, CAST(time AS DATE) AS day FROM feed_actions
  UNION ALL SELECT 'msg', user_id, source, os, CAST(time AS DATE) FROM message_actions),
seen AS (
  SELECT DISTINCT service, user_id, day, unnest(['all', 'source', 'os']) AS dimension, unnest([NULL, source, os]) AS segment
  FROM rows WHERE day BETWEEN DATE '2026-11-19' AND DATE '2026-12-30'),
days AS (SELECT CAST(unnest(generate_series(DATE '2026-11-19', DATE '2026-12-30', INTERVAL 1 DAY)) AS DATE) AS day),
users AS (
  SELECT f.day AS first_day, l.day AS last_day, dimension, segment, user_id,
    bool_or(service = 'feed') AS in_feed, bool_or(service = 'msg') AS in_msg
  FROM days f JOIN days l ON f.day <= l.day JOIN seen s ON s.day BETWEEN f.day AND l.day GROUP BY ALL)
SELECT first_day, last_day, dimension, segment,
  count(user_id) FILTER (WHERE in_feed) AS feed, count(user_id) FILTER (WHERE in_msg) AS msg,
  count(user_id) FILTER (WHERE in_feed AND in_msg) AS both, count(user_id) AS either
FROM users GROUP BY ALL
"""


def active_users_rolling(spark: SparkSession, tables_dir: str, as_of=None, history_start=HISTORY_START) -> DataFrame:
    """Daily, weekly and monthly active users for every day, per service and for the application."""
    return engagement.active_users_rolling(
        load_activity(spark, tables_dir), resolve_as_of(spark, as_of), to_datetime(history_start)
    ).orderBy("service", "day")


def user_flow_weekly(spark: SparkSession, tables_dir: str, as_of=None, history_start=HISTORY_START) -> DataFrame:
    """Users who arrived, stayed, returned or were lost in every week, per service and for the application."""
    return engagement.user_flow_weekly(
        load_activity(spark, tables_dir), resolve_as_of(spark, as_of), to_datetime(history_start)
    ).orderBy("service", "week_start")


def audience_any_range(spark: SparkSession, tables_dir: str, as_of=None, history_start=HISTORY_START) -> DataFrame:
    """Users reached in every range of days, by feed, messenger, both or either, in all and by segment."""
    return engagement.audience_any_range(load_activity(spark, tables_dir), resolve_as_of(spark, as_of), to_datetime(history_start)).orderBy(
        "first_day", "last_day", "dimension", "segment"
    )
