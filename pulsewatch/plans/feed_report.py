"""The daily feed report: seven days of feed KPIs, yesterday's text and the chart series.

Each function reads the tables in ``tables_dir`` and returns a DataFrame; ``as_of`` defaults
to the session's ``pulsewatch.as_of`` setting (see :mod:`pulsewatch.functions.timing`).
The ``*_SQL`` constants state the same results in plain SQL over tables named
``feed_actions`` and ``message_actions`` for the default report time; the test suite runs
them on DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsewatch.functions import resolve_as_of
from pulsewatch.operators import charts, feed, text
from pulsewatch.plans.common import load_activity

FEED_DAILY_METRICS_SQL = """
SELECT CAST(time AS DATE) AS day,
       count(DISTINCT user_id) AS dau,
       count(*) FILTER (WHERE user_id IS NOT NULL AND action = 'view') AS views,
       count(*) FILTER (WHERE user_id IS NOT NULL AND action = 'like') AS likes,
       CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND action = 'like') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE user_id IS NOT NULL AND action = 'view'), 0) AS ctr
FROM feed_actions
WHERE CAST(time AS DATE) BETWEEN DATE '2026-12-24' AND DATE '2026-12-30'
GROUP BY 1
"""

FEED_SNAPSHOT_SQL = FEED_DAILY_METRICS_SQL.replace(
    "BETWEEN DATE '2026-12-24' AND DATE '2026-12-30'", "= DATE '2026-12-30'"
)

FEED_METRICS_HISTORY_SQL = FEED_DAILY_METRICS_SQL.replace(
    "BETWEEN DATE '2026-12-24' AND DATE '2026-12-30'", "< DATE '2026-12-31'"
)

FEED_METRICS_BY_SEGMENT_SQL = """
SELECT CAST(time AS DATE) AS day, source, os,
       count(DISTINCT user_id) AS dau,
       count(*) FILTER (WHERE user_id IS NOT NULL AND action = 'view') AS views,
       count(*) FILTER (WHERE user_id IS NOT NULL AND action = 'like') AS likes,
       CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND action = 'like') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE user_id IS NOT NULL AND action = 'view'), 0) AS ctr
FROM feed_actions
WHERE CAST(time AS DATE) BETWEEN DATE '2026-12-24' AND DATE '2026-12-30'
GROUP BY 1, 2, 3
"""

FEED_REPORT_TEXT_SQL = """
SELECT day,
       '*Feed report.' || chr(10) || 'Metrics for yesterday (' || strftime(day, '%Y-%m-%d') || '):*' || chr(10)
       || 'DAU: `' || dau || '`' || chr(10) || 'Views: `' || views || '`' || chr(10)
       || 'Likes: `' || likes || '`' || chr(10)
       || 'CTR: `' || coalesce(printf('%.2f', round_even(ctr * 100, 0) / 100), 'n/a') || '`' AS text
FROM (""" + FEED_SNAPSHOT_SQL + """) s
"""


def _activity(spark: SparkSession, tables_dir: str):
    return load_activity(spark, tables_dir)


def feed_daily_metrics(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Feed DAU, views, likes and CTR for each of the ``days`` days before the report day."""
    return feed.feed_daily_metrics(_activity(spark, tables_dir), resolve_as_of(spark, as_of), days).orderBy("day")


def feed_snapshot(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Yesterday's feed KPIs as one row (no row when yesterday had no feed events)."""
    as_of = resolve_as_of(spark, as_of)
    return feed.feed_snapshot(feed.feed_daily_metrics(_activity(spark, tables_dir), as_of, 1), as_of)


def feed_report_text(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Yesterday's feed report message as Markdown."""
    return text.feed_report_text(feed_snapshot(spark, tables_dir, as_of))


def feed_chart_data(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Series, labels and axis limits of the three feed report panels."""
    daily = feed.feed_daily_metrics(_activity(spark, tables_dir), resolve_as_of(spark, as_of))
    return charts.feed_chart_data(daily).orderBy("panel", "series", "day")


def feed_metrics_history(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Feed KPIs for every logged day before the report day."""
    return feed.feed_metrics_history(_activity(spark, tables_dir), resolve_as_of(spark, as_of)).orderBy("day")


def dau_approx(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Sketch-estimated feed DAU next to the exact count for the days before the report day."""
    return feed.dau_approx(_activity(spark, tables_dir), resolve_as_of(spark, as_of), days).orderBy("day")


def feed_metrics_by_segment(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Feed KPIs per day for the days before the report day, split by acquisition source and OS."""
    metrics = feed.feed_daily_metrics_by_segment(_activity(spark, tables_dir), resolve_as_of(spark, as_of), days)
    return metrics.orderBy("day", "source", "os")
