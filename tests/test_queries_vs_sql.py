"""Every query with a SQL statement returns the same rows as that statement on DuckDB.

The statements are written the way a relational report would be (sets, ``IN`` and
correlated subqueries), so they check the single-pass Spark plans independently.
"""

from __future__ import annotations

import duckdb
import pytest

import os

from pulsewatch.plans import alerts, app_report, audience_sources, engagement, feed_report, history, ingest, posts, visits
from tests.conftest import as_multiset

CASES = [
    ("feed_daily_metrics", feed_report.feed_daily_metrics, feed_report.FEED_DAILY_METRICS_SQL),
    ("feed_snapshot", feed_report.feed_snapshot, feed_report.FEED_SNAPSHOT_SQL),
    ("feed_metrics_history", feed_report.feed_metrics_history, feed_report.FEED_METRICS_HISTORY_SQL),
    ("feed_report_text", feed_report.feed_report_text, feed_report.FEED_REPORT_TEXT_SQL),
    ("feed_metrics_by_segment", feed_report.feed_metrics_by_segment, feed_report.FEED_METRICS_BY_SEGMENT_SQL),
    ("app_total_activity", app_report.app_total_activity, app_report.APP_TOTAL_ACTIVITY_SQL),
    ("app_dau", app_report.app_dau, app_report.APP_DAU_SQL),
    ("app_new_users", app_report.app_new_users, app_report.APP_NEW_USERS_SQL),
    ("service_dau", app_report.service_dau, app_report.SERVICE_DAU_SQL),
    ("service_activity_per_user", app_report.service_activity_per_user, app_report.SERVICE_ACTIVITY_PER_USER_SQL),
    ("service_new_users", app_report.service_new_users, app_report.SERVICE_NEW_USERS_SQL),
    ("period_comparison", app_report.period_comparison, app_report.PERIOD_COMPARISON_SQL),
    ("audience_overlap_sets", app_report.audience_overlap_sets, app_report.AUDIENCE_OVERLAP_SETS_SQL),
    ("app_headline_history", app_report.app_headline_history, app_report.APP_HEADLINE_HISTORY_SQL),
    ("service_metrics_history", app_report.service_metrics_history, app_report.SERVICE_METRICS_HISTORY_SQL),
    ("user_first_seen", app_report.user_first_seen, app_report.USER_FIRST_SEEN_SQL),
    ("user_first_seen_by_source", app_report.user_first_seen_by_source, app_report.USER_FIRST_SEEN_BY_SOURCE_SQL),
    ("cohort_retention_current", app_report.cohort_retention_current, app_report.COHORT_RETENTION_CURRENT_SQL),
    ("cohort_retention_previous", app_report.cohort_retention_previous, app_report.COHORT_RETENTION_PREVIOUS_SQL),
    ("retention_week_over_week", app_report.retention_week_over_week, app_report.RETENTION_WEEK_OVER_WEEK_SQL),
    ("acquisition_by_source", app_report.acquisition_by_source, app_report.ACQUISITION_BY_SOURCE_SQL),
    ("acquisition_history", app_report.acquisition_history, app_report.ACQUISITION_HISTORY_SQL),
    ("hourly_active_by_os", app_report.hourly_active_by_os, app_report.HOURLY_ACTIVE_BY_OS_SQL),
    ("hourly_active_history", app_report.hourly_active_history, app_report.HOURLY_ACTIVE_HISTORY_SQL),
    ("cohort_retention_matrix", app_report.cohort_retention_matrix, app_report.COHORT_RETENTION_MATRIX_SQL),
    ("activity_union", app_report.activity_union, app_report.ACTIVITY_UNION_SQL),
    ("feed_metrics_15m", alerts.feed_metrics_15m, alerts.FEED_METRICS_15M_SQL),
    ("message_metrics_15m", alerts.message_metrics_15m, alerts.MESSAGE_METRICS_15M_SQL),
    ("app_metrics_15m", alerts.app_metrics_15m, alerts.APP_METRICS_15M_SQL),
    ("metric_series_long", alerts.metric_series_long, alerts.METRIC_SERIES_LONG_SQL),
    ("iqr_bands", alerts.iqr_bands, alerts.IQR_BANDS_SQL),
    ("smoothed_bands", alerts.smoothed_bands, alerts.SMOOTHED_BANDS_SQL),
    ("anomaly_flag", alerts.anomaly_flag, alerts.ANOMALY_FLAG_SQL),
    ("alert_deviation", alerts.alert_deviation, alerts.ALERT_DEVIATION_SQL),
    ("metrics_15m_history", alerts.metrics_15m_history, alerts.METRICS_15M_HISTORY_SQL),
    ("alert_replay_history", alerts.alert_replay_history, alerts.ALERT_REPLAY_HISTORY_SQL),
    ("alert_counts_daily", alerts.alert_counts_daily, alerts.ALERT_COUNTS_DAILY_SQL),
    ("alert_segment_breakdown", alerts.alert_segment_breakdown, alerts.ALERT_SEGMENT_BREAKDOWN_SQL),
    ("alert_cause_combinations", alerts.alert_cause_combinations, alerts.ALERT_CAUSE_COMBINATIONS_SQL),
    ("time_of_day_alerts", alerts.time_of_day_alerts, alerts.TIME_OF_DAY_ALERTS_SQL),
    ("late_arrivals_by_bucket", alerts.late_arrivals_by_bucket, alerts.LATE_ARRIVALS_BY_BUCKET_SQL),
    ("activity_quality_report", ingest.activity_quality_report, ingest.ACTIVITY_QUALITY_REPORT_SQL),
    ("active_users_rolling", engagement.active_users_rolling, engagement.ACTIVE_USERS_ROLLING_SQL),
    ("audience_any_range", engagement.audience_any_range, engagement.AUDIENCE_ANY_RANGE_SQL),
    ("top_posts_daily", posts.top_posts_daily, posts.TOP_POSTS_DAILY_SQL),
    ("messenger_invites", audience_sources.messenger_invites, audience_sources.MESSENGER_INVITES_SQL),
    ("dominant_accounts_daily", audience_sources.dominant_accounts_daily, audience_sources.DOMINANT_ACCOUNTS_DAILY_SQL),
    ("experiment_report_job", audience_sources.experiment_report_job, audience_sources.EXPERIMENT_REPORT_SQL),
    ("user_sessions_upsert", visits.user_sessions_upsert, visits.USER_SESSIONS_SQL),
    ("user_flow_weekly", engagement.user_flow_weekly, engagement.USER_FLOW_WEEKLY_SQL),
    ("history_from_maintained_tables", history.history_from_maintained_tables, history.DAILY_HISTORY_SQL),
    ("report_restatement_history", history.report_restatement_history, history.REPORT_RESTATEMENT_HISTORY_SQL),
]


def connect(folder: str):
    con = duckdb.connect()
    for name in ("feed_actions", "message_actions", "metric_rules"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck(tables):
    return connect(tables)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, tables, duck, name, query, sql):
    compare(spark, tables, duck, name, query, sql)


ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.skipif(not os.path.isdir(ODD), reason="no copy of the tables with odd rows")
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql_on_odd_rows(spark, name, query, sql):
    compare(spark, ODD, connect(ODD), name, query, sql)


def compare(spark, tables, duck, name, query, sql):
    df = query(spark, tables)
    got = df.collect()
    cur = duck.execute(sql)
    expected = cur.fetchall()
    columns = [d[0] for d in cur.description]
    assert df.columns == columns, f"{name}: columns {df.columns} != {columns}"
    assert len(got) == len(expected), f"{name}: {len(got)} rows, expected {len(expected)}"
    assert as_multiset(got) == as_multiset(expected), name
