"""Sketch estimates stay within their error bound; plans push filters down and stay in the JVM."""

from __future__ import annotations

import pytest

from pulsewatch.plans import alerts, app_report, feed_report, jobs


def within(estimate: float, exact: int) -> bool:
    if exact == 0:
        return estimate == 0
    if exact < 20:
        return abs(estimate - exact) <= 1
    return abs(estimate - exact) <= 0.05 * exact


def test_dau_approx(spark, tables):
    rows = feed_report.dau_approx(spark, tables).collect()
    assert len(rows) == 7 and all(within(r.dau, r.dau_exact) for r in rows)


def test_service_dau_approx(spark, tables):
    exact = {r.day: r for r in app_report.service_dau(spark, tables).collect()}
    for r in app_report.service_dau_approx(spark, tables).collect():
        e = exact[r.day]
        assert within(r.feed, e.feed) and within(r.msg, e.msg) and within(r.both, e.both)


def test_hourly_and_cohort_approx(spark, tables):
    exact = {(r.service, r.os, r.hour): r.active_users for r in app_report.hourly_active_by_os(spark, tables).collect()}
    approx = {(r.service, r.os, r.hour): r.active_users for r in app_report.hourly_active_approx(spark, tables).collect()}
    assert exact.keys() == approx.keys() and all(within(approx[k], exact[k]) for k in exact)
    exact = {(r.service, r.day): r.retained for r in app_report.cohort_retention_current(spark, tables).collect()}
    approx = {(r.service, r.day): r.retained for r in app_report.cohort_retention_approx(spark, tables).collect()}
    assert exact.keys() == approx.keys() and all(within(approx[k], exact[k]) for k in exact)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filters_reach_the_scan(spark, tables):
    text = plan_text(feed_report.feed_daily_metrics(spark, tables))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time,2026-12-24T00:00)" in text
    # Only the columns the query needs are read.
    assert "ReadSchema: struct<user_id:bigint,action:string,time:timestamp_ntz>" in text


def test_feed_queries_never_scan_the_message_log(spark, tables):
    text = plan_text(feed_report.feed_metrics_history(spark, tables))
    assert "message_actions" not in text


@pytest.mark.parametrize(
    "query",
    [
        feed_report.feed_daily_metrics,
        app_report.service_metrics_history,
        app_report.cohort_retention_matrix,
        app_report.app_report_text,
        alerts.alert_replay_history,
        alerts.alert_text,
        app_report.app_chart_data,
        feed_report.feed_metrics_by_segment,
        alerts.alert_rule_tuning,
    ],
)
def test_no_python_in_plans(spark, tables, query):
    text = plan_text(query(spark, tables))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_results_do_not_depend_on_partitioning(spark, tables):
    before = sorted(app_report.service_metrics_history(spark, tables).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(app_report.service_metrics_history(spark, tables).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_job_returns_verdict_per_enabled_rule(spark, tables, scratch_dir):
    rows = jobs.anomaly_alert_job(spark, tables, outbox_root=f"{scratch_dir}/o", charts_root=f"{scratch_dir}/c").collect()
    flags = {r.metric: r for r in alerts.anomaly_flag(spark, tables).collect()}
    assert {r.metric for r in rows} == set(flags)
    for r in rows:
        f = flags[r.metric]
        assert (r.ts, r.value, r.alert) == (f.ts, f.value, f.alert)
        assert (r.direction is None) == (r.alert == 0)


@pytest.mark.parametrize(
    "query",
    [
        app_report.service_metrics_history,
        app_report.user_first_seen,
        app_report.hourly_active_history,
        app_report.cohort_retention_matrix,
        app_report.audience_overlap_sets,
        alerts.metrics_15m_history,
    ],
)
def test_user_level_shuffles_follow_partial_aggregation(spark, tables, query):
    """A very active account reaches each user-keyed shuffle as at most one row per task."""
    lines = [line for line in plan_text(query(spark, tables)).split("\n") if line.strip()]
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line and "user_id" in line]
    assert exchanges
    for i in exchanges:
        # The map-side aggregate (partial functions, or key-only deduplication for a
        # distinct count) sits directly below the shuffle.
        child = lines[i + 1]
        assert "HashAggregate" in child, child


@pytest.mark.parametrize("query", [app_report.retention_week_over_week, app_report.cohort_retention_approx])
def test_retention_scans_each_log_once(spark, tables, query):
    """At most one scan of each of the two logs; none is left where their aggregate was checkpointed."""
    plan = query(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") <= 2


def test_sketches_are_built_per_day_not_per_user(spark, tables):
    plan = feed_report.dau_approx(spark, tables)._jdf.queryExecution().executedPlan().toString()
    sketching = [line for line in plan.splitlines() if "approx_count_distinct" in line]
    assert sketching and all("keys=[day" in line and "user_id" not in line.split("functions=")[0] for line in sketching)
