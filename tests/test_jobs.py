"""Jobs that store results: reruns, failed writes, increments and resumed backfills."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pulsewatch.plans import alerts, app_report, feed_report, history, ingest, jobs
from pulsewatch.plans.common import load_activity
from pulsewatch.sources.logs import SchemaMismatch
from pulsewatch.sources.outbox import OUTBOX_SCHEMA, merge_outbox, outbox_messages, read_keyed, read_outbox
from pulsewatch.sources.storage import append_batch, committed_batches, list_children, work_dir
from tests.conftest import as_multiset, data_dir


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def test_outbox_merge_is_idempotent_and_skips_failed_writes(spark, scratch_dir):
    root = f"{scratch_dir}/outbox"
    texts = spark.createDataFrame([("2026-12-30", "hello"), ("2026-12-29", "again")], "period string, text string")
    messages = outbox_messages("feed_report", "reports", F.col("period"), F.lit(None), texts)
    merge_outbox(spark, messages, root)
    first = read_outbox(spark, root).collect()
    # A write that died part way leaves a folder without its commit marker.
    os.makedirs(f"{root}/batch=99999999T000000000000-deadbeef")
    spark.createDataFrame([("x", "reports", "feed_report", "2026-12-28", None, "partial")], OUTBOX_SCHEMA).write.parquet(
        f"{root}/batch=99999999T000000000000-deadbeef/data"
    )
    merge_outbox(spark, messages, root)
    second = read_outbox(spark, root).collect()
    assert len(first) == 2 and sorted(first) == sorted(second)
    assert len(committed_batches(spark, f"{root}/month=2026-12")) == 1
    later = outbox_messages(
        "feed_report", "reports", F.col("period"), F.lit(None),
        spark.createDataFrame([("2026-12-31", "new day")], "period string, text string"),
    )
    merge_outbox(spark, later.unionByName(messages), root)
    third = read_outbox(spark, root).collect()
    assert len(third) == 3 and {r.text for r in third} == {"hello", "again", "new day"}


def test_report_jobs_deliver_once(spark, small, scratch_dir):
    outbox, charts_root = f"{scratch_dir}/outbox", f"{scratch_dir}/charts"
    for _ in range(2):
        daily = jobs.feed_report_job(spark, small, outbox_root=outbox, charts_root=charts_root).collect()
        jobs.app_report_job(spark, small, outbox_root=outbox, charts_root=charts_root).collect()
        verdicts = jobs.anomaly_alert_job(spark, small, outbox_root=outbox, charts_root=charts_root).collect()
    stored = read_outbox(spark, outbox).collect()
    kinds = sorted(r.kind for r in stored)
    alerts_count = sum(1 for v in verdicts if v.alert == 1)
    assert kinds.count("app_report") == 1 and kinds.count("alert") == alerts_count
    assert kinds.count("feed_report") == (1 if any(str(r.day) == "2026-12-30" for r in daily) else 0)
    assert len({r.message_id for r in stored}) == len(stored)
    assert as_multiset(daily) == as_multiset(feed_report.feed_daily_metrics(spark, small).collect())


def test_notification_outbox_matches_text_queries(spark, small, scratch_dir):
    out = jobs.notification_outbox_upsert(spark, small, outbox_root=f"{scratch_dir}/o").collect()
    again = jobs.notification_outbox_upsert(spark, small, outbox_root=f"{scratch_dir}/o").collect()
    assert sorted(out) == sorted(again)
    by_kind = {(r.kind, r.metric): r.text for r in out}
    assert by_kind[("app_report", None)] == app_report.app_report_text(spark, small).collect()[0].text
    alert_texts = {r.metric: r.text for r in alerts.alert_text(spark, small).collect()}
    assert {m: t for (k, m), t in by_kind.items() if k == "alert"} == alert_texts


def test_ingest_partitions_rows_and_reruns_cleanly(spark, small, scratch_dir):
    root = f"{scratch_dir}/activity"
    good = ingest.activity_ingest(spark, small, root)
    snapshot = ingest.ingest_activity(spark, small, root)
    bad = ingest.read_ingested(spark, snapshot, "quarantine")
    total = load_activity(spark, small).count()
    assert good.count() + bad.count() == total
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert good.where(F.col("user_id").isNull()).count() == 0
    ingest.activity_ingest(spark, small, root)
    assert len(list_children(spark, root)) == 1


def test_ingest_rejects_a_retyped_column(spark, small, scratch_dir):
    folder = f"{scratch_dir}/retyped"
    spark.read.parquet(f"{small}/feed_actions.parquet").withColumn("user_id", F.col("user_id").cast("string")).write.parquet(
        f"{folder}/feed_actions.parquet"
    )
    spark.read.parquet(f"{small}/message_actions.parquet").drop("os").write.parquet(f"{folder}/message_actions.parquet")
    with pytest.raises(SchemaMismatch):
        ingest.activity_ingest(spark, folder, f"{scratch_dir}/out")


def test_app_report_job_equals_single_queries(spark, tables, scratch_dir):
    from pulsewatch.operators import charts, cohorts, hourly
    from pulsewatch.functions import resolve_as_of

    rows = jobs.app_report_job(spark, tables, outbox_root=f"{scratch_dir}/o", charts_root=f"{scratch_dir}/c").collect()
    app = {r.metric: r.current for r in rows if r.service == "app"}
    assert app == {
        "activity": app_report.app_total_activity(spark, tables).collect()[0].activity_sum,
        "dau": app_report.app_dau(spark, tables).collect()[0].dau,
        "new_users": app_report.app_new_users(spark, tables).collect()[0].new_users,
    }
    comparison = [tuple(r) for r in rows if r.service != "app"]
    assert as_multiset(comparison) == as_multiset(app_report.period_comparison(spark, tables).collect())
    as_of = resolve_as_of(spark, None)
    act = load_activity(spark, tables)
    expected = charts.app_chart_data(
        cohorts.acquisition_by_source(act, as_of),
        cohorts.retention_week_over_week(cohorts.cohort_retention(act, as_of, 7), cohorts.cohort_retention(act, as_of, 14), as_of),
        hourly.hourly_active_by_os(act, as_of),
    ).collect()
    assert as_multiset(app_report.app_chart_data(spark, tables).collect()) == as_multiset(expected)


def test_quality_report_by_landed_day_equals_full_report(spark, small):
    full = {(r.service, r.landed): r for r in ingest.activity_quality_report(spark, small).collect()}
    day = ingest.activity_quality_report(spark, small, landed_from="2026-12-20", landed_to="2026-12-21").collect()
    assert day and all(full[(r.service, r.landed)] == r for r in day)
    assert {str(r.landed) for r in day} <= {"2026-12-20", "2026-12-21"}


def test_alert_job_uses_each_rule(spark, small, scratch_dir):
    from pulsewatch.functions import resolve_as_of
    from pulsewatch.operators import anomaly, buckets
    from pulsewatch.sources.logs import METRIC_RULES_SCHEMA

    folder = f"{scratch_dir}/tables"
    for name in ("feed_actions", "message_actions"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    rules = [
        ("views", 3.0, 5, True, "views-channel", "made-up rule for the test"),
        ("likes", 2.0, 7, False, "alerts", "disabled"),
        ("feed_users", 1.0, 3, True, "alerts", "narrow band"),
    ]
    spark.createDataFrame(rules, METRIC_RULES_SCHEMA).write.parquet(f"{folder}/metric_rules.parquet")
    rows = {r.metric: r for r in jobs.anomaly_alert_job(spark, folder, outbox_root=f"{scratch_dir}/o", charts_root=f"{scratch_dir}/c").collect()}
    assert set(rows) == {"views", "feed_users"}
    series = buckets.metric_series_long(buckets.app_metrics_15m(load_activity(spark, folder), resolve_as_of(spark, None)))
    for metric, a, n in (("views", 3.0, 5), ("feed_users", 1.0, 3)):
        judged = anomaly.detect(series.where(F.col("metric") == metric), a, n)
        last = anomaly.last_rows(judged).collect()[0]
        assert (rows[metric].low, rows[metric].high, rows[metric].alert) == (last.low, last.high, last.alert)
    stored = read_outbox(spark, f"{scratch_dir}/o").collect()
    assert all(r.channel == ("views-channel" if r.metric == "views" else "alerts") for r in stored)


def test_ingest_sees_files_in_new_sub_folders(spark, small, scratch_dir):
    feed = spark.read.parquet(f"{small}/feed_actions.parquet")
    for part in ("a", "b"):
        feed.where(F.coalesce(F.col("user_id") % 2, F.lit(0)) == int(part == "b")).write.parquet(f"{scratch_dir}/in/feed_actions.parquet/part={part}")
        if part == "a":
            spark.read.parquet(f"{small}/message_actions.parquet").write.parquet(f"{scratch_dir}/in/message_actions.parquet")
        got = ingest.activity_ingest(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").count()
    assert got == ingest.activity_ingest(spark, small, f"{scratch_dir}/whole").count()


def test_alerts_are_delivered_once_with_their_charts(spark, tables, scratch_dir):
    outbox, charts_root = f"{scratch_dir}/o", f"{scratch_dir}/c"
    for _ in range(2):
        verdicts = jobs.anomaly_alert_job(spark, tables, outbox_root=outbox, charts_root=charts_root).collect()
    wanted = {v.metric for v in verdicts if v.alert == 1}
    stored = read_outbox(spark, outbox).collect()
    assert wanted and sorted(r.metric for r in stored) == sorted(wanted)
    texts = {r.metric: r.text for r in alerts.alert_text(spark, tables).collect()}
    assert {r.metric: r.text for r in stored} == texts
    chart = read_keyed(spark, charts_root, jobs.CHART_SCHEMA).collect()
    series = {(r.metric, r.series, r.ts.strftime("%Y-%m-%d %H:%M")): r.value for r in alerts.alert_chart_data(spark, tables).collect()}
    assert {(r.panel, r.series, r.x): r.value for r in chart} == series and len(chart) == len(series)
    bands = {(r.metric, r.ts.strftime("%Y-%m-%d %H:%M")): r for r in alerts.smoothed_bands(spark, tables).collect()}
    for (metric, name, ts), value in series.items():
        assert value == {"low": bands[metric, ts].low, "high": bands[metric, ts].high}.get(name, bands[metric, ts].value)


def test_a_merge_reads_its_own_months_only(spark, scratch_dir):
    def message(period):
        return outbox_messages("feed_report", "reports", F.col("period"), F.lit(None), spark.createDataFrame([(period, "x")], "period string, text string"))

    append_batch(spark.range(3), f"{scratch_dir}/month=2026-11")  # unreadable as messages
    merge_outbox(spark, message("2026-12-01"), scratch_dir)
    assert [r.period for r in read_keyed(spark, scratch_dir, message("x").schema, ["2026-12"]).collect()] == ["2026-12-01"]


def test_outputs_have_a_lasting_place(spark):
    assert work_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def split_by_landing(spark, tables, folder, cut, late: bool):
    """Write the rows of both logs that landed before ``cut``, or add those that landed later."""
    for name in ("feed_actions", "message_actions"):
        rows = spark.read.parquet(f"{tables}/{name}.parquet")
        part = rows.where((F.col("ingested_at") >= cut) == late)
        part.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_new_files_are_added_without_rewriting(spark, small, scratch_dir):
    source, root = f"{scratch_dir}/in", f"{scratch_dir}/out"
    split_by_landing(spark, small, source, "2026-12-20 13:00:00", late=False)
    snapshot = ingest.ingest_activity(spark, source, root)
    first = ingest.read_ingested(spark, snapshot).inputFiles()
    split_by_landing(spark, small, source, "2026-12-20 13:00:00", late=True)
    table = ingest.activity_ingest(spark, source, root)
    assert set(first) < set(table.inputFiles())
    once = ingest.activity_ingest(spark, small, f"{scratch_dir}/once")
    assert as_multiset(table.collect()) == as_multiset(once.collect())
    assert set(ingest.activity_ingest(spark, source, root).inputFiles()) == set(table.inputFiles())


def test_rows_stay_when_their_log_file_is_deleted(spark, small, scratch_dir):
    source, root = f"{scratch_dir}/in", f"{scratch_dir}/out"
    split_by_landing(spark, small, source, "2026-12-20 13:00:00", late=False)
    ingest.activity_ingest(spark, source, root)
    expired = [f for log in ("feed_actions", "message_actions") for f in Path(f"{source}/{log}.parquet").glob("*.parquet")]
    split_by_landing(spark, small, source, "2026-12-20 13:00:00", late=True)
    for file in expired:
        file.unlink()
    table = ingest.activity_ingest(spark, source, root)
    assert as_multiset(table.collect()) == as_multiset(ingest.activity_ingest(spark, small, f"{scratch_dir}/once").collect())
    assert len(committed_batches(spark, f"{root}/table/rows")) == 2


def test_a_repeated_batch_is_stored_once(spark, small, scratch_dir):
    root = f"{scratch_dir}/out"
    table = ingest.activity_ingest(spark, small, root)
    for commit in Path(f"{root}/table/_checkpoint/commits").glob("*0*"):
        commit.unlink()  # as if the run had stopped between storing the rows and noting it
    assert set(ingest.activity_ingest(spark, small, root).inputFiles()) == set(table.inputFiles())


def test_history_grows_with_the_logs_and_is_checked(spark, small, scratch_dir):
    source, roots = f"{scratch_dir}/in", {"users_root": f"{scratch_dir}/users", "unknown_root": f"{scratch_dir}/unknown"}
    cut = "2026-12-20 13:37:11"
    split_by_landing(spark, small, source, cut, late=False)
    history.history_from_maintained_tables(spark, source, **roots).collect()
    split_by_landing(spark, small, source, cut, late=True)
    got = history.history_from_maintained_tables(spark, source, **roots).collect()
    assert as_multiset(got) == as_multiset(history.history_from_maintained_tables(spark, small).collect())
    # A row stored twice must not go unnoticed.
    twice = spark.read.parquet(committed_batches(spark, roots["users_root"])[0]).limit(1)
    append_batch(twice, roots["users_root"], batch_id="x_20261201T000000000000_20261201T000000000000")
    with pytest.raises(history.HistoryMismatch):
        history.history_from_maintained_tables(spark, source, **roots)
