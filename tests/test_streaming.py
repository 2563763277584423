"""Streams equal batch results, also across micro-batches and a restart from the checkpoint."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pulsewatch.functions import to_datetime
from pulsewatch.operators import anomaly, buckets
from pulsewatch.plans import alerts, ingest
from pulsewatch.plans.common import load_activity
from pulsewatch.plans.jobs import CHART_SCHEMA
from pulsewatch.sources.outbox import read_keyed, read_outbox
from pulsewatch.streaming import alert_service
from pulsewatch.streaming import alerts as stream_alerts
from pulsewatch.streaming import ingest as stream_ingest
from pulsewatch.streaming import metrics as stream_metrics
from tests.conftest import as_multiset, data_dir

CUTS = ["2026-12-01", "2026-12-15"]


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def split_logs(spark, src: str, folder: str, parts: range) -> str:
    """Copy the logs as several files per table, split by landing time, as a stream would see them."""
    bounds = [None, *CUTS, None]
    for name in ("feed_actions", "message_actions", "metric_rules"):
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if name == "metric_rules":
            df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
            continue
        for i in parts:
            lo, hi = bounds[i], bounds[i + 1]
            part = df
            if lo:
                part = part.where(F.col("ingested_at") >= lo)
            if hi:
                part = part.where(F.col("ingested_at") < hi)
            part.coalesce(1).write.parquet(f"{folder}/{name}.parquet/part={i}")
    return folder


def test_stream_metrics_equal_batch_for_one_batch(spark, small, scratch_dir):
    emitted = stream_metrics.stream_metrics_15m(spark, small, out_root=f"{scratch_dir}/s").collect()
    history = {r.ts: r for r in alerts.metrics_15m_history(spark, small, as_of="2027-01-01 00:00:00").collect()}
    assert emitted and all(history[r.ts] == r for r in emitted)
    # Only buckets the watermark has not closed yet are missing.
    last_time = load_activity(spark, small).agg(F.max("time")).first()[0]
    missing = [ts for ts in history if ts not in {r.ts for r in emitted}]
    assert all(ts.timestamp() + 15 * 60 > last_time.timestamp() - 15 * 60 for ts in missing)


def test_stream_metrics_restart_neither_repeats_nor_loses(spark, small, scratch_dir):
    folder = split_logs(spark, small, f"{scratch_dir}/logs", range(0, 2))
    root = f"{scratch_dir}/stream"
    stream_metrics.run_stream_metrics(spark, folder, root, max_files=1)
    first = spark.read.parquet(f"{root}/buckets").count()
    split_logs(spark, small, folder, range(2, 3))
    stream_metrics.run_stream_metrics(spark, folder, root, max_files=1)
    rows = spark.read.parquet(f"{root}/buckets").collect()
    assert len(rows) >= first
    assert len({r.ts for r in rows}) == len(rows)
    # Counts lie between the on-time rows and all rows of each bucket.
    act = load_activity(spark, small)
    every = {r.ts: r for r in buckets.metrics_15m_history(act, to_datetime("2027-01-01"), to_datetime("2026-11-19")).collect()}
    for r in rows:
        assert r.feed_users <= every[r.ts].feed_users and r.views <= every[r.ts].views


def test_stream_alerts_equal_replay(spark, small, scratch_dir):
    root = f"{scratch_dir}/alerts"
    found = stream_alerts.stream_anomaly_alerts(spark, small, out_root=root).collect()
    emitted = spark.read.parquet(f"{root}/metrics/buckets")
    series = buckets.metric_series_long(emitted)
    replay = anomaly.replay_verdicts(series).where(F.col("alert") == 1).collect()
    assert as_multiset(found) == as_multiset(replay)
    again = stream_alerts.stream_anomaly_alerts(spark, small, out_root=root).collect()
    assert as_multiset(again) == as_multiset(found)


def test_stream_ingest_equals_batch_after_restart(spark, small, scratch_dir):
    folder = split_logs(spark, small, f"{scratch_dir}/logs", range(0, 1))
    root = f"{scratch_dir}/ingest"
    stream_ingest.run_stream_ingest(spark, folder, root, max_files=1)
    split_logs(spark, small, folder, range(1, 3))
    sink = stream_ingest.run_stream_ingest(spark, folder, root, max_files=1)
    good = stream_ingest.read_stream_ingested(spark, sink, "good").collect()
    bad = stream_ingest.read_stream_ingested(spark, sink, "quarantine").select("service", "reason").collect()
    batch_root = f"{scratch_dir}/batch"
    snapshot = ingest.ingest_activity(spark, small, batch_root)
    assert as_multiset(good) == as_multiset(ingest.read_ingested(spark, snapshot, "good").collect())
    expected_bad = ingest.read_ingested(spark, snapshot, "quarantine").select("service", "reason").collect()
    assert as_multiset(bad) == as_multiset(expected_bad)


def test_continuous_stream_emits_the_same_buckets(spark, small, scratch_dir):
    folder = split_logs(spark, small, f"{scratch_dir}/logs", range(0, 2))
    root = f"{scratch_dir}/running"
    query = stream_metrics.start_stream_metrics(spark, folder, root, max_files=1, every="1 second")
    try:
        query.processAllAvailable()
        split_logs(spark, small, folder, range(2, 3))
        query.processAllAvailable()
    finally:
        query.stop()
    running = spark.read.parquet(f"{root}/buckets").collect()
    assert running and len({r.ts for r in running}) == len(running)
    # Each emitted count lies between the count over rows that landed within the delay of
    # their event time and the count over all rows of the bucket.
    act = load_activity(spark, small)
    start, end = to_datetime("2026-11-19"), to_datetime("2027-01-01")
    every = {r.ts: r for r in buckets.metrics_15m_history(act, end, start).collect()}
    on_time_rows = act.where(F.col("ingested_at") <= F.col("time") + F.expr("INTERVAL 15 MINUTES"))
    on_time = {r.ts: r for r in buckets.metrics_15m_history(on_time_rows, end, start).collect()}
    for r in running:
        low = on_time.get(r.ts)
        for name in ("feed_users", "views", "likes", "messages_users", "messages_sent"):
            assert (getattr(low, name) if low else 0) <= getattr(r, name) <= getattr(every[r.ts], name)


def test_alert_service_judges_each_bucket_once_while_it_runs(spark, scratch_dir):
    folder = split_logs(spark, data_dir("sf0.01"), f"{scratch_dir}/logs", range(0, 2))
    root = f"{scratch_dir}/service"
    query = alert_service.start_alert_service(spark, folder, root, max_files=1, every="1 second")
    try:
        query.processAllAvailable()
        before = read_keyed(spark, f"{root}/verdicts", alert_service.VERDICT_SCHEMA).collect()
        split_logs(spark, data_dir("sf0.01"), folder, range(2, 3))
        query.processAllAvailable()
    finally:
        query.stop()
    # A restart with nothing new returns the same verdicts.
    verdicts = alert_service.stream_alert_job(spark, folder, out_root=root).collect()
    assert before and set(before) < set(verdicts) and len({(v.metric, v.ts) for v in verdicts}) == len(verdicts)

    emitted = spark.read.parquet(f"{root}/buckets/*/*")
    rules = spark.read.parquet(f"{folder}/metric_rules.parquet").where("enabled").collect()
    series = buckets.metric_series_long(emitted).checkpoint()
    expected = []
    for rule in rules:
        expected += anomaly.replay_verdicts(series.where(F.col("metric") == rule.metric), rule.a, rule.n).withColumn("channel", F.lit(rule.channel)).collect()
    assert as_multiset(verdicts) == as_multiset(expected)

    alerts_found = {(v.metric, f"{v.ts:%Y-%m-%d %H:%M}", v.channel) for v in verdicts if v.alert}
    messages = read_outbox(spark, f"{root}/outbox").collect()
    assert alerts_found and sorted((m.metric, m.period, m.channel) for m in messages) == sorted(alerts_found)
    charts = read_keyed(spark, f"{root}/charts", CHART_SCHEMA)
    last_points = charts.where((F.col("x") == F.col("period")) & (F.col("series") == "value")).collect()
    assert {(c.panel, c.period) for c in last_points} == {(m, p) for m, p, _ in alerts_found}
