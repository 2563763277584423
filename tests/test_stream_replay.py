"""Replay of the logs in landing order, and stream verdicts under other driver time zones."""

from __future__ import annotations

import os
import time
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pulsewatch.functions import to_datetime
from pulsewatch.operators import buckets
from pulsewatch.plans.common import load_activity
from pulsewatch.streaming import alert_service, alerts, replay
from tests.conftest import data_dir

CUT, END, AS_OF = "2026-11-21 07:00:00", "2026-11-23", "2026-11-22 05:30:00"


def copy_landed(spark, folder: str, part: str, first: str, end: str) -> None:
    for name in ("feed_actions", "message_actions"):
        rows = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").where((F.col("ingested_at") >= first) & (F.col("ingested_at") < end))
        rows.coalesce(1).write.parquet(f"{folder}/{name}.parquet/part={part}")


def test_streamed_buckets_lie_between_rows_on_time_and_all_rows(spark, scratch_dir):
    folder, root = f"{scratch_dir}/logs", f"{scratch_dir}/out"
    copy_landed(spark, folder, "a", "2026-11-01", CUT)
    first = replay.metric_bucket_stream_repair(spark, folder, AS_OF, out_root=root).collect()
    copy_landed(spark, folder, "b", CUT, END)
    found = {(r.ts, r.metric): r for r in replay.metric_bucket_stream_repair(spark, folder, AS_OF, out_root=root).collect()}
    # What the stream emitted before the restart stays as it was.
    assert first and all(found[r.ts, r.metric].streamed == r.streamed for r in first if r.streamed is not None)

    activity, start, end = load_activity(spark, folder), to_datetime("2026-11-19"), to_datetime(AS_OF)
    on_time = activity.where(F.col("ingested_at") <= F.col("time") + F.expr("INTERVAL 15 MINUTES"))
    least, most = (
        {(r.ts, r.metric): r.value for r in buckets.metric_series_long(buckets.app_metrics_between(rows, start, end)).collect()}
        for rows in (on_time, activity)
    )
    assert found.keys() == most.keys()
    for key, r in found.items():
        assert r.restated == most[key]
        if r.streamed is None:
            assert key not in least or r.metric == "ctr"
        elif r.metric != "ctr":
            assert least.get(key, 0) <= r.streamed <= r.restated and r.difference == r.restated - r.streamed


@pytest.fixture(params=["America/New_York", "Europe/Berlin"])
def driver_zone(request):
    before = os.environ.get("TZ")
    os.environ["TZ"] = request.param
    time.tzset()
    yield
    if before is None:
        del os.environ["TZ"]
    else:
        os.environ["TZ"] = before
    time.tzset()


def test_verdicts_do_not_depend_on_the_drivers_time_zone(spark, driver_zone):
    start = datetime(2026, 12, 1, 10)
    values = [10, 11, 10, 12, 11, 10, 11, 10, 12, 11, 10, 90]
    rows = [(start + timedelta(minutes=15 * k), v, v, v, 1.0, v, v) for k, v in enumerate(values)]
    series = spark.createDataFrame(rows, "ts timestamp_ntz, feed_users long, views long, likes long, ctr double, messages_users long, messages_sent long")
    last = rows[-1][0]
    found = alerts.judge_new_buckets(series, series.where(F.col("views") == 90).select("ts")).collect()
    assert {(r.metric, r.ts) for r in found} == {(m, last) for m in buckets.APP_METRICS if m != "ctr"}
    rules = spark.createDataFrame([("views", 2.0, 7, True, "alerts")], "metric string, a double, n int, enabled boolean, channel string")
    assert [(r.ts, r.alert) for r in alert_service.judge_by_rules(series, rules, last).collect()] == [(last, 1)]
