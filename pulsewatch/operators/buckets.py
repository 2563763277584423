"""Exact 15-minute metrics, the input of the anomaly detector.

A bucket is ``[ts, ts + 15 minutes)``. Only closed buckets count: the bucket still open at
``as_of`` is left out, exactly like a watermark with no delay. The app series has a row for
every bucket with a feed row; messenger metrics of a bucket without messages are 0, while
CTR stays NULL without views. Each log is aggregated on its own before the join, so the
join only sees one row per bucket on each side (its size is bounded by the time range, not
by the data volume).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewatch.functions import bucket_start, day_start, floor_minutes, in_time_range, safe_div
from pulsewatch.operators.activity import feed_only, msg_only
from pulsewatch.operators.feed import LIKE, VIEW

BUCKET_MINUTES = 15
APP_METRICS = ("feed_users", "views", "likes", "ctr", "messages_users", "messages_sent")


def alert_range(as_of: datetime) -> tuple[datetime, datetime]:
    """``[midnight of D-1, as_of floored to 15 minutes)``: the range one alert run checks."""
    return day_start(as_of.date() - timedelta(days=1)), floor_minutes(as_of, BUCKET_MINUTES)


def feed_bucket_metrics(activity: DataFrame, start: datetime | None, end: datetime | None) -> DataFrame:
    """``ts, feed_users, views, likes, ctr`` for each bucket in ``[start, end)`` with feed rows."""
    known = F.col("user_id").isNotNull()
    return (
        feed_only(activity)
        .where(in_time_range("time", start, end))
        .groupBy(bucket_start("time", BUCKET_MINUTES).alias("ts"))
        .agg(
            F.count_distinct("user_id").alias("feed_users"),
            F.count_if(known & (F.col("action") == VIEW)).alias("views"),
            F.count_if(known & (F.col("action") == LIKE)).alias("likes"),
        )
        .withColumn("ctr", safe_div(F.col("likes"), F.col("views")))
    )


def message_bucket_metrics(activity: DataFrame, start: datetime | None, end: datetime | None) -> DataFrame:
    """``ts, messages_users, messages_sent`` for each bucket in ``[start, end)`` with messages."""
    return (
        msg_only(activity)
        .where(in_time_range("time", start, end))
        .groupBy(bucket_start("time", BUCKET_MINUTES).alias("ts"))
        .agg(
            F.count_distinct("user_id").alias("messages_users"),
            F.count("user_id").alias("messages_sent"),
        )
    )


def join_app_metrics(feed: DataFrame, msg: DataFrame) -> DataFrame:
    """Feed buckets with the messenger metrics of the same bucket (0 when it has none)."""
    joined = feed.join(msg, "ts", "left")
    return joined.select(
        "ts",
        F.to_date("ts").alias("date"),
        F.date_format("ts", "HH:mm").alias("hm"),
        "feed_users",
        "views",
        "likes",
        "ctr",
        F.coalesce("messages_users", F.lit(0)).cast("bigint").alias("messages_users"),
        F.coalesce("messages_sent", F.lit(0)).cast("bigint").alias("messages_sent"),
    )


def feed_metrics_15m(activity: DataFrame, as_of: datetime) -> DataFrame:
    start, end = alert_range(as_of)
    return feed_bucket_metrics(activity, start, end)


def message_metrics_15m(activity: DataFrame, as_of: datetime) -> DataFrame:
    start, end = alert_range(as_of)
    return message_bucket_metrics(activity, start, end)


def app_metrics_between(activity: DataFrame, start: datetime | None, end: datetime | None) -> DataFrame:
    """The six app metrics for every bucket in ``[start, end)`` that has a feed row."""
    return join_app_metrics(
        feed_bucket_metrics(activity, start, end), message_bucket_metrics(activity, start, end)
    )


def app_metrics_15m(activity: DataFrame, as_of: datetime) -> DataFrame:
    """The six alert metrics per closed bucket since yesterday's midnight, in time order."""
    start, end = alert_range(as_of)
    return app_metrics_between(activity, start, end)


def metrics_15m_history(activity: DataFrame, as_of: datetime, history_start: datetime) -> DataFrame:
    """The six app metrics for every closed bucket from ``history_start`` on."""
    return app_metrics_between(activity, history_start, floor_minutes(as_of, BUCKET_MINUTES))


def metric_series_long(app_metrics: DataFrame, metrics=APP_METRICS) -> DataFrame:
    """``metric, ts, value``: one row per bucket and metric, NULL values kept."""
    wide = app_metrics.select("ts", *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot("ts", list(metrics), "metric", "value").select("metric", "ts", "value")


def late_arrivals_by_bucket(activity: DataFrame, delay_minutes: int = 15) -> DataFrame:
    """``service, ts, rows, late_rows, max_delay_s`` for every 15-minute bucket holding rows.

    ``late_rows`` landed more than ``delay_minutes`` after their bucket closed: the rows a
    stream with that watermark delay would miss and a batch repair must restate.
    """
    ts = bucket_start("time", BUCKET_MINUTES)
    end = F.col("ts") + F.expr(f"INTERVAL {BUCKET_MINUTES} MINUTES")
    rows = activity.select("service", "ingested_at", ts.alias("ts"))
    limit = F.col("ts") + F.expr(f"INTERVAL {BUCKET_MINUTES + delay_minutes} MINUTES")
    agg = rows.groupBy("service", "ts").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("ingested_at") > limit).alias("late_rows"),
        F.max("ingested_at").alias("last_landed"),
    )
    return agg.select(
        "service",
        "ts",
        "rows",
        "late_rows",
        F.greatest(F.timestamp_diff("SECOND", end, F.col("last_landed")), F.lit(0)).cast("bigint").alias("max_delay_s"),
    )

