"""Streamed 15-minute app metrics: each closed bucket emitted once, in place of polling.

Both logs are read as streams and stacked. Streaming rejects exact distinct aggregates, so
distinct users are counted with two chained event-time aggregations: first per
``(bucket, service, user)``, then per bucket. A bucket is emitted once the watermark
(latest event time seen minus ``delay``) passes its end, and never revised; rows landing
later are left to the batch repair path (:mod:`pulsewatch.plans.maintenance`). The file
sink and the checkpoint make the output exactly-once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.functions import HISTORY_START, ts_lit
from pulsewatch.operators.activity import FEED, MSG, activity_union
from pulsewatch.operators.feed import LIKE, VIEW
from pulsewatch.sources.logs import FEED_ACTIONS_SCHEMA, MESSAGE_ACTIONS_SCHEMA, stream_table, table_path
from pulsewatch.sources.storage import job_root

BUCKET = "15 minutes"

#: Most partitions of the stream's state. Each writes its own files in every micro-batch, however few users it holds.
STATE_PARTITIONS = 32


def stream_logs(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Both logs as one streaming activity frame (declared schemas, stored order)."""
    feed = stream_table(spark, table_path(tables_dir, "feed_actions"), FEED_ACTIONS_SCHEMA, "feed_actions", max_files)
    msg = stream_table(spark, table_path(tables_dir, "message_actions"), MESSAGE_ACTIONS_SCHEMA, "message_actions", max_files)
    return activity_union(feed, msg)


def streamed_bucket_metrics(activity: DataFrame, delay_minutes: int = 15, history_start: str = HISTORY_START) -> DataFrame:
    """The six app metrics per closed bucket of a streaming activity frame (append mode)."""
    known = F.col("user_id").isNotNull()
    is_feed = F.col("service") == FEED
    rows = activity.where(F.col("time") >= ts_lit(history_start)).withColumn(
        "event_time", F.col("time").cast("timestamp")
    )
    per_user = (
        rows.withWatermark("event_time", f"{delay_minutes} minutes")
        .groupBy(F.window("event_time", BUCKET).alias("bucket"), "service", "user_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(is_feed & known & (F.col("action") == VIEW)).alias("views"),
            F.count_if(is_feed & known & (F.col("action") == LIKE)).alias("likes"),
        )
    )
    per_bucket = per_user.groupBy("bucket").agg(
        F.sum(F.when(is_feed, F.col("rows")).otherwise(F.lit(0))).alias("feed_rows"),
        F.count_if(is_feed & known).alias("feed_users"),
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
        F.count_if((F.col("service") == MSG) & known).alias("messages_users"),
        F.sum(F.when((F.col("service") == MSG) & known, F.col("rows")).otherwise(F.lit(0))).alias("messages_sent"),
    )
    ts = F.col("bucket.start").cast("timestamp_ntz")
    return per_bucket.where(F.col("feed_rows") > 0).select(
        ts.alias("ts"),
        F.to_date(ts).alias("date"),
        F.date_format(ts, "HH:mm").alias("hm"),
        F.col("feed_users").cast("bigint").alias("feed_users"),
        F.col("views").cast("bigint").alias("views"),
        F.col("likes").cast("bigint").alias("likes"),
        F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double")).alias("ctr"),
        F.col("messages_users").cast("bigint").alias("messages_users"),
        F.col("messages_sent").cast("bigint").alias("messages_sent"),
    )


def start_stream_metrics(
    spark: SparkSession,
    tables_dir: str,
    out_root: str,
    delay_minutes: int = 15,
    max_files: int | None = None,
    every: str | None = None,
):
    """Start the bucket stream; returns the running query.

    With ``every`` (such as ``"1 minute"``) the stream keeps running and picks up new log
    files at that interval; without it, it processes what is available and stops.
    """
    return store_closed_buckets(stream_logs(spark, tables_dir, max_files), out_root, delay_minutes, every)


def store_closed_buckets(activity: DataFrame, out_root: str, delay_minutes: int = 15, every: str | None = None):
    """Append each closed bucket of a streaming activity frame to a sink; returns the running query."""
    writer = (
        streamed_bucket_metrics(activity, delay_minutes)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{out_root}/buckets")
        .option("checkpointLocation", f"{out_root}/_checkpoint")
    )
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    # A stream takes the session's settings over as it starts, and keeps this one for good.
    conf, name = activity.sparkSession.conf, "spark.sql.shuffle.partitions"
    partitions = conf.get(name)
    conf.set(name, min(int(partitions), STATE_PARTITIONS))
    try:
        return writer.start()
    finally:
        conf.set(name, partitions)


def run_stream_metrics(spark: SparkSession, tables_dir: str, out_root: str, delay_minutes: int = 15, max_files: int | None = None) -> str:
    """Process every available row, append newly closed buckets to the sink; returns the sink path."""
    start_stream_metrics(spark, tables_dir, out_root, delay_minutes, max_files).awaitTermination()
    return f"{out_root}/buckets"


def read_stream_buckets(spark: SparkSession, sink: str) -> DataFrame:
    """Buckets committed by the stream (the sink's log hides files of unfinished batches)."""
    return spark.read.parquet(sink)


def stream_metrics_15m(spark: SparkSession, tables_dir: str, delay_minutes: int = 15, out_root: str | None = None) -> DataFrame:
    """Run the streamed bucket metrics over the available rows and return the emitted buckets."""
    root = out_root or job_root(spark, tables_dir, f"stream_metrics_15m_delay{delay_minutes}")
    return read_stream_buckets(spark, run_stream_metrics(spark, tables_dir, root, delay_minutes)).orderBy("ts")
