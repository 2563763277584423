"""The continuous alert service: every 15-minute bucket judged and delivered as it closes.

One stream reads both logs and closes buckets; each micro-batch stores its buckets, judges them by
the configured rules over the stored ones before them, and delivers the alerts. All four tables
(buckets, verdicts, charts, outbox) only add rows whose key they lack. Spark repeats a micro-batch
that a stop cut short with the same rows, so a restart neither loses nor repeats anything.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewatch.functions import ts_lit
from pulsewatch.operators import anomaly, buckets
from pulsewatch.plans.jobs import alert_messages, store_charts
from pulsewatch.sources.logs import read_metric_rules
from pulsewatch.sources.outbox import merge_keyed, merge_outbox, read_keyed
from pulsewatch.sources.storage import job_root, list_children
from pulsewatch.streaming.alerts import ALERT_SCHEMA
from pulsewatch.streaming.metrics import stream_logs, streamed_bucket_metrics

VERDICT_SCHEMA = T.StructType([*ALERT_SCHEMA.fields, T.StructField("channel", T.StringType())])
MINUTE = "yyyy-MM-dd HH:mm"


def buckets_before(spark: SparkSession, root: str, schema: T.StructType, ts: datetime, count: int) -> DataFrame:
    """The last ``count`` stored buckets before ``ts``, from as few months as hold them."""
    months = [name.removeprefix("month=") for name in list_children(spark, root)]
    months = sorted((m for m in months if m <= f"{ts:%Y-%m}"), reverse=True)
    found = spark.createDataFrame([], schema)
    for k in range(1, len(months) + 1):
        found = read_keyed(spark, root, schema, months[:k]).where(F.col("ts") < ts_lit(ts)).orderBy(F.desc("ts")).limit(count)
        if found.count() == count:
            break
    return found


def judge_by_rules(series: DataFrame, rules: DataFrame, first: datetime) -> DataFrame:
    """A verdict for every bucket from ``first`` on and every enabled rule, as if it were the latest."""
    judged = anomaly.detect_with_rules(buckets.metric_series_long(series), rules, centred=False)
    verdicts = anomaly.with_direction(judged.select(*anomaly.FLAG_COLUMNS), alerts_only=False)
    # The rules table holds one row per configured metric.
    channels = F.broadcast(rules.select("metric", "channel"))
    return verdicts.where(F.col("ts") >= ts_lit(first)).join(channels, "metric").select(*VERDICT_SCHEMA.fieldNames())


def alert_charts(alerts: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Value and band lines of each alert's metric from the midnight before its day up to its bucket."""
    start = F.date_sub(F.to_date("ts"), 1).cast("timestamp_ntz")
    charted = alerts.select(
        "metric",
        F.date_format("ts", MINUTE).alias("period"),
        F.explode(F.sequence(start, F.col("ts"), F.expr(f"INTERVAL {buckets.BUCKET_MINUTES} MINUTES"))).alias("ts"),
    )
    rows = verdicts.select("metric", "ts", "value", "high", "low").join(charted, ["metric", "ts"])
    return rows.unpivot(["metric", "period", "ts"], ["value", "high", "low"], "series", "value").select(
        F.lit("alert").alias("report"), "period", F.col("metric").alias("panel"), "series", F.date_format("ts", MINUTE).alias("x"), "value"
    )


def deliver_closed_buckets(spark: SparkSession, closed: DataFrame, rules: DataFrame, root: str) -> None:
    """Store newly closed buckets and their verdicts; send the alerts among them and store their charts."""
    closed = closed.checkpoint()
    first, last = closed.agg(F.min("ts"), F.max("ts")).first()
    sizes = [row["n"] for row in rules.where("enabled").select("n").distinct().collect()]
    if first is None or not sizes:
        return
    merge_keyed(spark, closed, f"{root}/buckets", ["ts"], closed.schema, period="ts")
    before = buckets_before(spark, f"{root}/buckets", closed.schema, first, max(n + n // 2 for n in sizes))
    verdicts = judge_by_rules(before.unionByName(closed), rules, first)
    merge_keyed(spark, verdicts, f"{root}/verdicts", ["metric", "ts"], VERDICT_SCHEMA, period="ts")

    # What is sent follows the stored verdicts, also if the rules changed before a repeated run.
    stored = read_keyed(spark, f"{root}/verdicts", VERDICT_SCHEMA, stored_months(spark, f"{root}/verdicts", first, last))
    alerts = stored.where((F.col("alert") == 1) & F.col("ts").between(ts_lit(first), ts_lit(last))).checkpoint()
    if not alerts.isEmpty():
        merge_outbox(spark, alert_messages(alerts.drop("channel"), alerts.select("metric", "channel").distinct()), f"{root}/outbox")
        store_charts(spark, alert_charts(alerts, stored), f"{root}/charts")


def stored_months(spark: SparkSession, root: str, first: datetime, last: datetime) -> list[str]:
    """The stored months from the one before ``first`` (a chart begins a day earlier) to ``last``'s."""
    months = sorted(name.removeprefix("month=") for name in list_children(spark, root))
    earlier = [m for m in months if m < f"{first:%Y-%m}"]
    return earlier[-1:] + [m for m in months if f"{first:%Y-%m}" <= m <= f"{last:%Y-%m}"]


def start_alert_service(
    spark: SparkSession, tables_dir: str, root: str, delay_minutes: int = 15, max_files: int | None = None, every: str | None = None
):
    """Start the service; returns the running query.

    With ``every`` (such as ``"1 minute"``) it keeps running and picks up new log files at that
    interval; without it, it handles what is there and stops. Changed rules apply to the buckets
    that close from then on.
    """

    def deliver(closed: DataFrame, batch_id: int) -> None:
        deliver_closed_buckets(spark, closed, read_metric_rules(spark, tables_dir), root)

    writer = (
        streamed_bucket_metrics(stream_logs(spark, tables_dir, max_files), delay_minutes)
        .writeStream.foreachBatch(deliver)
        .outputMode("append")
        .option("checkpointLocation", f"{root}/_checkpoint")
    )
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def stream_alert_job(spark: SparkSession, tables_dir: str, delay_minutes: int = 15, out_root: str | None = None) -> DataFrame:
    """Run the alert service over the rows that are there and return all its verdicts."""
    root = out_root or job_root(spark, tables_dir, f"alert_service_delay{delay_minutes}")
    start_alert_service(spark, tables_dir, root, delay_minutes).awaitTermination()
    return read_keyed(spark, f"{root}/verdicts", VERDICT_SCHEMA).orderBy("metric", "ts")
