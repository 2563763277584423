"""Scheduled jobs: compute a report or an alert run, deliver it, and store its chart series.

Delivery is a merge into the outbox (see :mod:`pulsewatch.sources.outbox`): a rerun with the
same report time adds nothing. The small aggregate every job is built on is checkpointed
into the cluster's shared checkpoint folder, so the logs are scanned once per job even
though the result feeds the return value, the outbox and the chart table, and a lost
executor never forces a re-scan of the logs.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewatch.functions import day_start, resolve_as_of
from pulsewatch.operators import anomaly, buckets, charts, feed, hourly, text
from pulsewatch.plans import maintenance
from pulsewatch.plans.app_report import AppReportInputs
from pulsewatch.plans.common import load_activity, run_concurrently
from pulsewatch.sources.logs import read_metric_rules
from pulsewatch.sources.outbox import REPORTS_CHANNEL, merge_keyed, merge_outbox, outbox_messages, read_outbox
from pulsewatch.sources.storage import job_root

CHART_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("panel", T.StringType()),
        T.StructField("series", T.StringType()),
        T.StructField("x", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("label", T.StringType()),
        T.StructField("y_max", T.DoubleType()),
    ]
)
CHART_KEYS = ["report", "period", "panel", "series", "x"]


def _roots(spark, tables_dir, outbox_root, charts_root):
    return (
        outbox_root or job_root(spark, tables_dir, "outbox"),
        charts_root or job_root(spark, tables_dir, "charts"),
    )


def reported_day(as_of: datetime) -> str:
    """The period of a daily report's message and charts: the day before the run."""
    return (as_of.date() - timedelta(days=1)).isoformat()


def store_charts(spark: SparkSession, rows: DataFrame, root: str) -> None:
    """Add chart points that aren't stored yet; columns a chart doesn't use are NULL."""
    for field in CHART_SCHEMA.fields:
        if field.name not in rows.columns:
            rows = rows.withColumn(field.name, F.lit(None).cast(field.dataType))
    merge_keyed(spark, rows, root, CHART_KEYS, CHART_SCHEMA)


# ---------------------------------------------------------------------------------------
# Feed report.


def feed_report_messages(daily: DataFrame, as_of) -> DataFrame:
    texts = text.feed_report_text(feed.feed_snapshot(daily, as_of))
    return outbox_messages("feed_report", REPORTS_CHANNEL, F.date_format("day", "yyyy-MM-dd"), F.lit(None), texts)


def feed_report_job(spark: SparkSession, tables_dir: str, as_of=None, outbox_root: str | None = None, charts_root: str | None = None) -> DataFrame:
    """Seven days of feed KPIs; yesterday's text goes to the outbox and the chart series are stored."""
    as_of = resolve_as_of(spark, as_of)
    outbox_root, charts_root = _roots(spark, tables_dir, outbox_root, charts_root)
    daily = feed.feed_daily_metrics(load_activity(spark, tables_dir), as_of).checkpoint()
    period = reported_day(as_of)
    chart = charts.feed_chart_data(daily).select(
        F.lit("feed_report").alias("report"),
        F.lit(period).alias("period"),
        "panel",
        "series",
        F.date_format("day", "yyyy-MM-dd").alias("x"),
        "value",
        "label",
        "y_max",
    )
    run_concurrently(
        lambda: merge_outbox(spark, feed_report_messages(daily, as_of), outbox_root),
        lambda: store_charts(spark, chart, charts_root),
    )
    return daily.orderBy("day")


# ---------------------------------------------------------------------------------------
# Application report.


def app_report_messages(headline: DataFrame, comparison: DataFrame, as_of) -> DataFrame:
    report_day = F.lit(as_of.date()).cast("date")
    rendered = text.render_app_reports(headline.withColumn("report_day", report_day), comparison.withColumn("report_day", report_day))
    return outbox_messages("app_report", REPORTS_CHANNEL, F.date_format("day", "yyyy-MM-dd"), F.lit(None), rendered)


def report_inputs(spark: SparkSession, tables_dir: str, act: DataFrame, as_of, first_seen_root: str | None) -> AppReportInputs:
    """Report aggregates built on the maintained first-seen table.

    Every run first merges the landed days that closed since the last run (landing days
    before the report date), so a daily run reads one new day of rows for first-seen dates
    instead of the whole history; rows landed since then are read from the logs.
    """
    root = first_seen_root or job_root(spark, tables_dir, "report_first_seen")
    closed = day_start(as_of.date())
    maintenance.merge_closed_increments(spark, act, root, closed)
    stored = maintenance.read_user_first_seen_by_source(spark, root)
    return AppReportInputs(act, as_of, stored, open_from=closed)


def app_report_job(
    spark: SparkSession,
    tables_dir: str,
    as_of=None,
    outbox_root: str | None = None,
    charts_root: str | None = None,
    first_seen_root: str | None = None,
) -> DataFrame:
    """Headline numbers and per-service comparison; delivers the report text and stores its charts."""
    as_of = resolve_as_of(spark, as_of)
    outbox_root, charts_root = _roots(spark, tables_dir, outbox_root, charts_root)
    act = load_activity(spark, tables_dir)
    inputs = report_inputs(spark, tables_dir, act, as_of, first_seen_root)
    headline, comparison = inputs.headline(), inputs.comparison()
    chart = charts.app_chart_data(inputs.acquisition(), inputs.week_over_week(), hourly.hourly_active_by_os(act, as_of)).select(
        F.lit("app_report").alias("report"), F.lit(reported_day(as_of)).alias("period"), "panel", "series", "x", "value"
    )
    run_concurrently(
        lambda: merge_outbox(spark, app_report_messages(headline, comparison, as_of), outbox_root),
        lambda: store_charts(spark, chart, charts_root),
    )
    app_rows = headline.unpivot([], ["activity", "dau", "new_users"], "metric", "current").select(
        "metric",
        F.lit("app").alias("service"),
        F.col("current").cast("double").alias("current"),
        F.lit(None).cast("double").alias("prev_day"),
        F.lit(None).cast("double").alias("prev_week"),
    )
    return app_rows.unionByName(comparison.orderBy(*text.comparison_order()))


# ---------------------------------------------------------------------------------------
# Alert run.


def alert_run(act: DataFrame, rules: DataFrame, as_of) -> DataFrame:
    """Bands and verdicts of every enabled rule's metric over the alert range (checkpointed)."""
    series = buckets.metric_series_long(buckets.app_metrics_15m(act, as_of))
    return anomaly.detect_with_rules(series, rules).checkpoint()


def last_verdicts(judged: DataFrame) -> DataFrame:
    """Last bucket of each metric with direction and deviation on alerting rows."""
    last = anomaly.last_rows(judged).select(*anomaly.FLAG_COLUMNS)
    return anomaly.with_direction(last, alerts_only=False).orderBy("metric")


def alert_messages(verdicts: DataFrame, rules: DataFrame) -> DataFrame:
    alerts = text.alert_text(anomaly.alert_deviation(verdicts))
    # The rules table holds one row per configured metric.
    routed = alerts.join(F.broadcast(rules.select("metric", "channel")), "metric", "left")
    return outbox_messages(
        "alert", F.col("channel"), F.date_format("ts", "yyyy-MM-dd HH:mm"), F.col("metric"), routed
    )


def anomaly_alert_job(spark: SparkSession, tables_dir: str, as_of=None, outbox_root: str | None = None, charts_root: str | None = None) -> DataFrame:
    """Judge each enabled metric at the last closed bucket; deliver alerts and store their charts."""
    as_of = resolve_as_of(spark, as_of)
    outbox_root, charts_root = _roots(spark, tables_dir, outbox_root, charts_root)
    rules = read_metric_rules(spark, tables_dir)
    judged = alert_run(load_activity(spark, tables_dir), rules, as_of)
    verdicts = last_verdicts(judged)
    chart = charts.alert_chart_data(judged, verdicts).select(
        F.lit("alert").alias("report"),
        F.date_format(F.max("ts").over(Window.partitionBy("metric")), "yyyy-MM-dd HH:mm").alias("period"),
        F.col("metric").alias("panel"),
        "series",
        F.date_format("ts", "yyyy-MM-dd HH:mm").alias("x"),
        "value",
    )
    run_concurrently(
        lambda: merge_outbox(spark, alert_messages(verdicts, rules), outbox_root),
        lambda: store_charts(spark, chart, charts_root),
    )
    return verdicts


# ---------------------------------------------------------------------------------------
# All messages of one run.


def notification_outbox_upsert(
    spark: SparkSession, tables_dir: str, as_of=None, outbox_root: str | None = None, first_seen_root: str | None = None
) -> DataFrame:
    """Merge the feed report, application report and alert texts of one run into the outbox."""
    as_of = resolve_as_of(spark, as_of)
    root = outbox_root or job_root(spark, tables_dir, "notification_outbox")
    act = load_activity(spark, tables_dir)
    rules = read_metric_rules(spark, tables_dir)
    daily, inputs, judged = run_concurrently(
        feed.feed_daily_metrics(act, as_of, 1).checkpoint,
        lambda: report_inputs(spark, tables_dir, act, as_of, first_seen_root),
        lambda: alert_run(act, rules, as_of),
    )
    headline, comparison = inputs.headline(), inputs.comparison()
    verdicts = last_verdicts(judged)
    messages = (
        feed_report_messages(daily, as_of)
        .unionByName(app_report_messages(headline, comparison, as_of))
        .unionByName(alert_messages(verdicts, rules))
    )
    merge_outbox(spark, messages, root)
    return read_outbox(spark, root).orderBy("kind", "period", "metric")
