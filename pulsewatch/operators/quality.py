"""Row validation and data-quality counts of the raw logs.

A row is rejected, with the first matching reason, when its user is unknown
(``null_user``), when a feed row's action is not exactly ``view`` or ``like``
(``bad_action``), or when its clock reads before 2000 (``bad_time``). Exact repeats are
kept: nothing tells a client retry from a real repeat.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewatch.functions import day_start, in_time_range, ts_lit
from pulsewatch.operators.activity import FEED, MSG

VALID_ACTIONS = ("view", "like")
# Clocks before this moment are device errors.
VALID_SINCE = "2000-01-01 00:00:00"


def bad_action(service: Column, action: Column) -> Column:
    return (service == FEED) & (action.isNull() | ~action.isin(*VALID_ACTIONS))


def rejection_reason(service: Column, user_id: Column, action: Column, time: Column) -> Column:
    """The first failed check of a row, or NULL for a good row."""
    return (
        F.when(user_id.isNull(), F.lit("null_user"))
        .when(bad_action(service, action), F.lit("bad_action"))
        .when(time < ts_lit(VALID_SINCE), F.lit("bad_time"))
    )


def tag_raw(feed_actions: DataFrame, message_actions: DataFrame) -> DataFrame:
    """Both raw logs stacked with every column, a ``service`` tag and a ``reason`` (NULL if good)."""
    feed = feed_actions.withColumn("service", F.lit(FEED))
    msg = message_actions.withColumn("service", F.lit(MSG)).withColumn("action", F.lit(None).cast("string"))
    raw = feed.unionByName(msg, allowMissingColumns=True)
    return raw.withColumn(
        "reason", rejection_reason(F.col("service"), F.col("user_id"), F.col("action"), F.col("time"))
    )


def _quality_counts(raw: DataFrame, service: str, delay_minutes: int) -> DataFrame:
    """Per landed day counts of one raw log; exact copies are found by grouping whole rows."""
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    n = F.col("_copies")

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, n).otherwise(F.lit(0)))

    action_bad = bad_action(F.lit(service), F.col("action")) if "action" in raw.columns else F.lit(False)
    late_limit = F.col("time") + F.expr(f"INTERVAL {delay_minutes} MINUTES")
    return copies.groupBy(F.to_date("ingested_at").alias("landed")).agg(
        F.sum(n).alias("rows"),
        weighted(F.col("user_id").isNull()).alias("null_user"),
        weighted(action_bad).alias("bad_action"),
        weighted(F.col("time") < ts_lit(VALID_SINCE)).alias("bad_time"),
        F.sum(n - 1).alias("repeats"),
        weighted(F.col("ingested_at") > late_limit).alias("late"),
        weighted(F.col("source").isNull()).alias("null_source"),
        weighted(F.col("os").isNull()).alias("null_os"),
    ).select(F.lit(service).alias("service"), "*")


def activity_quality_report(
    feed_actions: DataFrame,
    message_actions: DataFrame,
    delay_minutes: int = 15,
    landed_from: date | None = None,
    landed_to: date | None = None,
) -> DataFrame:
    """``service, landed, rows, null_user, bad_action, bad_time, repeats, late, null_source, null_os``.

    Exact copies share ``ingested_at``, so each landed day can be checked on its own: a
    daily run passes ``landed_from``/``landed_to`` and reads only the rows that landed in
    that range (the filter reaches the scan), instead of re-grouping the whole history.
    """
    cols = ["rows", "null_user", "bad_action", "bad_time", "repeats", "late", "null_source", "null_os"]
    start = day_start(landed_from) if landed_from else None
    end = day_start(landed_to + timedelta(days=1)) if landed_to else None
    feed = feed_actions.where(in_time_range("ingested_at", start, end))
    msg = message_actions.where(in_time_range("ingested_at", start, end))
    out = _quality_counts(feed, FEED, delay_minutes).unionByName(_quality_counts(msg, MSG, delay_minutes))
    return out.select("service", "landed", *[F.col(c).cast("bigint").alias(c) for c in cols])
