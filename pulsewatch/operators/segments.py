"""Which acquisition source, system, country or experiment group moved an alerting metric.

``alert_segments`` looks at one dimension at a time, ``alert_causes`` at combinations of them.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch.functions import bucket_start, safe_div, spread
from pulsewatch.operators.anomaly import COMPARE_DIGITS, DIP, PEAK
from pulsewatch.operators.buckets import BUCKET_MINUTES
from pulsewatch.operators.feed import LIKE, VIEW

DIMENSIONS = ("source", "os", "country", "exp_group")

#: Dimensions that causes combine, and how many causes of each alert are named.
CAUSE_DIMENSIONS = ("source", "os", "country")
MOST_CAUSES = 5


def _segment_counts(rows: DataFrame, bucket_starts: DataFrame, counts: dict) -> DataFrame:
    """``ts, dimension, segment, users`` and the sums of ``counts`` in the listed buckets.

    Rows are first counted per user and combination of segments, so that each event is read once
    for all dimensions and only these partial counts are repeated per dimension. All rows of a user
    in a bucket lie in one task, so the repeated counts are added up where they are made.
    """
    rows = rows.withColumn("ts", bucket_start("time", BUCKET_MINUTES))
    # At most 96 rows a calendar day.
    rows = spread(rows.join(F.broadcast(bucket_starts), "ts", "left_semi"), "ts", "user_id")
    per_user = rows.groupBy("ts", "user_id", *DIMENSIONS).agg(*[F.count_if(cond).alias(name) for name, cond in counts.items()])
    segments = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment")) for d in DIMENSIONS])
    return (
        per_user.select("ts", "user_id", *counts, F.inline(segments))
        .groupBy("ts", "dimension", "segment")
        .agg(F.count_distinct("user_id").alias("users"), *[F.sum(name).alias(name) for name in counts])
    )


def _long(segments: DataFrame, metrics: dict) -> DataFrame:
    """``ts, dimension, segment, metric, value``."""
    pairs = [F.struct(F.lit(m).alias("metric"), value.cast("double").alias("value")) for m, value in metrics.items()]
    return segments.select("ts", "dimension", "segment", F.inline(F.array(*pairs)))


def alert_segments(alerts: DataFrame, feed_actions: DataFrame, message_actions: DataFrame) -> DataFrame:
    """One row per alert (``metric, ts, prev_ts``), dimension and segment with rows in either bucket.

    Segments are the stored values, NULL included. A segment without rows in one of the buckets
    counts 0 there; its CTR is NULL without views.
    """
    starts = alerts.select("ts").union(alerts.select("prev_ts")).where(F.col("ts").isNotNull()).distinct()
    known = F.col("user_id").isNotNull()
    feed = _segment_counts(feed_actions, starts, {"views": known & (F.col("action") == VIEW), "likes": known & (F.col("action") == LIKE)})
    sent = _segment_counts(message_actions, starts, {"messages": known})
    ctr = safe_div(F.col("likes"), F.col("views"))
    values = _long(feed, {"feed_users": F.col("users"), "views": F.col("views"), "likes": F.col("likes"), "ctr": ctr}).unionByName(
        _long(sent, {"messages_users": F.col("users"), "messages_sent": F.col("messages")})
    )
    # Each alert looks at two buckets; both get their values in one join.
    looked_at = alerts.select(
        "metric",
        F.struct("ts", "prev_ts").alias("alert"),
        F.inline(F.array(F.struct("ts", F.lit(True).alias("current")), F.struct(F.col("prev_ts").alias("ts"), F.lit(False).alias("current")))),
    )
    compared = (
        looked_at.join(values, ["metric", "ts"])
        .groupBy("metric", "alert", "dimension", "segment")
        .agg(F.max(F.when(F.col("current"), F.col("value"))).alias("value"), F.max(F.when(~F.col("current"), F.col("value"))).alias("prev_value"))
    )
    absent = F.when(F.col("metric") != "ctr", F.lit(0.0))
    return compared.select(
        "metric",
        "alert.ts",
        "alert.prev_ts",
        "dimension",
        "segment",
        F.coalesce("value", absent).alias("value"),
        F.coalesce("prev_value", absent).alias("prev_value"),
    ).withColumn("change", F.col("value") - F.col("prev_value"))


def _combination_counts(rows: DataFrame, bucket_starts: DataFrame, counts: dict) -> DataFrame:
    """``ts, cause, users`` and the sums of ``counts`` for every combination that fixes some dimensions.

    ``cause`` holds ``dims`` and the fixed values. As in single segments, only partial counts per
    user are repeated, once for each of the seven sets of dimensions.
    """
    rows = rows.withColumn("ts", bucket_start("time", BUCKET_MINUTES))
    # At most 96 rows a calendar day.
    rows = spread(rows.join(F.broadcast(bucket_starts), "ts", "left_semi"), "ts", "user_id")
    per_user = rows.groupBy("ts", "user_id", *CAUSE_DIMENSIONS).agg(*[F.count_if(cond).alias(name) for name, cond in counts.items()])
    causes = [
        F.struct(
            F.lit(size).alias("size"),
            F.lit("+".join(fixed)).alias("dims"),
            *[(F.col(d) if d in fixed else F.lit(None).cast("string")).alias(d) for d in CAUSE_DIMENSIONS],
        )
        for size in range(1, len(CAUSE_DIMENSIONS) + 1)
        for fixed in combinations(CAUSE_DIMENSIONS, size)
    ]
    return (
        per_user.select("ts", "user_id", *counts, F.explode(F.array(*causes)).alias("cause"))
        .groupBy("ts", "cause")
        .agg(F.count_distinct("user_id").alias("users"), *[F.sum(name).alias(name) for name in counts])
    )


def alert_causes(alerts: DataFrame, feed_actions: DataFrame, message_actions: DataFrame) -> DataFrame:
    """The combinations of source, system and country that moved each alerting metric the most.

    ``alerts`` has ``metric, ts, prev_ts, value, prev_value, direction``. ``excess`` is how far a
    combination's count lies above (for a peak; below for a dip) what it would be if everyone had
    changed alike. For CTR it is the number of likes above what the previous rate would have given.
    Of equal ones, those that fix fewer dimensions come first.
    """
    starts = alerts.select("ts").union(alerts.select("prev_ts")).where(F.col("ts").isNotNull()).distinct()
    known = F.col("user_id").isNotNull()
    feed = _combination_counts(feed_actions, starts, {"views": known & (F.col("action") == VIEW), "likes": known & (F.col("action") == LIKE)})
    sent = _combination_counts(message_actions, starts, {"messages": known})

    def by_metric(counted: DataFrame, metrics: dict) -> DataFrame:
        pairs = [F.struct(F.lit(m).alias("metric"), F.col(count).alias("count"), F.col(of).alias("of")) for m, (count, of) in metrics.items()]
        return counted.select("ts", "cause", F.inline(F.array(*pairs)))

    values = by_metric(feed, {"feed_users": ("users", "users"), "views": ("views", "views"), "likes": ("likes", "likes"), "ctr": ("likes", "views")})
    values = values.unionByName(by_metric(sent, {"messages_users": ("users", "users"), "messages_sent": ("messages", "messages")}))
    looked_at = alerts.where(F.col("direction").isin(PEAK, DIP)).select(
        "metric",
        F.struct("ts", "value", "prev_value", "direction").alias("alert"),
        F.inline(F.array(F.struct("ts", F.lit(True).alias("current")), F.struct(F.col("prev_ts").alias("ts"), F.lit(False).alias("current")))),
    )

    def in_bucket(current: bool, name: str):
        return F.coalesce(F.sum(F.when(F.col("current") == current, F.col(name))), F.lit(0)).cast("double")

    compared = (
        looked_at.join(values, ["metric", "ts"]).groupBy("metric", "alert", "cause")
        .agg(in_bucket(True, "count").alias("now"), in_bucket(True, "of").alias("of"), in_bucket(False, "count").alias("before"))
    )
    value, previous = F.col("alert.value"), F.col("alert.prev_value")
    expected = (
        F.when(F.col("metric") == "ctr", previous * F.col("of"))
        .when(previous == 0, F.lit(0.0))
        .otherwise(F.try_divide(F.col("before") * value, previous))
    )
    excess = F.round(F.col("now") - expected, COMPARE_DIGITS)
    size = F.when(F.col("alert.direction") == PEAK, F.col("excess")).otherwise(-F.col("excess"))
    order = Window.partitionBy("metric", "alert.ts").orderBy(F.desc("size"), "cause")
    ranked = compared.withColumn("excess", excess).withColumn("size", size).where(F.col("size") > 0).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= MOST_CAUSES).select("metric", "alert.ts", "rank", "cause.dims", *[f"cause.{d}" for d in CAUSE_DIMENSIONS], "excess")
