"""Visits: runs of a user's activity, feed and messenger together, without a long pause."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch.functions import bucket_start, in_time_range, spread
from pulsewatch.operators.activity import MSG
from pulsewatch.operators.feed import LIKE, VIEW

COUNTS = ("events", "views", "likes", "messages")


def _spanning(counts: list[Column]) -> list[Column]:
    return [F.min("started").alias("started"), F.max("ended").alias("ended"), *counts]


def join_visits(visits: DataFrame, gap_minutes: int) -> DataFrame:
    """Join visits of a user that overlap or lie at most ``gap_minutes`` apart into one.

    Visits of different sets of rows joined this way equal the visits of all those rows, so parts
    may be computed apart and in any order.
    """
    in_time = Window.partitionBy("user_id").orderBy("started", "ended")
    reached = F.max("ended").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = reached.isNull() | (F.col("started") > reached + F.make_dt_interval(mins=F.lit(gap_minutes)))
    return (
        spread(visits, "user_id").withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "visit").agg(*_spanning([F.sum(c).alias(c) for c in COUNTS]))
        .drop("visit")
    )


def visits(activity: DataFrame, gap_minutes: int, history_start: datetime) -> DataFrame:
    """``user_id, started, ended, events, views, likes, messages`` of every visit since ``history_start``.

    Rows within one slot of ``gap_minutes`` always share a visit. They are added up before the rows
    of a user meet, so an account that never pauses brings one row a slot, not all its events.
    """
    rows = activity.where(F.col("user_id").isNotNull() & in_time_range("time", history_start, None))
    feed = F.col("service") != MSG
    counts = [
        F.count("*").alias("events"), F.count_if(feed & (F.col("action") == VIEW)).alias("views"),
        F.count_if(feed & (F.col("action") == LIKE)).alias("likes"), F.count_if(~feed).alias("messages"),
    ]
    rows = rows.select("*", F.col("time").alias("started"), F.col("time").alias("ended"), bucket_start("time", gap_minutes).alias("slot"))
    slots = spread(rows, "user_id", "slot").groupBy("user_id", "slot").agg(*_spanning(counts))
    return join_visits(slots.drop("slot"), gap_minutes)
