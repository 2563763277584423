"""Daily feed KPIs: daily active users, views, likes and click-through rate.

Views and likes count events whose ``action`` is exactly ``view`` or ``like`` and whose user
is known; other spellings count toward DAU only. Repeated rows count each time: nothing
tells a client retry from a real repeat. CTR is likes / views and NULL without views.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewatch.functions import day_of, day_start, in_time_range, safe_div
from pulsewatch.operators.activity import feed_only

VIEW = "view"
LIKE = "like"


def _kpi_aggregates() -> list:
    known = F.col("user_id").isNotNull()
    return [
        F.count_distinct("user_id").alias("dau"),
        F.count_if(known & (F.col("action") == VIEW)).alias("views"),
        F.count_if(known & (F.col("action") == LIKE)).alias("likes"),
    ]


def feed_kpis_by_day(feed_rows: DataFrame) -> DataFrame:
    """``day, dau, views, likes, ctr`` for each day that has feed rows, in day order."""
    return (
        feed_rows.groupBy(day_of("time").alias("day"))
        .agg(*_kpi_aggregates())
        .withColumn("ctr", safe_div(F.col("likes"), F.col("views")))
    )


def feed_daily_metrics(activity: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Feed KPIs for each day from ``D-days`` to ``D-1`` that has feed rows."""
    d = as_of.date()
    rows = feed_only(activity).where(
        in_time_range("time", day_start(d - timedelta(days=days)), day_start(d))
    )
    return feed_kpis_by_day(rows)


def feed_metrics_history(activity: DataFrame, as_of: datetime) -> DataFrame:
    """Feed KPIs for every day before ``D`` that has feed rows, wrong clocks included."""
    return feed_kpis_by_day(feed_only(activity).where(in_time_range("time", None, day_start(as_of.date()))))


def feed_snapshot(daily: DataFrame, as_of: datetime) -> DataFrame:
    """The ``D-1`` row of a daily KPI frame; empty when yesterday had no feed rows."""
    return daily.where(F.col("day") == F.lit(as_of.date() - timedelta(days=1)))


def dau_approx(activity: DataFrame, as_of: datetime, days: int = 7, rsd: float = 0.01) -> DataFrame:
    """Feed DAU from a HyperLogLog++ sketch next to the exact count, for ``D-days..D-1``.

    Both count the distinct users of a day, so only one row per user and day is shuffled, and
    each task builds one partial sketch per day; ``rsd`` is its relative standard deviation.
    """
    d = as_of.date()
    rows = feed_only(activity).where(
        in_time_range("time", day_start(d - timedelta(days=days)), day_start(d))
    )
    return (
        rows.select(day_of("time").alias("day"), "user_id").distinct()
        .groupBy("day")
        .agg(
            F.approx_count_distinct("user_id", rsd).cast("double").alias("dau"),
            F.count("user_id").alias("dau_exact"),
        )
    )


def feed_daily_metrics_by_segment(activity: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """``day, source, os, dau, views, likes, ctr`` for ``D-days..D-1``, segments as stored.

    ``source`` and ``os`` are grouped exactly as logged (other spellings and NULL are their
    own segments). A user whose rows carry two sources counts in both segments.
    """
    d = as_of.date()
    rows = feed_only(activity).where(in_time_range("time", day_start(d - timedelta(days=days)), day_start(d)))
    return (
        rows.groupBy(day_of("time").alias("day"), "source", "os")
        .agg(*_kpi_aggregates())
        .withColumn("ctr", safe_div(F.col("likes"), F.col("views")))
    )
