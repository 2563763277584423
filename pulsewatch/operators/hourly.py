"""Active users per hour, service and operating system.

``os`` is grouped exactly as stored (NULL is its own group). Exact counts use a distinct
aggregate, which Spark plans as a partial aggregation on ``(group, user)`` followed by a
count, so a hot account costs one row per task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewatch.functions import bucket_start, day_start, in_days, in_time_range


def hourly_active_by_os(activity: DataFrame, as_of: datetime) -> DataFrame:
    """``service, os, hour, active_users`` for every hour of ``D-1`` that has rows."""
    yesterday = as_of.date() - timedelta(days=1)
    return (
        activity.where(in_days("time", [yesterday]))
        .groupBy("service", "os", F.hour("time").alias("hour"))
        .agg(F.count_distinct("user_id").alias("active_users"))
    )


def hourly_active_approx(activity: DataFrame, as_of: datetime, rsd: float = 0.01) -> DataFrame:
    """As :func:`hourly_active_by_os`, with HyperLogLog++ estimates (only sketches are shuffled)."""
    yesterday = as_of.date() - timedelta(days=1)
    return (
        activity.where(in_days("time", [yesterday]))
        .groupBy("service", "os", F.hour("time").alias("hour"))
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("active_users"))
    )


def hourly_active_history(activity: DataFrame, as_of: datetime) -> DataFrame:
    """``service, os, hour_start, active_users`` for every hour before ``D`` that has rows."""
    return (
        activity.where(in_time_range("time", None, day_start(as_of.date())))
        .groupBy("service", "os", bucket_start("time", 60).alias("hour_start"))
        .agg(F.count_distinct("user_id").alias("active_users"))
    )
