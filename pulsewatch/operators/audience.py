"""Daily audiences of the application and of each service.

Audience sets never sit in one array or one task. Instead every query first reduces the
rows to one row per ``(day, user)`` with per-service event counts (partial aggregation on
the map side collapses even a very hot account to one row per task), then counts users
with flags: feed, msg, both (intersection) and either (union). Rows with a NULL user count
as events but never as users.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewatch.functions import day_of, in_days, round_half_even, safe_div
from pulsewatch.operators.activity import FEED, MSG

DEFAULT_OFFSETS = (1, 2, 8)


def offset_days(as_of: datetime, offsets: Sequence[int]) -> list[date]:
    """``D-k`` for every offset ``k``."""
    return [as_of.date() - timedelta(days=k) for k in offsets]


def days_frame(spark, days: Sequence[date]) -> DataFrame:
    """A tiny frame with one row per requested report day (its size is the parameter list)."""
    return spark.createDataFrame([(d,) for d in days], "day date")


def user_day_events(rows: DataFrame) -> DataFrame:
    """``day, user_id, feed_events, msg_events``: one row per active user and day.

    The NULL user forms its own group, so event totals stay complete.
    """
    return rows.groupBy(day_of("time").alias("day"), "user_id").agg(
        F.count_if(F.col("service") == FEED).alias("feed_events"),
        F.count_if(F.col("service") == MSG).alias("msg_events"),
    )


def service_day_stats(user_days: DataFrame, *more: Column) -> DataFrame:
    """Per day: users per service, intersection, union, event totals per service, and ``more`` aggregates."""
    known = F.col("user_id").isNotNull()
    in_feed = known & (F.col("feed_events") > 0)
    in_msg = known & (F.col("msg_events") > 0)
    return user_days.groupBy("day").agg(
        F.count_if(in_feed).alias("feed_users"),
        F.count_if(in_msg).alias("msg_users"),
        F.count_if(in_feed & in_msg).alias("both_users"),
        F.count_if(in_feed | in_msg).alias("either_users"),
        F.sum("feed_events").alias("feed_rows"),
        F.sum("msg_events").alias("msg_rows"),
        *more,
    )


def events_per_user(rows: Column, users: Column) -> Column:
    """Events divided by users, rounded half to even to 2 decimals; NULL without users."""
    return round_half_even(safe_div(rows, users), 2)


def service_stats_for_days(activity: DataFrame, days: Sequence[date]) -> DataFrame:
    """Service stats for exactly ``days`` (zero rows filled in for days without events)."""
    stats = service_day_stats(user_day_events(activity.where(in_days("time", days))))
    grid = days_frame(activity.sparkSession, days)
    # The aggregate holds at most one row per requested day, so it is safe to broadcast.
    filled = grid.join(F.broadcast(stats), "day", "left")
    counts = ["feed_users", "msg_users", "both_users", "either_users", "feed_rows", "msg_rows"]
    return filled.select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def service_dau(activity: DataFrame, as_of: datetime, offsets: Sequence[int] = DEFAULT_OFFSETS) -> DataFrame:
    """``day, feed, msg, both``: distinct users per service on each ``D-k``; ``both`` is the intersection."""
    return dau_from_stats(service_stats_for_days(activity, offset_days(as_of, offsets)))


def dau_from_stats(stats: DataFrame) -> DataFrame:
    return stats.select(
        "day",
        F.col("feed_users").alias("feed"),
        F.col("msg_users").alias("msg"),
        F.col("both_users").alias("both"),
    )


def service_activity_per_user(
    activity: DataFrame, as_of: datetime, offsets: Sequence[int] = DEFAULT_OFFSETS
) -> DataFrame:
    """``day, feed, msg, both``: events per active user; ``both`` is all events over the union."""
    return per_user_from_stats(service_stats_for_days(activity, offset_days(as_of, offsets)))


def per_user_from_stats(stats: DataFrame) -> DataFrame:
    return stats.select(
        "day",
        events_per_user(F.col("feed_rows"), F.col("feed_users")).alias("feed"),
        events_per_user(F.col("msg_rows"), F.col("msg_users")).alias("msg"),
        events_per_user(F.col("feed_rows") + F.col("msg_rows"), F.col("either_users")).alias("both"),
    )


def app_total_activity(activity: DataFrame, as_of: datetime) -> DataFrame:
    """``activity_sum``: all feed and message rows of ``D-1``, NULL users and repeats included."""
    yesterday = as_of.date() - timedelta(days=1)
    return activity.where(in_days("time", [yesterday])).agg(F.count(F.lit(1)).alias("activity_sum"))


def app_dau(activity: DataFrame, as_of: datetime) -> DataFrame:
    """``dau``: distinct known users active in either service on ``D-1``."""
    yesterday = as_of.date() - timedelta(days=1)
    return activity.where(in_days("time", [yesterday])).agg(F.count_distinct("user_id").alias("dau"))


def audience_overlap_sets(activity: DataFrame, as_of: datetime) -> DataFrame:
    """``feed, msg, both, either``: sizes of yesterday's audiences, their intersection and union."""
    yesterday = as_of.date() - timedelta(days=1)
    members = (
        activity.where(in_days("time", [yesterday]) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.bool_or(F.col("service") == FEED).alias("in_feed"),
            F.bool_or(F.col("service") == MSG).alias("in_msg"),
        )
    )
    return members.agg(
        F.count_if("in_feed").alias("feed"),
        F.count_if("in_msg").alias("msg"),
        F.count_if(F.col("in_feed") & F.col("in_msg")).alias("both"),
        F.count(F.lit(1)).alias("either"),
    )


def service_dau_approx(
    activity: DataFrame, as_of: datetime, offsets: Sequence[int] = DEFAULT_OFFSETS, rsd: float = 0.01
) -> DataFrame:
    """``day, feed, msg, both`` estimated with HyperLogLog++ sketches.

    Feed and message audiences are sketched straight from the rows (only sketches are
    shuffled). ``both`` sketches the message senders who are also feed users that day; that
    membership is exact, as in a ``user_id IN (feed users)`` filter.
    """
    days = offset_days(as_of, offsets)
    rows = activity.where(in_days("time", days) & F.col("user_id").isNotNull()).withColumn(
        "day", day_of("time")
    )
    # Distinct (day, user) pairs first: partial aggregation collapses a very active account
    # before the shuffle, so the join never sees its raw rows.
    feed_users = rows.where(F.col("service") == FEED).select("day", "user_id").distinct()
    senders = rows.where(F.col("service") == MSG).select("day", "user_id").distinct()
    both_rows = senders.join(feed_users, ["day", "user_id"], "left_semi")
    sketches = rows.groupBy("day").agg(
        F.approx_count_distinct(F.when(F.col("service") == FEED, F.col("user_id")), rsd).alias("feed"),
        F.approx_count_distinct(F.when(F.col("service") == MSG, F.col("user_id")), rsd).alias("msg"),
    )
    both = both_rows.groupBy("day").agg(F.approx_count_distinct("user_id", rsd).alias("both"))
    grid = days_frame(activity.sparkSession, days)
    # Both aggregates hold at most one row per requested day.
    out = grid.join(F.broadcast(sketches), "day", "left").join(F.broadcast(both), "day", "left")
    return out.select(
        "day",
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in ("feed", "msg", "both")],
    )
