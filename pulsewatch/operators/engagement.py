"""How the audience returns: rolling active users, and weekly arrivals, returns and losses.

Both start from one row per service, user and active day, where partial aggregation has
already collapsed very active accounts, and look at a user's neighbouring active days only. No
user is counted by joining days with windows of days.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch.functions import date_lit, day_of, day_start, in_time_range, safe_div
from pulsewatch.operators.activity import FEED, MSG, SERVICES

APP = "app"
WINDOWS = {"dau": 1, "wau": 7, "mau": 28}
WEEK = 7


def active_days(activity: DataFrame, before: datetime) -> DataFrame:
    """``service, user_id, day`` of every known user; service ``app`` stands for either log."""
    rows = activity.where(F.col("user_id").isNotNull() & in_time_range("time", None, before))
    days = rows.select("service", "user_id", day_of("time").alias("day")).distinct()
    return days.unionByName(days.select(F.lit(APP).alias("service"), "user_id", "day").distinct())


def active_users_rolling(activity: DataFrame, as_of: datetime, history_start: datetime) -> DataFrame:
    """``service, day, dau, wau, mau, stickiness`` for every day from ``history_start`` to ``D-1``.

    A user enters each window on an active day and leaves it when its length has passed without
    another one. So each active day adds one entry and one exit per window, and running sums over
    the days give the users inside.
    """
    first, last = history_start.date(), as_of.date() - timedelta(days=1)
    days = active_days(activity, day_start(as_of.date())).where(F.col("day") >= date_lit(first))
    following = F.lead("day").over(Window.partitionBy("service", "user_id").orderBy("day"))

    def change(day, window: str | None, by: int):
        counts = [F.lit(by if window in (None, name) else 0).alias(name) for name in WINDOWS]
        return F.struct(day.alias("day"), *counts)

    exits = [change(F.least(F.date_add("day", length), F.col("following")), name, -1) for name, length in WINDOWS.items()]
    changes = (
        days.withColumn("following", following)
        .select("service", F.explode(F.array(change(F.col("day"), None, 1), *exits)).alias("change"))
        .groupBy("service", "change.day").agg(*[F.sum(f"change.{name}").alias(name) for name in WINDOWS])
    )
    # One row per service and calendar day.
    grid = activity.sparkSession.createDataFrame([(s,) for s in (*SERVICES, APP)], "service string").select(
        "service", F.explode(F.sequence(date_lit(first), date_lit(last))).alias("day")
    )
    so_far = Window.partitionBy("service").orderBy("day")
    counted = grid.join(changes, ["service", "day"], "left").select(
        "service", "day", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in WINDOWS]
    )
    return counted.withColumn("stickiness", safe_div(F.col("dau"), F.col("mau")))


def user_flow_weekly(activity: DataFrame, as_of: datetime, history_start: datetime) -> DataFrame:
    """``service, week_start, active, arrived, stayed, returned, lost`` for the weeks up to ``D-1``.

    Weeks are counted back from ``D-1``. Each week of a user says whether they were there the week
    before; a week without one after it counts as lost in that next week.
    """
    end = as_of.date()
    weeks = max(0, (end - history_start.date()).days // WEEK)
    days = active_days(activity, day_start(end))
    back = F.floor((F.datediff(date_lit(end), "day") - 1) / WEEK).cast("int")
    by_user = Window.partitionBy("service", "user_id")
    # The week before the first reported one still tells who stayed and who was lost.
    user_weeks = (
        days.withColumn("first_day", F.min("day").over(by_user)).where(back <= weeks)
        .groupBy("service", "user_id", back.alias("week")).agg(F.min("first_day").alias("first_day"))
    )
    in_time = by_user.orderBy(F.desc("week"))
    stayed = F.coalesce(F.lag("week").over(in_time) == F.col("week") + 1, F.lit(False))
    left = F.coalesce(F.lead("week").over(in_time) != F.col("week") - 1, F.lit(True))
    arrived = F.col("first_day") >= F.date_sub(date_lit(end), (F.col("week") + 1) * WEEK)
    states = user_weeks.select("service", "week", stayed.alias("stayed"), arrived.alias("arrived"), left.alias("left"))
    per_week = states.groupBy("service", "week").agg(
        F.count("*").alias("active"), F.count_if("arrived").alias("arrived"),
        F.count_if(F.col("stayed") & ~F.col("arrived")).alias("stayed"),
        F.count_if(~F.col("stayed") & ~F.col("arrived")).alias("returned"), F.count_if("left").alias("left"),
    )
    lost = per_week.select("service", (F.col("week") - 1).alias("week"), F.col("left").alias("lost"))
    grid = activity.sparkSession.createDataFrame([(s, w) for s in (*SERVICES, APP) for w in range(weeks)], "service string, week int")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("active", "arrived", "stayed", "returned", "lost")]
    return grid.join(per_week.drop("left"), ["service", "week"], "left").join(lost, ["service", "week"], "left").select(
        "service", F.date_sub(date_lit(end), (F.col("week") + 1) * WEEK).alias("week_start"), *counts
    )


def audience_any_range(activity: DataFrame, as_of: datetime, history_start: datetime) -> DataFrame:
    """Users whom feed, messenger, both or either reached in every range of days up to ``D-1``.

    Split by stored source and system (``dimension``, ``segment``), besides ``all``. Within a range a
    user is counted on the first active day in it. For an active day that is so in every range
    that begins after the active day before it. Counting users by these two days therefore gives
    every range by running sums, and no user is counted by joining ranges with days.
    """
    first, last = history_start.date(), as_of.date() - timedelta(days=1)
    either = "either"
    rows = activity.where(in_time_range("time", history_start, day_start(as_of.date())))
    days = rows.select("service", "user_id", "source", "os", day_of("time").alias("day")).distinct()
    split = F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("segment")),
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment")) for d in ("source", "os")],
    )
    # Rows without a user count for nobody, but show that a segment was there.
    keys = ["dimension", "segment", "service", "user_id"]
    parts = days.select("user_id", "day", F.explode(F.array("service", F.lit(either))).alias("service"), F.inline(split)).distinct()
    before = F.coalesce(F.lag("day").over(Window.partitionBy(*keys).orderBy("day")), F.date_sub(date_lit(first), 1))
    known = F.col("user_id").isNotNull()
    counted = (
        parts.withColumn("before", before).groupBy("dimension", "segment", "before", "day")
        .agg(*[F.count_if(known & (F.col("service") == s)).alias(s) for s in (FEED, MSG, either)])
    )
    begun = (
        counted.withColumn("first_day", F.explode(F.sequence(F.date_add("before", 1), "day")))
        .groupBy("dimension", "segment", "first_day", F.col("day").alias("last_day"))
        .agg(*[F.sum(s).alias(s) for s in (FEED, MSG, either)])
    )
    # From the first day of a range with a row on, all longer ranges hold one too.
    following = F.lead("last_day").over(Window.partitionBy("dimension", "segment", "first_day").orderBy("last_day"))
    so_far = Window.partitionBy("dimension", "segment", "first_day").orderBy("last_day")
    totals = begun.withColumn("until", F.coalesce(F.date_sub(following, 1), date_lit(last))).select(
        "dimension", "segment", "first_day", "last_day", "until", *[F.sum(s).over(so_far).alias(s) for s in (FEED, MSG, either)]
    )
    return totals.select(
        "first_day", F.explode(F.sequence("last_day", "until")).alias("last_day"), "dimension", "segment",
        FEED, MSG, (F.col(FEED) + F.col(MSG) - F.col(either)).alias("both"), either,
    )
