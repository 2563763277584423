"""Reading out an experiment: users per group, their averages and the distance to the control group."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewatch.functions import day_of, day_start, in_time_range, safe_div
from pulsewatch.operators.feed import LIKE, VIEW

#: Half the width of a 95 % interval, in standard errors.
STANDARD_ERRORS = 1.96


def experiment_users(feed_actions: DataFrame, message_actions: DataFrame, as_of: datetime, history_start: datetime) -> DataFrame:
    """``user_id, groups`` and the three metrics of every user up to ``D-1``.

    ``groups`` lists the experiment groups of the user's rows; a user with several can't be measured.
    Rows are first reduced to one per user, group and day.
    """
    sent = message_actions.select("user_id", "exp_group", "time", F.lit(None).cast("string").alias("action"), F.lit(True).alias("sent"))
    rows = feed_actions.select("user_id", "exp_group", "time", "action", F.lit(False).alias("sent")).unionByName(sent)
    days = (
        rows.where(F.col("user_id").isNotNull() & in_time_range("time", history_start, day_start(as_of.date())))
        .groupBy("user_id", "exp_group", day_of("time").alias("day"))
        .agg(F.count_if(F.col("action") == VIEW).alias("views"), F.count_if(F.col("action") == LIKE).alias("likes"), F.max("sent").alias("sent"))
    )
    # A day counts once for each group, which matters only for users who are left out.
    return days.groupBy("user_id").agg(
        F.sort_array(F.collect_set("exp_group")).alias("groups"),
        F.count("*").cast("double").alias("active_days"),
        safe_div(F.sum("likes"), F.sum("views")).alias("like_rate"),
        F.max("sent").cast("double").alias("messaging"),
    )


def group_differences(users: DataFrame, control: int) -> DataFrame:
    """``exp_group, metric, users, mean, difference, ci_low, ci_high`` of users with a single group.

    The interval is that of the difference of two independent means; it needs two users on either side.
    """
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("active_days", "like_rate", "messaging")])
    measured = (
        users.where(F.size("groups") == 1).select(F.col("groups")[0].alias("exp_group"), F.inline(metrics))
        .groupBy("exp_group", "metric")
        .agg(F.count("value").alias("users"), F.avg("value").alias("mean"), F.var_samp("value").alias("variance"))
    )
    # Three rows, one per metric.
    base = measured.where(F.col("exp_group") == control).select("metric", *[F.col(c).alias(f"base_{c}") for c in ("users", "mean", "variance")])
    difference = F.when(F.col("exp_group") != control, F.col("mean") - F.col("base_mean"))
    error = F.when(
        (F.col("users") > 1) & (F.col("base_users") > 1),
        F.sqrt(F.col("variance") / F.col("users") + F.col("base_variance") / F.col("base_users")),
    )
    return measured.join(F.broadcast(base), "metric", "left").select(
        "exp_group", "metric", "users", "mean", difference.alias("difference"),
        (difference - STANDARD_ERRORS * error).alias("ci_low"), (difference + STANDARD_ERRORS * error).alias("ci_high"),
    )
