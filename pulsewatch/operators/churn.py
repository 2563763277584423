"""The chance that a user of last week stays away next week, learned from weeks whose outcome is known."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch.functions import date_lit, day_of, day_start, in_time_range
from pulsewatch.operators.activity import MSG

WEEK = 7
#: Weeks before a day that bear on its scores. Older days don't, so users of a young and of an old
#: log look alike and what one week taught holds for the next.
MEMORY = 4 * WEEK
FEATURES = ("last_week", "week_before", "earlier", "since_last", "since_first", "last_days", "events", "messages")


def user_days(activity: DataFrame, history_start: datetime, before: date) -> DataFrame:
    """``user_id, day, events, messages`` of every day on which a user was active before ``before``."""
    rows = activity.where(F.col("user_id").isNotNull() & in_time_range("time", history_start, day_start(before)))
    return rows.groupBy("user_id", day_of("time").alias("day")).agg(F.count("*").alias("events"), F.count_if(F.col("service") == MSG).alias("messages"))


def habits(days: DataFrame, day: date) -> DataFrame:
    """What is known on ``day`` about every user active in the week before it, and whether they were lost.

    ``lost`` is 1 for users without activity in the week from ``day`` on. Only there do later days count.
    """
    back = F.datediff(date_lit(day), "day")
    past = back >= 1

    def active(first: int, last: int):
        return F.count_if(back.between(first, last)).cast("double")

    return (
        days.where((back > -WEEK) & (back <= MEMORY)).groupBy("user_id")
        .agg(
            active(1, WEEK).alias("last_week"), active(WEEK + 1, 2 * WEEK).alias("week_before"), active(2 * WEEK + 1, MEMORY).alias("earlier"),
            active(1, 2).alias("last_days"),
            F.min(F.when(past, back)).cast("double").alias("since_last"), F.max(F.when(past, back)).cast("double").alias("since_first"),
            F.log1p(F.coalesce(F.sum(F.when(back.between(1, WEEK), F.col("events"))), F.lit(0))).alias("events"),
            F.log1p(F.coalesce(F.sum(F.when(back.between(1, WEEK), F.col("messages"))), F.lit(0))).alias("messages"),
            (F.count_if(~past) == 0).cast("double").alias("lost"),
        )
        .where(F.col("last_week") > 0)
    )


def learn(days: DataFrame, day: date) -> PipelineModel | None:
    """A model of who was lost in the week from ``day`` on; ``None`` if no user was there before it."""
    known = habits(days, day)
    if known.isEmpty():
        return None
    stages = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"), LogisticRegression(labelCol="lost", regParam=0.001)]
    return Pipeline(stages=stages).fit(known)


def with_risk(users: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``risk`` to the users; without a model nothing speaks for either outcome, so it is 0.5."""
    if model is None:
        return users.withColumn("risk", F.lit(0.5))
    return model.transform(users).withColumn("risk", vector_to_array("probability")[1])


def quality(scored: DataFrame, day: date) -> DataFrame:
    """``day, users, lost, mean_risk, ranked_right``: how well ``risk`` foretold ``lost``.

    ``ranked_right`` is the share of pairs of one lost and one staying user in which the lost one had
    the higher risk; ties count half. Users are counted by risk to three decimals first.
    """
    levels = scored.groupBy(F.round("risk", 3).alias("level")).agg(
        F.sum("lost").alias("lost"), F.sum(1 - F.col("lost")).alias("stayed"), F.sum("risk").alias("risk")
    )
    # At most 1,001 rows.
    below = F.sum("stayed").over(Window.orderBy("level")) - F.col("stayed")
    pairs = levels.withColumn("right", F.col("lost") * (below + F.col("stayed") / 2))
    users = F.sum("lost") + F.sum("stayed")
    return pairs.agg(
        date_lit(day).alias("day"), users.cast("long").alias("users"), F.try_divide(F.sum("lost"), users).alias("lost"),
        F.try_divide(F.sum("risk"), users).alias("mean_risk"), F.try_divide(F.sum("right"), F.sum("lost") * F.sum("stayed")).alias("ranked_right"),
    )


def one_week_earlier(day: date) -> date:
    return day - timedelta(days=WEEK)
