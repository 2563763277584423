"""The posts that carry the feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch.functions import day_of, in_time_range
from pulsewatch.operators.feed import LIKE, VIEW


def daily_posts(feed_actions: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """``day, post_id, likers, viewers`` of every post with a liker; an account counts once a day."""
    rows = feed_actions.where(in_time_range("time", start, end) & F.col("user_id").isNotNull() & F.col("action").isin(LIKE, VIEW))
    per_user = rows.groupBy(day_of("time").alias("day"), "post_id", "user_id").agg(
        F.max(F.col("action") == LIKE).alias("liked"), F.max(F.col("action") == VIEW).alias("viewed")
    )
    counted = per_user.groupBy("day", "post_id").agg(F.count_if("liked").alias("likers"), F.count_if("viewed").alias("viewers"))
    return counted.where(F.col("likers") > 0)


def top_posts(posts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most liked posts of each day, with their rank among all posts of the day before.

    Ties go to more viewers, then to the lower ``post_id``. ``posts`` is read several times. No day is
    sorted as a whole: the earlier rank of a top post is the number of posts that beat it.
    """
    place = F.struct((-F.col("likers")).alias("a"), (-F.col("viewers")).alias("b"), F.col("post_id").alias("c"))
    placed = posts.withColumn("place", place)
    rank = F.row_number().over(Window.partitionBy("day").orderBy("place"))
    top = placed.withColumn("rank", rank).where(F.col("rank") <= k).drop("place")
    earlier = top.select(F.date_sub("day", 1).alias("day"), "post_id").join(placed, ["day", "post_id"])
    # At most k posts a day.
    asked = F.broadcast(earlier.select("day", F.col("post_id").alias("asked_id"), F.col("place").alias("asked_place")))
    beaten = placed.join(asked, "day").where(F.col("place") <= F.col("asked_place")).groupBy("day", "asked_id").agg(F.count("*").cast("int").alias("prev_rank"))
    before = beaten.select(F.date_add("day", 1).alias("day"), F.col("asked_id").alias("post_id"), "prev_rank")
    return top.join(before, ["day", "post_id"], "left").select("day", "rank", "post_id", "likers", "viewers", "prev_rank")
