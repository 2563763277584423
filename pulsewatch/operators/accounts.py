"""Single accounts that make up much of a day's traffic, such as automated clients."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewatch.functions import day_of, day_start, in_time_range, safe_div
from pulsewatch.operators.activity import FEED
from pulsewatch.operators.feed import LIKE, VIEW


def dominant_accounts(activity: DataFrame, as_of: datetime, history_start: datetime, share: float) -> DataFrame:
    """Accounts with more than ``share`` of a log's rows on a day, and the feed's CTR with and without them.

    Columns: ``service, day, user_id, events, portion, hours, ctr, ctr_without``. Rows without a user
    count towards the day's rows only. Both aggregations are partial ones: the busiest account
    arrives at the shuffle as one row per task and day.
    """
    rows = activity.where(in_time_range("time", history_start, day_start(as_of.date()))).withColumn("day", day_of("time"))
    known = F.col("user_id").isNotNull()
    clicks = [F.count_if(known & (F.col("action") == a)).alias(name) for name, a in (("views", VIEW), ("likes", LIKE))]
    # One row per log and day.
    totals = rows.groupBy("service", "day").agg(F.count("*").alias("all_events"), *[c.alias(f"all_{n}") for c, n in zip(clicks, ("views", "likes"))])
    hour_bits = F.bit_or(F.call_function("shiftleft", F.lit(1), F.hour("time")))
    accounts = rows.where(known).groupBy("service", "day", "user_id").agg(F.count("*").alias("events"), F.bit_count(hour_bits).alias("hours"), *clicks)

    def of_feed(ctr):
        return F.when(F.col("service") == FEED, ctr)

    return (
        accounts.join(F.broadcast(totals), ["service", "day"])
        .withColumn("portion", F.col("events") / F.col("all_events")).where(F.col("portion") > share)
        .select(
            "service", "day", "user_id", "events", "portion", F.col("hours").cast("int").alias("hours"),
            of_feed(safe_div(F.col("all_likes"), F.col("all_views"))).alias("ctr"),
            of_feed(safe_div(F.col("all_likes") - F.col("likes"), F.col("all_views") - F.col("views"))).alias("ctr_without"),
        )
    )
