"""How the messenger wins its users: by other people's messages, or by themselves."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewatch.functions import date_lit, day_start, in_time_range, safe_div


def messenger_invites(message_actions: DataFrame, as_of: datetime, history_start: datetime, answer_days: int = 7) -> DataFrame:
    """``day, invited, converted, own_start, conversion`` for every day from ``history_start`` to ``D-1``.

    A user is invited if someone else's message reached them before they sent one, and converted
    if they then wrote within ``answer_days`` times 24 hours. All others started by themselves. A
    row counts for its sender and its receiver; only first times are kept, so tasks reduce an
    account with very many messages to a single row before the shuffle.
    """
    first, end = history_start.date(), as_of.date()
    rows = message_actions.where(in_time_range("time", history_start, day_start(end)))
    never = F.lit(None).cast("timestamp_ntz")
    from_another = F.col("user_id").isNotNull() & (F.col("user_id") != F.col("receiver_id"))
    sides = F.array(
        F.struct(F.col("user_id").alias("user"), F.col("time").alias("sent"), never.alias("received")),
        F.struct(F.col("receiver_id").alias("user"), never.alias("sent"), F.when(from_another, F.col("time")).alias("received")),
    )
    users = (
        rows.select(F.inline(sides)).where(F.col("user").isNotNull())
        .groupBy("user").agg(F.min("sent").alias("sent"), F.min("received").alias("received"))
        .where(F.col("sent").isNotNull() | F.col("received").isNotNull())
    )
    invited = F.col("received").isNotNull() & (F.col("sent").isNull() | (F.col("sent") > F.col("received")))
    answered = F.col("sent") <= F.col("received") + F.make_dt_interval(F.lit(answer_days))
    per_day = (
        users.withColumn("invited", invited)
        .groupBy(F.to_date(F.when(F.col("invited"), F.col("received")).otherwise(F.col("sent"))).alias("day"))
        .agg(F.count_if("invited").alias("invited"), F.count_if(F.col("invited") & answered).alias("converted"), F.count_if(~F.col("invited")).alias("own_start"))
    )
    days = message_actions.sparkSession.range(1).select(F.explode(F.sequence(date_lit(first), date_lit(end - timedelta(days=1)))).alias("day"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("invited", "converted", "own_start")]
    return days.join(per_day, "day", "left").select("day", *counts).withColumn("conversion", safe_div(F.col("converted"), F.col("invited")))
