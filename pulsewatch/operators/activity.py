"""The tagged activity frame that every metric starts from.

Both logs share one user-id space. Stacking them with a ``service`` tag lets one aggregation
answer per-service and whole-application questions at once. A filter on ``service`` is
folded into the union by Catalyst, so a feed-only query never scans the message log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEED = "feed"
MSG = "msg"
SERVICES = (FEED, MSG)

ACTIVITY_COLUMNS = ("service", "user_id", "time", "action", "source", "os", "ingested_at")


def activity_union(feed_actions: DataFrame, message_actions: DataFrame) -> DataFrame:
    """One row per input row of either log; values unchanged; ``action`` is NULL for messages."""
    feed = feed_actions.select(
        F.lit(FEED).alias("service"),
        "user_id",
        "time",
        "action",
        "source",
        "os",
        "ingested_at",
    )
    msg = message_actions.select(
        F.lit(MSG).alias("service"),
        "user_id",
        "time",
        F.lit(None).cast("string").alias("action"),
        "source",
        "os",
        "ingested_at",
    )
    return feed.unionByName(msg)


def feed_only(activity: DataFrame) -> DataFrame:
    return activity.where(F.col("service") == FEED)


def msg_only(activity: DataFrame) -> DataFrame:
    return activity.where(F.col("service") == MSG)
