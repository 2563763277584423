"""The maintained table of user visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pulsewatch.functions import HISTORY_START, to_datetime
from pulsewatch.operators import visits
from pulsewatch.plans.common import load_activity
from pulsewatch.plans.maintenance import merge_new_rows, read_live_batches
from pulsewatch.sources.storage import job_root

VISITS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("started", T.TimestampNTZType()),
        T.StructField("ended", T.TimestampNTZType()),
        *[T.StructField(name, T.LongType()) for name in visits.COUNTS],
    ]
)

USER_SESSIONS_SQL = """
WITH rows AS (
  SELECT user_id, time, action = 'view' AS viewed, action = 'like' AS liked, false AS sent FROM feed_actions
  UNION ALL SELECT user_id, time, false, false, true FROM message_actions),
known AS (SELECT * FROM rows WHERE user_id IS NOT NULL AND time >= TIMESTAMP '2026-11-19'),
marked AS (SELECT *, coalesce(time - lag(time) OVER (PARTITION BY user_id ORDER BY time) > INTERVAL 30 MINUTE, true) AS begins FROM known),
numbered AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY user_id ORDER BY time) AS visit FROM marked)
SELECT user_id, min(time) AS started, max(time) AS ended, count(*) AS events, count(*) FILTER (WHERE viewed) AS views,
  count(*) FILTER (WHERE liked) AS likes, count(*) FILTER (WHERE sent) AS messages
FROM numbered GROUP BY user_id, visit
"""


def merge_user_sessions(spark: SparkSession, activity: DataFrame, root: str, gap_minutes: int = 30, history_start=HISTORY_START) -> DataFrame:
    """Merge every row of ``activity`` that isn't stored yet; returns the table.

    Each merge stores the visits of the new rows alone. Reading joins them with the stored ones, so a
    late row may start a visit, extend one or make one of two.
    """
    start = to_datetime(history_start)
    table = f"{root}/gap={gap_minutes}m-since={start:%Y%m%dT%H%M%S}"

    def read(spark: SparkSession, root: str) -> DataFrame:
        return visits.join_visits(read_live_batches(spark, root, VISITS_SCHEMA), gap_minutes)

    merge_new_rows(spark, activity, lambda rows: visits.visits(rows, gap_minutes, start), table, read)
    return read(spark, table)


def user_sessions_upsert(spark: SparkSession, tables_dir: str, table_root: str | None = None, gap_minutes: int = 30) -> DataFrame:
    """Bring the table of user visits across feed and messenger up to date with both logs."""
    return merge_user_sessions(spark, load_activity(spark, tables_dir), table_root or job_root(spark, tables_dir, "user_sessions"), gap_minutes)
