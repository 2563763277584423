"""Queries on single posts of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsewatch.functions import HISTORY_START, day_start, resolve_as_of, to_datetime
from pulsewatch.operators import posts
from pulsewatch.sources.logs import read_feed_actions

TOP_POSTS_DAILY_SQL = """
WITH p AS (
  SELECT CAST(time AS DATE) AS day, post_id, count(DISTINCT user_id) FILTER (WHERE action = 'like') AS likers,
    count(DISTINCT user_id) FILTER (WHERE action = 'view') AS viewers
  FROM feed_actions WHERE time >= TIMESTAMP '2026-11-19' AND time < TIMESTAMP '2026-12-31' GROUP BY ALL),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY likers DESC, viewers DESC, post_id) AS INTEGER) AS rank
  FROM p WHERE likers > 0)
SELECT r.day, r.rank, r.post_id, r.likers, r.viewers, b.rank AS prev_rank
FROM r LEFT JOIN r b ON b.day = r.day - 1 AND b.post_id = r.post_id WHERE r.rank <= 10
"""


def top_posts_daily(spark: SparkSession, tables_dir: str, as_of=None, k: int = 10, history_start=HISTORY_START) -> DataFrame:
    """The posts that most users liked on each day, with their rank on the day before."""
    end = day_start(resolve_as_of(spark, as_of).date())
    counted = posts.daily_posts(read_feed_actions(spark, tables_dir), to_datetime(history_start), end).checkpoint()
    return posts.top_posts(counted, k).orderBy("day", "rank")
