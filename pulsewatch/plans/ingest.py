"""Validated ingestion of both logs into the stacked activity table, and data-quality counts.

Ingestion reads the log files it has not stored yet with their declared schemas (a missing or
retyped column fails the run), tags every row good or rejected with a reason, and writes both
outcomes in one job partitioned by ``status`` and event ``day``: one scan of the new files, and day
partitions that later report queries prune. A rerun over unchanged input writes nothing, and rows
stay when their log file is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.functions import to_datetime
from pulsewatch.operators import quality
from pulsewatch.sources.logs import FEED_ACTIONS_SCHEMA, MESSAGE_ACTIONS_SCHEMA, read_feed_actions, read_message_actions
from pulsewatch.sources.storage import append_batch, committed_batches, job_root, new_batch_id
from pulsewatch.streaming.new_rows import handle_new_rows

ACTIVITY_TABLE_COLUMNS = ["service", "user_id", "time", "day", "action", "source", "os", "ingested_at"]
RAW_ONLY_COLUMNS = ["post_id", "receiver_id", "country", "city", "age", "exp_group"]

ACTIVITY_QUALITY_REPORT_SQL = """
WITH f AS (SELECT *, count(*) AS copies FROM feed_actions GROUP BY ALL),
m AS (SELECT *, count(*) AS copies FROM message_actions GROUP BY ALL)
SELECT 'feed' AS service, CAST(ingested_at AS DATE) AS landed, CAST(sum(copies) AS BIGINT) AS rows,
  CAST(coalesce(sum(copies) FILTER (WHERE user_id IS NULL), 0) AS BIGINT) AS null_user,
  CAST(coalesce(sum(copies) FILTER (WHERE action IS NULL OR action NOT IN ('view', 'like')), 0) AS BIGINT) AS bad_action,
  CAST(coalesce(sum(copies) FILTER (WHERE time < TIMESTAMP '2000-01-01'), 0) AS BIGINT) AS bad_time,
  CAST(sum(copies - 1) AS BIGINT) AS repeats,
  CAST(coalesce(sum(copies) FILTER (WHERE ingested_at > time + INTERVAL 15 MINUTE), 0) AS BIGINT) AS late,
  CAST(coalesce(sum(copies) FILTER (WHERE source IS NULL), 0) AS BIGINT) AS null_source,
  CAST(coalesce(sum(copies) FILTER (WHERE os IS NULL), 0) AS BIGINT) AS null_os
FROM f GROUP BY 2
UNION ALL
SELECT 'msg', CAST(ingested_at AS DATE), CAST(sum(copies) AS BIGINT),
  CAST(coalesce(sum(copies) FILTER (WHERE user_id IS NULL), 0) AS BIGINT), CAST(0 AS BIGINT),
  CAST(coalesce(sum(copies) FILTER (WHERE time < TIMESTAMP '2000-01-01'), 0) AS BIGINT),
  CAST(sum(copies - 1) AS BIGINT),
  CAST(coalesce(sum(copies) FILTER (WHERE ingested_at > time + INTERVAL 15 MINUTE), 0) AS BIGINT),
  CAST(coalesce(sum(copies) FILTER (WHERE source IS NULL), 0) AS BIGINT),
  CAST(coalesce(sum(copies) FILTER (WHERE os IS NULL), 0) AS BIGINT)
FROM m GROUP BY 2
"""


def activity_quality_report(
    spark: SparkSession, tables_dir: str, delay_minutes: int = 15, landed_from=None, landed_to=None
) -> DataFrame:
    """Daily quality counts per log: missing users, bad actions and clocks, repeats, late rows.

    Without a landed range every landed day is reported; a daily run passes its day.
    """
    return quality.activity_quality_report(
        read_feed_actions(spark, tables_dir),
        read_message_actions(spark, tables_dir),
        delay_minutes,
        to_datetime(landed_from).date() if landed_from else None,
        to_datetime(landed_to).date() if landed_to else None,
    ).orderBy("service", "landed")


def tagged_for_storage(feed_actions: DataFrame, message_actions: DataFrame) -> DataFrame:
    """All rows with ``status`` (``good``/``quarantine``) and ``day``; raw-only columns kept for rejects."""
    tagged = quality.tag_raw(feed_actions, message_actions)
    is_good = F.col("reason").isNull()
    out = tagged.withColumn("status", F.when(is_good, F.lit("good")).otherwise(F.lit("quarantine")))
    out = out.withColumn("day", F.to_date("time"))
    # Good rows carry only the activity columns; NULLs cost next to nothing in Parquet.
    for c in RAW_ONLY_COLUMNS:
        out = out.withColumn(c, F.when(is_good, F.lit(None).cast(out.schema[c].dataType)).otherwise(F.col(c)))
    return out


def ingest_activity(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> str:
    """Store the rows of all log files that the activity table lacks; returns its folder."""
    table = f"{out_root or job_root(spark, tables_dir, 'activity')}/table"

    def store(rows: DataFrame, batch_id: int) -> None:
        name = f"{batch_id:09d}"
        if committed_batches(spark, f"{table}/rows", f"batch={name}-"):
            return  # stored by a run that stopped right after
        # Rebalancing by the partition columns lets adaptive execution write evenly sized files
        # per day (a hot day is split, small days are merged) instead of one file per task and day.
        append_batch(rows.hint("rebalance", "status", "day"), f"{table}/rows", ["status", "day"], f"{name}-{new_batch_id()}")

    handle_new_rows(spark, tables_dir, f"{table}/_checkpoint", tagged_for_storage, store)
    return table


def read_ingested(spark: SparkSession, table: str, status: str = "good") -> DataFrame:
    """The activity rows (``good``) or the quarantined rows of the table in this folder."""
    empty = tagged_for_storage(spark.createDataFrame([], FEED_ACTIONS_SCHEMA), spark.createDataFrame([], MESSAGE_ACTIONS_SCHEMA))
    batches = committed_batches(spark, f"{table}/rows")
    df = spark.read.option("basePath", f"{table}/rows").schema(empty.schema).parquet(*batches) if batches else empty
    df = df.where(F.col("status") == status).drop("status")
    return df.select(*ACTIVITY_TABLE_COLUMNS) if status == "good" else df


def activity_ingest(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Validate and ingest both logs; returns the good rows of the stored activity table."""
    return read_ingested(spark, ingest_activity(spark, tables_dir, out_root), "good")
