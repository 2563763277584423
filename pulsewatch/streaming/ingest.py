"""Streamed ingestion of both logs with the same validation and quarantine as batch ingestion.

Rows are tagged good or rejected exactly as in :mod:`pulsewatch.plans.ingest` and written by
one Parquet file sink partitioned by ``status`` and ``day``. No watermark is involved, so
late rows are written like any other. The file sink's metadata log and the checkpoint make
the output exactly-once: after a stop, a restart continues where the last committed
micro-batch ended, and readers never see files of an unfinished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.plans.ingest import ACTIVITY_TABLE_COLUMNS, tagged_for_storage
from pulsewatch.sources.logs import FEED_ACTIONS_SCHEMA, MESSAGE_ACTIONS_SCHEMA, stream_table, table_path
from pulsewatch.sources.storage import job_root


#: Stored size of what a micro-batch takes of each log. The sink sorts the rows of a task by day, so
#: this bounds the memory of a task however much has landed.
BATCH_BYTES = 256 << 20


def run_stream_ingest(spark: SparkSession, tables_dir: str, out_root: str, max_files: int | None = None, max_bytes: int = BATCH_BYTES) -> str:
    """Ingest every available row, in as many micro-batches as it takes; returns the sink folder."""
    feed = stream_table(spark, table_path(tables_dir, "feed_actions"), FEED_ACTIONS_SCHEMA, "feed_actions", max_files, max_bytes)
    msg = stream_table(spark, table_path(tables_dir, "message_actions"), MESSAGE_ACTIONS_SCHEMA, "message_actions", max_files, max_bytes)
    sink = f"{out_root}/table"
    query = (
        tagged_for_storage(feed, msg)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("status", "day")
        .option("path", sink)
        .option("checkpointLocation", f"{out_root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink


def read_stream_ingested(spark: SparkSession, sink: str, status: str = "good") -> DataFrame:
    """Committed rows of the sink: activity rows (``good``) or quarantined rows with reasons."""
    rows = spark.read.parquet(sink).where(F.col("status") == status)
    return rows.select(*ACTIVITY_TABLE_COLUMNS) if status == "good" else rows.drop("status")


def stream_activity_ingest(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Ingest both logs as streams and return the activity rows written so far."""
    root = out_root or job_root(spark, tables_dir, "stream_activity_ingest")
    return read_stream_ingested(spark, run_stream_ingest(spark, tables_dir, root), "good")
