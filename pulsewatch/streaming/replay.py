"""Replay of the stored logs as the stream would have met them, and what it cost to wait no longer.

A log that already lies in one place reaches a stream all at once, so no row comes late and nothing
can be learned about the delay. Here the rows are laid out by the day they landed and handed to
the stream in that order, one landing day per micro-batch.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewatch.functions import date_lit, day_start, in_time_range
from pulsewatch.operators import buckets
from pulsewatch.plans.common import load_activity
from pulsewatch.plans.maintenance import metric_buckets_upsert
from pulsewatch.sources.storage import append_batch, committed_batches, job_root
from pulsewatch.streaming.metrics import read_stream_buckets, store_closed_buckets

#: What the bucket stream needs of a row.
REPLAY_SCHEMA = T.StructType(
    [
        T.StructField("service", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
    ]
)

#: Files of one landing day. The stream counts files, so every day has exactly this many.
FILES_PER_DAY = 8

STAMP = "%Y%m%dT%H%M%S%f"


def lay_out_landing_days(spark: SparkSession, activity: DataFrame, root: str, files_per_day: int = FILES_PER_DAY) -> None:
    """Store the rows that landed since the last call, each landing day as its own batch, oldest first.

    Batches are named after the moment up to which they hold rows. Rows that landed at the very
    last moment wait for the next call, since more rows of the same moment may still be on their way.
    """
    landed = F.col("ingested_at")
    stored = [datetime.strptime(path.rpartition("=")[2], STAMP) for path in committed_batches(spark, root)]
    done = max(stored, default=None)
    first, last = activity.where(in_time_range(landed, done, None)).agg(F.min(landed), F.max(landed)).first()
    if first is None or first == last:
        return
    # The logs are read once; each day then reads its own rows alone.
    new = activity.where(in_time_range(landed, first, last)).select(*REPLAY_SCHEMA.fieldNames(), "ingested_at", F.to_date(landed).alias("landed_on"))
    by_day = spark.read.parquet(append_batch(new.hint("rebalance", "landed_on"), f"{root}_by_day", ["landed_on"]))
    # An empty row in each file keeps Spark from leaving out files of a quiet day.
    fillers = spark.range(files_per_day).select(F.col("id").cast("int").alias("file"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in REPLAY_SCHEMA])
    day: date = first.date()
    while day <= last.date():
        start, end = max(day_start(day), done or first), min(day_start(day + timedelta(days=1)), last)
        if end > start:
            rows = by_day.where(F.col("landed_on") == date_lit(day)).where(in_time_range(landed, start, end)).select(*REPLAY_SCHEMA.fieldNames())
            spread = F.pmod(F.xxhash64("service", "user_id", "time"), F.lit(files_per_day)).cast("int")
            rows = rows.withColumn("file", spread).unionByName(fillers).repartitionById(files_per_day, "file").drop("file")
            append_batch(rows, root, batch_id=end.strftime(STAMP))
        day += timedelta(days=1)


def replayed_stream(spark: SparkSession, root: str, files_per_day: int = FILES_PER_DAY) -> DataFrame:
    """The stored landing days as a stream, one per micro-batch in landing order."""
    # Files are taken by age, and each day was complete before the next one was begun.
    reader = spark.readStream.schema(REPLAY_SCHEMA).option("maxFilesPerTrigger", files_per_day).option("recursiveFileLookup", "true")
    return reader.parquet(root).where(F.col("time").isNotNull())


def compare_with_restated(streamed: DataFrame, restated: DataFrame) -> DataFrame:
    """``streamed`` and ``restated`` value of each metric in every restated bucket, and the difference.

    A bucket that the stream never closed has no streamed value.
    """
    values = buckets.metric_series_long(restated).withColumnRenamed("value", "restated")
    emitted = buckets.metric_series_long(streamed).withColumnRenamed("value", "streamed")
    return values.join(emitted, ["ts", "metric"], "left").select(
        "ts", "metric", "streamed", "restated", (F.col("restated") - F.col("streamed")).alias("difference")
    )


def metric_bucket_stream_repair(spark: SparkSession, tables_dir: str, as_of=None, delay_minutes: int = 15, out_root: str | None = None) -> DataFrame:
    """How far each 15-minute bucket that the stream emitted lies from the one restated later.

    Large differences call for a longer ``delay_minutes``; none at all mean that alerts could go out
    sooner. A rerun replays only what landed since.
    """
    root = out_root or job_root(spark, tables_dir, f"stream_repair_delay{delay_minutes}")
    lay_out_landing_days(spark, load_activity(spark, tables_dir), f"{root}/landed")
    store_closed_buckets(replayed_stream(spark, f"{root}/landed"), root, delay_minutes).awaitTermination()
    return compare_with_restated(read_stream_buckets(spark, f"{root}/buckets"), metric_buckets_upsert(spark, tables_dir, as_of)).orderBy("ts", "metric")
