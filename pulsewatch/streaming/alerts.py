"""Streamed anomaly alerts: every emitted 15-minute bucket judged as if it were the latest.

Row-based window functions are not allowed on streams, so the detector runs per
micro-batch (``foreachBatch``) on the stored buckets: the new buckets of the batch plus the
``n + n//2`` buckets before them, which is all the history a trailing verdict needs. Its
state therefore lives in the stored bucket table, so a restart rebuilds it from there.
Alerts are merged into a keyed table and the outbox, so a replayed micro-batch emits
nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewatch.functions import ts_lit
from pulsewatch.operators import anomaly, buckets, text
from pulsewatch.sources.outbox import merge_keyed, merge_outbox, outbox_messages, read_keyed
from pulsewatch.sources.storage import job_root
from pulsewatch.streaming.metrics import run_stream_metrics

ALERTS_CHANNEL = "alerts"

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("prev_value", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("alert", T.IntegerType()),
        T.StructField("direction", T.StringType()),
        T.StructField("deviation", T.DoubleType()),
    ]
)


def judge_new_buckets(stored: DataFrame, new_ts: DataFrame, a: float = 2.0, n: int = 7) -> DataFrame:
    """Alerting verdicts of the buckets in ``new_ts`` over the stored bucket series."""
    bounds = new_ts.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return stored.sparkSession.createDataFrame([], ALERT_SCHEMA)
    lo, hi = bounds["lo"], bounds["hi"]
    lookback = n + n // 2
    prior = stored.where(F.col("ts") < ts_lit(lo)).orderBy(F.col("ts").desc()).limit(lookback)
    current = stored.where((F.col("ts") >= ts_lit(lo)) & (F.col("ts") <= ts_lit(hi)))
    series = buckets.metric_series_long(prior.unionByName(current))
    verdicts = anomaly.replay_verdicts(series, a, n)
    return verdicts.join(new_ts, "ts", "left_semi").where(F.col("alert") == 1).select(*ALERT_SCHEMA.fieldNames())


def run_stream_alerts(spark: SparkSession, bucket_sink: str, out_root: str, a: float = 2.0, n: int = 7) -> None:
    """Judge every bucket the metrics stream has stored and not yet judged."""
    alerts_root, outbox_root = f"{out_root}/alerts", f"{out_root}/outbox"
    bucket_schema = spark.read.parquet(bucket_sink).schema

    def judge(batch: DataFrame, batch_id: int) -> None:
        new_ts = batch.select("ts").distinct()
        stored = spark.read.parquet(bucket_sink)
        found = judge_new_buckets(stored, new_ts, a, n).checkpoint()
        merge_keyed(spark, found, alerts_root, ["metric", "ts"], ALERT_SCHEMA, period="ts")
        messages = outbox_messages(
            "alert", ALERTS_CHANNEL, F.date_format("ts", "yyyy-MM-dd HH:mm"), F.col("metric"), text.alert_text(found)
        )
        merge_outbox(spark, messages, outbox_root)

    query = (
        spark.readStream.schema(bucket_schema)
        .parquet(bucket_sink)
        .writeStream.foreachBatch(judge)
        .option("checkpointLocation", f"{out_root}/_alerts_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_anomaly_alerts(spark: SparkSession, tables_dir: str, delay_minutes: int = 15, out_root: str | None = None, a: float = 2.0, n: int = 7) -> DataFrame:
    """Stream the bucket metrics, judge every emitted bucket, and return the alerts found."""
    root = out_root or job_root(spark, tables_dir, f"stream_alerts_delay{delay_minutes}")
    sink = run_stream_metrics(spark, tables_dir, f"{root}/metrics", delay_minutes)
    run_stream_alerts(spark, sink, root, a, n)
    return read_keyed(spark, f"{root}/alerts", ALERT_SCHEMA).orderBy("metric", "ts")
