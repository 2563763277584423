"""Anomaly verdicts from one stream, with the detector's memory kept as state in the stream.

A bucket is judged from the ``n + n//2`` values before it. The stream keeps just these for each
metric, so it goes from log rows to verdicts without storing buckets and reading them back. The
state is checkpointed with the stream: a restart continues with the values it had.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from pulsewatch.operators.anomaly import COMPARE_DIGITS, DIP, FLAT, PEAK
from pulsewatch.operators.buckets import metric_series_long
from pulsewatch.sources.storage import job_root
from pulsewatch.streaming.alerts import ALERT_SCHEMA
from pulsewatch.streaming.metrics import stream_logs, streamed_bucket_metrics

#: Keyed state of this kind needs Spark's RocksDB state store.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def trailing_bands(values: np.ndarray, a: float, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Smoothed low and high band of every value, from the values up to it; NaN where unknown."""
    bands = np.full((2, len(values)), np.nan)
    if len(values) > n:
        q25, q75 = np.quantile(np.lib.stride_tricks.sliding_window_view(values[:-1], n), [0.25, 0.75], axis=1)
        bands[:, n:] = q25 - a * (q75 - q25), q75 + a * (q75 - q25)
    padded = np.concatenate([np.full((2, n // 2), np.nan), bands], axis=1)
    frames = np.lib.stride_tricks.sliding_window_view(padded, n // 2 + 1, axis=1)
    known = ~np.isnan(frames)
    count = known.sum(axis=2)
    low, high = np.where(count, np.where(known, frames, 0.0).sum(axis=2) / np.maximum(count, 1), np.nan)
    return low, high


class Detector(StatefulProcessor):
    """Judges the new buckets of one metric; its state is the values before them."""

    def __init__(self, a: float, n: int) -> None:
        self.a, self.n = a, n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last_values", "values array<double>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(rows).sort_values("ts", ignore_index=True)
        before = self.last.get()[0] if self.last.exists() else []
        values = np.array([*before, *new["value"]], dtype=float)
        self.last.update(([float(v) for v in values[-(self.n + self.n // 2) :]],))

        fresh = slice(len(before), None)
        low, high = (band[fresh] for band in trailing_bands(values, self.a, self.n))
        value, previous = values[fresh], np.concatenate([[np.nan], values[:-1]])[fresh]
        rounded, least, most = (np.round(x, COMPARE_DIGITS) for x in (value, low, high))
        alert = (rounded < least) | (rounded > most)  # never with a missing value or band
        direction = np.select([value > previous, value < previous], [PEAK, DIP], FLAT).astype(object)
        usable = alert & (previous != 0)
        deviation = np.abs(1 - np.divide(value, previous, out=np.full(len(value), np.nan), where=usable))
        yield pd.DataFrame({
            "metric": key[0], "ts": new["ts"], "value": value, "prev_value": previous, "low": low, "high": high,
            "alert": alert.astype(np.int32), "direction": np.where(alert, direction, None), "deviation": deviation,
        })

    def close(self) -> None:
        pass


def start_stream_verdicts(
    spark: SparkSession, tables_dir: str, root: str, delay_minutes: int = 15, a: float = 2.0, n: int = 7, max_files: int | None = None, every: str | None = None
):
    """Start the stream from log rows to verdicts; returns the running query.

    With ``every`` (such as ``"1 minute"``) it keeps running and picks up new log files at that
    interval; without it, it handles what is there and stops.
    """
    series = metric_series_long(streamed_bucket_metrics(stream_logs(spark, tables_dir, max_files), delay_minutes))
    verdicts = series.select("metric", "ts", "value").groupBy("metric").transformWithStateInPandas(
        statefulProcessor=Detector(a, n), outputStructType=ALERT_SCHEMA, outputMode="Append", timeMode="None"
    )
    writer = verdicts.writeStream.format("parquet").outputMode("append").option("path", f"{root}/verdicts").option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # a stream keeps the settings it was started with
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def stream_metric_verdicts(spark: SparkSession, tables_dir: str, delay_minutes: int = 15, out_root: str | None = None, a: float = 2.0, n: int = 7) -> DataFrame:
    """The verdict of every bucket that the stream has closed, judged as it closed."""
    root = out_root or job_root(spark, tables_dir, f"stream_verdicts_delay{delay_minutes}_a{a}_n{n}")
    start_stream_verdicts(spark, tables_dir, root, delay_minutes, a, n).awaitTermination()
    return spark.read.parquet(f"{root}/verdicts").orderBy("metric", "ts")
