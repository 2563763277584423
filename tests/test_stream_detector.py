"""Verdicts from state kept in the stream equal a replay over all buckets, across batches and a restart."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsewatch.operators import anomaly, buckets
from pulsewatch.streaming import detector
from pulsewatch.streaming import metrics as stream_metrics
from tests.conftest import data_dir
from tests.test_streaming import split_logs


def same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_verdicts_equal_the_replay_after_a_restart(spark, scratch_dir):
    small = data_dir("sf0.001")
    folder, root = split_logs(spark, small, f"{scratch_dir}/logs", range(0, 2)), f"{scratch_dir}/verdicts"
    detector.start_stream_verdicts(spark, folder, root, max_files=1).awaitTermination()
    first = spark.read.parquet(f"{root}/verdicts").count()
    stream_metrics.run_stream_metrics(spark, folder, f"{scratch_dir}/metrics", max_files=1)
    split_logs(spark, small, folder, range(2, 3))
    detector.start_stream_verdicts(spark, folder, root, max_files=1).awaitTermination()
    sink = stream_metrics.run_stream_metrics(spark, folder, f"{scratch_dir}/metrics", max_files=1)

    found = {(r.metric, r.ts): r for r in spark.read.parquet(f"{root}/verdicts").collect()}
    expected = anomaly.replay_verdicts(buckets.metric_series_long(spark.read.parquet(sink))).collect()
    assert 0 < first < len(found) == len(expected)
    assert any(r.alert for r in expected)
    for r in expected:
        got = found[r.metric, r.ts]
        assert all(same(got[c], r[c]) for c in got.asDict()), (got, r)


@pytest.mark.parametrize("n", [1, 2, 5, 7])
def test_bands_equal_the_windowed_detector(spark, n):
    values = [3.0, 1.0, None, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, 5.0, 3.0, 5.0, 8.0, 9.0, 7.0, 9.0, 3.0, 2.0, 3.0, 8.0]
    series = spark.createDataFrame([("m", k, v) for k, v in enumerate(values)], "metric string, ts int, value double")
    judged = anomaly.detect(series, 1.5, n, centred=False).orderBy(F.col("ts")).collect()
    low, high = detector.trailing_bands(np.array(values, dtype=float), 1.5, n)
    for r, lo, hi in zip(judged, low, high):
        assert (r.low is None) == math.isnan(lo) and (r.low is None or same(r.low, float(lo)) and same(r.high, float(hi)))
