"""The interquartile-range detector on hand-worked series and against a brute-force version."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from pulsewatch.operators import anomaly

B = [10, 12, 11, 13, 12, 14, 13, 12, 11, 13, 12]
START = datetime(2026, 12, 30)


def series_frame(spark, values, metric="m"):
    rows = [(metric, START + timedelta(minutes=15 * i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, ts timestamp_ntz, value double")


def last_verdict(spark, values):
    judged = anomaly.detect(series_frame(spark, values), 2.0, 7)
    last = anomaly.with_direction(anomaly.last_rows(judged).select(*anomaly.FLAG_COLUMNS), alerts_only=False)
    return last.collect()[0]


CASES = [
    # name, series, low, high, alert, direction, deviation
    ("spike", B + [30], 9.625, 15.25, 1, "peak", 1.5),
    ("dip", B + [2], 9.625, 15.25, 1, "dip", 1 - 2 / 12),
    ("calm", B + [13], 9.625, 15.25, 0, None, None),
    ("on the band", [5] * 12, 5.0, 5.0, 0, None, None),
    ("zero iqr", [5] * 11 + [6], 5.0, 5.0, 1, "peak", 0.2),
    ("repeated outlier", B[:10] + [30, 30], 9.375, 15.625, 1, "flat", 0.0),
    ("falling but high", B[:10] + [40, 30], 9.375, 15.625, 1, "dip", 0.25),
    ("from zero", [0] * 11 + [3], 0.0, 0.0, 1, "peak", None),
    ("too short", B[:6] + [99], None, None, 0, None, None),
]


@pytest.mark.parametrize("name,values,low,high,alert,direction,deviation", CASES, ids=[c[0] for c in CASES])
def test_detector_cases(spark, name, values, low, high, alert, direction, deviation):
    row = last_verdict(spark, values)
    assert row.low == pytest.approx(low) if low is not None else row.low is None
    assert row.high == pytest.approx(high) if high is not None else row.high is None
    assert row.alert == alert
    assert row.direction == direction
    if deviation is None:
        assert row.deviation is None
    else:
        assert row.deviation == pytest.approx(deviation)


def quantile(sorted_values, q):
    pos = q * (len(sorted_values) - 1)
    lo = int(pos)
    hi = min(lo + 1, len(sorted_values) - 1)
    return sorted_values[lo] + (pos - lo) * (sorted_values[hi] - sorted_values[lo])


def brute_force(values, a, n, centred):
    """Straightforward per-row loops over a Python list."""
    raw = []
    for i in range(len(values)):
        prev = values[i - n : i] if i >= n else None
        if prev is None or any(v is None for v in prev):
            raw.append((None, None))
            continue
        s = sorted(prev)
        q25, q75 = quantile(s, 0.25), quantile(s, 0.75)
        raw.append((q25 - a * (q75 - q25), q75 + a * (q75 - q25)))
    out = []
    for i in range(len(values)):
        hi_end = i + ((n - 1) // 2 if centred else 0)
        frame = [raw[j] for j in range(i - n // 2, hi_end + 1) if 0 <= j < len(values)]
        lows = [lo for lo, _ in frame if lo is not None]
        highs = [h for _, h in frame if h is not None]
        out.append((sum(lows) / len(lows) if lows else None, sum(highs) / len(highs) if highs else None))
    return out


@pytest.mark.parametrize("centred", [True, False])
@pytest.mark.parametrize("n", [3, 7])
def test_bands_match_brute_force(spark, centred, n):
    rng = random.Random(n * 10 + centred)
    per_metric = {}
    rows = []
    for metric in ("a", "b"):
        values = [None if rng.random() < 0.05 else float(rng.randint(0, 30)) for _ in range(60)]
        per_metric[metric] = values
        # Gaps in clock time do not matter: the frame counts rows.
        t = START
        for v in values:
            t += timedelta(minutes=15 * rng.randint(1, 3))
            rows.append((metric, t, v))
    df = spark.createDataFrame(rows, "metric string, ts timestamp_ntz, value double")
    got = anomaly.detect(df, 1.5, n, centred=centred).orderBy("metric", "ts").collect()
    for metric, values in per_metric.items():
        expected = brute_force(values, 1.5, n, centred)
        mine = [(r.low, r.high) for r in got if r.metric == metric]
        assert len(mine) == len(expected)
        for (lo, hi), (elo, ehi) in zip(mine, expected):
            assert (lo is None) == (elo is None) and (hi is None) == (ehi is None)
            if lo is not None:
                assert lo == pytest.approx(elo) and hi == pytest.approx(ehi)


def test_low_never_exceeds_high(spark):
    rng = random.Random(5)
    values = [float(rng.randint(0, 50)) for _ in range(80)]
    rows = anomaly.detect(series_frame(spark, values), 2.0, 7).collect()
    assert all(r.low <= r.high for r in rows if r.low is not None and r.high is not None)


def test_per_rule_width_and_size(spark):
    """Rules with their own a and n give the same bands as a direct call with those values."""
    rng = random.Random(9)
    rows = []
    for metric in ("x", "y"):
        for i in range(40):
            rows.append((metric, START + timedelta(minutes=15 * i), float(rng.randint(0, 20))))
    series = spark.createDataFrame(rows, "metric string, ts timestamp_ntz, value double")
    rules = spark.createDataFrame(
        [("x", 2.0, 7, True), ("y", 3.0, 5, True), ("z", 1.0, 3, False)], "metric string, a double, n int, enabled boolean"
    )
    got = {(r.metric, r.ts): (r.low, r.high) for r in anomaly.detect_with_rules(series, rules).collect()}
    x = {(r.metric, r.ts): (r.low, r.high) for r in anomaly.detect(series.where("metric = 'x'"), 2.0, 7).collect()}
    y = {(r.metric, r.ts): (r.low, r.high) for r in anomaly.detect(series.where("metric = 'y'"), 3.0, 5).collect()}
    assert got == {**x, **y}


def test_rule_grid_counts_match_brute_force(spark):
    rng = random.Random(21)
    values = [None if rng.random() < 0.03 else float(rng.randint(0, 40)) for _ in range(120)]
    df = series_frame(spark, values)
    got = {(r.a, r.n): r for r in anomaly.rule_grid_alert_counts(df, [1.0, 2.5], [3, 7]).collect()}
    for (a, n), row in got.items():
        bands = brute_force(values, a, n, centred=False)
        judged = alerts = 0
        for v, (lo, hi) in zip(values, bands):
            if v is None or lo is None or hi is None:
                continue
            judged += 1
            alerts += round(v, 9) < round(lo, 9) or round(v, 9) > round(hi, 9)
        assert (row.buckets, row.judged, row.alerts) == (len(values), judged, alerts)
        assert row.peaks + row.dips + row.flats == row.alerts
