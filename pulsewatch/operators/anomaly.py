"""Interquartile-range anomaly detection over 15-minute metric series.

For each row of a metric's series (in time order):

* ``q25``/``q75`` are the linearly interpolated quartiles of the ``n`` previous rows (rows,
  not clock slots; the current row is excluded), NULL unless all ``n`` exist and are known;
* ``raw_low = q25 - a*iqr`` and ``raw_high = q75 + a*iqr`` (bands may be negative);
* ``low``/``high`` are moving means of the known raw bands: centred (``i-n//2 .. i+(n-1)//2``)
  as drawn in charts and used by a run that judges its last row, or trailing
  (``i-n//2 .. i``) when every row is judged as if it were the latest;
* ``alert`` is 1 when the value is strictly outside ``[low, high]`` after rounding all three
  to 9 decimals, and 0 when any of them is missing.

The detector runs on aggregated series (one row per bucket and metric), partitioned by
metric, so its windows stay small however large the event logs grow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COMPARE_DIGITS = 9
PEAK, DIP, FLAT = "peak", "dip", "flat"

IQR_COLUMNS = ("metric", "ts", "value", "q25", "q75", "iqr", "raw_low", "raw_high")
SMOOTHED_COLUMNS = (*IQR_COLUMNS, "low", "high")
FLAG_COLUMNS = ("metric", "ts", "value", "prev_value", "low", "high", "alert")
DEVIATION_COLUMNS = (*FLAG_COLUMNS, "direction", "deviation")


def _window(keys: Sequence[str], order: str = "ts"):
    return Window.partitionBy(*keys).orderBy(order)


def _as_col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def iqr_bands(series: DataFrame, a=2.0, n: int = 7, keys: Sequence[str] = ("metric",)) -> DataFrame:
    """Adds ``q25, q75, iqr, raw_low, raw_high`` from the ``n`` previous rows of each series.

    ``a`` may be a number or a column (per-metric band widths from a rules table).
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    prev = _window(keys).rowsBetween(-n, -1)
    quartiles = F.percentile(F.col("value"), [0.25, 0.75]).over(prev)
    full = F.count("value").over(prev) == n
    width = _as_col(a)
    out = series.withColumn("_q", F.when(full, quartiles))
    out = out.withColumn("q25", F.col("_q")[0]).withColumn("q75", F.col("_q")[1]).drop("_q")
    out = out.withColumn("iqr", F.col("q75") - F.col("q25"))
    return out.withColumn("raw_low", F.col("q25") - width * F.col("iqr")).withColumn(
        "raw_high", F.col("q75") + width * F.col("iqr")
    )


def smoothed_bands(bands: DataFrame, n: int = 7, keys: Sequence[str] = ("metric",), centred: bool = True) -> DataFrame:
    """Adds ``low, high``: moving means of the known raw bands (centred or trailing frame)."""
    ahead = (n - 1) // 2 if centred else 0
    frame = _window(keys).rowsBetween(-(n // 2), ahead)
    return bands.withColumn("low", F.avg("raw_low").over(frame)).withColumn("high", F.avg("raw_high").over(frame))


def alert_flag(value: Column, low: Column, high: Column) -> Column:
    """1 if ``value`` is strictly outside ``[low, high]`` at 9-decimal precision, else 0."""
    v, lo, hi = (F.round(c, COMPARE_DIGITS) for c in (value, low, high))
    outside = (v < lo) | (v > hi)
    return F.when(value.isNotNull() & low.isNotNull() & high.isNotNull() & outside, F.lit(1)).otherwise(F.lit(0))


def direction(value: Column, prev: Column) -> Column:
    """``peak``/``dip`` compare with the previous bucket (not the band); equal or unknown is ``flat``."""
    return (
        F.when(prev.isNull(), F.lit(FLAT))
        .when(value > prev, F.lit(PEAK))
        .when(value < prev, F.lit(DIP))
        .otherwise(F.lit(FLAT))
    )


def deviation(value: Column, prev: Column) -> Column:
    """``|1 - value / prev|``; NULL when the previous value is 0 or unknown."""
    return F.abs(F.lit(1.0) - F.try_divide(value, prev))


def judge(smoothed: DataFrame, keys: Sequence[str] = ("metric",)) -> DataFrame:
    """Adds ``prev_value`` (the row before in the series) and ``alert`` to every row."""
    w = _window(keys)
    return smoothed.withColumn("prev_value", F.lag("value").over(w)).withColumn(
        "alert", alert_flag(F.col("value"), F.col("low"), F.col("high"))
    )


def last_rows(df: DataFrame, keys: Sequence[str] = ("metric",)) -> DataFrame:
    """The latest row of each series."""
    w = Window.partitionBy(*keys).orderBy(F.col("ts").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def anomaly_flag(smoothed: DataFrame, metrics: Sequence[str] | None = None, keys: Sequence[str] = ("metric",)) -> DataFrame:
    """One row per metric for its last bucket: value, previous value, band and verdict."""
    judged = judge(smoothed, keys)
    if metrics is not None:
        judged = judged.where(F.col("metric").isin(list(metrics)))
    extra = [k for k in keys if k != "metric"]
    return last_rows(judged, keys).select(*extra, *FLAG_COLUMNS)


def with_direction(flags: DataFrame, alerts_only: bool = True) -> DataFrame:
    """Adds ``direction`` and ``deviation`` (NULL on rows that do not alert)."""
    is_alert = F.col("alert") == 1
    out = flags.where(is_alert) if alerts_only else flags
    return out.withColumn(
        "direction", F.when(is_alert, direction(F.col("value"), F.col("prev_value")))
    ).withColumn("deviation", F.when(is_alert, deviation(F.col("value"), F.col("prev_value"))))


def alert_deviation(flags: DataFrame) -> DataFrame:
    """The alerting rows of :func:`anomaly_flag` with direction and relative deviation."""
    return with_direction(flags, alerts_only=True)


def detect(series: DataFrame, a=2.0, n: int = 7, keys: Sequence[str] = ("metric",), centred: bool = True) -> DataFrame:
    """Bands, smoothing and verdicts for every row of every series."""
    return judge(smoothed_bands(iqr_bands(series, a, n, keys), n, keys, centred), keys)


def replay_verdicts(series: DataFrame, a=2.0, n: int = 7, keys: Sequence[str] = ("metric",)) -> DataFrame:
    """Every row judged as if it were the latest (trailing smoothing), with direction on alerts."""
    judged = detect(series, a, n, keys, centred=False)
    extra = [k for k in keys if k != "metric"]
    return with_direction(judged.select(*extra, *FLAG_COLUMNS), alerts_only=False)


def detect_with_rules(series: DataFrame, rules: DataFrame, keys: Sequence[str] = ("metric",), centred: bool = True) -> DataFrame:
    """Runs :func:`detect` with each enabled rule's own ``a`` and ``n``.

    Window frames need literal sizes, so the series is split by the distinct ``n`` of the
    enabled rules (a handful of configuration values collected from the small rules table)
    and the parts are stacked again. ``a`` travels as a column.
    """
    enabled = rules.where(F.col("enabled")).select("metric", "a", "n").dropDuplicates(["metric"])
    sizes = sorted({int(r["n"]) for r in enabled.select("n").distinct().collect()})
    parts = []
    for n in sizes:
        # The rules table holds one row per configured metric.
        part_rules = F.broadcast(enabled.where(F.col("n") == n).select("metric", "a"))
        part = series.join(part_rules, "metric", "inner")
        parts.append(detect(part, F.col("a"), n, keys, centred).drop("a"))
    if not parts:
        return detect(series.where(F.lit(False)), 2.0, 1, keys, centred)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_alert_counts(verdicts: DataFrame) -> DataFrame:
    """``metric, day, buckets, judged, alerts, peaks, dips, flats`` from per-bucket verdicts."""
    judged = F.col("value").isNotNull() & F.col("low").isNotNull() & F.col("high").isNotNull()
    is_alert = F.col("alert") == 1
    return (
        verdicts.groupBy("metric", F.to_date("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("buckets"),
            F.count_if(judged).alias("judged"),
            F.count_if(is_alert).alias("alerts"),
            F.count_if(is_alert & (F.col("direction") == PEAK)).alias("peaks"),
            F.count_if(is_alert & (F.col("direction") == DIP)).alias("dips"),
            F.count_if(is_alert & (F.col("direction") == FLAT)).alias("flats"),
        )
    )


def rule_grid_alert_counts(series: DataFrame, widths: Sequence[float], sizes: Sequence[int]) -> DataFrame:
    """``metric, a, n`` and the replayed alert load of every band width and window size.

    Each setting judges every row as if it were the latest (trailing smoothing), as a live
    run with that rule would have. Quartiles depend only on ``n``, so each window size is
    one pass over the (small, aggregated) series that carries every width as its own band
    columns; the per-row band arithmetic is exactly that of :func:`replay_verdicts`.
    """
    w = _window(("metric",))
    parts = []
    for n in sizes:
        prev = w.rowsBetween(-n, -1)
        frame = w.rowsBetween(-(n // 2), 0)
        base = series.withColumn(
            "_q", F.when(F.count("value").over(prev) == n, F.percentile(F.col("value"), [0.25, 0.75]).over(prev))
        ).withColumn("prev_value", F.lag("value").over(w))
        q25, q75 = F.col("_q")[0], F.col("_q")[1]
        verdicts = []
        for i, a in enumerate(widths):
            a = float(a)
            low = F.avg(q25 - F.lit(a) * (q75 - q25)).over(frame)
            high = F.avg(q75 + F.lit(a) * (q75 - q25)).over(frame)
            base = base.withColumn(f"_lo{i}", low).withColumn(f"_hi{i}", high)
            lo, hi, v = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col("value")
            alert = alert_flag(v, lo, hi)
            verdicts.append(
                F.struct(
                    F.lit(a).alias("a"),
                    (v.isNotNull() & lo.isNotNull() & hi.isNotNull()).alias("judged"),
                    (alert == 1).alias("is_alert"),
                    F.when(alert == 1, direction(v, F.col("prev_value"))).alias("direction"),
                )
            )
        rows = base.select("metric", F.inline(F.array(*verdicts)))
        is_alert = F.col("is_alert")
        parts.append(
            rows.groupBy("metric", "a").agg(
                F.count(F.lit(1)).alias("buckets"),
                F.count_if("judged").alias("judged"),
                F.count_if(is_alert).alias("alerts"),
                F.count_if(is_alert & (F.col("direction") == PEAK)).alias("peaks"),
                F.count_if(is_alert & (F.col("direction") == DIP)).alias("dips"),
                F.count_if(is_alert & (F.col("direction") == FLAT)).alias("flats"),
            ).select("metric", "a", F.lit(int(n)).alias("n"), "buckets", "judged", "alerts", "peaks", "dips", "flats")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def time_of_day_verdicts(verdicts: DataFrame, a: float = 2.0, n: int = 7) -> DataFrame:
    """Every bucket judged against the same time of all earlier days.

    ``verdicts`` are those of :func:`replay_verdicts`; their ``alert`` comes along as
    ``rolling_alert``. The band lies ``a`` interquartile ranges around the quartiles of the earlier
    values and is NULL with fewer than ``n`` of them. Later buckets never change a row.
    """
    earlier = Window.partitionBy("metric", F.date_format("ts", "HH:mm")).orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    quartiles = verdicts.select(
        "metric", "ts", "value", F.col("alert").alias("rolling_alert"),
        F.count("value").over(earlier).alias("baseline_days"),
        F.percentile(F.col("value"), [0.25, 0.75]).over(earlier).alias("quartiles"),
    )
    low, high = F.col("quartiles")[0], F.col("quartiles")[1]
    enough = F.col("baseline_days") >= n
    banded = quartiles.withColumn("low", F.when(enough, low - a * (high - low))).withColumn("high", F.when(enough, high + a * (high - low)))
    alert = alert_flag(F.col("value"), F.col("low"), F.col("high"))
    return banded.select("metric", "ts", "value", "baseline_days", "low", "high", alert.alias("alert"), "rolling_alert")
