"""Anomaly alerts over 15-minute app metrics: series, bands, verdicts, texts and replays.

Each function reads the tables in ``tables_dir`` and returns a DataFrame; ``as_of``
defaults to the session's ``pulsewatch.as_of`` setting. The ``*_SQL`` constants restate
the results in plain SQL (DuckDB dialect) for the default report time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.functions import HISTORY_START, resolve_as_of, to_datetime
from pulsewatch.operators import anomaly, buckets, charts, segments, text
from pulsewatch.operators.buckets import APP_METRICS
from pulsewatch.plans.common import load_activity
from pulsewatch.sources.logs import read_feed_actions, read_message_actions

# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the default report time.

_BUCKET = "(date_trunc('hour', time) + INTERVAL (15 * (minute(time) // 15)) MINUTE)"


def _app_metrics_sql(start: str, end: str) -> str:
    return f"""
SELECT f.ts, CAST(f.ts AS DATE) AS date, strftime(f.ts, '%H:%M') AS hm,
  f.feed_users, f.views, f.likes, f.ctr,
  coalesce(m.messages_users, 0) AS messages_users, coalesce(m.messages_sent, 0) AS messages_sent
FROM (
  SELECT {_BUCKET} AS ts, count(DISTINCT user_id) AS feed_users,
    count(*) FILTER (WHERE user_id IS NOT NULL AND action = 'view') AS views,
    count(*) FILTER (WHERE user_id IS NOT NULL AND action = 'like') AS likes,
    CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND action = 'like') AS DOUBLE)
      / nullif(count(*) FILTER (WHERE user_id IS NOT NULL AND action = 'view'), 0) AS ctr
  FROM feed_actions WHERE time >= TIMESTAMP '{start}' AND time < TIMESTAMP '{end}' GROUP BY 1) f
LEFT JOIN (
  SELECT {_BUCKET} AS ts, count(DISTINCT user_id) AS messages_users, count(user_id) AS messages_sent
  FROM message_actions WHERE time >= TIMESTAMP '{start}' AND time < TIMESTAMP '{end}' GROUP BY 1) m
ON m.ts = f.ts
"""


APP_METRICS_15M_SQL = _app_metrics_sql("2026-12-30 00:00:00", "2026-12-31 05:30:00")
METRICS_15M_HISTORY_SQL = _app_metrics_sql("2026-11-19 00:00:00", "2026-12-31 05:30:00")

FEED_METRICS_15M_SQL = f"""
SELECT ts, feed_users, views, likes, ctr FROM ({APP_METRICS_15M_SQL})
"""

MESSAGE_METRICS_15M_SQL = f"""
SELECT {_BUCKET} AS ts, count(DISTINCT user_id) AS messages_users, count(user_id) AS messages_sent
FROM message_actions
WHERE time >= TIMESTAMP '2026-12-30 00:00:00' AND time < TIMESTAMP '2026-12-31 05:30:00'
GROUP BY 1
"""


def _long_sql(app_sql: str) -> str:
    parts = [f"SELECT '{m}' AS metric, ts, CAST({m} AS DOUBLE) AS value FROM app" for m in APP_METRICS]
    return f"WITH app AS ({app_sql}) " + " UNION ALL ".join(parts)


METRIC_SERIES_LONG_SQL = _long_sql(APP_METRICS_15M_SQL)


def _bands_sql(long_sql: str, ahead: int) -> str:
    w = "PARTITION BY metric ORDER BY ts"
    return f"""
WITH s AS ({long_sql}),
q AS (
  SELECT metric, ts, value,
    CASE WHEN count(value) OVER ({w} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
         THEN quantile_cont(value, 0.25) OVER ({w} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS q25,
    CASE WHEN count(value) OVER ({w} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
         THEN quantile_cont(value, 0.75) OVER ({w} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS q75
  FROM s),
r AS (SELECT *, q75 - q25 AS iqr, q25 - 2 * (q75 - q25) AS raw_low, q75 + 2 * (q75 - q25) AS raw_high FROM q)
SELECT *,
  avg(raw_low) OVER ({w} ROWS BETWEEN 3 PRECEDING AND {ahead} FOLLOWING) AS low,
  avg(raw_high) OVER ({w} ROWS BETWEEN 3 PRECEDING AND {ahead} FOLLOWING) AS high,
  lag(value) OVER ({w}) AS prev_value,
  row_number() OVER (PARTITION BY metric ORDER BY ts DESC) AS rn_desc
FROM r
"""


_SMOOTHED = _bands_sql(METRIC_SERIES_LONG_SQL, 3)

IQR_BANDS_SQL = f"SELECT metric, ts, value, q25, q75, iqr, raw_low, raw_high FROM ({_SMOOTHED})"

SMOOTHED_BANDS_SQL = f"SELECT metric, ts, value, q25, q75, iqr, raw_low, raw_high, low, high FROM ({_SMOOTHED})"

_ALERT = """CASE WHEN value IS NOT NULL AND low IS NOT NULL AND high IS NOT NULL
  AND (round(value, 9) < round(low, 9) OR round(value, 9) > round(high, 9)) THEN 1 ELSE 0 END"""

ANOMALY_FLAG_SQL = f"""
SELECT metric, ts, value, prev_value, low, high, CAST({_ALERT} AS INTEGER) AS alert
FROM ({_SMOOTHED}) WHERE rn_desc = 1
"""

_DIRECTION = """CASE WHEN prev_value IS NULL THEN 'flat' WHEN value > prev_value THEN 'peak'
  WHEN value < prev_value THEN 'dip' ELSE 'flat' END"""
_DEVIATION = "abs(1 - value / nullif(prev_value, 0))"

ALERT_DEVIATION_SQL = f"""
SELECT *, {_DIRECTION} AS direction, {_DEVIATION} AS deviation
FROM ({ANOMALY_FLAG_SQL}) WHERE alert = 1
"""

ALERT_REPLAY_HISTORY_SQL = f"""
WITH j AS (SELECT metric, ts, value, prev_value, low, high, CAST({_ALERT} AS INTEGER) AS alert
           FROM ({_bands_sql(_long_sql(METRICS_15M_HISTORY_SQL), 0)}))
SELECT *, CASE WHEN alert = 1 THEN {_DIRECTION} END AS direction,
  CASE WHEN alert = 1 THEN {_DEVIATION} END AS deviation
FROM j
"""

ALERT_COUNTS_DAILY_SQL = f"""
SELECT metric, CAST(ts AS DATE) AS day, count(*) AS buckets,
  count(*) FILTER (WHERE value IS NOT NULL AND low IS NOT NULL AND high IS NOT NULL) AS judged,
  count(*) FILTER (WHERE alert = 1) AS alerts,
  count(*) FILTER (WHERE alert = 1 AND direction = 'peak') AS peaks,
  count(*) FILTER (WHERE alert = 1 AND direction = 'dip') AS dips,
  count(*) FILTER (WHERE alert = 1 AND direction = 'flat') AS flats
FROM ({ALERT_REPLAY_HISTORY_SQL}) GROUP BY 1, 2
"""

LATE_ARRIVALS_BY_BUCKET_SQL = f"""
SELECT service, ts, count(*) AS rows,
  count(*) FILTER (WHERE ingested_at > ts + INTERVAL 30 MINUTE) AS late_rows,
  CAST(greatest(date_diff('second', ts + INTERVAL 15 MINUTE, max(ingested_at)), 0) AS BIGINT) AS max_delay_s
FROM (SELECT 'feed' AS service, {_BUCKET} AS ts, ingested_at FROM feed_actions
      UNION ALL SELECT 'msg', {_BUCKET}, ingested_at FROM message_actions)
GROUP BY service, ts
"""

ALERT_SEGMENT_BREAKDOWN_SQL = f"""
WITH v AS (SELECT *, lag(ts) OVER (PARTITION BY metric ORDER BY ts) AS prev_ts FROM ({ALERT_REPLAY_HISTORY_SQL})),
e AS (
  SELECT 'feed' AS log, {_BUCKET} AS bucket, user_id, action, source, os, country, exp_group FROM feed_actions
  UNION ALL SELECT 'msg', {_BUCKET}, user_id, NULL, source, os, country, exp_group FROM message_actions),
s AS (
  SELECT log, bucket, user_id, action, unnest(['source', 'os', 'country', 'exp_group']) AS dimension,
    unnest([source, os, country, CAST(exp_group AS VARCHAR)]) AS segment FROM e),
c AS (
  SELECT metric, ts, prev_ts, dimension, segment, bucket = ts AS is_current,
    count(DISTINCT user_id) AS users, count(user_id) AS sent,
    count(user_id) FILTER (WHERE action = 'view') AS views, count(user_id) FILTER (WHERE action = 'like') AS likes
  FROM v JOIN s ON (bucket = ts OR bucket = prev_ts) AND log = CASE WHEN metric LIKE 'messages%' THEN 'msg' ELSE 'feed' END
  WHERE alert = 1 GROUP BY ALL),
m AS (
  SELECT *, CAST(CASE metric WHEN 'views' THEN views WHEN 'likes' THEN likes WHEN 'messages_sent' THEN sent
    WHEN 'ctr' THEN likes / nullif(views, 0) ELSE users END AS DOUBLE) AS x FROM c),
p AS (
  SELECT metric, ts, prev_ts, dimension, segment,
    coalesce(max(x) FILTER (WHERE is_current), CASE WHEN metric <> 'ctr' THEN 0 END) AS value,
    coalesce(max(x) FILTER (WHERE NOT is_current), CASE WHEN metric <> 'ctr' THEN 0 END) AS prev_value
  FROM m GROUP BY metric, ts, prev_ts, dimension, segment)
SELECT *, value - prev_value AS change FROM p
"""

ALERT_CAUSE_COMBINATIONS_SQL = f"""
WITH v AS (SELECT *, lag(ts) OVER (PARTITION BY metric ORDER BY ts) AS prev_ts FROM ({ALERT_REPLAY_HISTORY_SQL})),
a AS (SELECT * FROM v WHERE direction IN ('peak', 'dip')),
e AS (
  SELECT 'feed' AS log, {_BUCKET} AS bucket, user_id, action, source, os, country FROM feed_actions
  UNION ALL SELECT 'msg', {_BUCKET}, user_id, NULL, source, os, country FROM message_actions),
sets AS (SELECT unnest(['source', 'os', 'country', 'source+os', 'source+country', 'os+country', 'source+os+country']) AS dims),
c AS (
  SELECT metric, ts, dims, CASE WHEN dims LIKE '%source%' THEN source END AS source, CASE WHEN dims LIKE '%os%' THEN os END AS os,
    CASE WHEN dims LIKE '%country%' THEN country END AS country, a.value AS vv, prev_value AS pp, direction, bucket = ts AS now,
    count(DISTINCT user_id) AS users, count(user_id) AS sent,
    count(user_id) FILTER (WHERE action = 'view') AS views, count(user_id) FILTER (WHERE action = 'like') AS likes
  FROM a JOIN e ON (bucket = ts OR bucket = prev_ts) AND log = CASE WHEN metric LIKE 'messages%' THEN 'msg' ELSE 'feed' END
  CROSS JOIN sets GROUP BY ALL),
m AS (
  SELECT *, CASE metric WHEN 'views' THEN views WHEN 'likes' THEN likes WHEN 'ctr' THEN likes
    WHEN 'messages_sent' THEN sent ELSE users END AS x FROM c),
p AS (
  SELECT metric, ts, dims, source, os, country, vv, pp, direction, coalesce(sum(x) FILTER (WHERE now), 0) AS v,
    coalesce(sum(x) FILTER (WHERE NOT now), 0) AS p, coalesce(sum(views) FILTER (WHERE now), 0) AS views
  FROM m GROUP BY ALL),
x AS (
  SELECT *, round(CASE WHEN metric = 'ctr' THEN v - pp * views WHEN pp = 0 THEN v ELSE v - p * vv / pp END, 9) AS excess,
    CASE direction WHEN 'peak' THEN 1 ELSE -1 END AS sign FROM p),
r AS (
  SELECT *, row_number() OVER (PARTITION BY metric, ts ORDER BY sign * excess DESC, length(dims) - length(replace(dims, '+', '')), dims,
    source NULLS FIRST, os NULLS FIRST, country NULLS FIRST) AS rank
  FROM x WHERE sign * excess > 0)
SELECT metric, ts, rank, dims, source, os, country, excess FROM r WHERE rank <= 5
"""

TIME_OF_DAY_ALERTS_SQL = f"""
WITH b AS (
  SELECT metric, ts, value, alert AS rolling_alert, count(value) OVER w AS baseline_days,
    quantile_cont(value, 0.25) OVER w AS q25, quantile_cont(value, 0.75) OVER w AS q75
  FROM ({ALERT_REPLAY_HISTORY_SQL})
  WINDOW w AS (PARTITION BY metric, strftime(ts, '%H:%M') ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
l AS (
  SELECT *, CASE WHEN baseline_days >= 7 THEN q25 - 2 * (q75 - q25) END AS low,
    CASE WHEN baseline_days >= 7 THEN q75 + 2 * (q75 - q25) END AS high FROM b)
SELECT metric, ts, value, baseline_days, low, high,
  CASE WHEN round(value, 9) < round(low, 9) OR round(value, 9) > round(high, 9) THEN 1 ELSE 0 END AS alert, rolling_alert
FROM l
"""

# ---------------------------------------------------------------------------------------
# Queries.

DEFAULT_A = 2.0
DEFAULT_N = 7


def _act(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_activity(spark, tables_dir)


def feed_metrics_15m(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Exact feed metrics per closed 15-minute bucket since yesterday's midnight."""
    return buckets.feed_metrics_15m(_act(spark, tables_dir), resolve_as_of(spark, as_of)).orderBy("ts")


def message_metrics_15m(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Exact messenger metrics per closed 15-minute bucket since yesterday's midnight."""
    return buckets.message_metrics_15m(_act(spark, tables_dir), resolve_as_of(spark, as_of)).orderBy("ts")


def app_metrics_15m(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The six alert metrics per closed 15-minute bucket since yesterday's midnight."""
    return buckets.app_metrics_15m(_act(spark, tables_dir), resolve_as_of(spark, as_of)).orderBy("ts")


def metric_series_long(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The 15-minute app metrics as one long ``(metric, ts, value)`` series per metric."""
    return buckets.metric_series_long(buckets.app_metrics_15m(_act(spark, tables_dir), resolve_as_of(spark, as_of)))


def iqr_bands(spark: SparkSession, tables_dir: str, as_of=None, a: float = DEFAULT_A, n: int = DEFAULT_N) -> DataFrame:
    """Raw interquartile-range bands from the previous ``n`` buckets of each metric."""
    bands = anomaly.iqr_bands(metric_series_long(spark, tables_dir, as_of), a, n)
    return bands.select(*anomaly.IQR_COLUMNS).orderBy("metric", "ts")


def _smoothed(spark, tables_dir, as_of, a, n) -> DataFrame:
    series = metric_series_long(spark, tables_dir, as_of)
    return anomaly.smoothed_bands(anomaly.iqr_bands(series, a, n), n)


def smoothed_bands(spark: SparkSession, tables_dir: str, as_of=None, a: float = DEFAULT_A, n: int = DEFAULT_N) -> DataFrame:
    """Bands smoothed by a centred moving mean, as drawn in alert charts."""
    return _smoothed(spark, tables_dir, as_of, a, n).select(*anomaly.SMOOTHED_COLUMNS).orderBy("metric", "ts")


def anomaly_flag(
    spark: SparkSession, tables_dir: str, as_of=None, a: float = DEFAULT_A, n: int = DEFAULT_N, metrics=APP_METRICS
) -> DataFrame:
    """Verdict per metric for the last closed bucket."""
    return anomaly.anomaly_flag(_smoothed(spark, tables_dir, as_of, a, n), metrics).orderBy("metric")


def alert_deviation(spark: SparkSession, tables_dir: str, as_of=None, a: float = DEFAULT_A, n: int = DEFAULT_N) -> DataFrame:
    """Alerting metrics of the last closed bucket with direction and relative deviation."""
    flags = anomaly.anomaly_flag(_smoothed(spark, tables_dir, as_of, a, n), APP_METRICS)
    return anomaly.alert_deviation(flags).orderBy("metric")


def alert_text(spark: SparkSession, tables_dir: str, as_of=None, a: float = DEFAULT_A, n: int = DEFAULT_N) -> DataFrame:
    """Alert messages of the last closed bucket."""
    flags = anomaly.anomaly_flag(_smoothed(spark, tables_dir, as_of, a, n), APP_METRICS)
    return text.alert_text(anomaly.alert_deviation(flags)).orderBy("metric")


def alert_chart_data(spark: SparkSession, tables_dir: str, as_of=None, a: float = DEFAULT_A, n: int = DEFAULT_N) -> DataFrame:
    """Value, high and low lines of every alerting metric over the checked range."""
    smoothed = _smoothed(spark, tables_dir, as_of, a, n)
    return charts.alert_chart_data(smoothed, anomaly.anomaly_flag(smoothed, APP_METRICS)).orderBy("metric", "series", "ts")


def metrics_15m_history(spark: SparkSession, tables_dir: str, as_of=None, history_start=HISTORY_START) -> DataFrame:
    """The six app metrics for every closed 15-minute bucket of the whole log."""
    return buckets.metrics_15m_history(
        _act(spark, tables_dir), resolve_as_of(spark, as_of), to_datetime(history_start)
    ).orderBy("ts")


def alert_replay_history(
    spark: SparkSession, tables_dir: str, as_of=None, a: float = DEFAULT_A, n: int = DEFAULT_N, history_start=HISTORY_START
) -> DataFrame:
    """Every closed bucket of the whole log judged as if it were the latest."""
    history = buckets.metrics_15m_history(_act(spark, tables_dir), resolve_as_of(spark, as_of), to_datetime(history_start))
    return anomaly.replay_verdicts(buckets.metric_series_long(history), a, n).orderBy("metric", "ts")


def alert_counts_daily(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Buckets judged, alerts and alerts by direction per metric and day of the replayed history."""
    history = buckets.metrics_15m_history(_act(spark, tables_dir), resolve_as_of(spark, as_of), to_datetime(HISTORY_START))
    verdicts = anomaly.replay_verdicts(buckets.metric_series_long(history))
    return anomaly.daily_alert_counts(verdicts).orderBy("metric", "day")


def late_arrivals_by_bucket(spark: SparkSession, tables_dir: str, delay_minutes: int = 15) -> DataFrame:
    """Rows per service and 15-minute bucket that landed after the bucket closed (plus a delay)."""
    return buckets.late_arrivals_by_bucket(_act(spark, tables_dir), delay_minutes).orderBy("service", "ts")



def alert_rule_tuning(
    spark: SparkSession,
    tables_dir: str,
    as_of=None,
    widths=(1.5, 2.0, 2.5, 3.0),
    sizes=(5, 7, 11),
    history_start=HISTORY_START,
) -> DataFrame:
    """Replayed alerts per metric for a grid of band widths ``a`` and window sizes ``n``.

    Helps choose the alert rules: how many buckets each setting would have flagged over the
    whole history, and in which direction. The bucket history is aggregated from the logs
    once and checkpointed; every setting then runs on that small series.
    """
    history = buckets.metrics_15m_history(_act(spark, tables_dir), resolve_as_of(spark, as_of), to_datetime(history_start))
    series = buckets.metric_series_long(history).checkpoint()
    return anomaly.rule_grid_alert_counts(series, widths, sizes).orderBy("metric", "n", "a")


def _replayed_alerts(spark: SparkSession, tables_dir: str, as_of, a: float, n: int, history_start) -> DataFrame:
    """The alerts of the replayed history, each with the bucket before it (``prev_ts``)."""
    verdicts = alert_replay_history(spark, tables_dir, as_of, a, n, history_start)
    previous = F.lag("ts").over(Window.partitionBy("metric").orderBy("ts"))
    return verdicts.withColumn("prev_ts", previous).where(F.col("alert") == 1)


def alert_segment_breakdown(
    spark: SparkSession, tables_dir: str, as_of=None, a: float = DEFAULT_A, n: int = DEFAULT_N, history_start=HISTORY_START
) -> DataFrame:
    """For every alert of the replayed history, each segment's share of the change that set it off."""
    found = _replayed_alerts(spark, tables_dir, as_of, a, n, history_start).select("metric", "ts", "prev_ts").checkpoint()
    breakdown = segments.alert_segments(found, read_feed_actions(spark, tables_dir), read_message_actions(spark, tables_dir))
    return breakdown.orderBy("metric", "ts", "dimension", "segment")


def alert_cause_combinations(
    spark: SparkSession, tables_dir: str, as_of=None, a: float = DEFAULT_A, n: int = DEFAULT_N, history_start=HISTORY_START
) -> DataFrame:
    """For every peak and dip of the replayed history, who moved the metric beyond an even change of everyone."""
    found = _replayed_alerts(spark, tables_dir, as_of, a, n, history_start).checkpoint()
    causes = segments.alert_causes(found, read_feed_actions(spark, tables_dir), read_message_actions(spark, tables_dir))
    return causes.orderBy("metric", "ts", "rank")


def time_of_day_alerts(
    spark: SparkSession, tables_dir: str, as_of=None, a: float = DEFAULT_A, n: int = DEFAULT_N, history_start=HISTORY_START
) -> DataFrame:
    """Every bucket judged against the same time of earlier days, beside the rolling verdict."""
    verdicts = alert_replay_history(spark, tables_dir, as_of, DEFAULT_A, DEFAULT_N, history_start)
    return anomaly.time_of_day_verdicts(verdicts, a, n).orderBy("metric", "ts")
