"""Daily metrics of the whole history from maintained tables, and how late rows restate reports.

The history reads the per-user daily activity table, which grows with users and days rather than
with events, instead of scanning the logs. The restatement report compares each day's numbers as
its report sent them with the same numbers over everything that has landed since.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.functions import date_lit, day_of, day_start, in_time_range, resolve_as_of, safe_div, to_datetime
from pulsewatch.operators import audience, cohorts
from pulsewatch.operators.activity import FEED, MSG
from pulsewatch.operators.feed import LIKE, VIEW
from pulsewatch.plans import app_report, feed_report
from pulsewatch.plans.common import load_activity, run_concurrently
from pulsewatch.plans.maintenance import merge_unknown_user_events, merge_user_daily_activity
from pulsewatch.sources.storage import job_root

# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the default report time and report days.

DAILY_HISTORY_SQL = f"""
SELECT day, h.activity, h.dau, h.new_users,
  coalesce(f.views, 0) AS views, coalesce(f.likes, 0) AS likes, f.ctr,
  s.dau_feed, s.dau_msg, s.dau_both, s.new_feed, s.new_msg, s.new_both, s.epu_feed, s.epu_msg, s.epu_both
FROM ({app_report.APP_HEADLINE_HISTORY_SQL}) h
JOIN ({app_report.SERVICE_METRICS_HISTORY_SQL}) s USING (day)
LEFT JOIN ({feed_report.FEED_METRICS_HISTORY_SQL}) f USING (day)
"""


def _numbers_sql(landed: str) -> str:
    """The seven numbers of every report ``r``, over the rows that satisfy ``landed``."""
    return f"""
SELECT r.day,
  (SELECT count(*) FROM a WHERE a.day = r.day AND {landed}) AS activity,
  (SELECT count(DISTINCT user_id) FROM a WHERE a.day = r.day AND {landed}) AS dau,
  (SELECT count(DISTINCT user_id) FROM
     (SELECT user_id FROM a WHERE user_id IS NOT NULL AND a.day <= r.day AND {landed}
      GROUP BY user_id, service HAVING min(a.day) = r.day)) AS new_users,
  (SELECT count(DISTINCT user_id) FROM a WHERE service = 'feed' AND a.day = r.day AND {landed}) AS feed_dau,
  (SELECT count(user_id) FROM a WHERE action = 'view' AND a.day = r.day AND {landed}) AS views,
  (SELECT count(user_id) FROM a WHERE action = 'like' AND a.day = r.day AND {landed}) AS likes
FROM r"""


REPORT_RESTATEMENT_HISTORY_SQL = f"""
WITH a AS (
  SELECT 'feed' AS service, user_id, CAST(time AS DATE) AS day, action, ingested_at FROM feed_actions
  UNION ALL SELECT 'msg', user_id, CAST(time AS DATE), NULL, ingested_at FROM message_actions),
r AS (SELECT CAST(d AS DATE) - 1 AS day, d + INTERVAL 11 HOUR AS sent_at
      FROM generate_series(TIMESTAMP '2026-11-20', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) t(d)),
sent AS ({_numbers_sql("a.ingested_at < r.sent_at")}),
restated AS ({_numbers_sql("true")}),
both_runs AS (
  SELECT day, unnest(['activity', 'dau', 'new_users', 'feed_dau', 'views', 'likes', 'ctr']) AS metric,
    unnest([s.activity, s.dau, s.new_users, s.feed_dau, s.views, s.likes, s.likes::DOUBLE / nullif(s.views, 0)]::DOUBLE[]) AS sent,
    unnest([n.activity, n.dau, n.new_users, n.feed_dau, n.views, n.likes, n.likes::DOUBLE / nullif(n.views, 0)]::DOUBLE[]) AS restated
  FROM sent s JOIN restated n USING (day))
SELECT *, restated - sent AS difference FROM both_runs
"""

# ---------------------------------------------------------------------------------------
# History from maintained tables.


class HistoryMismatch(RuntimeError):
    """The maintained tables and the logs give different histories."""


def daily_history(user_activity: DataFrame, unknown_events: DataFrame, as_of: datetime) -> DataFrame:
    """Feed, headline and per-service metrics of every day before ``as_of``'s, from stored aggregates."""
    feed, before = F.col("service") == FEED, F.col("day") < date_lit(as_of.date())
    user_days = user_activity.where(before).groupBy("day", "user_id").agg(
        F.sum(F.when(feed, F.col("events")).otherwise(0)).alias("feed_events"),
        F.sum(F.when(~feed, F.col("events")).otherwise(0)).alias("msg_events"),
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
    )
    stats = audience.service_day_stats(user_days, F.sum("views").alias("views"), F.sum("likes").alias("likes"))
    new = cohorts.new_users_by_day(cohorts.first_days_from_user_days(user_days))
    unknown = unknown_events.where(before).groupBy("day").agg(
        F.sum(F.when(feed, F.col("events")).otherwise(0)).alias("feed_unknown"),
        F.sum(F.when(~feed, F.col("events")).otherwise(0)).alias("msg_unknown"),
    )
    # All three hold one row per day.
    days = stats.join(unknown, "day", "full").join(new, "day", "left")

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("bigint")

    feed_rows, msg_rows = count("feed_rows") + count("feed_unknown"), count("msg_rows") + count("msg_unknown")
    return days.select(
        "day",
        (feed_rows + msg_rows).alias("activity"),
        count("either_users").alias("dau"),
        count("app_new").alias("new_users"),
        count("views").alias("views"),
        count("likes").alias("likes"),
        safe_div(F.col("likes"), F.col("views")).alias("ctr"),
        count("feed_users").alias("dau_feed"),
        count("msg_users").alias("dau_msg"),
        count("both_users").alias("dau_both"),
        count("feed_new").alias("new_feed"),
        count("msg_new").alias("new_msg"),
        count("both_new").alias("new_both"),
        audience.events_per_user(feed_rows, count("feed_users")).alias("epu_feed"),
        audience.events_per_user(msg_rows, count("msg_users")).alias("epu_msg"),
        audience.events_per_user(feed_rows + msg_rows, count("either_users")).alias("epu_both"),
    )


def check_history(spark: SparkSession, tables_dir: str, history: DataFrame, as_of: datetime) -> None:
    """Raise :class:`HistoryMismatch` unless ``history`` equals the three histories over the logs."""
    feed = feed_report.feed_metrics_history(spark, tables_dir, as_of).withColumnRenamed("dau", "dau_feed")
    logged = (
        app_report.app_headline_history(spark, tables_dir, as_of)
        .join(app_report.service_metrics_history(spark, tables_dir, as_of), "day", "full")
        .join(feed.drop("dau_feed"), "day", "left")
        .fillna(0, ["views", "likes"])
        .select(*history.columns)
    )
    both = history.withColumn("side", F.lit("stored")).unionByName(logged.withColumn("side", F.lit("logs")))
    differing = both.groupBy(*history.columns).agg(F.count(F.lit(1)).alias("sides")).where(F.col("sides") != 2)
    days = sorted({str(row["day"]) for row in differing.select("day").collect()})
    if days:
        raise HistoryMismatch(f"stored tables and logs differ on {', '.join(days)}")


def history_from_maintained_tables(
    spark: SparkSession, tables_dir: str, as_of=None, users_root: str | None = None, unknown_root: str | None = None, check: bool = True
) -> DataFrame:
    """Metrics of every day from the stored tables, after merging what has landed since.

    The check compares the result with the histories over the logs and fails on a difference. It
    scans the logs, so a frequent dashboard refresh turns it off and a nightly run keeps it.
    """
    as_of = resolve_as_of(spark, as_of)
    activity = load_activity(spark, tables_dir)
    users, unknown = run_concurrently(
        lambda: merge_user_daily_activity(spark, activity, users_root or job_root(spark, tables_dir, "user_daily_activity")),
        lambda: merge_unknown_user_events(spark, activity, unknown_root or job_root(spark, tables_dir, "unknown_user_events")),
    )
    history = daily_history(users, unknown, as_of)
    if check:
        history = history.checkpoint()
        check_history(spark, tables_dir, history, as_of)
    return history.orderBy("day")


# ---------------------------------------------------------------------------------------
# Restated reports.

REPORT_HOUR = 11
REPORT_NUMBERS = ("activity", "dau", "new_users", "feed_dau", "views", "likes", "ctr")


def report_restatements(activity: DataFrame, first: date, last: date) -> DataFrame:
    """``day, metric, sent, restated, difference`` for the reports of the days ``first`` to ``last``.

    A row counts in the numbers sent if it landed before the report of its own day went out. For
    first days the whole past matters: a user is new on a day, as sent, if none of their earlier
    days had landed by then. So each user's days are kept with the time their first row landed.
    """
    known = F.col("user_id").isNotNull()
    feed = F.col("service") == FEED
    sent_at = F.date_add("day", 1).cast("timestamp_ntz") + F.expr(f"INTERVAL {REPORT_HOUR} HOURS")
    rows = activity.where(in_time_range("time", None, day_start(last))).withColumn("day", day_of("time"))
    in_time = F.col("ingested_at") < sent_at
    user_days = rows.groupBy("day", "user_id").agg(
        *[
            F.count_if(cond & landed).alias(name + suffix)
            for suffix, landed in (("_sent", in_time), ("_restated", F.lit(True)))
            for name, cond in (
                ("activity", F.lit(True)),
                ("feed", feed),
                ("views", feed & (F.col("action") == VIEW)),
                ("likes", feed & (F.col("action") == LIKE)),
            )
        ],
        F.min(F.when(feed, F.col("ingested_at"))).alias("feed_landed"),
        F.min(F.when(~feed, F.col("ingested_at"))).alias("msg_landed"),
    )
    numbers = user_days.where(F.col("day") >= date_lit(first - timedelta(days=1))).groupBy("day").agg(
        *[
            agg.alias(name + suffix)
            for suffix in ("_sent", "_restated")
            for name, agg in (
                ("activity", F.sum("activity" + suffix)),
                ("dau", F.count_if(known & (F.col("activity" + suffix) > 0))),
                ("feed_dau", F.count_if(known & (F.col("feed" + suffix) > 0))),
                ("views", F.sum(F.when(known, F.col("views" + suffix)))),
                ("likes", F.sum(F.when(known, F.col("likes" + suffix)))),
            )
        ]
    )
    new = new_users_sent_and_restated(user_days.where(known), sent_at)
    spark = activity.sparkSession
    days = audience.days_frame(spark, [first + timedelta(days=k - 1) for k in range((last - first).days + 1)])
    # Every side holds one row per day.
    wide = days.join(numbers, "day", "left").join(new, "day", "left").fillna(0)
    for suffix in ("_sent", "_restated"):
        wide = wide.withColumn("ctr" + suffix, safe_div(F.col("likes" + suffix), F.col("views" + suffix)))
    pairs = [
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}_sent").cast("double").alias("sent"), F.col(f"{m}_restated").cast("double").alias("restated"))
        for m in REPORT_NUMBERS
    ]
    return wide.select("day", F.inline(F.array(*pairs))).withColumn("difference", F.col("restated") - F.col("sent"))


def new_users_sent_and_restated(user_days: DataFrame, sent_at: Column) -> DataFrame:
    """``day, new_users_sent, new_users_restated`` from when each user's days first landed.

    Per user and service, a day was a first day as sent if it had landed by its report and no
    earlier day had: the earliest landing of all earlier days is a running minimum. A user has at
    most one row per day and service here, so the windows stay small.
    """
    services = user_days.select(
        "user_id", "day", F.inline(F.array(*[F.struct(F.lit(s).alias("service"), F.col(f"{s}_landed").alias("landed")) for s in (FEED, MSG)]))
    ).where(F.col("landed").isNotNull())
    earlier_days = Window.partitionBy("user_id", "service").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    judged = services.withColumn("earlier", F.min("landed").over(earlier_days)).select(
        "user_id",
        "day",
        F.col("earlier").isNull().alias("restated"),
        ((F.col("landed") < sent_at) & (F.col("earlier").isNull() | (F.col("earlier") >= sent_at))).alias("sent"),
    )
    per_user = judged.where("restated OR sent").groupBy("day", "user_id").agg(F.bool_or("sent").alias("sent"), F.bool_or("restated").alias("restated"))
    return per_user.groupBy("day").agg(F.count_if("sent").alias("new_users_sent"), F.count_if("restated").alias("new_users_restated"))


def report_restatement_history(spark: SparkSession, tables_dir: str, first="2026-11-20", last="2026-12-31") -> DataFrame:
    """How far the numbers of each daily report moved after it was sent, because rows landed late."""
    days = to_datetime(first).date(), to_datetime(last).date()
    return report_restatements(load_activity(spark, tables_dir), *days).orderBy("day", "metric")
