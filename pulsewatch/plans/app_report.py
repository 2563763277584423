"""The daily application report over both logs, its cohort and acquisition series, and histories.

Each function reads the tables in ``tables_dir`` and returns a DataFrame; ``as_of``
defaults to the session's ``pulsewatch.as_of`` setting. The ``*_SQL`` constants state the
same results in plain SQL (tables ``feed_actions`` and ``message_actions``, default report
time 2026-12-31 05:30:00), written the way a relational report would (sets, ``IN`` and
correlated subqueries) so that the tests check the single-pass Spark plans against an
independent formulation.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.functions import day_start, in_time_range, resolve_as_of
from pulsewatch.operators import audience, charts, cohorts, hourly, text
from pulsewatch.plans.common import load_activity, run_concurrently

# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the default report time.

_YESTERDAY = "DATE '2026-12-30'"
_AS_OF = "TIMESTAMP '2026-12-31 05:30:00'"
_OFFSET_DAYS = "(VALUES (DATE '2026-12-30'), (DATE '2026-12-29'), (DATE '2026-12-23')) t(day)"

_FIRST_DAYS = f"""
f_first AS (SELECT user_id, min(CAST(time AS DATE)) AS d FROM feed_actions
            WHERE user_id IS NOT NULL AND time < {_AS_OF} GROUP BY user_id),
m_first AS (SELECT user_id, min(CAST(time AS DATE)) AS d FROM message_actions
            WHERE user_id IS NOT NULL AND time < {_AS_OF} GROUP BY user_id)
"""

ACTIVITY_UNION_SQL = """
SELECT 'feed' AS service, user_id, time, action, source, os, ingested_at FROM feed_actions
UNION ALL
SELECT 'msg', user_id, time, CAST(NULL AS VARCHAR), source, os, ingested_at FROM message_actions
"""

APP_TOTAL_ACTIVITY_SQL = f"""
SELECT (SELECT count(*) FROM feed_actions WHERE CAST(time AS DATE) = {_YESTERDAY})
     + (SELECT count(*) FROM message_actions WHERE CAST(time AS DATE) = {_YESTERDAY}) AS activity_sum
"""

APP_DAU_SQL = f"""
SELECT count(DISTINCT user_id) AS dau FROM (
  SELECT user_id FROM feed_actions WHERE CAST(time AS DATE) = {_YESTERDAY}
  UNION ALL
  SELECT user_id FROM message_actions WHERE CAST(time AS DATE) = {_YESTERDAY})
"""

APP_NEW_USERS_SQL = f"""
WITH {_FIRST_DAYS}
SELECT count(*) AS new_users FROM (
  SELECT user_id FROM f_first WHERE d = {_YESTERDAY}
  UNION
  SELECT user_id FROM m_first WHERE d = {_YESTERDAY})
"""

SERVICE_DAU_SQL = f"""
WITH days AS (SELECT day FROM {_OFFSET_DAYS}),
f AS (SELECT DISTINCT CAST(time AS DATE) AS day, user_id FROM feed_actions WHERE user_id IS NOT NULL),
m AS (SELECT DISTINCT CAST(time AS DATE) AS day, user_id FROM message_actions WHERE user_id IS NOT NULL)
SELECT d.day,
  (SELECT count(*) FROM f WHERE f.day = d.day) AS feed,
  (SELECT count(*) FROM m WHERE m.day = d.day) AS msg,
  (SELECT count(*) FROM m WHERE m.day = d.day
     AND m.user_id IN (SELECT user_id FROM f WHERE f.day = d.day)) AS "both"
FROM days d
"""

SERVICE_ACTIVITY_PER_USER_SQL = f"""
WITH days AS (SELECT day FROM {_OFFSET_DAYS}),
f AS (SELECT CAST(time AS DATE) AS day, user_id FROM feed_actions),
m AS (SELECT CAST(time AS DATE) AS day, user_id FROM message_actions),
fm AS (SELECT * FROM f UNION ALL SELECT * FROM m)
SELECT d.day,
  round_even(100 * CAST((SELECT count(*) FROM f WHERE f.day = d.day) AS DOUBLE)
    / nullif((SELECT count(DISTINCT user_id) FROM f WHERE f.day = d.day), 0), 0) / 100 AS feed,
  round_even(100 * CAST((SELECT count(*) FROM m WHERE m.day = d.day) AS DOUBLE)
    / nullif((SELECT count(DISTINCT user_id) FROM m WHERE m.day = d.day), 0), 0) / 100 AS msg,
  round_even(100 * CAST((SELECT count(*) FROM fm WHERE fm.day = d.day) AS DOUBLE)
    / nullif((SELECT count(DISTINCT user_id) FROM fm WHERE fm.day = d.day), 0), 0) / 100 AS "both"
FROM days d
"""

SERVICE_NEW_USERS_SQL = f"""
WITH days AS (SELECT day FROM {_OFFSET_DAYS}), {_FIRST_DAYS}
SELECT r.day,
  (SELECT count(*) FROM f_first WHERE f_first.d = r.day) AS feed,
  (SELECT count(*) FROM m_first WHERE m_first.d = r.day) AS msg,
  (SELECT count(*) FROM f_first JOIN m_first USING (user_id)
    WHERE f_first.d = r.day AND m_first.d = r.day) AS "both"
FROM days r
"""

PERIOD_COMPARISON_SQL = f"""
WITH dau AS ({SERVICE_DAU_SQL}), nu AS ({SERVICE_NEW_USERS_SQL}), epu AS ({SERVICE_ACTIVITY_PER_USER_SQL}),
long AS (
  SELECT 'dau' AS metric, day, 'feed' AS service, CAST(feed AS DOUBLE) AS v FROM dau
  UNION ALL SELECT 'dau', day, 'msg', msg FROM dau
  UNION ALL SELECT 'dau', day, 'both', "both" FROM dau
  UNION ALL SELECT 'new_users', day, 'feed', feed FROM nu
  UNION ALL SELECT 'new_users', day, 'msg', msg FROM nu
  UNION ALL SELECT 'new_users', day, 'both', "both" FROM nu
  UNION ALL SELECT 'events_per_user', day, 'feed', feed FROM epu
  UNION ALL SELECT 'events_per_user', day, 'msg', msg FROM epu
  UNION ALL SELECT 'events_per_user', day, 'both', "both" FROM epu)
SELECT metric, service,
  max(v) FILTER (WHERE day = DATE '2026-12-30') AS current,
  max(v) FILTER (WHERE day = DATE '2026-12-29') AS prev_day,
  max(v) FILTER (WHERE day = DATE '2026-12-23') AS prev_week
FROM long GROUP BY metric, service
"""

AUDIENCE_OVERLAP_SETS_SQL = f"""
WITH f AS (SELECT DISTINCT user_id FROM feed_actions
           WHERE CAST(time AS DATE) = {_YESTERDAY} AND user_id IS NOT NULL),
m AS (SELECT DISTINCT user_id FROM message_actions
      WHERE CAST(time AS DATE) = {_YESTERDAY} AND user_id IS NOT NULL)
SELECT (SELECT count(*) FROM f) AS feed,
       (SELECT count(*) FROM m) AS msg,
       (SELECT count(*) FROM f WHERE user_id IN (SELECT user_id FROM m)) AS "both",
       (SELECT count(*) FROM (SELECT user_id FROM f UNION SELECT user_id FROM m)) AS either
"""

APP_HEADLINE_HISTORY_SQL = f"""
WITH {_FIRST_DAYS},
r AS (SELECT CAST(time AS DATE) AS day, user_id FROM feed_actions
      UNION ALL SELECT CAST(time AS DATE), user_id FROM message_actions),
act AS (SELECT day, count(*) AS activity, count(DISTINCT user_id) AS dau FROM r
        WHERE day < DATE '2026-12-31' GROUP BY day),
nu AS (SELECT d AS day, count(DISTINCT user_id) AS new_users FROM (
         SELECT user_id, d FROM f_first UNION ALL SELECT user_id, d FROM m_first) GROUP BY d)
SELECT act.day, act.activity, act.dau, coalesce(nu.new_users, 0) AS new_users
FROM act LEFT JOIN nu USING (day)
"""

SERVICE_METRICS_HISTORY_SQL = f"""
WITH {_FIRST_DAYS},
f AS (SELECT CAST(time AS DATE) AS day, user_id FROM feed_actions WHERE time < DATE '2026-12-31'),
m AS (SELECT CAST(time AS DATE) AS day, user_id FROM message_actions WHERE time < DATE '2026-12-31'),
days AS (SELECT DISTINCT day FROM (SELECT day FROM f UNION ALL SELECT day FROM m)),
fs AS (SELECT day, count(*) AS n, count(DISTINCT user_id) AS u FROM f GROUP BY day),
ms AS (SELECT day, count(*) AS n, count(DISTINCT user_id) AS u FROM m GROUP BY day),
bs AS (SELECT day, count(DISTINCT user_id) AS u FROM (SELECT * FROM f UNION ALL SELECT * FROM m) GROUP BY day),
both_dau AS (SELECT day, count(*) AS u FROM (SELECT DISTINCT day, user_id FROM f WHERE user_id IS NOT NULL
             INTERSECT SELECT DISTINCT day, user_id FROM m WHERE user_id IS NOT NULL) GROUP BY day),
nf AS (SELECT d AS day, count(*) AS c FROM f_first GROUP BY d),
nm AS (SELECT d AS day, count(*) AS c FROM m_first GROUP BY d),
nb AS (SELECT f_first.d AS day, count(*) AS c FROM f_first JOIN m_first USING (user_id)
       WHERE f_first.d = m_first.d GROUP BY f_first.d)
SELECT days.day,
  coalesce(fs.u, 0) AS dau_feed, coalesce(ms.u, 0) AS dau_msg, coalesce(both_dau.u, 0) AS dau_both,
  coalesce(nf.c, 0) AS new_feed, coalesce(nm.c, 0) AS new_msg, coalesce(nb.c, 0) AS new_both,
  round_even(100 * CAST(fs.n AS DOUBLE) / nullif(fs.u, 0), 0) / 100 AS epu_feed,
  round_even(100 * CAST(ms.n AS DOUBLE) / nullif(ms.u, 0), 0) / 100 AS epu_msg,
  round_even(100 * CAST(coalesce(fs.n, 0) + coalesce(ms.n, 0) AS DOUBLE) / nullif(bs.u, 0), 0) / 100 AS epu_both
FROM days LEFT JOIN fs USING (day) LEFT JOIN ms USING (day) LEFT JOIN bs USING (day)
  LEFT JOIN both_dau USING (day) LEFT JOIN nf USING (day) LEFT JOIN nm USING (day) LEFT JOIN nb USING (day)
"""

USER_FIRST_SEEN_SQL = f"""
SELECT 'feed' AS service, user_id, min(CAST(time AS DATE)) AS first_day FROM feed_actions
WHERE user_id IS NOT NULL AND time < {_AS_OF} GROUP BY user_id
UNION ALL
SELECT 'msg', user_id, min(CAST(time AS DATE)) FROM message_actions
WHERE user_id IS NOT NULL AND time < {_AS_OF} GROUP BY user_id
"""

USER_FIRST_SEEN_BY_SOURCE_SQL = f"""
SELECT 'feed' AS service, source, user_id, min(CAST(time AS DATE)) AS first_day FROM feed_actions
WHERE user_id IS NOT NULL AND time < {_AS_OF} GROUP BY source, user_id
UNION ALL
SELECT 'msg', source, user_id, min(CAST(time AS DATE)) FROM message_actions
WHERE user_id IS NOT NULL AND time < {_AS_OF} GROUP BY source, user_id
"""


def _cohort_sql(cohort_day: str, last_day: str) -> str:
    return f"""
WITH fs AS ({USER_FIRST_SEEN_SQL}),
act AS (SELECT DISTINCT 'feed' AS service, user_id, CAST(time AS DATE) AS day FROM feed_actions
        WHERE user_id IS NOT NULL
        UNION SELECT DISTINCT 'msg', user_id, CAST(time AS DATE) FROM message_actions WHERE user_id IS NOT NULL),
cohort AS (SELECT service, user_id FROM fs WHERE first_day = DATE '{cohort_day}'),
grid AS (SELECT service, CAST(unnest(generate_series(DATE '{cohort_day}', DATE '{last_day}', INTERVAL 1 DAY)) AS DATE) AS day
         FROM (SELECT DISTINCT service FROM cohort))
SELECT g.service, g.day,
  (SELECT count(*) FROM act a WHERE a.service = g.service AND a.day = g.day
     AND a.user_id IN (SELECT user_id FROM cohort c WHERE c.service = g.service)) AS retained
FROM grid g
"""


COHORT_RETENTION_CURRENT_SQL = _cohort_sql("2026-12-24", "2026-12-30")
COHORT_RETENTION_PREVIOUS_SQL = _cohort_sql("2026-12-17", "2026-12-23")

RETENTION_WEEK_OVER_WEEK_SQL = f"""
WITH cur AS ({COHORT_RETENTION_CURRENT_SQL}), prev AS ({COHORT_RETENTION_PREVIOUS_SQL}),
w AS (SELECT service, 'current' AS week, CAST(day - DATE '2026-12-24' AS INTEGER) AS day_offset, retained FROM cur
      UNION ALL
      SELECT service, 'previous', CAST(day - DATE '2026-12-17' AS INTEGER), retained FROM prev)
SELECT w.service, w.week, w.day_offset,
  strftime(DATE '2026-12-24' + w.day_offset, '%d-%m') AS short_date, w.retained,
  round_even(10000 * CAST(w.retained AS DOUBLE) / z.retained, 0) / 10000 AS norm_retention
FROM w JOIN w AS z ON z.service = w.service AND z.week = w.week AND z.day_offset = 0
"""

ACQUISITION_BY_SOURCE_SQL = f"""
WITH fs AS ({USER_FIRST_SEEN_BY_SOURCE_SQL}),
grid AS (SELECT service, day AS start_date FROM (VALUES ('feed'), ('msg')) s(service), {_OFFSET_DAYS})
SELECT g.service, g.start_date,
  CASE g.start_date WHEN DATE '2026-12-30' THEN 'yesterday' WHEN DATE '2026-12-29' THEN 'day before'
       WHEN DATE '2026-12-23' THEN 'week ago' ELSE strftime(g.start_date, '%Y-%m-%d') END AS label,
  (SELECT count(*) FROM fs WHERE fs.service = g.service AND fs.first_day = g.start_date AND fs.source = 'ads') AS ads,
  (SELECT count(*) FROM fs WHERE fs.service = g.service AND fs.first_day = g.start_date AND fs.source = 'organic') AS organic
FROM grid g
"""

ACQUISITION_HISTORY_SQL = f"""
WITH fs AS ({USER_FIRST_SEEN_BY_SOURCE_SQL})
SELECT service, first_day AS start_date,
  count(*) FILTER (WHERE source = 'ads') AS ads,
  count(*) FILTER (WHERE source = 'organic') AS organic
FROM fs WHERE first_day < DATE '2026-12-31' GROUP BY service, first_day
"""

HOURLY_ACTIVE_BY_OS_SQL = f"""
SELECT service, os, CAST(hour(time) AS INTEGER) AS hour, count(DISTINCT user_id) AS active_users
FROM ({ACTIVITY_UNION_SQL}) a
WHERE CAST(time AS DATE) = {_YESTERDAY}
GROUP BY service, os, hour(time)
"""

HOURLY_ACTIVE_HISTORY_SQL = f"""
SELECT service, os, date_trunc('hour', time) AS hour_start, count(DISTINCT user_id) AS active_users
FROM ({ACTIVITY_UNION_SQL}) a
WHERE time < TIMESTAMP '2026-12-31 00:00:00'
GROUP BY service, os, date_trunc('hour', time)
"""

COHORT_RETENTION_MATRIX_SQL = f"""
WITH fs AS ({USER_FIRST_SEEN_SQL}),
act AS (SELECT DISTINCT 'feed' AS service, user_id, CAST(time AS DATE) AS day FROM feed_actions WHERE user_id IS NOT NULL
        UNION SELECT DISTINCT 'msg', user_id, CAST(time AS DATE) FROM message_actions WHERE user_id IS NOT NULL),
cohorts AS (SELECT service, first_day AS cohort_day, count(*) AS cohort_size FROM fs
            WHERE first_day BETWEEN DATE '2026-12-03' AND DATE '2026-12-30' GROUP BY 1, 2),
grid AS (SELECT service, cohort_day, cohort_size,
           CAST(unnest(generate_series(0, CAST(DATE '2026-12-30' - cohort_day AS BIGINT))) AS INTEGER) AS day_offset
         FROM cohorts),
hits AS (SELECT fs.service, fs.first_day AS cohort_day, CAST(act.day - fs.first_day AS INTEGER) AS day_offset,
           count(*) AS retained
         FROM fs JOIN act ON act.service = fs.service AND act.user_id = fs.user_id
         WHERE fs.first_day BETWEEN DATE '2026-12-03' AND DATE '2026-12-30' AND act.day <= DATE '2026-12-30'
         GROUP BY 1, 2, 3)
SELECT g.service, g.cohort_day, g.day_offset, g.cohort_size, coalesce(h.retained, 0) AS retained,
  CAST(coalesce(h.retained, 0) AS DOUBLE) / g.cohort_size AS retention
FROM grid g LEFT JOIN hits h USING (service, cohort_day, day_offset)
"""

# ---------------------------------------------------------------------------------------
# Queries.


class AppReportInputs:
    """Shared aggregates of one application report run, each computed once.

    * ``stats``: per-service users, intersections, unions and events of ``D-1``, ``D-2``
      and ``D-8`` (one aggregation over three days of rows);
    * ``profile``: one row per ``(service, source, user)`` over the whole history, with the
      first event time and the active days of the last two weeks (one aggregation); given a
      maintained first-seen table, only rows that landed since it was last merged and the
      last two weeks of rows are read;
    * ``new_by_day``: new users per day, derived from the profile.

    Every headline number, comparison, cohort curve and acquisition count of the report is
    derived from these, so the logs are scanned twice per run however many numbers the
    report holds. A job that writes several results from them checkpoints them into the
    shared checkpoint folder (``materialize``); a single query keeps one lazy plan, in which
    the repeated aggregates become reused shuffles.
    """

    def __init__(self, act: DataFrame, as_of, first_seen: DataFrame | None = None, open_from=None, materialize: bool = True):
        d = as_of.date()
        window = (d - timedelta(days=14), d - timedelta(days=1))
        self.as_of = as_of
        self.days = audience.offset_days(as_of, audience.DEFAULT_OFFSETS)
        if first_seen is None:
            profile = cohorts.activity_profile(act, as_of, *window, by=("source",))
        else:
            profile = cohorts.profile_with_stored_first_seen(first_seen, act, as_of, *window, open_from)
        stats = audience.service_stats_for_days(act, self.days)
        if materialize:
            self.stats, self.profile = run_concurrently(stats.checkpoint, profile.checkpoint)
        else:
            # One query plan: repeated uses of the same aggregate become reused shuffles.
            self.stats, self.profile = stats, profile
        self.users = cohorts.merge_profiles(self.profile)
        new_by_day = cohorts.new_users_by_day(cohorts.first_days_from_profile(self.users))
        self.new_by_day = new_by_day.checkpoint() if materialize else new_by_day

    def comparison(self) -> DataFrame:
        return text.period_comparison(
            audience.dau_from_stats(self.stats),
            cohorts.new_users_for_days(self.new_by_day, self.days),
            audience.per_user_from_stats(self.stats),
            self.as_of,
        )

    def headline(self) -> DataFrame:
        """One row: ``activity``, ``dau`` and ``new_users`` of ``D-1``."""
        yesterday = F.lit(self.as_of.date() - timedelta(days=1)).cast("date")
        new = self.new_by_day.where(F.col("day") == yesterday).select("day", "app_new")
        # At most one row per side.
        return (
            self.stats.where(F.col("day") == yesterday)
            .join(F.broadcast(new), "day", "left")
            .select(
                (F.col("feed_rows") + F.col("msg_rows")).alias("activity"),
                F.col("either_users").alias("dau"),
                F.coalesce("app_new", F.lit(0)).cast("bigint").alias("new_users"),
            )
        )

    def acquisition(self) -> DataFrame:
        first_seen = self.profile.withColumn("first_day", F.to_date("first_time"))
        return cohorts.acquisition_for_days(cohorts.first_seen_by_source_counts(first_seen), self.as_of)

    def week_over_week(self) -> DataFrame:
        d = self.as_of.date()
        # Both cohorts (D-14 and D-7) in one aggregation, each followed for seven days.
        counts = cohorts.cohort_counts(
            self.users, d - timedelta(days=1), d - timedelta(days=14), d - timedelta(days=7), d - timedelta(days=1)
        ).where(F.col("cohort_day").isin(F.lit(d - timedelta(days=7)), F.lit(d - timedelta(days=14))) & (F.col("day_offset") <= 6))
        current = cohorts.retention_days(counts.where(F.col("cohort_day") == F.lit(d - timedelta(days=7))))
        previous = cohorts.retention_days(counts.where(F.col("cohort_day") == F.lit(d - timedelta(days=14))))
        return cohorts.retention_week_over_week(current, previous, self.as_of)


def _act(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_activity(spark, tables_dir)


def activity_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both logs stacked with a ``service`` tag, rows and values unchanged."""
    return load_activity(spark, tables_dir)


def app_total_activity(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """All feed and message events of yesterday."""
    return audience.app_total_activity(_act(spark, tables_dir), resolve_as_of(spark, as_of))


def app_dau(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Users active in the feed or the messenger yesterday."""
    return audience.app_dau(_act(spark, tables_dir), resolve_as_of(spark, as_of))


def app_new_users(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Users first seen yesterday in the feed or in the messenger."""
    return cohorts.app_new_users(_act(spark, tables_dir), resolve_as_of(spark, as_of))


def service_dau(spark: SparkSession, tables_dir: str, as_of=None, offsets=audience.DEFAULT_OFFSETS) -> DataFrame:
    """Per-service DAU and users active in both, for yesterday, the day before and a week before."""
    return audience.service_dau(_act(spark, tables_dir), resolve_as_of(spark, as_of), offsets).orderBy(F.col("day").desc())


def service_activity_per_user(spark: SparkSession, tables_dir: str, as_of=None, offsets=audience.DEFAULT_OFFSETS) -> DataFrame:
    """Events per active user per service for the three comparison days."""
    return audience.service_activity_per_user(_act(spark, tables_dir), resolve_as_of(spark, as_of), offsets).orderBy(
        F.col("day").desc()
    )


def service_new_users(spark: SparkSession, tables_dir: str, as_of=None, offsets=audience.DEFAULT_OFFSETS) -> DataFrame:
    """New users per service, and users new to both, for the three comparison days."""
    return cohorts.service_new_users(_act(spark, tables_dir), resolve_as_of(spark, as_of), offsets).orderBy(F.col("day").desc())


def period_comparison(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """DAU, new users and events per user of yesterday next to the day before and a week before."""
    as_of = resolve_as_of(spark, as_of)
    inputs = AppReportInputs(_act(spark, tables_dir), as_of, materialize=False)
    return inputs.comparison().orderBy(*text.comparison_order())


def app_report_text(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The application report message for yesterday."""
    as_of = resolve_as_of(spark, as_of)
    inputs = AppReportInputs(_act(spark, tables_dir), as_of, materialize=False)
    report_day = F.lit(as_of.date()).cast("date")
    rendered = text.render_app_reports(
        inputs.headline().withColumn("report_day", report_day), inputs.comparison().withColumn("report_day", report_day)
    )
    return rendered.select("day", "text")


def audience_overlap_sets(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Sizes of yesterday's feed and messenger audiences, their intersection and union."""
    return audience.audience_overlap_sets(_act(spark, tables_dir), resolve_as_of(spark, as_of))


def _history_parts(spark: SparkSession, tables_dir: str, as_of):
    act = _act(spark, tables_dir)
    before = act.where(in_time_range("time", None, day_start(as_of.date())))
    # One per-(day, user) aggregate feeds both the daily numbers and the first days; the
    # second use reuses its shuffle instead of scanning the logs again.
    user_days = audience.user_day_events(before)
    stats = audience.service_day_stats(user_days)
    new = cohorts.new_users_by_day(cohorts.first_days_from_user_days(user_days))
    # Both sides hold one row per logged day.
    return stats.join(new, "day", "left")


def app_headline_history(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Events, DAU and new users of the whole application for every logged day before the report day."""
    as_of = resolve_as_of(spark, as_of)
    parts = _history_parts(spark, tables_dir, as_of)
    return parts.select(
        "day",
        (F.col("feed_rows") + F.col("msg_rows")).cast("bigint").alias("activity"),
        F.col("either_users").alias("dau"),
        F.coalesce("app_new", F.lit(0)).cast("bigint").alias("new_users"),
    ).orderBy("day")


def service_metrics_history(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per-service DAU, new users and events per user for every logged day, one wide row per day."""
    as_of = resolve_as_of(spark, as_of)
    parts = _history_parts(spark, tables_dir, as_of)
    epu = audience.events_per_user
    return parts.select(
        "day",
        F.col("feed_users").alias("dau_feed"),
        F.col("msg_users").alias("dau_msg"),
        F.col("both_users").alias("dau_both"),
        F.coalesce("feed_new", F.lit(0)).cast("bigint").alias("new_feed"),
        F.coalesce("msg_new", F.lit(0)).cast("bigint").alias("new_msg"),
        F.coalesce("both_new", F.lit(0)).cast("bigint").alias("new_both"),
        epu(F.col("feed_rows"), F.col("feed_users")).alias("epu_feed"),
        epu(F.col("msg_rows"), F.col("msg_users")).alias("epu_msg"),
        epu(F.col("feed_rows") + F.col("msg_rows"), F.col("either_users")).alias("epu_both"),
    ).orderBy("day")


def service_dau_approx(spark: SparkSession, tables_dir: str, as_of=None, offsets=audience.DEFAULT_OFFSETS) -> DataFrame:
    """Sketch-estimated per-service DAU for the three comparison days."""
    return audience.service_dau_approx(_act(spark, tables_dir), resolve_as_of(spark, as_of), offsets).orderBy(F.col("day").desc())


def user_first_seen(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each user's first active day per service over the whole history."""
    return cohorts.user_first_seen(_act(spark, tables_dir), resolve_as_of(spark, as_of))


def user_first_seen_by_source(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each user's first active day per service and acquisition source."""
    return cohorts.user_first_seen(_act(spark, tables_dir), resolve_as_of(spark, as_of), by=("source",)).select(
        "service", "source", "user_id", "first_day"
    )


def cohort_retention_current(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Daily retention of the users first seen seven days ago, up to yesterday."""
    return cohorts.cohort_retention(_act(spark, tables_dir), resolve_as_of(spark, as_of), 7).orderBy("service", "day")


def cohort_retention_previous(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Daily retention of the users first seen fourteen days ago, over their first week."""
    return cohorts.cohort_retention(_act(spark, tables_dir), resolve_as_of(spark, as_of), 14).orderBy("service", "day")


def retention_week_over_week(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """This week's and last week's retention curves, normalised and aligned by day offset."""
    inputs = AppReportInputs(_act(spark, tables_dir), resolve_as_of(spark, as_of))
    return inputs.week_over_week().orderBy("service", "week", "day_offset")


def acquisition_by_source(spark: SparkSession, tables_dir: str, as_of=None, offsets=audience.DEFAULT_OFFSETS) -> DataFrame:
    """New users per service by acquisition source for the three comparison days."""
    return cohorts.acquisition_by_source(_act(spark, tables_dir), resolve_as_of(spark, as_of), offsets).orderBy(
        "service", F.col("start_date").desc()
    )


def hourly_active_by_os(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Active users per hour of yesterday, per service and operating system."""
    return hourly.hourly_active_by_os(_act(spark, tables_dir), resolve_as_of(spark, as_of)).orderBy("service", "os", "hour")


def cohort_retention_matrix(spark: SparkSession, tables_dir: str, as_of=None, cohort_days: int = 28) -> DataFrame:
    """Retention of every daily cohort of recent weeks at every day since its first day."""
    return cohorts.cohort_retention_matrix(_act(spark, tables_dir), resolve_as_of(spark, as_of), cohort_days).orderBy(
        "service", "cohort_day", "day_offset"
    )


def acquisition_history(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """New users per service and acquisition source for every first-seen day before the report day."""
    return cohorts.acquisition_history(_act(spark, tables_dir), resolve_as_of(spark, as_of)).orderBy("service", "start_date")


def hourly_active_history(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Active users per hour, service and operating system over the whole log before the report day."""
    return hourly.hourly_active_history(_act(spark, tables_dir), resolve_as_of(spark, as_of)).orderBy(
        "service", "os", "hour_start"
    )


def cohort_retention_approx(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """This week's cohort retention with sketch-estimated daily counts."""
    return cohorts.cohort_retention_approx(_act(spark, tables_dir), resolve_as_of(spark, as_of)).orderBy("service", "day")


def hourly_active_approx(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Sketch-estimated hourly active users of yesterday per service and operating system."""
    return hourly.hourly_active_approx(_act(spark, tables_dir), resolve_as_of(spark, as_of)).orderBy("service", "os", "hour")


def app_chart_data(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Series of the application report's acquisition, retention and hourly panels."""
    as_of = resolve_as_of(spark, as_of)
    act = _act(spark, tables_dir)
    inputs = AppReportInputs(act, as_of)
    return charts.app_chart_data(inputs.acquisition(), inputs.week_over_week(), hourly.hourly_active_by_os(act, as_of)).orderBy(
        "panel", "series", "x"
    )
