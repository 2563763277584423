"""Queries on where users and traffic come from, and on how experiment groups differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.functions import HISTORY_START, resolve_as_of, to_datetime
from pulsewatch.operators import accounts, experiment, growth
from pulsewatch.plans.common import load_activity
from pulsewatch.sources.logs import read_feed_actions, read_message_actions
from pulsewatch.sources.storage import append_batch, job_root

MESSENGER_INVITES_SQL = """
WITH rows AS (SELECT * FROM message_actions WHERE time >= TIMESTAMP '2026-11-19' AND time < TIMESTAMP '2026-12-31'),
sent AS (SELECT user_id AS u, min(time) AS s FROM rows WHERE user_id IS NOT NULL GROUP BY ALL),
received AS (SELECT receiver_id AS u, min(time) AS r FROM rows WHERE receiver_id IS NOT NULL AND user_id <> receiver_id GROUP BY ALL),
invited AS (SELECT CAST(r AS DATE) AS day, s <= r + INTERVAL 168 HOUR AS answered FROM received LEFT JOIN sent USING (u) WHERE s IS NULL OR s > r),
own AS (SELECT CAST(s AS DATE) AS day FROM sent LEFT JOIN received USING (u) WHERE r IS NULL OR r >= s),
days AS (SELECT CAST(unnest(generate_series(DATE '2026-11-19', DATE '2026-12-30', INTERVAL 1 DAY)) AS DATE) AS day),
counts AS (
  SELECT day, (SELECT count(*) FROM invited i WHERE i.day = d.day) AS invited,
    (SELECT count(*) FROM invited i WHERE i.day = d.day AND answered) AS converted,
    (SELECT count(*) FROM own o WHERE o.day = d.day) AS own_start
  FROM days d)
SELECT *, CASE WHEN invited > 0 THEN converted / invited END AS conversion FROM counts
"""

DOMINANT_ACCOUNTS_DAILY_SQL = """
WITH rows AS (
  SELECT 'feed' AS service, user_id, time, action FROM feed_actions UNION ALL SELECT 'msg', user_id, time, NULL FROM message_actions),
known AS (
  SELECT *, CAST(time AS DATE) AS day, user_id IS NOT NULL AND action = 'view' AS viewed, user_id IS NOT NULL AND action = 'like' AS liked
  FROM rows WHERE time >= TIMESTAMP '2026-11-19' AND time < TIMESTAMP '2026-12-31'),
total AS (SELECT service, day, count(*) AS n, count(*) FILTER (WHERE viewed) AS v, count(*) FILTER (WHERE liked) AS l FROM known GROUP BY ALL),
own AS (
  SELECT service, day, user_id, count(*) AS events, count(DISTINCT hour(time)) AS hours,
    count(*) FILTER (WHERE viewed) AS uv, count(*) FILTER (WHERE liked) AS ul
  FROM known WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT service, day, user_id, events, events / n AS portion, CAST(hours AS INTEGER) AS hours,
  CASE WHEN service = 'feed' AND v > 0 THEN l / v END AS ctr,
  CASE WHEN service = 'feed' AND v > uv THEN (l - ul) / (v - uv) END AS ctr_without
FROM own JOIN total USING (service, day) WHERE events / n > 0.05
"""

EXPERIMENT_REPORT_SQL = """
WITH rows AS (
  SELECT user_id, exp_group, time, action, 0 AS sent FROM feed_actions UNION ALL SELECT user_id, exp_group, time, NULL, 1 FROM message_actions),
users AS (
  SELECT user_id, min(exp_group) AS exp_group, count(DISTINCT CAST(time AS DATE)) AS active_days, max(sent) AS messaging,
    count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS like_rate
  FROM rows WHERE user_id IS NOT NULL AND time >= TIMESTAMP '2026-11-19' AND time < TIMESTAMP '2026-12-31'
  GROUP BY user_id HAVING count(DISTINCT exp_group) = 1),
long AS (
  SELECT exp_group, 'active_days' AS metric, active_days AS x FROM users UNION ALL SELECT exp_group, 'like_rate', like_rate FROM users
  UNION ALL SELECT exp_group, 'messaging', messaging FROM users),
g AS (SELECT exp_group, metric, count(x) AS users, avg(x) AS mean, var_samp(x) AS v FROM long GROUP BY ALL),
d AS (
  SELECT g.*, CASE WHEN g.exp_group <> 0 THEN g.mean - c.mean END AS difference,
    CASE WHEN g.users > 1 AND c.users > 1 THEN 1.96 * sqrt(g.v / g.users + c.v / c.users) END AS half
  FROM g LEFT JOIN g c ON c.metric = g.metric AND c.exp_group = 0)
SELECT exp_group, metric, users, mean, difference, difference - half AS ci_low, difference + half AS ci_high FROM d
"""


def messenger_invites(spark: SparkSession, tables_dir: str, as_of=None, history_start=HISTORY_START) -> DataFrame:
    """Users whom someone else's message brought to the messenger on each day, and how many of them write."""
    return growth.messenger_invites(read_message_actions(spark, tables_dir), resolve_as_of(spark, as_of), to_datetime(history_start)).orderBy("day")


def dominant_accounts_daily(spark: SparkSession, tables_dir: str, as_of=None, share: float = 0.05, history_start=HISTORY_START) -> DataFrame:
    """Accounts that make up more than ``share`` of a day's traffic, and the click-through rate without them."""
    return accounts.dominant_accounts(
        load_activity(spark, tables_dir), resolve_as_of(spark, as_of), to_datetime(history_start), share
    ).orderBy("service", "day", "user_id")


def experiment_report_job(spark: SparkSession, tables_dir: str, as_of=None, control: int = 0, root: str | None = None, history_start=HISTORY_START) -> DataFrame:
    """How far the users of each experiment group differ from the control group, and how sure that is.

    Users seen in several groups are left out and stored with their groups below ``root``.
    """
    users = experiment.experiment_users(
        read_feed_actions(spark, tables_dir), read_message_actions(spark, tables_dir), resolve_as_of(spark, as_of), to_datetime(history_start)
    ).checkpoint()
    mixed = users.where(F.size("groups") > 1).select("user_id", "groups")
    append_batch(mixed, f"{root or job_root(spark, tables_dir, 'experiment_report')}/users_in_several_groups")
    return experiment.group_differences(users, control).orderBy("exp_group", "metric")
