"""The weekly job that finds users about to stay away."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsewatch.functions import HISTORY_START, to_datetime
from pulsewatch.operators import churn
from pulsewatch.plans.common import load_activity
from pulsewatch.sources.storage import append_batch, job_root


def churn_risk_job(spark: SparkSession, tables_dir: str, day="2026-12-25", root: str | None = None, history_start=HISTORY_START) -> DataFrame:
    """``user_id, risk``: the chance that a user of the last week is not active in the week from ``day`` on.

    The model is fitted on the latest week whose outcome was known before ``day``. Its quality is
    measured one week earlier: a model of the week before that week scores it, and the figures are
    stored below ``root``.
    """
    day = to_datetime(day).date()
    days = churn.user_days(load_activity(spark, tables_dir), to_datetime(history_start), day).checkpoint()
    latest = churn.one_week_earlier(day)
    judged = churn.with_risk(churn.habits(days, latest), churn.learn(days, churn.one_week_earlier(latest)))
    append_batch(churn.quality(judged, latest), f"{root or job_root(spark, tables_dir, 'churn_risk')}/quality")
    return churn.with_risk(churn.habits(days, day), churn.learn(days, latest)).select("user_id", "risk")
