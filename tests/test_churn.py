"""Churn risk: ranks held-out users, is calibrated, and never looks ahead."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pulsewatch.operators import churn
from pulsewatch.plans.churn import churn_risk_job
from pulsewatch.plans.common import load_activity
from tests.conftest import data_dir, write_logs

START = datetime(2026, 11, 19)


def test_risk_foretells_who_stays_away(spark, scratch_dir):
    tables, day = data_dir("sf0.1"), date(2026, 12, 25)
    scored = churn_risk_job(spark, tables, day, scratch_dir)
    outcome = churn.habits(churn.user_days(load_activity(spark, tables), START, date(2027, 1, 1)), day).select("user_id", "lost")
    rows = scored.join(outcome, "user_id").collect()
    assert len(rows) == scored.count() == outcome.count()
    lost, stayed = [r.risk for r in rows if r.lost], [r.risk for r in rows if not r.lost]
    right = sum((a > b) + (a == b) / 2 for a in lost for b in stayed) / (len(lost) * len(stayed))
    assert right >= 0.67
    assert abs(sum(r.risk for r in rows) / len(rows) - len(lost) / len(rows)) <= 0.05
    # The figures counted by Spark agree with the pairs.
    assert churn.quality(spark.createDataFrame(rows), day).first().ranked_right == pytest.approx(right, abs=0.002)
    assert spark.read.parquet(f"{scratch_dir}/quality").first().day == date(2026, 12, 18)


def test_later_rows_change_no_score(spark, scratch_dir):
    tables = data_dir("sf0.001")
    for name in ("feed_actions", "message_actions"):
        spark.read.parquet(f"{tables}/{name}.parquet").where(F.col("time") < "2026-12-25").write.parquet(f"{scratch_dir}/cut/{name}.parquet")
    scores = [dict(churn_risk_job(spark, folder, root=f"{scratch_dir}/{k}").collect()) for k, folder in enumerate((tables, f"{scratch_dir}/cut"))]
    assert scores[0] == pytest.approx(scores[1])


def test_without_a_known_outcome_risk_is_even(spark, scratch_dir):
    # Made-up rows of a log that began last week.
    tables = write_logs(spark, f"{scratch_dir}/t", [{"user_id": u, "time": "2026-12-20 10:00:00"} for u in (1, 2, None)], [])
    assert sorted(churn_risk_job(spark, tables, root=f"{scratch_dir}/o").collect()) == [(1, 0.5), (2, 0.5)]
