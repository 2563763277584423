"""Visits: late rows extend and join stored ones, and the busiest account reaches the window pre-aggregated."""

from __future__ import annotations

from pyspark.sql import functions as F

from pulsewatch.plans import visits
from pulsewatch.plans.common import load_activity
from tests.conftest import as_multiset, data_dir, ts, write_logs


def test_late_rows_extend_and_join_visits(spark, scratch_dir):
    # Made-up rows: the late ones at 10:30 and 11:00 close the pause between 10:00 and 11:30.
    feed = [{"time": f"2026-12-01 {t}:00", "ingested_at": f"2026-12-01 {i}:00"} for t, i in (("10:00", "10:01"), ("11:30", "11:31"), ("10:30", "12:00"), ("14:00", "14:01"))]
    sent = [{"time": "2026-12-01 11:00:00", "ingested_at": "2026-12-01 12:30:00"}, {"time": "2026-12-01 14:30:01"}, {"user_id": None, "time": "2026-12-01 09:59:00"}]
    act = load_activity(spark, write_logs(spark, f"{scratch_dir}/tables", feed, sent))
    table = f"{scratch_dir}/visits"

    def merged(until):
        rows = visits.merge_user_sessions(spark, act.where(F.col("ingested_at") < until), table).collect()
        return sorted((r.started, r.ended, r.events, r.views, r.messages) for r in rows)

    day = "2026-12-01 "
    assert merged(day + "11:45:00") == [(ts(day + "10:00"), ts(day + "10:00"), 1, 1, 0), (ts(day + "11:30"), ts(day + "11:30"), 1, 1, 0)]
    assert merged(day + "12:15:00") == [(ts(day + "10:00"), ts(day + "10:30"), 2, 2, 0), (ts(day + "11:30"), ts(day + "11:30"), 1, 1, 0)]
    last = [(ts(day + "10:00"), ts(day + "11:30"), 4, 3, 1), (ts(day + "14:00"), ts(day + "14:00"), 1, 1, 0), (ts(day + "14:30:01"), ts(day + "14:30:01"), 1, 0, 1)]
    assert merged(day + "23:00:00") == last == merged(day + "23:00:00")


def test_increments_give_the_one_shot_visits(spark, scratch_dir):
    act = load_activity(spark, data_dir("sf0.001"))
    for until in ("2026-12-05 13:00:00", "2026-12-20", "2027-02-01"):
        table = visits.merge_user_sessions(spark, act.where(F.col("ingested_at") < until), f"{scratch_dir}/parts")
    once = visits.merge_user_sessions(spark, act, f"{scratch_dir}/once")
    assert as_multiset(table.collect()) == as_multiset(once.collect())
