"""Source helpers that need no running database."""

from __future__ import annotations

from datetime import datetime

from pulsewatch.functions import floor_minutes, to_datetime
from pulsewatch.sources.jdbc import time_predicates


def test_time_predicates_cover_everything():
    preds = time_predicates("time", datetime(2026, 11, 19), datetime(2027, 1, 1), 4)
    assert len(preds) == 5
    assert preds[0].startswith("time >= '2026-11-19 00:00:00'")
    assert preds[3].endswith("time < '2027-01-01 00:00:00'")
    assert "IS NULL" in preds[-1]


def test_floor_minutes():
    assert floor_minutes(to_datetime("2026-12-31 05:30:00")) == datetime(2026, 12, 31, 5, 30)
    assert floor_minutes(to_datetime("2026-12-31 05:44:59")) == datetime(2026, 12, 31, 5, 30)
    assert floor_minutes(to_datetime("2026-12-31 00:00:01"), 60) == datetime(2026, 12, 31, 0, 0)
