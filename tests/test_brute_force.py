"""Queries on random small logs against plain-Python computations of the same numbers.

The logs are made up for the test: NULL users, odd action and source spellings, exact
repeats, a wrong 1970 clock, and one account holding about a third of all rows.
"""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from pulsewatch.plans import app_report, feed_report
from tests.conftest import write_logs

AS_OF = datetime(2026, 12, 31, 5, 30)
D = AS_OF.date()
HOT = 999


def random_logs(seed: int):
    rng = random.Random(seed)
    start = datetime(2026, 12, 1)
    actions = ["view", "view", "view", "like", "View", "like ", None]
    sources = ["ads", "organic", "organic", "Ads", None]
    feed, msg = [], []
    for _ in range(600):
        uid = HOT if rng.random() < 0.33 else rng.choice([None] + list(range(1, 60)))
        t = start + timedelta(minutes=rng.randint(0, 31 * 24 * 60 - 1))
        row = {"user_id": uid, "action": rng.choice(actions), "time": t, "source": rng.choice(sources), "os": rng.choice(["iOS", "Android", None])}
        feed.append(row)
        if rng.random() < 0.05:
            feed.append(dict(row))  # an exact repeat
    feed.append({"user_id": 7, "action": "view", "time": datetime(1970, 1, 1), "source": "ads", "ingested_at": datetime(2026, 12, 5)})
    for _ in range(250):
        uid = HOT if rng.random() < 0.33 else rng.choice([None] + list(range(30, 90)))
        t = start + timedelta(minutes=rng.randint(0, 31 * 24 * 60 - 1))
        msg.append({"user_id": uid, "time": t, "source": rng.choice(sources), "os": rng.choice(["iOS", "Android"])})
    return feed, msg


@pytest.fixture(scope="module", params=[1, 2])
def logs(request, spark, tmp_path_factory):
    feed, msg = random_logs(request.param)
    folder = write_logs(spark, str(tmp_path_factory.mktemp(f"random{request.param}")), feed, msg)
    return folder, feed, msg


def half_even(x, digits):
    return None if x is None else round(x, digits)


def test_feed_history(spark, logs):
    folder, feed, _ = logs
    per_day = defaultdict(lambda: [set(), 0, 0])
    for r in feed:
        if r["time"].date() >= D:
            continue
        acc = per_day[r["time"].date()]
        if r["user_id"] is not None:
            acc[0].add(r["user_id"])
            acc[1] += r["action"] == "view"
            acc[2] += r["action"] == "like"
    expected = {d: (len(u), v, lk, (lk / v if v else None)) for d, (u, v, lk) in per_day.items()}
    got = {r.day: (r.dau, r.views, r.likes, r.ctr) for r in feed_report.feed_metrics_history(spark, folder, AS_OF).collect()}
    assert got.keys() == expected.keys()
    for d in got:
        assert got[d][:3] == expected[d][:3]
        assert (got[d][3] is None) == (expected[d][3] is None) and (got[d][3] is None or abs(got[d][3] - expected[d][3]) < 1e-12)


def first_days(rows):
    first = {}
    for r in rows:
        if r["user_id"] is not None and r["time"] < AS_OF:
            d = r["time"].date()
            first[r["user_id"]] = min(first.get(r["user_id"], d), d)
    return first


def test_service_history(spark, logs):
    folder, feed, msg = logs
    ff, mf = first_days(feed), first_days(msg)
    days = {r["time"].date() for r in feed + msg if r["time"].date() < D}
    got = {r.day: r for r in app_report.service_metrics_history(spark, folder, AS_OF).collect()}
    assert got.keys() == days
    for d in days:
        fu = {r["user_id"] for r in feed if r["time"].date() == d and r["user_id"] is not None}
        mu = {r["user_id"] for r in msg if r["time"].date() == d and r["user_id"] is not None}
        fr = sum(1 for r in feed if r["time"].date() == d)
        mr = sum(1 for r in msg if r["time"].date() == d)
        g = got[d]
        assert (g.dau_feed, g.dau_msg, g.dau_both) == (len(fu), len(mu), len(fu & mu))
        assert g.new_feed == sum(1 for v in ff.values() if v == d)
        assert g.new_msg == sum(1 for v in mf.values() if v == d)
        assert g.new_both == sum(1 for u, v in ff.items() if v == d and mf.get(u) == d)
        assert g.epu_feed == (half_even(fr / len(fu), 2) if fu else None)
        assert g.epu_msg == (half_even(mr / len(mu), 2) if mu else None)
        assert g.epu_both == (half_even((fr + mr) / len(fu | mu), 2) if fu | mu else None)


def test_cohort_matrix(spark, logs):
    folder, feed, msg = logs
    expected = {}
    for service, rows in (("feed", feed), ("msg", msg)):
        first = first_days(rows)
        active = defaultdict(set)
        for r in rows:
            if r["user_id"] is not None:
                active[r["time"].date()].add(r["user_id"])
        for cohort_day in {v for v in first.values() if D - timedelta(days=28) <= v <= D - timedelta(days=1)}:
            members = {u for u, v in first.items() if v == cohort_day}
            for k in range((D - timedelta(days=1) - cohort_day).days + 1):
                expected[(service, cohort_day, k)] = (len(members), len(members & active[cohort_day + timedelta(days=k)]))
    got = {(r.service, r.cohort_day, r.day_offset): (r.cohort_size, r.retained) for r in app_report.cohort_retention_matrix(spark, folder, AS_OF).collect()}
    assert got == expected


def test_acquisition_history(spark, logs):
    folder, feed, msg = logs
    expected = defaultdict(lambda: [0, 0])
    seen = set()
    for service, rows in (("feed", feed), ("msg", msg)):
        first = {}
        for r in rows:
            if r["user_id"] is not None and r["time"] < AS_OF:
                key = (r["source"], r["user_id"])
                first[key] = min(first.get(key, r["time"].date()), r["time"].date())
        for (source, _), d in first.items():
            if d < D:
                seen.add((service, d))
                expected[(service, d)][0] += source == "ads"
                expected[(service, d)][1] += source == "organic"
    got = {(r.service, r.start_date): [r.ads, r.organic] for r in app_report.acquisition_history(spark, folder, AS_OF).collect()}
    assert got == {k: expected[k] for k in seen}


def test_hot_account_counts_once(spark, logs):
    folder, feed, _ = logs
    day = max(r["time"].date() for r in feed if r["user_id"] == HOT and r["time"].date() < D)
    row = {r.day: r for r in feed_report.feed_metrics_history(spark, folder, AS_OF).collect()}[day]
    users = {r["user_id"] for r in feed if r["time"].date() == day and r["user_id"] is not None}
    assert row.dau == len(users)
    assert isinstance(day, date)
