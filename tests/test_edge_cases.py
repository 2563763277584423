"""Event-level cases on small hand-built logs (report time 2026-12-31 05:30)."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from pulsewatch.plans import alerts, app_report, feed_report
from tests.conftest import write_logs

AS_OF = "2026-12-31 05:30:00"
YESTERDAY = date(2026, 12, 30)


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    feed = [
        # The last second of the last closed bucket counts; the open bucket does not.
        {"user_id": 1, "time": "2026-12-31 05:29:59"},
        {"user_id": 2, "time": "2026-12-31 05:30:00"},
        # A bucket with feed rows only.
        {"user_id": 3, "time": "2026-12-31 05:00:00"},
        # Likes without views.
        {"user_id": 4, "action": "like", "time": "2026-12-31 04:30:00"},
        # Odd spellings count toward users only; a NULL user counts as an event only.
        {"user_id": 5, "action": "View", "time": "2026-12-30 10:00:00"},
        {"user_id": 5, "action": "like ", "time": "2026-12-30 10:01:00"},
        {"user_id": None, "action": "view", "time": "2026-12-30 10:02:00"},
        # An old feed user who sends a first message yesterday.
        {"user_id": 10, "time": "2026-12-01 09:00:00"},
        # One new user seen under two sources yesterday.
        {"user_id": 11, "source": "ads", "time": "2026-12-30 08:00:00"},
        {"user_id": 11, "source": "organic", "time": "2026-12-30 09:00:00"},
        {"user_id": 11, "source": "Ads", "time": "2026-12-30 09:30:00"},
        # A D-7 cohort user silent on D-6, back on D-5.
        {"user_id": 20, "time": "2026-12-24 12:00:00"},
        {"user_id": 20, "time": "2026-12-26 12:00:00"},
        # A wrong clock makes 1970 the first day.
        {"user_id": 30, "time": "1970-01-01 00:00:00", "ingested_at": "2026-12-30 12:00:00"},
        {"user_id": 30, "time": "2026-12-30 12:00:00"},
    ]
    msg = [
        # A bucket with messages only.
        {"user_id": 40, "time": "2026-12-31 04:45:00"},
        {"user_id": 10, "time": "2026-12-30 07:00:00"},
    ]
    # Nine messages from eight users yesterday (user 41 sends two).
    for uid in (41, 41, 42, 43, 44, 45, 46, 47):
        msg.append({"user_id": uid, "time": "2026-12-30 20:00:00"})
    return write_logs(spark, folder, feed, msg)


def test_open_bucket_left_out(spark, logs):
    rows = {r.ts: r for r in alerts.app_metrics_15m(spark, logs, AS_OF).collect()}
    assert datetime(2026, 12, 31, 5, 15) in rows
    assert datetime(2026, 12, 31, 5, 30) not in rows
    assert rows[datetime(2026, 12, 31, 5, 15)].feed_users == 1


def test_feed_only_bucket_has_zero_messages(spark, logs):
    row = {r.ts: r for r in alerts.app_metrics_15m(spark, logs, AS_OF).collect()}[datetime(2026, 12, 31, 5, 0)]
    assert (row.messages_users, row.messages_sent) == (0, 0)


def test_message_only_bucket_has_no_row(spark, logs):
    rows = {r.ts for r in alerts.app_metrics_15m(spark, logs, AS_OF).collect()}
    assert datetime(2026, 12, 31, 4, 45) not in rows


def test_likes_without_views_give_null_ctr(spark, logs):
    row = {r.ts: r for r in alerts.app_metrics_15m(spark, logs, AS_OF).collect()}[datetime(2026, 12, 31, 4, 30)]
    assert row.likes == 1 and row.views == 0 and row.ctr is None


def test_exact_action_match(spark, logs):
    snap = feed_report.feed_snapshot(spark, logs, AS_OF).collect()
    assert len(snap) == 1
    # Users 5, 11 and 30 are known. Views: three of user 11 and one of user 30; the
    # NULL-user view and the odd spellings of user 5 are not counted.
    assert (snap[0].dau, snap[0].views, snap[0].likes) == (3, 4, 0)


def test_old_feed_user_first_message_is_new_to_the_app(spark, logs):
    assert app_report.app_new_users(spark, logs, AS_OF).collect()[0].new_users == 10
    row = {r.day: r for r in app_report.service_new_users(spark, logs, AS_OF).collect()}[YESTERDAY]
    # Feed: users 5, 11 (user 30 was first seen in 1970); messenger: 10 and 41-47.
    assert (row.feed, row.msg, row.both) == (2, 8, 0)


def test_one_user_two_sources_counts_once_per_source(spark, logs):
    rows = {(r.service, r.start_date): r for r in app_report.acquisition_by_source(spark, logs, AS_OF).collect()}
    feed = rows[("feed", YESTERDAY)]
    assert feed.label == "yesterday"
    assert (feed.ads, feed.organic) == (2, 1)
    assert rows[("feed", date(2026, 12, 29))].label == "day before"
    assert rows[("feed", date(2026, 12, 23))].label == "week ago"


def test_events_per_user_rounds_half_to_even(spark, logs):
    row = {r.day: r for r in app_report.service_activity_per_user(spark, logs, AS_OF).collect()}[YESTERDAY]
    assert row.msg == 1.12


def test_silent_cohort_day_is_zero(spark, logs):
    rows = {(r.service, r.day): r.retained for r in app_report.cohort_retention_current(spark, logs, AS_OF).collect()}
    assert rows[("feed", date(2026, 12, 24))] == 1
    assert rows[("feed", date(2026, 12, 25))] == 0
    assert rows[("feed", date(2026, 12, 26))] == 1
    assert len([k for k in rows if k[0] == "feed"]) == 7
    assert not [k for k in rows if k[0] == "msg"]


def test_wrong_clock_becomes_first_day(spark, logs):
    rows = {(r.service, r.user_id): r.first_day for r in app_report.user_first_seen(spark, logs, AS_OF).collect()}
    assert rows[("feed", 30)] == date(1970, 1, 1)
    assert ("feed", 2) not in rows  # first seen at as_of exactly, so not yet


def test_audience_laws(spark, logs):
    row = app_report.audience_overlap_sets(spark, logs, AS_OF).collect()[0]
    assert row.either == row.feed + row.msg - row.both
    assert row.both <= min(row.feed, row.msg)
    dau = app_report.app_dau(spark, logs, AS_OF).collect()[0].dau
    assert dau == row.either


@pytest.fixture(scope="module")
def quiet_logs(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("quiet"))
    return write_logs(spark, folder, [{"user_id": 1, "time": "2026-12-20 10:00:00"}], [{"user_id": 1, "time": "2026-12-20 10:00:00"}])


def test_no_events_yesterday(spark, quiet_logs):
    assert feed_report.feed_snapshot(spark, quiet_logs, AS_OF).collect() == []
    assert feed_report.feed_report_text(spark, quiet_logs, AS_OF).collect() == []
    assert app_report.app_total_activity(spark, quiet_logs, AS_OF).collect()[0].activity_sum == 0
    assert app_report.app_dau(spark, quiet_logs, AS_OF).collect()[0].dau == 0
    rows = app_report.service_dau(spark, quiet_logs, AS_OF).collect()
    assert len(rows) == 3 and all((r.feed, r.msg, r.both) == (0, 0, 0) for r in rows)
    epu = app_report.service_activity_per_user(spark, quiet_logs, AS_OF).collect()
    assert all(r.feed is None and r.msg is None and r.both is None for r in epu)
    text = app_report.app_report_text(spark, quiet_logs, AS_OF).collect()[0].text
    assert "Feed: 0 (0, 0)" in text and "Feed: n/a (n/a, n/a)" in text
