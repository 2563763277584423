"""Report and alert messages built from hand-made metric rows."""

from __future__ import annotations

from datetime import date, datetime

from pulsewatch.operators import charts, text

AS_OF = datetime(2026, 12, 31, 5, 30)


def test_feed_report_text(spark):
    rows = [(date(2026, 12, 30), 162, 1160, 266, 0.125), (date(2026, 12, 29), 10, 0, 3, None)]
    snap = spark.createDataFrame(rows, "day date, dau bigint, views bigint, likes bigint, ctr double")
    got = {r.day: r.text for r in text.feed_report_text(snap).collect()}
    assert got[date(2026, 12, 30)] == (
        "*Feed report.\nMetrics for yesterday (2026-12-30):*\nDAU: `162`\nViews: `1160`\nLikes: `266`\nCTR: `0.12`"
    )
    assert got[date(2026, 12, 29)].endswith("CTR: `n/a`")


def test_alert_text(spark):
    rows = [
        ("views", datetime(2026, 12, 31, 5, 15), 30.0, 12.0, 9.6, 15.2, 1, "peak", 1.5),
        ("likes", datetime(2026, 12, 31, 5, 15), 2.0, 12.0, 9.6, 15.2, 1, "dip", 1 - 2 / 12),
        ("ctr", datetime(2026, 12, 31, 5, 15), 0.125, 0.0, 0.0, 0.0, 1, "peak", None),
        ("feed_users", datetime(2026, 12, 31, 5, 15), 30.0, 30.0, 9.0, 15.0, 1, "flat", 0.0),
    ]
    df = spark.createDataFrame(
        rows,
        "metric string, ts timestamp_ntz, value double, prev_value double, low double, high double, "
        "alert int, direction string, deviation double",
    )
    got = {r.metric: r.text for r in text.alert_text(df).collect()}
    assert got["views"] == "\U0001f7e2" * 5 + " *PEAK*\n*Anomalous value of metric views!*\nMetric value: *30.00*\nDeviation *150%*"
    assert got["likes"].startswith("\U0001f534" * 5 + " *DIP*") and got["likes"].endswith("Deviation *83%*")
    assert got["ctr"].endswith("Metric value: *0.12*\nDeviation *n/a*")
    assert got["feed_users"].startswith("\U0001f7e1" * 5 + " *FLAT*") and got["feed_users"].endswith("*0%*")


def test_app_report_text(spark):
    comparison = spark.createDataFrame(
        [
            ("dau", "feed", 162.0, 134.0, 133.0),
            ("dau", "msg", 73.0, 86.0, 56.0),
            ("dau", "both", 14.0, 20.0, 13.0),
            ("new_users", "feed", 10.0, 10.0, 12.0),
            ("new_users", "msg", 2.0, 0.0, 6.0),
            ("new_users", "both", 2.0, 0.0, 1.0),
            ("events_per_user", "feed", 8.81, 8.5, 9.0),
            ("events_per_user", "msg", 3.77, None, 3.0),
            ("events_per_user", "both", 7.7, 7.1, 7.73),
        ],
        "metric string, service string, current double, prev_day double, prev_week double",
    )
    total = spark.createDataFrame([(1702,)], "activity_sum bigint")
    dau = spark.createDataFrame([(221,)], "dau bigint")
    new = spark.createDataFrame([(10,)], "new_users bigint")
    row = text.app_report_text(total, dau, new, comparison, AS_OF).collect()[0]
    assert row.day == date(2026, 12, 30)
    assert row.text == "\n".join(
        [
            "Application report for 30-12-2026",
            "App DAU: 221",
            "New users: 10",
            "Activity: 1702",
            "Application metrics by service.",
            "(Values a day / a week ago)",
            "DAU - active users",
            "Feed: 162 (134, 133)",
            "Msg: 73 (86, 56)",
            "Both: 14 (20, 13)",
            "New users",
            "Feed: 10 (10, 12)",
            "Msg: 2 (0, 6)",
            "Both: 2 (0, 1)",
            "Average user activity",
            "Feed: 8.81 (8.5, 9.0)",
            "Msg: 3.77 (n/a, 3.0)",
            "Both: 7.7 (7.1, 7.73)",
        ]
    )


def test_feed_chart_data(spark):
    rows = [(date(2026, 12, 29), 100, 50, 10, 0.2), (date(2026, 12, 30), 120, 40, 12, 0.3), (date(2026, 12, 28), 90, 0, 2, None)]
    daily = spark.createDataFrame(rows, "day date, dau bigint, views bigint, likes bigint, ctr double")
    got = {(r.panel, r.series, r.day): r for r in charts.feed_chart_data(daily).collect()}
    assert len(got) == 12
    assert got[("dau", "dau", date(2026, 12, 30))].y_max == 120 * 1.3
    assert got[("likes_views", "likes", date(2026, 12, 29))].y_max == 50 * 1.2
    assert got[("likes_views", "views", date(2026, 12, 30))].label == "40"
    assert got[("ctr", "ctr", date(2026, 12, 30))].label == "0.3000"
    assert got[("ctr", "ctr", date(2026, 12, 28))].value is None and got[("ctr", "ctr", date(2026, 12, 28))].label is None
    assert got[("ctr", "ctr", date(2026, 12, 28))].y_max == 0.3 * 1.3
