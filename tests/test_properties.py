"""Laws that hold for any activity: audience set sizes and per-service counts.

The activity rows are generated for the test (small users, two days, NULL users, repeats).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pulsewatch.operators import audience
from pulsewatch.plans import engagement

AS_OF = datetime(2026, 12, 31, 5, 30)

row = st.tuples(
    st.sampled_from(["feed", "msg"]),
    st.one_of(st.none(), st.integers(min_value=1, max_value=6)),
    st.integers(min_value=0, max_value=2 * 24 * 60 - 1),
)


def frame(spark, rows):
    base = datetime(2026, 12, 29)
    data = [(svc, uid, base + timedelta(minutes=m), "view", "ads", "iOS", base + timedelta(minutes=m)) for svc, uid, m in rows]
    return spark.createDataFrame(
        data,
        "service string, user_id bigint, time timestamp_ntz, action string, source string, os string, ingested_at timestamp_ntz",
    )


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=25))
def test_audience_laws(spark, rows):
    act = frame(spark, rows)
    sets = audience.audience_overlap_sets(act, AS_OF).collect()[0]
    yesterday = [r for r in rows if r[2] >= 24 * 60 and r[1] is not None]
    feed = {u for s, u, _ in yesterday if s == "feed"}
    msg = {u for s, u, _ in yesterday if s == "msg"}
    assert (sets.feed, sets.msg, sets.both, sets.either) == (len(feed), len(msg), len(feed & msg), len(feed | msg))
    assert sets.either == sets.feed + sets.msg - sets.both
    assert audience.app_dau(act, AS_OF).collect()[0].dau == sets.either
    dau = {r.day: r for r in audience.service_dau(act, AS_OF).collect()}
    assert all(r.both <= min(r.feed, r.msg) for r in dau.values())
    total = audience.app_total_activity(act, AS_OF).collect()[0].activity_sum
    assert total == sum(1 for r in rows if r[2] >= 24 * 60)


def test_weekly_flow_adds_up_at_any_report_time(spark, tables):
    for as_of in ("2026-12-28 09:00:00", "2026-11-25 10:00:00", "2026-12-03 00:00:00"):
        rows = {(r.service, r.week_start): r for r in engagement.user_flow_weekly(spark, tables, as_of).collect()}
        for (service, start), r in rows.items():
            assert r.active == r.arrived + r.stayed + r.returned
            before = rows.get((service, start - timedelta(days=7)))
            assert before is None or before.active == r.stayed + r.lost
    assert len(rows) == 3 * 2
