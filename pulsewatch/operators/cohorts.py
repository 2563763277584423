"""First-seen days, new users, cohort retention and acquisition by source.

A user's first day in a service is the earliest calendar day of their rows before ``as_of``
over the whole history (a wrong 1970 clock then becomes the first day). First-seen tables
are one aggregation keyed by user, so the work is one shuffle with map-side partial minima.

Cohort retention never joins a cohort list back to the events. One aggregation per
``(service, user)`` produces the first day together with a bit mask of the days the user was
active inside the report window; counting cohort users per day is then a second, small
aggregation. Masks are arrays of 63-day words, so any window length works.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch.functions import date_lit, day_start, in_time_range, round_half_even, safe_div, ts_lit
from pulsewatch.operators.activity import FEED, MSG, SERVICES
from pulsewatch.operators.audience import DEFAULT_OFFSETS, offset_days

ADS = "ads"
ORGANIC = "organic"
WORD_BITS = 63


def _known_before(activity: DataFrame, as_of: datetime) -> DataFrame:
    return activity.where(F.col("user_id").isNotNull() & in_time_range("time", None, as_of))


def user_first_seen(activity: DataFrame, as_of: datetime, by: Sequence[str] = ()) -> DataFrame:
    """``service, *by, user_id, first_day``: earliest day of each user per service (and ``by``)."""
    keys = ["service", *by, "user_id"]
    return (
        _known_before(activity, as_of)
        .groupBy(*keys)
        .agg(F.to_date(F.min("time")).alias("first_day"))
    )


def user_first_days_wide(activity: DataFrame, as_of: datetime) -> DataFrame:
    """``user_id, feed_first, msg_first``: both first days of a user in one row."""
    svc = F.col("service")
    return (
        _known_before(activity, as_of)
        .groupBy("user_id")
        .agg(
            F.to_date(F.min(F.when(svc == FEED, F.col("time")))).alias("feed_first"),
            F.to_date(F.min(F.when(svc == MSG, F.col("time")))).alias("msg_first"),
        )
    )


def first_days_from_user_days(user_days: DataFrame) -> DataFrame:
    """``user_id, feed_first, msg_first`` from a per-``(day, user)`` event count table.

    Taken over the days before a report day, this equals the first days over the rows
    before the report time for every day before the report day, and it reuses the
    aggregate that the daily numbers are computed from.
    """
    # The unknown user is excluded inside the aggregate rather than by a filter, so the plan
    # below stays identical to the daily numbers' and their shuffle is reused.
    known = F.col("user_id").isNotNull()
    return user_days.groupBy("user_id").agg(
        F.min(F.when(known & (F.col("feed_events") > 0), F.col("day"))).alias("feed_first"),
        F.min(F.when(known & (F.col("msg_events") > 0), F.col("day"))).alias("msg_first"),
    )


def new_users_by_day(first_days: DataFrame) -> DataFrame:
    """``day, app_new, feed_new, msg_new, both_new`` for every day that is someone's first day.

    ``app_new`` counts users new to the feed or to the messenger that day, so an old feed
    user who sends a first message counts; ``both_new`` counts users new to both that day.
    """
    per_day = first_days.select(
        "feed_first",
        "msg_first",
        F.explode(F.array_distinct(F.array("feed_first", "msg_first"))).alias("day"),
    ).where(F.col("day").isNotNull())
    is_feed = F.col("feed_first") == F.col("day")
    is_msg = F.col("msg_first") == F.col("day")
    return per_day.groupBy("day").agg(
        F.count(F.lit(1)).alias("app_new"),
        F.count_if(is_feed).alias("feed_new"),
        F.count_if(is_msg).alias("msg_new"),
        F.count_if(is_feed & is_msg).alias("both_new"),
    )


def app_new_users(activity: DataFrame, as_of: datetime) -> DataFrame:
    """``new_users``: users whose first feed day or first message day is ``D-1``."""
    yesterday = date_lit(as_of.date() - timedelta(days=1))
    wide = user_first_days_wide(activity, as_of)
    return wide.agg(
        F.count_if((F.col("feed_first") == yesterday) | (F.col("msg_first") == yesterday)).alias("new_users")
    )


def service_new_users(activity: DataFrame, as_of: datetime, offsets: Sequence[int] = DEFAULT_OFFSETS) -> DataFrame:
    """``day, feed, msg, both``: users new to each service on each ``D-k`` (0 when none)."""
    return new_users_for_days(new_users_by_day(user_first_days_wide(activity, as_of)), offset_days(as_of, offsets))


def new_users_for_days(new_by_day: DataFrame, days: Sequence[date]) -> DataFrame:
    """``day, feed, msg, both`` of :func:`new_users_by_day` for exactly ``days`` (0 when none)."""
    counts = new_by_day.where(F.col("day").isin([date_lit(d) for d in days]))
    grid = new_by_day.sparkSession.createDataFrame([(d,) for d in days], "day date")
    # At most one aggregate row per requested day.
    out = grid.join(F.broadcast(counts), "day", "left")
    return out.select(
        "day",
        *[
            F.coalesce(F.col(src), F.lit(0)).cast("bigint").alias(dst)
            for src, dst in (("feed_new", "feed"), ("msg_new", "msg"), ("both_new", "both"))
        ],
    )


def activity_profile(
    activity: DataFrame, as_of: datetime, window_from: date, window_to: date, by: Sequence[str] = ()
) -> DataFrame:
    """``service, *by, user_id, first_time, w0..``: one row per user, the whole history in one pass.

    ``first_time`` is the user's earliest event before ``as_of``; the words ``w0, w1, ..``
    are a bit mask of the days in ``[window_from, window_to]`` with an event: bit ``j`` of
    word ``w`` stands for the day ``window_to - (63*w + j)``. Minima and bit-ors merge, so a
    profile by source rolls up to one by user with :func:`merge_profiles`.
    """
    span = (window_to - window_from).days + 1
    words = (span + WORD_BITS - 1) // WORD_BITS
    back = F.datediff(date_lit(window_to), F.to_date("time"))  # 0 for the last day of the window
    in_window = in_time_range("time", day_start(window_from), day_start(window_to + timedelta(days=1)))
    masks = [
        F.bit_or(
            F.when(
                in_window & (F.floor(back / WORD_BITS) == w),
                F.call_function("shiftleft", F.lit(1).cast("bigint"), (back % WORD_BITS).cast("int")),
            )
        ).alias(f"w{w}")
        for w in range(words)
    ]
    return _known_before(activity, as_of).groupBy("service", *by, "user_id").agg(F.min("time").alias("first_time"), *masks)


def profile_with_stored_first_seen(
    stored: DataFrame,
    activity: DataFrame,
    as_of: datetime,
    window_from: date,
    window_to: date,
    open_from: datetime,
) -> DataFrame:
    """The result of :func:`activity_profile` by source, without scanning the whole history.

    ``stored`` holds ``service, source, user_id, first_time`` over every row that landed
    before ``open_from``. Only rows that landed since then, or whose event time falls in the
    mask window, are read from ``activity`` (the filter reaches the scan). First times
    combine by minimum, masks by bit-or, so the result equals a full scan for every day
    before the report day.
    """
    recent = activity.where(
        (F.col("ingested_at") >= ts_lit(open_from))
        | in_time_range("time", day_start(window_from), day_start(window_to + timedelta(days=1)))
    )
    fresh = activity_profile(recent, as_of, window_from, window_to, by=("source",))
    earlier = stored.where(F.col("first_time") < ts_lit(as_of)).select(
        "service", "source", "user_id", "first_time", *[F.lit(None).cast("bigint").alias(w) for w in _words(fresh)]
    )
    return merge_profiles(fresh.unionByName(earlier), keys=("service", "source", "user_id"))


def _words(profile: DataFrame) -> list[str]:
    return sorted((c for c in profile.columns if c[0] == "w" and c[1:].isdigit()), key=lambda c: int(c[1:]))


def merge_profiles(profile: DataFrame, keys: Sequence[str] = ("service", "user_id")) -> DataFrame:
    """Roll a profile up to ``keys``: earliest first time and the union of active days."""
    return profile.groupBy(*keys).agg(
        F.min("first_time").alias("first_time"), *[F.bit_or(w).alias(w) for w in _words(profile)]
    )


def first_days_from_profile(profile: DataFrame) -> DataFrame:
    """``user_id, feed_first, msg_first`` from a per-service user profile."""
    svc = F.col("service")
    return profile.groupBy("user_id").agg(
        F.to_date(F.min(F.when(svc == FEED, F.col("first_time")))).alias("feed_first"),
        F.to_date(F.min(F.when(svc == MSG, F.col("first_time")))).alias("msg_first"),
    )


def cohort_member_days(profile: DataFrame, window_to: date, first_from: date, first_to: date, through: date) -> DataFrame:
    """``service, user_id, cohort_day, day_offset, active``: every day of every cohort user up to ``through``."""
    words = _words(profile)
    cohort_day = F.to_date("first_time")
    members = profile.where(cohort_day.between(date_lit(first_from), date_lit(first_to)))
    offsets = members.select(
        "service",
        "user_id",
        cohort_day.alias("cohort_day"),
        F.array(*[F.coalesce(F.col(w), F.lit(0).cast("bigint")) for w in words]).alias("mask"),
        F.explode(F.sequence(F.lit(0), F.datediff(date_lit(through), cohort_day))).alias("day_offset"),
    )
    k = F.datediff(date_lit(window_to), F.date_add("cohort_day", F.col("day_offset")))
    word = F.element_at("mask", (F.floor(k / WORD_BITS) + 1).cast("int"))
    active = F.call_function("shiftright", word, (k % WORD_BITS).cast("int")).bitwiseAND(F.lit(1)) == 1
    return offsets.select("service", "user_id", "cohort_day", "day_offset", active.alias("active"))


def cohort_counts(profile: DataFrame, window_to: date, first_from: date, first_to: date, through: date) -> DataFrame:
    """``service, cohort_day, day_offset, cohort_size, retained`` from a per-service user profile.

    A cohort is the users of a service whose first day is ``cohort_day`` (between
    ``first_from`` and ``first_to``). For every offset from 0 to ``through - cohort_day``,
    ``retained`` counts the cohort users active in that service on ``cohort_day +
    day_offset``. Empty cohorts have no rows. Days must lie inside the profile's window.
    """
    days = cohort_member_days(profile, window_to, first_from, first_to, through)
    return days.groupBy("service", "cohort_day", "day_offset").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.count_if("active").alias("retained"),
    )


def cohort_activity(
    activity: DataFrame, as_of: datetime, first_from: date, first_to: date, through: date
) -> DataFrame:
    """Cohort counts for cohorts first seen in ``[first_from, first_to]``, followed up to ``through``."""
    profile = activity_profile(activity, as_of, first_from, through)
    return cohort_counts(profile, through, first_from, first_to, through)


def retention_days(counts: DataFrame) -> DataFrame:
    """``service, day, retained`` rows of one cohort's counts."""
    return counts.select(
        "service", F.date_add("cohort_day", F.col("day_offset")).alias("day"), F.col("retained")
    )


def cohort_window(as_of: datetime, cohort_offset: int) -> tuple[date, date]:
    """Cohort day ``D-cohort_offset`` and the last day of its first week (at most ``D-1``)."""
    cohort_day = as_of.date() - timedelta(days=cohort_offset)
    return cohort_day, min(cohort_day + timedelta(days=6), as_of.date() - timedelta(days=1))


def cohort_retention(activity: DataFrame, as_of: datetime, cohort_offset: int = 7) -> DataFrame:
    """``service, day, retained`` for the cohort first seen on ``D-cohort_offset``, over its first 7 days."""
    cohort_day, through = cohort_window(as_of, cohort_offset)
    return retention_days(cohort_activity(activity, as_of, cohort_day, cohort_day, through))


def cohort_retention_matrix(activity: DataFrame, as_of: datetime, cohort_days: int = 28) -> DataFrame:
    """Retention of every daily cohort first seen in ``D-cohort_days..D-1`` at every offset up to ``D-1``."""
    d = as_of.date()
    grid = cohort_activity(activity, as_of, d - timedelta(days=cohort_days), d - timedelta(days=1), d - timedelta(days=1))
    return grid.select(
        "service",
        "cohort_day",
        F.col("day_offset").cast("int").alias("day_offset"),
        "cohort_size",
        "retained",
        safe_div(F.col("retained"), F.col("cohort_size")).alias("retention"),
    )


def retention_week_over_week(current: DataFrame, previous: DataFrame, as_of: datetime) -> DataFrame:
    """Both weeks' curves normalised by their day-0 size, labelled with this week's dates."""
    label_start = date_lit(as_of.date() - timedelta(days=7))
    cur_start = date_lit(as_of.date() - timedelta(days=7))
    prev_start = date_lit(as_of.date() - timedelta(days=14))
    weeks = current.select(
        "service", F.lit("current").alias("week"), F.datediff("day", cur_start).alias("day_offset"), "retained"
    ).unionByName(
        previous.select(
            "service", F.lit("previous").alias("week"), F.datediff("day", prev_start).alias("day_offset"), "retained"
        )
    )
    w = Window.partitionBy("service", "week")
    day0 = F.max(F.when(F.col("day_offset") == 0, F.col("retained"))).over(w)
    return weeks.select(
        "service",
        "week",
        F.col("day_offset").cast("int").alias("day_offset"),
        F.date_format(F.date_add(label_start, F.col("day_offset")), "dd-MM").alias("short_date"),
        "retained",
        round_half_even(safe_div(F.col("retained"), day0), 4).alias("norm_retention"),
    )


def first_seen_by_source_counts(first_seen: DataFrame) -> DataFrame:
    """``service, start_date, ads, organic``: first-seen ``(user, source)`` pairs per day.

    Only the exact values ``ads`` and ``organic`` are counted; other spellings and NULL add
    to neither column, so a day may hold two zeros.
    """
    return first_seen.groupBy("service", F.col("first_day").alias("start_date")).agg(
        F.count_if(F.col("source") == ADS).alias("ads"),
        F.count_if(F.col("source") == ORGANIC).alias("organic"),
    )


def acquisition_label(start_date, as_of: datetime):
    d = as_of.date()
    return (
        F.when(start_date == date_lit(d - timedelta(days=1)), F.lit("yesterday"))
        .when(start_date == date_lit(d - timedelta(days=2)), F.lit("day before"))
        .when(start_date == date_lit(d - timedelta(days=8)), F.lit("week ago"))
        .otherwise(F.date_format(start_date, "yyyy-MM-dd"))
    )


def acquisition_by_source(activity: DataFrame, as_of: datetime, offsets: Sequence[int] = DEFAULT_OFFSETS) -> DataFrame:
    """``service, start_date, label, ads, organic`` for each service and ``D-k`` (0 when none)."""
    counts = first_seen_by_source_counts(user_first_seen(activity, as_of, by=("source",)))
    return acquisition_for_days(counts, as_of, offsets)


def acquisition_for_days(counts: DataFrame, as_of: datetime, offsets: Sequence[int] = DEFAULT_OFFSETS) -> DataFrame:
    """Rows of :func:`first_seen_by_source_counts` for each service and ``D-k``, labelled."""
    days = offset_days(as_of, offsets)
    wanted = counts.where(F.col("start_date").isin([date_lit(d) for d in days]))
    grid = counts.sparkSession.createDataFrame([(s, d) for s in SERVICES for d in days], "service string, start_date date")
    # At most one aggregate row per service and requested day.
    out = grid.join(F.broadcast(wanted), ["service", "start_date"], "left")
    return out.select(
        "service",
        "start_date",
        acquisition_label(F.col("start_date"), as_of).alias("label"),
        F.coalesce("ads", F.lit(0)).cast("bigint").alias("ads"),
        F.coalesce("organic", F.lit(0)).cast("bigint").alias("organic"),
    )


def acquisition_history(activity: DataFrame, as_of: datetime) -> DataFrame:
    """``service, start_date, ads, organic`` for every first-seen day before ``D``."""
    counts = first_seen_by_source_counts(user_first_seen(activity, as_of, by=("source",)))
    return counts.where(F.col("start_date") < date_lit(as_of.date()))


def cohort_retention_approx(activity: DataFrame, as_of: datetime, cohort_offset: int = 7, rsd: float = 0.01) -> DataFrame:
    """``service, day, retained`` of the ``D-cohort_offset`` cohort, counted with sketches.

    Cohort membership is exact; the daily active cohort users are counted with
    HyperLogLog++, as the original report counted them.
    """
    cohort_day, through = cohort_window(as_of, cohort_offset)
    # First day and active days of every user come from one pass over the logs.
    profile = activity_profile(activity, as_of, cohort_day, through)
    days = cohort_member_days(profile, through, cohort_day, cohort_day, through)
    return days.groupBy("service", F.date_add("cohort_day", F.col("day_offset")).alias("day")).agg(
        F.approx_count_distinct(F.when(F.col("active"), F.col("user_id")), rsd).cast("double").alias("retained")
    )
