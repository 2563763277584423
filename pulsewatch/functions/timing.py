"""Report-time handling on the Python side.

Every report and alert is computed for one explicit ``as_of`` timestamp (the run time of a
scheduled job). Its date is ``D``; "yesterday" is ``D-1``. Keeping ``as_of`` explicit makes
every run reproducible and lets backfills replay any past run.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

# Report time used when neither an argument nor the session setting names one.
DEFAULT_AS_OF = "2026-12-31 05:30:00"

# First moment the product logged events; earlier clocks are device errors (such as
# 1970-01-01) and are left out of the 15-minute history.
HISTORY_START = "2026-11-19 00:00:00"

# Spark session setting a scheduler may use to pass the report time to every query.
AS_OF_CONF = "pulsewatch.as_of"


def to_datetime(value: str | datetime | date) -> datetime:
    """Parse ``YYYY-MM-DD[ HH:MM[:SS]]`` (or pass a datetime/date through)."""
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime.combine(value, time())
    return datetime.fromisoformat(str(value).strip())


def resolve_as_of(spark, as_of: str | datetime | None = None) -> datetime:
    """The explicit ``as_of``, else the session's ``pulsewatch.as_of``, else the default."""
    if as_of is None and spark is not None:
        as_of = spark.conf.get(AS_OF_CONF, None)
    return to_datetime(as_of if as_of is not None else DEFAULT_AS_OF)


def day_start(d: date) -> datetime:
    """Midnight at the start of day ``d``."""
    return datetime.combine(d, time())


def floor_minutes(t: datetime, minutes: int = 15) -> datetime:
    """Floor ``t`` to the start of its ``minutes``-long bucket (buckets align to midnight)."""
    midnight = day_start(t.date())
    step = timedelta(minutes=minutes)
    return midnight + ((t - midnight) // step) * step
