"""JVM-side column expressions used across operators.

All helpers return built-in Spark expressions, so plans stay inside whole-stage codegen and
time predicates on raw columns reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewatch.functions.timing import day_start


def ts_lit(value: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal; event times carry no time zone."""
    text = value.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(value, datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: date | str) -> Column:
    """A ``date`` literal."""
    return F.lit(value.isoformat() if isinstance(value, date) else str(value)).cast("date")


def day_of(col: str | Column = "time") -> Column:
    """Calendar day of an event time."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def in_time_range(col: str | Column, start: datetime | None, end: datetime | None) -> Column:
    """Half-open range ``start <= col < end`` on the raw column (either bound may be open)."""
    c = F.col(col) if isinstance(col, str) else col
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= ts_lit(start))
    if end is not None:
        cond = cond & (c < ts_lit(end))
    return cond


def in_days(col: str | Column, days: Iterable[date]) -> Column:
    """Rows whose time falls on any of ``days``, written as raw-time ranges for pushdown.

    Days that follow each other share a range.
    """
    ranges: list[list[date]] = []
    for d in sorted(set(days)):
        if ranges and ranges[-1][1] == d:
            ranges[-1][1] += timedelta(days=1)
        else:
            ranges.append([d, d + timedelta(days=1)])
    cond = F.lit(False)
    for first, end in ranges:
        cond = cond | in_time_range(col, day_start(first), day_start(end))
    return cond


def bucket_start(col: str | Column, minutes: int) -> Column:
    """Start of the tumbling ``minutes`` bucket of a ``timestamp_ntz`` (stays ``timestamp_ntz``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.window(c, f"{minutes} minutes").start


def safe_div(num: Column, den: Column) -> Column:
    """Floating-point division that yields NULL, never infinity or NaN, for a zero divisor."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def round_half_even(col: Column, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals, as ``x * 10^d`` then ``rint``."""
    scale = float(10**digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def fmt_fixed(col: Column, digits: int, null_text: str = "n/a") -> Column:
    """Half-even round to ``digits`` decimals and print exactly that many; NULL prints ``null_text``."""
    rounded = round_half_even(col, digits)
    if digits == 0:
        text = F.format_string("%d", rounded.cast("bigint"))
    else:
        text = F.format_string(f"%.{digits}f", rounded)
    return F.when(col.isNull(), F.lit(null_text)).otherwise(text)


def fmt_short(col: Column, null_text: str = "n/a") -> Column:
    """Shortest decimal text with at least one decimal (``2.0``, ``1.5``, ``1.53``)."""
    return F.when(col.isNull(), F.lit(null_text)).otherwise(col.cast("double").cast("string"))


def spread(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """``rows`` dealt by ``keys`` to as many tasks as the session has shuffle partitions.

    Adaptive execution joins small partitions by their compressed size until few are left, each with
    more groups than one task should hold in memory. It keeps a number that is asked for.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
