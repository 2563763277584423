"""Column helpers shared by all operators."""

from pulsewatch.functions.columns import (
    bucket_start,
    date_lit,
    day_of,
    fmt_fixed,
    fmt_short,
    in_days,
    in_time_range,
    round_half_even,
    safe_div,
    spread,
    ts_lit,
)
from pulsewatch.functions.timing import (
    DEFAULT_AS_OF,
    HISTORY_START,
    day_start,
    floor_minutes,
    resolve_as_of,
    to_datetime,
)

__all__ = [
    "DEFAULT_AS_OF",
    "HISTORY_START",
    "bucket_start",
    "date_lit",
    "day_of",
    "day_start",
    "floor_minutes",
    "fmt_fixed",
    "fmt_short",
    "in_days",
    "in_time_range",
    "resolve_as_of",
    "round_half_even",
    "safe_div",
    "spread",
    "to_datetime",
    "ts_lit",
]
