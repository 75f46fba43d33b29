"""Column expressions shared by the operators; all are Spark built-ins."""

from timeclock.functions.clock import (
    date_at_minute,
    hours_between,
    local_date,
    micros_of_day,
    midnight,
    shift_minutes,
    to_local,
    to_utc,
)
from timeclock.functions.codes import is_blank, norm_code

__all__ = [
    "date_at_minute",
    "hours_between",
    "is_blank",
    "local_date",
    "micros_of_day",
    "midnight",
    "norm_code",
    "shift_minutes",
    "to_local",
    "to_utc",
]
