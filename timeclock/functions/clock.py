"""Clock arithmetic on zone-less timestamps.

Every timestamp is TIMESTAMP_NTZ. Punches are stored in local time and
attendance in UTC, so conversion is a fixed shift by the policy's offset;
the session time zone never enters a calculation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from timeclock.policy import DEFAULT, Policy

MICROS_PER_HOUR = 3_600_000_000.0
MICROS_PER_MINUTE = 60_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def shift_minutes(col: Column | str, minutes: int) -> Column:
    """Timestamp plus a whole number of minutes (negative moves back)."""
    return F.timestamp_add("MINUTE", F.lit(minutes), _c(col))


def to_local(col: Column | str, policy: Policy = DEFAULT) -> Column:
    return shift_minutes(col, policy.zone_offset_minutes)


def to_utc(col: Column | str, policy: Policy = DEFAULT) -> Column:
    return shift_minutes(col, -policy.zone_offset_minutes)


def local_date(col: Column | str, policy: Policy = DEFAULT) -> Column:
    """Local calendar date of a UTC timestamp."""
    return F.to_date(to_local(col, policy))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """end - start in hours, exact to the microsecond; NULL when either end is NULL."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(MICROS_PER_HOUR)


def micros_of_day(col: Column | str) -> Column:
    """Microseconds since midnight of the timestamp's own date."""
    c = _c(col)
    return F.timestamp_diff("MICROSECOND", F.to_date(c).cast("timestamp_ntz"), c)


def date_at_minute(day: Column | str, minute: int) -> Column:
    """The zone-less timestamp ``minute`` minutes after midnight of ``day``."""
    return shift_minutes(_c(day).cast("timestamp_ntz"), minute)


def midnight(day) -> Column:
    """Zone-less timestamp literal for 00:00 of a Python date; never passes through a time zone."""
    return F.lit(day.isoformat() + " 00:00:00").cast("timestamp_ntz")
