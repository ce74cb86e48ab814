"""Event-time arithmetic on microsecond epochs.

Windows and days are computed from ``unix_micros(ts)`` with integer arithmetic,
so results do not depend on the session time zone and window bounds align to
the Unix epoch in UTC.
"""

from __future__ import annotations

import re
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_US = 86_400_000_000

_UNITS_US = {
    "microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
    "minute": 60_000_000, "hour": 3_600_000_000, "day": DAY_US,
}


def duration_us(value: str | int | timedelta) -> int:
    """Length in microseconds of ``'5 minutes'``, ``'1 hour'``, a timedelta or an int of microseconds."""
    if isinstance(value, timedelta):
        return int(value / timedelta(microseconds=1))
    if isinstance(value, int):
        return value
    total = 0
    for amount, unit in re.findall(r"(\d+)\s*([a-z]+?)s?\b", value.lower()):
        if unit not in _UNITS_US:
            raise ValueError(f"unknown time unit in {value!r}")
        total += int(amount) * _UNITS_US[unit]
    if total <= 0:
        raise ValueError(f"not a positive duration: {value!r}")
    return total


def to_us(ts: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def from_us(us: Column) -> Column:
    """Timestamp from microseconds since the epoch."""
    return F.timestamp_micros(us)


def epoch_floor(us: Column, step_us: int) -> Column:
    """Largest multiple of ``step_us`` not above ``us`` (floor, also for negative values)."""
    return us - F.pmod(us, F.lit(step_us))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    us = to_us(ts)
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(DAY_US))) / F.lit(DAY_US)).cast("int"))
