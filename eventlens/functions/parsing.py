"""Strict field parsing for raw text lines.

Spark's casts forgive white space around numbers; ingestion must not, so integer
fields are checked against a pattern before the cast, and an overflow becomes
null through ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: An optional sign followed by ASCII digits, nothing else (``\z``: no trailing newline).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

#: ``day/month/year:hour:minute:second`` with a two- or four-digit year.
LOG_TIME_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}|[0-9]{2}):([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def field(parts: Column, index: int) -> Column:
    """Zero-based element of a split array, null when the array is shorter."""
    return F.get(parts, index)


def strict_int(text: Column, type_name: str = "bigint") -> Column:
    """``text`` as an integer of ``type_name``, or null unless it is a sign and digits that fit."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def log_time(token: Column) -> Column:
    """Access-log time ``dd/MM/yyyy:HH:mm:ss`` or ``dd/MM/yy:HH:mm:ss`` (meaning 20yy) read as UTC.

    Null unless the token is a real calendar time; second 60 is rejected.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(token, LOG_TIME_PATTERN, i).cast("int")

    year_text = F.regexp_extract(token, LOG_TIME_PATTERN, 3)
    year = F.when(F.length(year_text) == 2, F.lit(2000) + year_text.cast("int")).otherwise(year_text.cast("int"))
    stamp = F.try_make_timestamp(year, part(2), part(1), part(4), part(5), part(6).cast("decimal(8,6)"),
                                 F.lit("UTC"))
    return F.when(token.rlike(LOG_TIME_PATTERN) & (part(6) < 60), stamp)
