"""Column expressions shared by the jobs: time arithmetic, strict parsing and the visitor hash.

All are built from Spark's own functions, so they run inside whole-stage code
generation and never call Python per row.
"""

from eventlens.functions.time import (
    DAY_US, duration_us, from_us, epoch_floor, to_us, utc_day)
from eventlens.functions.parsing import log_time, strict_int, field
from eventlens.functions.visitors import BITMAP_BITS, visitor_offset

__all__ = [
    "DAY_US", "duration_us", "from_us", "epoch_floor", "to_us", "utc_day",
    "log_time", "strict_int", "field", "BITMAP_BITS", "visitor_offset",
]
