"""Ordered event sequences per key: adjacent pairs and followed-by matches.

Both look only a bounded time back or ahead, so rows are grouped by key *and*
time bucket rather than by key alone: one very active key (an attacked
account, a crawler) is then spread over many tasks.  Rows close enough to a
bucket boundary to matter are copied into the neighbouring bucket as context:
they can complete a match there but never start one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import duration_us, from_us, to_us


def _bucket_of(us: Column, bucket_us: int) -> Column:
    return ((us - F.pmod(us, F.lit(bucket_us))) / F.lit(bucket_us)).cast("bigint")


def adjacent_pairs(df: DataFrame, key: str, ts: str, tie_order: list[Column], max_gap: str | int,
                   inclusive: bool, carry: list[str], is_first: Column | None = None,
                   is_second: Column | None = None, bucket: str | int = "10 minutes") -> DataFrame:
    """Pairs of directly adjacent rows of one key, in ``(ts, *tie_order)`` order, close in time.

    A pair is a row and its immediate predecessor where the predecessor
    satisfies ``is_first``, the row satisfies ``is_second`` and the gap is
    below ``max_gap`` (or at most, when ``inclusive``).  Pairs overlap: three
    quick rows give two pairs.  Output: ``key, first_ts, first_<c>...,
    second_ts, second_<c>...`` for each ``c`` in ``carry``.
    """
    gap_us, bucket_us = duration_us(max_gap), duration_us(bucket)
    if gap_us > bucket_us:
        raise ValueError("bucket must be at least the largest gap")
    first_ok = F.lit(True) if is_first is None else is_first
    second_ok = F.lit(True) if is_second is None else is_second
    us = to_us(ts)
    own = _bucket_of(us, bucket_us)
    # Rows within the gap of the next bucket's start may be the predecessor of that bucket's first row.
    places = F.when(us >= (own + 1) * bucket_us - gap_us, F.array(own, own + 1)).otherwise(F.array(own))
    rows = df.select(key, ts, *carry, *[c.alias(f"_tie{i}") for i, c in enumerate(tie_order)],
                     first_ok.alias("_first_ok"), second_ok.alias("_second_ok"), us.alias("_us"), F.explode(places).alias("_bucket"))

    ties = [F.col(f"_tie{i}").asc_nulls_first() for i in range(len(tie_order))]
    w = Window.partitionBy(key, "_bucket").orderBy(F.col("_us"), *ties)
    prev = F.lag(F.struct("_us", ts, "_first_ok", *carry)).over(w)
    rows = rows.withColumn("_prev", prev)
    gap = F.col("_us") - F.col("_prev._us")
    close = gap <= gap_us if inclusive else gap < gap_us
    in_own_bucket = F.col("_us") >= F.col("_bucket") * bucket_us
    pairs = rows.filter(in_own_bucket & F.col("_second_ok") & F.col("_prev._first_ok") & close)
    return pairs.select(
        key, F.col(f"_prev.{ts}").alias("first_ts"), *[F.col(f"_prev.{c}").alias(f"first_{c}") for c in carry],
        F.col(ts).alias("second_ts"), *[F.col(c).alias(f"second_{c}") for c in carry])


def followed_by(df: DataFrame, is_start: Column, is_end: Column, key: str, ts: str, within: str | int,
                bucket: str | int = "2 hours") -> DataFrame:
    """Each start row with the earliest end row of its key at or after it and less than ``within`` later.

    Rows that are neither are ignored; none is both.  Every start row
    gives one output row (repeated starts repeat, several starts may share an
    end): ``key, start_ts, end_ts`` with ``end_ts`` null when none qualifies.
    The nearest later end is found with a running ``last(..., ignorenulls)``
    over descending time, which is linear in the rows of a bucket.
    """
    within_us, bucket_us = duration_us(within), duration_us(bucket)
    if within_us > bucket_us:
        raise ValueError("bucket must be at least the match limit")
    us = to_us(ts)
    own = _bucket_of(us, bucket_us)
    # Ends early in a bucket may complete starts late in the previous one.
    places = F.when(is_end & (us < own * bucket_us + within_us), F.array(own, own - 1)).otherwise(F.array(own))
    rows = df.filter(is_start | is_end).select(key, us.alias("_us"), is_end.cast("int").alias("_is_end"), F.explode(places).alias("_bucket"))
    # Descending time, ends before starts at equal time: the rows before a start
    # are exactly the ends at or after it.
    w = (Window.partitionBy(key, "_bucket").orderBy(F.col("_us").desc(), F.col("_is_end").desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    nearest = F.last(F.when(F.col("_is_end") == 1, F.col("_us")), ignorenulls=True).over(w)
    matched = rows.withColumn("_end", nearest).filter(F.col("_is_end") == 0)
    end_us = F.when(F.col("_end") - F.col("_us") < within_us, F.col("_end"))
    return matched.select(key, from_us(F.col("_us")).alias("start_ts"), from_us(end_us).alias("end_ts"))
