"""Event-time window counts.

Windows are aligned to the Unix epoch in UTC, include their start and exclude
their end; a row belongs to every window that contains its time.

Sliding windows with a high overlap (a 1 hour window sliding by 5 seconds puts
every row in 720 windows) are not counted by copying each row into every
window.  Rows are first counted per key and slide-sized *pane* (partial
aggregation before the shuffle), then each pane becomes two change points: its
count starts at the first window end that covers it and stops after the last.
Within a key, a running sum over the change points gives a piecewise constant
count, and only then are the constant stretches expanded into one row per
window end, without another shuffle.  The shuffle therefore carries one row
per key and pane instead of one per key and window.

To keep one very busy key from landing in a single task, change points are
grouped by key *and* time chunk (a day by default).  A pane whose windows
reach into the next chunk is copied there, so each chunk is self-contained.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import DAY_US, duration_us, epoch_floor, from_us, to_us


def _cols(keys: list[str | Column]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def tumbling_counts(df: DataFrame, keys: list[str], ts: str = "ts", size: str = "1 hour",
                    count_col: str = "count") -> DataFrame:
    """Rows per key and tumbling window: ``window_start, window_end, *keys, count_col``."""
    size_us = duration_us(size)
    start_us = epoch_floor(to_us(ts), size_us)
    counted = df.groupBy(start_us.alias("_start"), *keys).agg(F.count(F.lit(1)).alias(count_col))
    return counted.select(from_us(F.col("_start")).alias("window_start"),
                          from_us(F.col("_start") + size_us).alias("window_end"), *keys, count_col)


def sliding_counts(df: DataFrame, keys: list[str], ts: str = "ts", size: str = "1 hour",
                   slide: str = "5 minutes", count_col: str = "count", chunk: str | int | None = None) -> DataFrame:
    """Rows per key and sliding window: ``*keys, window_end, count_col``.

    Only windows holding at least one row appear.  ``size`` must be a multiple
    of ``slide``.  ``chunk`` (default one day, at least ``size``) bounds the
    time span one task handles for one key.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    chunk_us = max(duration_us(chunk) if chunk is not None else DAY_US, size_us)
    chunk_us = -(-chunk_us // slide_us) * slide_us

    pane = epoch_floor(to_us(ts), slide_us)
    panes = df.groupBy(*keys, pane.alias("_pane")).agg(F.count(F.lit(1)).alias("_n"))

    # A pane counts toward window ends _pane + slide .. _pane + size.
    first_end = F.col("_pane") + slide_us
    last_end = F.col("_pane") + size_us
    chunk_of = lambda us: ((us - F.pmod(us, F.lit(chunk_us))) / F.lit(chunk_us)).cast("bigint")
    spread = (panes.select(*keys, "_pane", "_n", F.explode(F.sequence(chunk_of(first_end), chunk_of(last_end))).alias("_chunk"))
              .repartition(*_cols(keys), F.col("_chunk")))
    changes = spread.select(
        *keys, "_chunk",
        F.explode(F.array(
            F.struct(first_end.alias("t"), F.col("_n").alias("d")),
            F.struct((last_end + slide_us).alias("t"), (-F.col("_n")).alias("d")))).alias("_c"))
    changes = changes.groupBy(*keys, "_chunk", F.col("_c.t").alias("t")).agg(F.sum("_c.d").alias("d")).filter("d <> 0")

    # Chunks come first in the order, so that neighbouring rows of the result share few window ends and take little room in files.
    w = Window.partitionBy("_chunk", *keys).orderBy("t")
    levels = changes.select(
        *keys, "_chunk", "t",
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_level"),
        F.lead("t").over(w).alias("_next"))
    lo = F.greatest(F.col("t"), F.col("_chunk") * chunk_us)
    hi = F.least(F.col("_next"), (F.col("_chunk") + 1) * chunk_us) - slide_us
    stretches = levels.filter((F.col("_level") > 0) & (lo <= hi))
    ends = stretches.select(*keys, F.explode(F.sequence(lo, hi, F.lit(slide_us))).alias("_end"),
                            F.col("_level").alias(count_col))
    return ends.select(*keys, from_us(F.col("_end")).alias("window_end"), count_col)


def sliding_window_copies(df: DataFrame, ts: str, size: str, slide: str) -> DataFrame:
    """``df`` with ``window_end`` added once per sliding window holding the row.

    The direct form for low overlaps (a few windows per row) and for checking
    :func:`sliding_counts`; it multiplies the rows by ``size / slide``.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    pane = epoch_floor(to_us(ts), slide_us)
    ends = F.sequence(pane + slide_us, pane + size_us, F.lit(slide_us))
    copies = df.select("*", F.explode(ends).alias("_end"))
    return copies.withColumn("window_end", from_us(F.col("_end"))).drop("_end")
