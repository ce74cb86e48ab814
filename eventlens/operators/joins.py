"""Two-sided joins on a key: the interval join, the backward as-of join and match-once reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import duration_us, to_us


def _bucket_of(us: Column, bucket_us: int) -> Column:
    return ((us - F.pmod(us, F.lit(bucket_us))) / F.lit(bucket_us)).cast("bigint")


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                  lower: str | int, upper: str | int, bucket: str | int | None = None) -> DataFrame:
    """Every pair with equal ``key`` and ``left_ts + lower <= right_ts <= left_ts + upper``.

    ``lower`` may be negative (pass microseconds as an int, or a duration
    string prefixed with ``-``).  The time range becomes part of the join key:
    right rows carry their time bucket, left rows are copied into every bucket
    their range touches (at most two when the bucket is at least the range
    width, the default).  A key that is very common is so split over many tasks, and the
    shuffle never pairs rows that are far apart in time.  Columns of both
    sides are kept; names must not clash apart from ``key``.
    """
    def signed(value: str | int) -> int:
        if isinstance(value, str) and value.strip().startswith("-"):
            return -duration_us(value.strip()[1:])
        return duration_us(value) if isinstance(value, str) else int(value)

    lo_us, hi_us = signed(lower), signed(upper)
    # By default a bucket is the range's width: every left row lands in at most two buckets.
    bucket_us = duration_us(bucket) if bucket is not None else max(hi_us - lo_us, 1_000_000)
    l_us = to_us(left_ts)
    lb = left.withColumn("_bucket", F.explode(F.sequence(_bucket_of(l_us + lo_us, bucket_us),
                                                          _bucket_of(l_us + hi_us, bucket_us))))
    rb = right.withColumn("_bucket", _bucket_of(to_us(right_ts), bucket_us))
    cond = ((lb[key] == rb[key]) & (lb["_bucket"] == rb["_bucket"])
            & (rb[right_ts] >= lb[left_ts] + F.expr(f"INTERVAL {lo_us} MICROSECONDS"))
            & (rb[right_ts] <= lb[left_ts] + F.expr(f"INTERVAL {hi_us} MICROSECONDS")))
    joined = lb.join(rb, cond, "inner")
    left_cols = [lb[c] for c in left.columns]
    right_cols = [rb[c] for c in right.columns if c != key]
    return joined.select(*left_cols, *right_cols)


def match_once(events: DataFrame, key: str, ts: str, side: str, side_rank: Column,
               bucket: str | int = "1 minute") -> DataFrame:
    """Match-once reconciliation of two sides per key, as a pending-flag walk.

    Per key, rows are walked in ``(ts, side_rank)`` order holding one pending
    flag per side: a row whose opposite flag is set completes a match and
    clears it; otherwise it sets its own flag.  Unrolled, a row matches
    exactly when the row before it did not match and has the other side.  So
    matches restart at every pair of neighbours with the same side (a
    *reset*), and after a reset every second row matches: a row matches when
    its distance from the last reset (or from the key's first row) is odd.

    The walk is not run per key: rows are grouped by key *and* time bucket,
    where window functions find each row's distance from the last reset in
    its bucket.  A small table with one row per key and non-empty bucket then
    carries the parity from bucket to bucket (a bucket with no reset passes
    on the incoming parity shifted by its row count).  A key holding a large
    share of all rows is so spread over as many tasks as it has buckets.
    Output: ``key, matched_ts`` (the time of the row completing the match).
    """
    bucket_us = duration_us(bucket)
    rows = events.select(key, F.col(ts).alias("_ts"), F.col(side).alias("_side"), side_rank.alias("_rank"))
    rows = rows.withColumn("_bucket", _bucket_of(to_us("_ts"), bucket_us))
    w = Window.partitionBy(key, "_bucket").orderBy("_ts", "_rank")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (rows.withColumn("_i", F.row_number().over(w))
            .withColumn("_reset", F.coalesce(F.lag("_side").over(w) == F.col("_side"), F.lit(False))))
    rows = rows.withColumn("_last_reset", F.max(F.when(F.col("_reset"), F.col("_i"))).over(upto))

    # One row per key and bucket: its size, first and last side, and the parity after its last reset.
    first = F.min(F.struct("_ts", "_rank", "_side"))
    last = F.max(F.struct("_ts", "_rank", "_side"))
    buckets = rows.groupBy(key, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), first["_side"].alias("_first_side"), last["_side"].alias("_last_side"),
        F.max(F.when(F.col("_reset"), F.col("_i"))).alias("_bucket_reset"))
    wb = Window.partitionBy(key).orderBy("_bucket")
    prev = F.lag(F.struct("_last_side", "_n", "_bucket_reset")).over(wb)
    # Parity of a bucket's first row when it follows from this and the previous bucket alone.
    known = (F.when(prev.isNull() | (prev["_last_side"] == F.col("_first_side")), F.lit(0))
             .when(prev["_bucket_reset"].isNotNull(), prev["_n"] - prev["_bucket_reset"] + 1))
    rows_before = F.sum("_n").over(wb.rowsBetween(Window.unboundedPreceding, -1))
    buckets = buckets.select(key, "_bucket", known.alias("_known"),
                             F.coalesce(rows_before, F.lit(0)).alias("_before"))
    # Otherwise the parity runs on from the last bucket where it was known, one step per row.
    anchor = F.last(F.when(F.col("_known").isNotNull(), F.struct("_known", "_before")), ignorenulls=True).over(
        wb.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    buckets = buckets.select(key, "_bucket", (anchor["_known"] + F.col("_before") - anchor["_before"])
                             .alias("_first_parity"))

    tagged = rows.join(buckets, on=[key, "_bucket"], how="inner")
    parity = F.when(F.col("_last_reset").isNotNull(), F.col("_i") - F.col("_last_reset")).otherwise(
        F.col("_first_parity") + F.col("_i") - 1)
    return tagged.filter(F.pmod(parity, F.lit(2)) == 1).select(key, F.col("_ts").alias("matched_ts"))


def latest_before(rows: DataFrame, earlier: DataFrame, key: str, ts: str, value: str, within: str, bucket: str) -> DataFrame:
    """Backward as-of join: ``rows`` plus ``value`` of the latest ``earlier`` row of the same key.

    That row is at or before the row's ``ts`` and at most ``within`` older; of several at
    the same time the smallest ``value`` counts, and without one it is null. Every
    row comes back once. Both sides are sorted per key and time bucket, so that a
    key with many rows is spread over its buckets; each bucket also gets the last
    ``earlier`` row before it, as long as that can still count.
    """
    step, reach = duration_us(bucket), duration_us(within)
    at, place = to_us(ts).alias("_us"), _bucket_of(F.col("_us"), step).alias("_bucket")
    points = earlier.select(key, at, value).groupBy(key, "_us").agg(F.min(value).alias(value)).select("*", place)
    lasts = points.groupBy(key, "_bucket").agg(F.max(F.struct("_us", value)).alias("_last"))
    # A bucket's last row serves the next ones up to the bucket of the row that follows it.
    following = F.lead("_bucket").over(Window.partitionBy(key).orderBy("_bucket"))
    still = F.col("_bucket") + F.lit(-(-reach // step))
    carried = (lasts.withColumn("_until", F.least(F.coalesce(following, still), still))
               .select(key, "_last", F.explode(F.sequence(F.col("_bucket") + 1, "_until")).alias("_bucket"))
               .select(key, "_last._us", f"_last.{value}", "_bucket"))
    point = F.struct("_us", F.col(value).alias("value")).alias("_point")
    asked = rows.select(F.struct("*").alias("_row"), key, at).select("*", place)
    both = (points.unionByName(carried).select(key, "_us", "_bucket", point)
            .unionByName(asked, allowMissingColumns=True))
    order = Window.partitionBy(key, "_bucket").orderBy("_us", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_point", F.last("_point", ignorenulls=True).over(order)).where("_row IS NOT NULL")
    return found.select("_row.*", F.when(F.col("_us") - F.col("_point._us") <= reach, F.col("_point.value")).alias(value))
