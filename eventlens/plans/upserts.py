"""Result tables kept up to date batch by batch as input arrives.

- Visitor counts per hour: the table keeps the hour's visitor *bitmaps* (one
  4 KiB chunk per 32,768 offsets), so a new batch ORs its bits into the hours
  it touches and the count is recomputed from the merged bitmap.  Merging the
  same batch again sets no new bit.
- Order status per order: the table keeps each order's earliest create and
  earliest pay; a batch lowers them where it has earlier events and the status
  is recomputed.  Merging the same batch again changes no minimum.

Both tables are :class:`eventlens.sources.keyed.KeyedTable`, partitioned by UTC day
and by ranges of order ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.time import duration_us, utc_day
from eventlens.plans.orders import earliest_create_and_pay, settle
from eventlens.plans.storefront import hourly_bitmaps, keep_visitors, visitor_table
from eventlens.session import run_dir
from eventlens.sources.keyed import KeyedTable
from eventlens.sources.tables import read_table

BITMAP_TABLE = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("bucket", T.LongType()), T.StructField("bitmap", T.BinaryType())])

ORDER_TABLE = T.StructType([
    T.StructField("part", T.IntegerType()), T.StructField("order_id", T.LongType()),
    T.StructField("create_ts", T.TimestampType()), T.StructField("pay_ts", T.TimestampType())])


#: Order ids in one partition of the order table. Ids ascend with time, so new events touch few partitions.
ORDERS_PER_PART = 1_000_000


def bitmap_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, BITMAP_TABLE, "day")


def order_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ORDER_TABLE, "part")


def merge_visitor_batch(behavior_batch: DataFrame, table: KeyedTable) -> list:
    """OR the batch's visitor bitmaps into the hourly bitmaps; returns the days it touched."""
    chunks = hourly_bitmaps(behavior_batch).withColumn("day", utc_day("window_start"))
    return table.merge(chunks, lambda rows: rows.groupBy("day", "window_start", "bucket").agg(F.bitmap_or_agg("bitmap").alias("bitmap")))


def visitor_counts(bitmaps: DataFrame, size: str = "1 hour") -> DataFrame:
    """Visitors per hour of a bitmap table: ``window_start, window_end, visitors``."""
    counts = bitmaps.groupBy("window_start").agg(F.sum(F.bitmap_count("bitmap")).alias("visitors"))
    return counts.select("window_start", (F.col("window_start") + F.expr(
        f"INTERVAL {duration_us(size)} MICROSECONDS")).alias("window_end"), "visitors")


class RunningVisitors:
    """Visitors per hour, right after every batch: a result table beside the bitmaps that it is counted from."""

    def __init__(self, spark: SparkSession, path: str):
        self.bitmaps = bitmap_table(spark, f"{path}/bitmaps")
        self.counts = visitor_table(spark, f"{path}/visitors")

    def add(self, behavior_batch: DataFrame) -> None:
        """Count the batch in. A batch that is added again changes nothing."""
        days = merge_visitor_batch(behavior_batch, self.bitmaps)
        keep_visitors(visitor_counts(self.bitmaps.read(days)), self.counts)

    def read(self) -> DataFrame:
        return self.counts.read().select("window_start", "window_end", "visitors")


def order_part(order_id: Column) -> Column:
    """Partition of an order in the order table."""
    return F.floor(order_id / F.lit(ORDERS_PER_PART)).cast("int")


def merge_firsts(firsts: DataFrame, table: KeyedTable) -> list:
    """Lower the earliest create and pay of the orders in ``firsts (order_id, create_ts, pay_ts)``; returns the touched partitions."""
    return table.merge(firsts.withColumn("part", order_part(F.col("order_id"))),
                       lambda rows: rows.groupBy("part", "order_id").agg(F.min("create_ts").alias("create_ts"), F.min("pay_ts").alias("pay_ts")))


def order_statuses(table: KeyedTable) -> DataFrame:
    """Current settled status per order from the order table."""
    return settle(table.read().select("order_id", "create_ts", "pay_ts"))


def daily_batches(df: DataFrame) -> list[DataFrame]:
    """The rows of ``df`` split into one batch per UTC day of ``ts``, as daily loads arrive.

    The list of days is small (one value per day) and comes from the data.
    Each batch is a half-open ``ts`` range, a filter the Parquet scan can
    push down, so a day's batch skips row groups of other days instead of
    rescanning the whole table.
    """
    days = sorted(r[0] for r in df.select(utc_day("ts").alias("d")).distinct().collect())
    batches = []
    for day in days:
        start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        batches.append(df.filter((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(start + dt.timedelta(days=1)))))
    return batches


def visitor_count_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Bitmap visitors per hour merged day by day into one table (the first day merged twice)."""
    table = bitmap_table(spark, run_dir(spark, "visitor_count_upsert"))
    batches = daily_batches(read_table(spark, folder, "user_behavior"))
    for batch in batches + batches[:1]:
        merge_visitor_batch(batch, table)
    return visitor_counts(table.read())


def order_status_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Order status merged day by day into one table keyed by order id (the first day merged twice)."""
    table = order_table(spark, run_dir(spark, "order_status_upsert"))
    batches = daily_batches(read_table(spark, folder, "order_events"))
    for batch in batches + batches[:1]:
        merge_firsts(earliest_create_and_pay(batch), table)
    return order_statuses(table)


#: The merged visitor table equals the bitmap visitor count of all rows.
VISITOR_COUNT_UPSERT_SQL = """
SELECT make_timestamp(h) AS window_start, make_timestamp(h + 3600000000) AS window_end,
       count(DISTINCT off) AS visitors
FROM (SELECT epoch_us(ts) - epoch_us(ts) % 3600000000 AS h,
             list_reduce(str_split(CAST(user_id AS VARCHAR), ''), lambda h, c: (h * 10 + ascii(c)) % 536870912,
                         0::BIGINT) AS off
      FROM user_behavior) GROUP BY h
"""

#: The merged order table equals the settled status of all rows.
ORDER_STATUS_UPSERT_SQL = """
WITH f AS (SELECT order_id, min(epoch_us(ts)) FILTER (WHERE event_type = 'create') AS c,
                  min(epoch_us(ts)) FILTER (WHERE event_type = 'pay') AS p
           FROM order_events WHERE event_type IN ('create', 'pay') GROUP BY order_id)
SELECT order_id, make_timestamp(c) AS create_ts, make_timestamp(p) AS pay_ts, (p - c) // 1000000 AS elapsed_seconds,
       CASE WHEN c IS NULL THEN 'pay_without_create' WHEN p IS NULL THEN 'unpaid'
            WHEN abs(p - c) <= 900000000 THEN 'paid' ELSE 'paid_late' END AS status
FROM f
"""
