"""Storefront clickstream analyses: trending items and categories, page views,
visitors and the purchase funnel, all over ``user_behavior``.

Behaviour values are matched exactly as stored: ``'PV'``, ``' pv'`` and null
are not page views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.time import duration_us, epoch_floor, from_us, to_us, utc_day
from eventlens.functions.visitors import visitor_offset
from eventlens.operators.distinct import bitmap_chunks, bitmap_counts, first_per_group
from eventlens.operators.topn import top_counts, top_n
from eventlens.operators.windows import sliding_counts, tumbling_counts
from eventlens.session import run_dir
from eventlens.sources.keyed import KeyedTable
from eventlens.sources.tables import read_table

VISITOR_TABLE = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("visitors", T.LongType())])

HOUR = "1 hour"


def page_view_rows(behavior: DataFrame) -> DataFrame:
    return behavior.filter(F.col("behavior") == "pv")


def _hour_start(ts: str = "ts"):
    return epoch_floor(to_us(ts), duration_us(HOUR))


# --- trending items and categories ---------------------------------------------------------

def top_viewed(behavior: DataFrame, key: str, count_col: str, size: str = HOUR, slide: str = "5 minutes",
               n: int = 3) -> DataFrame:
    """Top ``n`` values of ``key`` by page views in every sliding window: ``window_end, rank, key, count_col``."""
    views = page_view_rows(behavior).filter(F.col(key).isNotNull())
    counts = sliding_counts(views, [key], "ts", size, slide, count_col)
    ranked = top_counts(counts, [], count_col, key, n, slide)
    return ranked.select("window_end", F.col("rank").cast("int"), key, count_col)


def hot_items(behavior: DataFrame, size: str = HOUR, slide: str = "5 minutes", n: int = 3) -> DataFrame:
    """Most viewed items per sliding window (ties by smaller item id)."""
    return top_viewed(behavior, "item_id", "clicks", size, slide, n)


def hot_categories(behavior: DataFrame, size: str = HOUR, slide: str = "5 minutes", n: int = 3) -> DataFrame:
    """Most viewed categories per sliding window; rows without a category are left out."""
    return top_viewed(behavior, "category_id", "views", size, slide, n)


def hot_items_per_category(behavior: DataFrame, n: int = 3) -> DataFrame:
    """Most viewed items within each category and UTC day: ``day, category_id, rank, item_id, views``."""
    views = page_view_rows(behavior).filter(F.col("category_id").isNotNull())
    counts = views.groupBy(utc_day("ts").alias("day"), "category_id", "item_id").agg(F.count(F.lit(1)).alias("views"))
    ranked = top_n(counts, ["day", "category_id"], [F.col("views").desc(), F.col("item_id").asc()], n)
    return ranked.select("day", "category_id", F.col("rank").cast("int"), "item_id", "views")


def hot_items_topn(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 viewed items in every 1 hour window sliding by 5 minutes."""
    return hot_items(read_table(spark, folder, "user_behavior"))


def hot_categories_topn(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 viewed categories in every 1 hour window sliding by 5 minutes."""
    return hot_categories(read_table(spark, folder, "user_behavior"))


def hot_items_by_category_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 viewed items of each category and UTC day."""
    return hot_items_per_category(read_table(spark, folder, "user_behavior"))


# --- page views and funnel ------------------------------------------------------------------

def page_views(behavior: DataFrame, size: str = HOUR) -> DataFrame:
    """Page views per tumbling window: ``window_start, window_end, page_views``."""
    return tumbling_counts(page_view_rows(behavior), [], "ts", size, "page_views")


def behavior_counts(behavior: DataFrame, size: str = HOUR) -> DataFrame:
    """Rows per behaviour value (as stored) per tumbling window: ``window_start, window_end, behavior, events``."""
    return tumbling_counts(behavior, ["behavior"], "ts", size, "events")


def item_conversion(behavior: DataFrame) -> DataFrame:
    """Per UTC day and item: page views, purchases and purchases per view (null without views)."""
    rows = behavior.filter(F.col("behavior").isin("pv", "buy"))
    counts = rows.groupBy(utc_day("ts").alias("day"), "item_id").agg(
        F.count(F.when(F.col("behavior") == "pv", 1)).alias("page_views"),
        F.count(F.when(F.col("behavior") == "buy", 1)).alias("buys"))
    conversion = F.when(F.col("page_views") > 0, F.col("buys") / F.col("page_views"))
    return counts.select("day", "item_id", "page_views", "buys", conversion.cast("double").alias("conversion"))


def page_views_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Page views in each tumbling UTC hour."""
    return page_views(read_table(spark, folder, "user_behavior"))


def behavior_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Storefront actions per behaviour value in each tumbling UTC hour."""
    return behavior_counts(read_table(spark, folder, "user_behavior"))


def item_conversion_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Views, purchases and conversion per item and UTC day."""
    return item_conversion(read_table(spark, folder, "user_behavior"))


# --- visitors -------------------------------------------------------------------------------

def exact_visitors(behavior: DataFrame, size: str = HOUR) -> DataFrame:
    """Distinct users per tumbling window over all behaviour: ``window_start, window_end, visitors``."""
    size_us = duration_us(size)
    start = epoch_floor(to_us("ts"), size_us)
    counts = behavior.groupBy(start.alias("_s")).agg(F.count_distinct("user_id").alias("visitors"))
    return counts.select(from_us(F.col("_s")).alias("window_start"), from_us(F.col("_s") + size_us).alias("window_end"),
                         "visitors")


def daily_visitors(behavior: DataFrame) -> DataFrame:
    """Distinct users and rows per UTC day: ``day, visitors, events``."""
    return behavior.groupBy(utc_day("ts").alias("day")).agg(
        F.count_distinct("user_id").alias("visitors"), F.count(F.lit(1)).alias("events"))


def approximate_visitors(behavior: DataFrame, size: str = HOUR, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct users per tumbling window; memory per window is fixed by ``rsd``."""
    size_us = duration_us(size)
    start = epoch_floor(to_us("ts"), size_us)
    counts = behavior.groupBy(start.alias("_s")).agg(F.approx_count_distinct("user_id", rsd).alias("visitors"))
    return counts.select(from_us(F.col("_s")).alias("window_start"), from_us(F.col("_s") + size_us).alias("window_end"),
                         "visitors")


def new_visitors(behavior: DataFrame, size: str = HOUR) -> DataFrame:
    """Per window and bitmap offset, the earliest row setting it (ties: smaller user id).

    ``window_end, user_id, first_ts``: the feed of users who set a new bit.
    """
    size_us = duration_us(size)
    rows = behavior.select("user_id", "ts", epoch_floor(to_us("ts"), size_us).alias("_s"),
                           visitor_offset("user_id").alias("_offset"))
    first = first_per_group(rows, ["_s", "_offset"], "ts", "user_id", ["user_id"])
    return first.select(from_us(F.col("_s") + size_us).alias("window_end"), "user_id", F.col("ts").alias("first_ts"))


def hourly_bitmaps(behavior: DataFrame, size: str = HOUR) -> DataFrame:
    """Visitor bitmaps per window: ``window_start, bucket, bitmap``."""
    size_us = duration_us(size)
    rows = behavior.select(from_us(epoch_floor(to_us("ts"), size_us)).alias("window_start"),
                           visitor_offset("user_id").alias("_offset"))
    return bitmap_chunks(rows, ["window_start"], F.col("_offset"))


def bitmap_visitors(behavior: DataFrame, size: str = HOUR) -> DataFrame:
    """Set bits of the visitor bitmap per window: ``window_start, window_end, visitors``."""
    counts = bitmap_counts(hourly_bitmaps(behavior, size), ["window_start"], "visitors")
    return counts.select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {duration_us(size)} MICROSECONDS"))
                         .alias("window_end"), "visitors")


def visitor_table(spark: SparkSession, path: str) -> KeyedTable:
    """The result table of visitors per window at ``path``."""
    return KeyedTable(spark, path, VISITOR_TABLE, "day")


def keep_visitors(counts: DataFrame, table: KeyedTable) -> None:
    """Keep the latest count of each window in ``table``. Visitors are only ever added, so the highest is the latest."""
    table.merge(counts.withColumn("day", utc_day("window_start")),
                lambda rows: rows.groupBy("day", "window_start", "window_end").agg(F.max("visitors").alias("visitors")))


def bitmap_error(behavior: DataFrame, size: str = HOUR) -> DataFrame:
    """Exact visitors, bitmap visitors and the undercount from hash collisions per window."""
    size_us = duration_us(size)
    start = epoch_floor(to_us("ts"), size_us)
    counts = behavior.groupBy(start.alias("_s")).agg(
        F.count_distinct("user_id").alias("exact_visitors"),
        F.count_distinct(visitor_offset("user_id")).alias("bitmap_visitors"))
    return counts.select(from_us(F.col("_s")).alias("window_start"), from_us(F.col("_s") + size_us).alias("window_end"),
                         "exact_visitors", "bitmap_visitors",
                         (F.col("exact_visitors") - F.col("bitmap_visitors")).alias("undercount"))


def unique_visitors_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct users in each tumbling UTC hour."""
    return exact_visitors(read_table(spark, folder, "user_behavior"))


def unique_visitors_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct users and rows per UTC day."""
    return daily_visitors(read_table(spark, folder, "user_behavior"))


def approx_unique_visitors_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per UTC hour within a few percent, in fixed memory per hour."""
    return approximate_visitors(read_table(spark, folder, "user_behavior"))


def new_visitor_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, the first user to set each bitmap offset."""
    return new_visitors(read_table(spark, folder, "user_behavior"))


def unique_visitors_bitmap(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors per hour counted with the visitor bitmap, kept in a result table."""
    table = visitor_table(spark, run_dir(spark, "unique_visitors_bitmap"))
    keep_visitors(bitmap_visitors(read_table(spark, folder, "user_behavior")), table)
    return table.read().drop("day")


def visitor_bitmap_error(spark: SparkSession, folder: str) -> DataFrame:
    """Exact against bitmap visitors per UTC hour."""
    return bitmap_error(read_table(spark, folder, "user_behavior"))


# --- reference SQL (DuckDB) -----------------------------------------------------------------

_UB = "(SELECT user_id, item_id, category_id, behavior, epoch_us(ts) AS us FROM user_behavior)"
_OFFSET = "list_reduce(str_split(CAST(user_id AS VARCHAR), ''), lambda h, c: (h * 10 + ascii(c)) % 536870912, 0::BIGINT)"


def _sliding_top_sql(key: str, count_col: str, extra_filter: str, slide_us: int, windows: int, n: int) -> str:
    return f"""
WITH v AS (SELECT {key}, us FROM {_UB} WHERE behavior = 'pv'{extra_filter}),
e AS (SELECT {key}, (us // {slide_us} + i) * {slide_us} AS end_us FROM v, range(1, {windows + 1}) r(i)),
c AS (SELECT end_us, {key}, count(*) AS {count_col} FROM e GROUP BY end_us, {key}),
r AS (SELECT *, row_number() OVER (PARTITION BY end_us ORDER BY {count_col} DESC, {key}) AS rnk FROM c)
SELECT make_timestamp(end_us) AS window_end, CAST(rnk AS INTEGER) AS rank, {key}, {count_col}
FROM r WHERE rnk <= {n}
"""


#: Top 3 items per 1 h window sliding by 5 min.
HOT_ITEMS_TOPN_SQL = _sliding_top_sql("item_id", "clicks", "", 300_000_000, 12, 3)

#: Top 3 categories per 1 h window sliding by 5 min.
HOT_CATEGORIES_TOPN_SQL = _sliding_top_sql("category_id", "views", " AND category_id IS NOT NULL", 300_000_000, 12, 3)

HOT_ITEMS_BY_CATEGORY_DAILY_SQL = f"""
WITH c AS (SELECT CAST(make_timestamp(us) AS DATE) AS day, category_id, item_id, count(*) AS views
           FROM {_UB} WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day, category_id ORDER BY views DESC, item_id) AS rnk FROM c)
SELECT day, category_id, CAST(rnk AS INTEGER) AS rank, item_id, views FROM r WHERE rnk <= 3
"""

PAGE_VIEWS_HOURLY_SQL = f"""
SELECT make_timestamp(h) AS window_start, make_timestamp(h + 3600000000) AS window_end, count(*) AS page_views
FROM (SELECT us - us % 3600000000 AS h FROM {_UB} WHERE behavior = 'pv') GROUP BY h
"""

BEHAVIOR_COUNTS_HOURLY_SQL = f"""
SELECT make_timestamp(h) AS window_start, make_timestamp(h + 3600000000) AS window_end, behavior, count(*) AS events
FROM (SELECT us - us % 3600000000 AS h, behavior FROM {_UB}) GROUP BY h, behavior
"""

ITEM_CONVERSION_DAILY_SQL = f"""
SELECT day, item_id, page_views, buys,
       CASE WHEN page_views > 0 THEN CAST(buys AS DOUBLE) / page_views END AS conversion
FROM (SELECT CAST(make_timestamp(us) AS DATE) AS day, item_id,
             count(*) FILTER (WHERE behavior = 'pv') AS page_views,
             count(*) FILTER (WHERE behavior = 'buy') AS buys
      FROM {_UB} WHERE behavior IN ('pv', 'buy') GROUP BY ALL)
"""

UNIQUE_VISITORS_HOURLY_SQL = f"""
SELECT make_timestamp(h) AS window_start, make_timestamp(h + 3600000000) AS window_end,
       count(DISTINCT user_id) AS visitors
FROM (SELECT us - us % 3600000000 AS h, user_id FROM {_UB}) GROUP BY h
"""

UNIQUE_VISITORS_DAILY_SQL = f"""
SELECT CAST(make_timestamp(us) AS DATE) AS day, count(DISTINCT user_id) AS visitors, count(*) AS events
FROM {_UB} GROUP BY ALL
"""

NEW_VISITOR_FEED_SQL = f"""
WITH o AS (SELECT us - us % 3600000000 AS h, user_id, us, {_OFFSET} AS off FROM {_UB}),
r AS (SELECT *, row_number() OVER (PARTITION BY h, off ORDER BY us, user_id) AS rn FROM o)
SELECT make_timestamp(h + 3600000000) AS window_end, user_id, make_timestamp(us) AS first_ts FROM r WHERE rn = 1
"""

UNIQUE_VISITORS_BITMAP_SQL = f"""
SELECT make_timestamp(h) AS window_start, make_timestamp(h + 3600000000) AS window_end,
       count(DISTINCT off) AS visitors
FROM (SELECT us - us % 3600000000 AS h, {_OFFSET} AS off FROM {_UB}) GROUP BY h
"""

VISITOR_BITMAP_ERROR_SQL = f"""
SELECT make_timestamp(h) AS window_start, make_timestamp(h + 3600000000) AS window_end,
       count(DISTINCT user_id) AS exact_visitors, count(DISTINCT off) AS bitmap_visitors,
       count(DISTINCT user_id) - count(DISTINCT off) AS undercount
FROM (SELECT us - us % 3600000000 AS h, user_id, {_OFFSET} AS off FROM {_UB}) GROUP BY h
"""
