"""Shoppers over time: their visits to the storefront, how many come back, and what they may want next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import duration_us, epoch_floor, to_us, utc_day
from eventlens.operators.topn import top_n
from eventlens.sources.tables import read_table


def sessions(behavior: DataFrame, pause: str = "30 minutes", bucket: str = "6 hours") -> DataFrame:
    """A row per visit: ``user_id, session_start, session_end, actions, items, page_views, buys``.

    A visit ends when its user does nothing for longer than ``pause``. It can last any time.

    Rows are first put in order within time buckets, so that a crawler's rows are
    spread over many tasks, and summed per item. What is left of a bucket are its stretches
    without a pause, at most a few per user, which are then joined to visits.
    """
    gap, step = duration_us(pause), duration_us(bucket)
    rows = behavior.select("user_id", "item_id", "behavior", "ts", epoch_floor(to_us("ts"), step).alias("bucket"))
    in_time = Window.partitionBy("user_id", "bucket").orderBy("ts")
    breaks = (to_us("ts") - to_us(F.lag("ts").over(in_time)) > gap).cast("int")
    stretch = F.sum(F.coalesce("breaks", F.lit(0))).over(in_time.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    keys = ["user_id", "bucket", "stretch"]
    items = (rows.withColumn("breaks", breaks).withColumn("stretch", stretch).groupBy(*keys, "item_id")
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("actions"),
                  F.count_if(F.col("behavior") == "pv").alias("page_views"), F.count_if(F.col("behavior") == "buy").alias("buys")))
    stretches = items.groupBy(*keys).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    of_user = Window.partitionBy("user_id").orderBy("first")
    pause_before = to_us("first") - to_us(F.lag("last").over(of_user))
    begins = F.when(F.coalesce(pause_before > gap, F.lit(True)), F.col("first"))
    started = (stretches.withColumn("begins", begins)
               .select(*keys, F.last("begins", ignorenulls=True).over(of_user).alias("session_start")))
    per_item = (items.join(started, keys).groupBy("user_id", "session_start", "item_id")
                .agg(F.max("last").alias("last"), *[F.sum(c).alias(c) for c in ("actions", "page_views", "buys")]))
    return per_item.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("actions").alias("actions"), F.count(F.lit(1)).alias("items"),
        F.sum("page_views").alias("page_views"), F.sum("buys").alias("buys"))


def retention(behavior: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many are seen on each later one: ``cohort_day, days_later, visitors, retained``."""
    days = behavior.select("user_id", utc_day("ts").alias("day")).distinct()
    # A user has one entry per day at most, however many rows.
    users = days.groupBy("user_id").agg(F.min("day").alias("cohort_day"), F.collect_list("day").alias("days"))
    seen = users.select("cohort_day", F.explode("days").alias("day")).groupBy("cohort_day", "day").agg(F.count(F.lit(1)).alias("visitors"))
    cohort = F.first("visitors").over(Window.partitionBy("cohort_day").orderBy("day"))
    return seen.select("cohort_day", F.date_diff("day", "cohort_day").alias("days_later"), "visitors",
                       (F.col("visitors") / cohort).alias("retained"))


def followers(behavior: DataFrame, keep: int = 20, bucket: str = "6 hours") -> DataFrame:
    """Per item, the ``keep`` items that shoppers most often turn to next: ``item_id, follower, likely``.

    ``likely`` is the share of the item's next actions, held down for items with few of them.
    Actions count as neighbours within a time bucket, which spreads busy users over many tasks.
    """
    step = duration_us(bucket)
    in_time = Window.partitionBy("user_id", epoch_floor(to_us("ts"), step)).orderBy("ts", "item_id")
    turns = (behavior.select("item_id", F.lead("item_id").over(in_time).alias("follower")).filter("follower <> item_id")
             .groupBy("item_id", "follower").agg(F.count(F.lit(1)).alias("turns")))
    totals = turns.groupBy("item_id").agg(F.sum("turns").alias("total"))
    best = top_n(turns, ["item_id"], [F.desc("turns"), F.asc("follower")], keep)
    return best.join(totals, "item_id").select("item_id", "follower", (F.col("turns") / (F.col("total") + 10)).alias("likely"))


def recommendations(behavior: DataFrame, n: int = 10, recent: int = 20) -> DataFrame:
    """``n`` items for every user that they have no row with yet: ``user_id, rank, item_id, score``.

    The score of an item is the share of users who know it, plus how likely it follows the
    user's ``recent`` latest items. Candidates are those followers and the most widely known items.
    A user who knows ``k`` items gets the first ``n + k`` of the latter, of which at
    least ``n`` are new, so users and items are never compared all with all.
    """
    known = behavior.groupBy("user_id", "item_id").agg(F.max("ts").alias("last"))
    users = known.groupBy("user_id").agg(F.count(F.lit(1)).alias("knows"))
    reach = known.groupBy("item_id").agg(F.count(F.lit(1)).alias("users"))
    most, everyone = users.agg(F.max("knows"), F.count(F.lit(1))).first()
    ranked = _numbered(reach, (most or 0) + n)
    widely = (users.select("user_id", F.explode(F.sequence(F.lit(1), F.col("knows") + n)).alias("place"))
              .join(ranked, "place").select("user_id", F.array("item_id").alias("items"), F.array("users").alias("users"), F.array(F.lit(0.0)).alias("likely")))
    latest = top_n(known, ["user_id"], [F.desc("last"), F.asc("item_id")], recent).select("user_id", "item_id")
    following = followers(behavior).join(reach.withColumnRenamed("item_id", "follower"), "follower")
    # All followers of an item travel in one row, and only once: what follows looks at each user alone.
    each = F.collect_list(F.struct("follower", "users", "likely"))
    next_ones = (latest.join(following.groupBy("item_id").agg(each.alias("next")), "item_id")
                 .select("user_id", F.col("next.follower").alias("items"), "next.users", "next.likely"))
    # Items that the user knows have no count of users.
    seen = known.filter("user_id IS NOT NULL AND item_id IS NOT NULL").select(
        "user_id", F.array("item_id").alias("items"), F.array(F.lit(None).cast("bigint")).alias("users"), F.array(F.lit(0.0)).alias("likely"))
    offered = widely.unionByName(next_ones).unionByName(seen).repartition("user_id")
    candidates = (offered.select("user_id", F.inline(F.arrays_zip(F.col("items").alias("item_id"), "users", "likely")))
                  .groupBy("user_id", "item_id")
                  .agg(F.max("users").alias("users"), F.sum("likely").alias("likely"), F.count_if(F.col("users").isNull()).alias("seen"))
                  .filter("seen = 0"))
    scored = candidates.select("user_id", "item_id", (F.col("users") / F.lit(max(everyone, 1)) + F.col("likely")).alias("score"))
    return top_n(scored, ["user_id"], [F.desc("score"), F.asc("item_id")], n).select("user_id", F.col("rank").cast("int"), "item_id", "score")


def _numbered(reach: DataFrame, most: int) -> DataFrame:
    """The ``most`` items with the most users, numbered by ``place`` from 1. One task numbers them, with a row per item."""
    first = reach.orderBy(F.desc("users"), "item_id").limit(most)
    return first.withColumn("place", F.row_number().over(Window.orderBy(F.desc("users"), "item_id")))


def before_last_day(behavior: DataFrame) -> DataFrame:
    """The rows before the last UTC day of the table."""
    last = behavior.agg(F.max(utc_day("ts"))).first()[0]
    if last is None:
        return behavior
    return behavior.filter(F.col("ts") < F.lit(dt.datetime(last.year, last.month, last.day, tzinfo=dt.timezone.utc)))


def shopper_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Storefront visits, split at pauses of more than 30 minutes."""
    return sessions(read_table(spark, folder, "user_behavior"))


def visitor_retention_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cohorts of new visitors and the share that returns on each later day."""
    return retention(read_table(spark, folder, "user_behavior"))


def item_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten new items for every shopper, learned from all days but the last, against which they can be measured."""
    return recommendations(before_last_day(read_table(spark, folder, "user_behavior")))


# --- reference SQL (DuckDB) -----------------------------------------------------------------

SHOPPER_SESSIONS_SQL = """
WITH t AS (SELECT user_id, item_id, behavior, epoch_us(ts) AS us FROM user_behavior),
     b AS (SELECT *, CASE WHEN us - lag(us) OVER (PARTITION BY user_id ORDER BY us) <= 1800000000 THEN 0 ELSE 1 END AS begins FROM t),
     s AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY us, begins DESC ROWS UNBOUNDED PRECEDING) AS session FROM b)
SELECT user_id, make_timestamp(min(us)) AS session_start, make_timestamp(max(us)) AS session_end, count(*) AS actions,
       count(DISTINCT item_id) AS items, count(*) FILTER (WHERE behavior = 'pv') AS page_views,
       count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM s GROUP BY user_id, session
"""

VISITOR_RETENTION_DAILY_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day FROM user_behavior),
     c AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY user_id),
     n AS (SELECT cohort_day, count(*) AS users FROM c GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_later, count(*) AS visitors,
       count(*) / CAST(any_value(users) AS DOUBLE) AS retained
FROM d JOIN c USING (user_id) JOIN n USING (cohort_day) GROUP BY cohort_day, day
"""
