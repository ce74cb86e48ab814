"""App-marketing funnel analyses over ``market_events``: events per channel and
behaviour over sliding windows, and daily reach per channel.

Channels and behaviours are grouped exactly as stored; a null channel is its
own group and the empty string is a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import duration_us, utc_day
from eventlens.operators.windows import sliding_counts
from eventlens.sources.tables import read_table


def channel_counts(events: DataFrame, size: str = "1 minute", slide: str = "5 seconds") -> DataFrame:
    """Events per channel and behaviour per sliding window: ``window_start, window_end, channel, behavior, events``."""
    counts = sliding_counts(events, ["channel", "behavior"], "ts", size, slide, "events")
    start = F.col("window_end") - F.expr(f"INTERVAL {duration_us(size)} MICROSECONDS")
    return counts.select(start.alias("window_start"), "window_end", "channel", "behavior", "events")


def channel_reach(events: DataFrame) -> DataFrame:
    """Events and distinct users per UTC day and channel: ``day, channel, events, users``."""
    return events.groupBy(utc_day("ts").alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))


def approximate_channel_reach(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct users per UTC day and channel: ``day, channel, users``."""
    return events.groupBy(utc_day("ts").alias("day"), "channel").agg(
        F.approx_count_distinct("user_id", rsd).alias("users"))


def channel_behavior_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Marketing events per channel and behaviour per 1 minute window sliding by 5 seconds."""
    return channel_counts(read_table(spark, folder, "market_events"))


def channel_unique_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct users per channel and UTC day."""
    return channel_reach(read_table(spark, folder, "market_events"))


def approx_channel_unique_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per channel and UTC day within a few percent."""
    return approximate_channel_reach(read_table(spark, folder, "market_events"))


_ME = "(SELECT user_id, behavior, channel, epoch_us(ts) AS us FROM market_events)"

CHANNEL_BEHAVIOR_COUNTS_SQL = f"""
WITH e AS (SELECT channel, behavior, (us // 5000000 + i) * 5000000 AS end_us FROM {_ME}, range(1, 13) r(i))
SELECT make_timestamp(end_us - 60000000) AS window_start, make_timestamp(end_us) AS window_end,
       channel, behavior, count(*) AS events
FROM e GROUP BY end_us, channel, behavior
"""

CHANNEL_UNIQUE_USERS_DAILY_SQL = f"""
SELECT CAST(make_timestamp(us) AS DATE) AS day, channel, count(*) AS events, count(DISTINCT user_id) AS users
FROM {_ME} GROUP BY ALL
"""
