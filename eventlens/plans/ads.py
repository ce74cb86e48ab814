"""Ad-click analyses over ``ad_clicks``: clicks per province and ad over sliding
windows, daily click caps against click fraud, and daily reach.

Provinces are grouped exactly as stored (case, white space and ``_`` kept; the
empty string is a value).  A cap numbers the clicks of a province and ad (or a
user, province and ad) within a UTC day in time order: clicks below the
threshold pass, the one at it raises the alert, later ones are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import utc_day
from eventlens.operators.caps import tag_by_threshold, threshold_alerts
from eventlens.operators.joins import latest_before
from eventlens.operators.windows import sliding_counts
from eventlens.session import run_dir
from eventlens.sources.sinks import routed
from eventlens.sources.tables import read_table

PAIR = ["province", "ad_id"]


def clicks_by_province(clicks: DataFrame, size: str = "1 hour", slide: str = "5 seconds") -> DataFrame:
    """Clicks per province and ad per sliding window: ``window_end, province, ad_id, clicks``."""
    counts = sliding_counts(clicks, PAIR, "ts", size, slide, "clicks")
    return counts.select("window_end", "province", "ad_id", "clicks")


def clicks_by_city(clicks: DataFrame, size: str = "1 hour", slide: str = "5 seconds") -> DataFrame:
    """Clicks per province, city and ad per sliding window: ``window_end, province, city, ad_id, clicks``.

    The finer grain of :func:`clicks_by_province`; a missing or empty city is
    a group of its own, so the cities of a province add up to its count.
    """
    counts = sliding_counts(clicks, ["province", "city", "ad_id"], "ts", size, slide, "clicks")
    return counts.select("window_end", "province", "city", "ad_id", "clicks")


def blacklist_alerts(clicks: DataFrame, threshold: int = 100, keys: list[str] | None = None,
                     per_day: bool = True) -> DataFrame:
    """One alert per key (and UTC day) at its ``threshold``-th click: ``[day,] *keys, alert_ts``."""
    return threshold_alerts(clicks, keys or PAIR, "ts", threshold, per_day)


def capped_clicks(clicks: DataFrame, threshold: int = 100) -> DataFrame:
    """Every click with ``status`` ``pass``, ``alert`` or ``drop`` under the daily cap per province and ad."""
    return tag_by_threshold(clicks, PAIR, "ts", threshold, per_day=True)


def click_reach(clicks: DataFrame) -> DataFrame:
    """Clicks and distinct users per UTC day, province and ad: ``day, province, ad_id, clicks, users``."""
    return clicks.groupBy(utc_day("ts").alias("day"), *PAIR).agg(
        F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("users"))


def attribution(clicks: DataFrame, behavior: DataFrame, within: str = "24 hours") -> DataFrame:
    """What each ad sells: ``ad_id, clicks, purchases, buyers, conversion``.

    A purchase is credited to its user's last click, at most ``within`` before it; of several
    clicks at that time, to the smallest ``ad_id``. Purchases without such a click count nowhere.
    """
    purchases = behavior.filter(F.col("behavior") == "buy").select("user_id", "ts")
    credited = latest_before(purchases, clicks, "user_id", "ts", "ad_id", within, bucket="6 hours").filter("ad_id IS NOT NULL")
    sold = credited.groupBy("ad_id").agg(F.count(F.lit(1)).alias("purchases"), F.count_distinct("user_id").alias("buyers"))
    shown = clicks.groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    purchases, buyers = F.coalesce("purchases", F.lit(0)), F.coalesce("buyers", F.lit(0))
    return shown.join(sold, "ad_id", "left").select("ad_id", "clicks", purchases.alias("purchases"), buyers.alias("buyers"),
                                                    (purchases / F.col("clicks")).alias("conversion"))


def ad_clicks_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per province and ad per 1 hour window sliding by 5 seconds."""
    return clicks_by_province(read_table(spark, folder, "ad_clicks"))


def ad_clicks_by_city_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per province, city and ad per 1 hour window sliding by 5 seconds."""
    return clicks_by_city(read_table(spark, folder, "ad_clicks"))


def ad_blacklist_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert at the 100th click of a province and ad within a UTC day."""
    return blacklist_alerts(read_table(spark, folder, "ad_clicks"))


def ad_blacklist_alerts_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Alert at the 100th click of a province and ad over the whole input, with no daily reset."""
    return blacklist_alerts(read_table(spark, folder, "ad_clicks"), per_day=False)


def ad_user_blacklist_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert at a user's 100th click on one ad in one province within a UTC day."""
    return blacklist_alerts(read_table(spark, folder, "ad_clicks"), keys=["user_id", *PAIR])


def ad_clicks_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding-window clicks per province and ad after the daily cap; alert and dropped clicks are written to outputs of their own."""
    tagged = routed(capped_clicks(read_table(spark, folder, "ad_clicks")), run_dir(spark, "ad_clicks_filtered"), "status")
    return clicks_by_province(tagged.filter(F.col("status") == "pass"))


def ad_click_unique_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and distinct users per province, ad and UTC day."""
    return click_reach(read_table(spark, folder, "ad_clicks"))


def route_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Route each click to the output of its cap status and count what each output received."""
    clicks = capped_clicks(read_table(spark, folder, "ad_clicks"))
    return routed(clicks, run_dir(spark, "route_by_status"), "status").groupBy("status").agg(F.count(F.lit(1)).alias("clicks"))


_AC = "(SELECT user_id, ad_id, province, city, epoch_us(ts) AS us FROM ad_clicks)"
def ad_purchase_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases credited to the buyer's last ad click of the preceding 24 hours."""
    return attribution(read_table(spark, folder, "ad_clicks"), read_table(spark, folder, "user_behavior"))


_NUMBERED = f"""(SELECT *, CAST(make_timestamp(us) AS DATE) AS day,
       row_number() OVER (PARTITION BY province, ad_id, CAST(make_timestamp(us) AS DATE) ORDER BY us) AS n
FROM {_AC})"""


def _sliding_sql(source: str) -> str:
    return f"""
WITH e AS (SELECT province, ad_id, (us // 5000000 + i) * 5000000 AS end_us FROM {source}, range(1, 721) r(i))
SELECT make_timestamp(end_us) AS window_end, province, ad_id, count(*) AS clicks FROM e
GROUP BY end_us, province, ad_id
"""


AD_CLICKS_BY_PROVINCE_SQL = _sliding_sql(_AC)

AD_CLICKS_BY_CITY_SLIDING_SQL = f"""
WITH e AS (SELECT province, city, ad_id, (us // 5000000 + i) * 5000000 AS end_us FROM {_AC}, range(1, 721) r(i))
SELECT make_timestamp(end_us) AS window_end, province, city, ad_id, count(*) AS clicks FROM e
GROUP BY end_us, province, city, ad_id
"""

AD_CLICKS_FILTERED_SQL = _sliding_sql(f"(SELECT * FROM {_NUMBERED} WHERE n < 100)")

AD_BLACKLIST_ALERTS_SQL = f"""
SELECT day, province, ad_id, make_timestamp(us) AS alert_ts FROM {_NUMBERED} WHERE n = 100
"""

AD_BLACKLIST_ALERTS_REPLAY_SQL = f"""
SELECT province, ad_id, make_timestamp(us) AS alert_ts
FROM (SELECT *, row_number() OVER (PARTITION BY province, ad_id ORDER BY us) AS n FROM {_AC}) WHERE n = 100
"""

AD_USER_BLACKLIST_ALERTS_SQL = f"""
SELECT day, user_id, province, ad_id, make_timestamp(us) AS alert_ts
FROM (SELECT *, CAST(make_timestamp(us) AS DATE) AS day,
             row_number() OVER (PARTITION BY user_id, province, ad_id, CAST(make_timestamp(us) AS DATE)
                                ORDER BY us) AS n FROM {_AC}) WHERE n = 100
"""

AD_CLICK_UNIQUE_USERS_DAILY_SQL = f"""
SELECT CAST(make_timestamp(us) AS DATE) AS day, province, ad_id, count(*) AS clicks, count(DISTINCT user_id) AS users
FROM {_AC} GROUP BY ALL
"""

ROUTE_BY_STATUS_SQL = f"""
SELECT CASE WHEN n < 100 THEN 'pass' WHEN n = 100 THEN 'alert' ELSE 'drop' END AS status, count(*) AS clicks
FROM {_NUMBERED} GROUP BY ALL
"""

AD_PURCHASE_ATTRIBUTION_SQL = """
WITH c AS (SELECT user_id, ts, min(ad_id) AS ad_id FROM ad_clicks GROUP BY user_id, ts),
     b AS (SELECT user_id, ts FROM user_behavior WHERE behavior = 'buy'),
     p AS (SELECT b.user_id, c.ad_id FROM b ASOF JOIN c ON b.user_id = c.user_id AND b.ts >= c.ts
           WHERE epoch_us(b.ts) - epoch_us(c.ts) <= 86400000000),
     n AS (SELECT ad_id, count(*) AS clicks FROM ad_clicks GROUP BY ad_id),
     s AS (SELECT ad_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM p GROUP BY ad_id)
SELECT ad_id, clicks, coalesce(purchases, 0) AS purchases, coalesce(buyers, 0) AS buyers,
       coalesce(purchases, 0) / CAST(clicks AS DOUBLE) AS conversion
FROM n LEFT JOIN s USING (ad_id)
"""
