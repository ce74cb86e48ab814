"""Sign-in analyses over ``logins``: quick repeated failures per account and failures per address.

A failure is ``event_type`` equal to ``'fail'`` exactly; ``'FAIL'``,
``'locked'``, successes and nulls are other events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import utc_day
from eventlens.operators.sequences import adjacent_pairs
from eventlens.sources.tables import read_table


def is_failure() -> F.Column:
    return F.coalesce(F.col("event_type") == "fail", F.lit(False))


def consecutive_failures(logins: DataFrame, max_gap: str = "5 seconds") -> DataFrame:
    """Two directly adjacent sign-ins of a user, both failures, less than ``max_gap`` apart.

    Each user's rows are ordered by time, then event type and address (nulls
    first); any other event between two failures breaks the pair, and three
    quick failures give two overlapping pairs.
    """
    return adjacent_pairs(logins, "user_id", "ts", [F.col("event_type"), F.col("ip")], max_gap,
                          inclusive=False, carry=["ip"], is_first=is_failure(), is_second=is_failure())


def repeated_failures(logins: DataFrame, max_gap: str = "2 seconds") -> DataFrame:
    """Each failure at most ``max_gap`` after the user's previous failure, successes ignored."""
    failures = logins.filter(is_failure())
    return adjacent_pairs(failures, "user_id", "ts", [F.col("ip")], max_gap, inclusive=True, carry=["ip"])


def failures_by_address(logins: DataFrame) -> DataFrame:
    """Failures per client address and UTC day with accounts targeted and first and last time."""
    failures = logins.filter(is_failure() & F.col("ip").isNotNull())
    return failures.groupBy("ip", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("user_id").alias("users"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def failure_alerts_by_user(logins: DataFrame, max_gap: str = "5 seconds") -> DataFrame:
    """Per user and UTC day of the second failure: consecutive-failure alerts and the first and last alert time."""
    pairs = consecutive_failures(logins, max_gap)
    return pairs.groupBy("user_id", utc_day("second_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"), F.min("second_ts").alias("first_alert_ts"),
        F.max("second_ts").alias("last_alert_ts"))


def login_fail_consecutive(spark: SparkSession, folder: str) -> DataFrame:
    """Adjacent failed sign-ins of a user less than 5 seconds apart."""
    return consecutive_failures(read_table(spark, folder, "logins"))


def login_fail_repeated(spark: SparkSession, folder: str) -> DataFrame:
    """Failed sign-ins at most 2 seconds after the user's previous failure."""
    return repeated_failures(read_table(spark, folder, "logins"))


def login_fail_by_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Failed sign-ins per address and UTC day."""
    return failures_by_address(read_table(spark, folder, "logins"))


def login_fail_alerts_by_user_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily digest of consecutive-failure alerts per account."""
    return failure_alerts_by_user(read_table(spark, folder, "logins"))


_LG = "(SELECT user_id, ip, event_type, epoch_us(ts) AS us FROM logins)"

LOGIN_FAIL_CONSECUTIVE_SQL = f"""
SELECT user_id, make_timestamp(p_us) AS first_ts, p_ip AS first_ip, make_timestamp(us) AS second_ts, ip AS second_ip
FROM (SELECT *, lag(us) OVER w AS p_us, lag(ip) OVER w AS p_ip, lag(event_type) OVER w AS p_type FROM {_LG}
      WINDOW w AS (PARTITION BY user_id ORDER BY us, event_type ASC NULLS FIRST, ip ASC NULLS FIRST))
WHERE event_type = 'fail' AND p_type = 'fail' AND us - p_us < 5000000
"""

LOGIN_FAIL_REPEATED_SQL = f"""
SELECT user_id, make_timestamp(p_us) AS first_ts, p_ip AS first_ip, make_timestamp(us) AS second_ts, ip AS second_ip
FROM (SELECT *, lag(us) OVER w AS p_us, lag(ip) OVER w AS p_ip FROM {_LG} WHERE event_type = 'fail'
      WINDOW w AS (PARTITION BY user_id ORDER BY us, ip ASC NULLS FIRST))
WHERE p_us IS NOT NULL AND us - p_us <= 2000000
"""

LOGIN_FAIL_BY_IP_SQL = f"""
SELECT ip, CAST(make_timestamp(us) AS DATE) AS day, count(*) AS failures, count(DISTINCT user_id) AS users,
       make_timestamp(min(us)) AS first_ts, make_timestamp(max(us)) AS last_ts
FROM {_LG} WHERE event_type = 'fail' AND ip IS NOT NULL GROUP BY ALL
"""

LOGIN_FAIL_ALERTS_BY_USER_DAILY_SQL = f"""
SELECT user_id, CAST(second_ts AS DATE) AS day, count(*) AS alerts, min(second_ts) AS first_alert_ts,
       max(second_ts) AS last_alert_ts
FROM ({LOGIN_FAIL_CONSECUTIVE_SQL}) GROUP BY ALL
"""
