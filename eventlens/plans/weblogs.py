"""Web access-log analyses over raw ``access_lines``: ingestion, trending URLs and URL traffic.

Lines are parsed with :mod:`eventlens.sources.access_log`; analyses skip lines
that cannot be read, and the ingestion job quarantines them with a reason.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import utc_day
from eventlens.operators.sketches import frequent_items
from eventlens.operators.topn import top_counts, top_n
from eventlens.operators.windows import sliding_counts
from eventlens.session import run_dir
from eventlens.sources.access_log import REQUEST_COLUMNS, judge_access_lines, requests
from eventlens.sources.schemas import ACCESS_REQUESTS
from eventlens.sources.tables import read_table


def hot_urls(lines: DataFrame, size: str = "10 minutes", slide: str = "5 seconds", n: int = 3) -> DataFrame:
    """Most requested URLs per sliding window (every method counts): ``window_end, rank, url, clicks``."""
    counts = sliding_counts(requests(lines), ["url"], "ts", size, slide, "clicks")
    ranked = top_counts(counts, [], "clicks", "url", n, slide)
    return ranked.select("window_end", F.col("rank").cast("int"), "url", "clicks")


def hot_urls_by_host(lines: DataFrame, size: str = "10 minutes", slide: str = "5 seconds", n: int = 3) -> DataFrame:
    """Most requested URLs per serving host and sliding window: ``host, window_end, rank, url, clicks``.

    Ranking within each host keeps one busy host from hiding the others.  The
    counts share the change-point form of :func:`hot_urls`, so a host's quiet
    stretches produce no rows, and the top-n cut runs per task before the shuffle.
    """
    counts = sliding_counts(requests(lines), ["host", "url"], "ts", size, slide, "clicks")
    ranked = top_counts(counts, ["host"], "clicks", "url", n, slide)
    return ranked.select("host", "window_end", F.col("rank").cast("int"), "url", "clicks")


def url_traffic(lines: DataFrame) -> DataFrame:
    """Requests and distinct client addresses per UTC day and URL: ``day, url, hits, ips``."""
    return requests(lines).groupBy(utc_day("ts").alias("day"), "url").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("ips"))


def approximate_top_urls(lines: DataFrame, n: int = 10, epsilon: float = 0.001) -> DataFrame:
    """About the ``n`` most requested URLs per UTC day: ``day, rank, url, hits``.

    Counts come from mergeable frequent-item summaries, so ``hits``
    undercounts by at most ``epsilon`` times the day's lines while the shuffle
    stays bounded by the summary size, however many distinct URLs there are.
    """
    capacity = int(round(1 / epsilon))
    rows = requests(lines).select(utc_day("ts").alias("day"), "url")
    estimates = frequent_items(rows, ["day"], "url", capacity, "hits")
    ranked = top_n(estimates, ["day"], [F.col("hits").desc(), F.col("url").asc()], n)
    return ranked.select("day", F.col("rank").cast("int"), "url", "hits")


def write_requests(lines: DataFrame, output: str, part: str = "") -> None:
    """Write the requests of ``(host, line)`` rows to ``output/requests`` and unreadable lines to ``output/quarantine``.

    Each line is parsed once. ``part`` works as in :func:`eventlens.plans.landing.ingest_landing`.
    """
    judged = judge_access_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        judged.filter(F.col("reason") == "ok").select(*REQUEST_COLUMNS).write.mode("overwrite").parquet(f"{output}/requests/{part}")
        judged.filter(F.col("reason") != "ok").select("host", "line", "reason").write.mode("overwrite").parquet(f"{output}/quarantine/{part}")
    finally:
        judged.unpersist()


def requests_table(spark: SparkSession, output: str) -> DataFrame:
    """The requests that :func:`write_requests` wrote to ``output``, of all parts."""
    return spark.read.schema(ACCESS_REQUESTS).parquet(f"{output}/requests").select(*REQUEST_COLUMNS)


def ingest_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """The typed table of requests written from the access-log lines."""
    output = run_dir(spark, "ingest_access_log")
    write_requests(read_table(spark, folder, "access_lines"), output)
    return requests_table(spark, output)


def hot_urls_topn(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 requested URLs per 10 minute window sliding by 5 seconds."""
    return hot_urls(read_table(spark, folder, "access_lines"))


def hot_urls_topn_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Top 3 requested URLs per serving host and 10 minute window sliding by 5 seconds."""
    return hot_urls_by_host(read_table(spark, folder, "access_lines"))


def url_views_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and distinct addresses per URL and UTC day."""
    return url_traffic(read_table(spark, folder, "access_lines"))


def approx_hot_urls_daily(spark: SparkSession, folder: str) -> DataFrame:
    """About the 10 most requested URLs per UTC day, with bounded count error."""
    return approximate_top_urls(read_table(spark, folder, "access_lines"))


# --- reference SQL (DuckDB) -----------------------------------------------------------------

_TIME4 = "'[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}'"
_TIME2 = "'[0-9]{2}/[0-9]{2}/[0-9]{2}:[0-9]{2}:[0-9]{2}:[0-9]{2}'"

#: Access-log lines split into fields, with ``ok`` telling whether the line is readable.
ACCESS_REQUESTS_SQL = f"""
SELECT host, line, tok[1] AS ip, tok[2] AS user_id, tok[6] AS method, tok[7] AS url, n, ts,
       n >= 7 AND ts IS NOT NULL AS ok
FROM (SELECT host, line, tok, len(tok) AS n,
             CASE WHEN len(tok) >= 4 AND regexp_full_match(tok[4], {_TIME4})
                       THEN try_strptime(tok[4], '%d/%m/%Y:%H:%M:%S')
                  WHEN len(tok) >= 4 AND regexp_full_match(tok[4], {_TIME2})
                       THEN try_strptime(substr(tok[4], 1, 6) || '20' || substr(tok[4], 7), '%d/%m/%Y:%H:%M:%S')
             END AS ts
      FROM (SELECT host, line, string_split(line, ' ') AS tok FROM access_lines))
"""

INGEST_ACCESS_LOG_SQL = f"""
SELECT host, ip, user_id, ts, method, url FROM ({ACCESS_REQUESTS_SQL}) WHERE ok
"""

HOT_URLS_TOPN_SQL = f"""
WITH v AS (SELECT url, epoch_us(ts) AS us FROM ({ACCESS_REQUESTS_SQL}) WHERE ok),
e AS (SELECT url, (us // 5000000 + i) * 5000000 AS end_us FROM v, range(1, 121) r(i)),
c AS (SELECT end_us, url, count(*) AS clicks FROM e GROUP BY end_us, url),
r AS (SELECT *, row_number() OVER (PARTITION BY end_us ORDER BY clicks DESC, url) AS rnk FROM c)
SELECT make_timestamp(end_us) AS window_end, CAST(rnk AS INTEGER) AS rank, url, clicks FROM r WHERE rnk <= 3
"""

HOT_URLS_TOPN_BY_HOST_SQL = f"""
WITH v AS (SELECT host, url, epoch_us(ts) AS us FROM ({ACCESS_REQUESTS_SQL}) WHERE ok),
e AS (SELECT host, url, (us // 5000000 + i) * 5000000 AS end_us FROM v, range(1, 121) r(i)),
c AS (SELECT host, end_us, url, count(*) AS clicks FROM e GROUP BY host, end_us, url),
r AS (SELECT *, row_number() OVER (PARTITION BY host, end_us ORDER BY clicks DESC, url) AS rnk FROM c)
SELECT host, make_timestamp(end_us) AS window_end, CAST(rnk AS INTEGER) AS rank, url, clicks FROM r WHERE rnk <= 3
"""

URL_VIEWS_DAILY_SQL = f"""
SELECT CAST(ts AS DATE) AS day, url, count(*) AS hits, count(DISTINCT ip) AS ips
FROM ({ACCESS_REQUESTS_SQL}) WHERE ok GROUP BY ALL
"""
