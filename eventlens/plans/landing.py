"""Ingestion of the landing zone: raw comma-separated lines of five feeds into
typed tables, with a quarantine of rejected lines and a quality report.

See :mod:`eventlens.sources.landing` for the parsing rules, and
:mod:`eventlens.sources.text_files` for lines that arrive as text files.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import utc_day
from eventlens.session import run_dir
from eventlens.sources.landing import FEEDS, judge_all_feeds, judge_lines
from eventlens.sources.tables import read_table
from eventlens.sources.text_files import read_records

QUARANTINE = "quarantine"


def quality_report(landing: DataFrame) -> DataFrame:
    """Lines per feed and verdict: ``feed, reason, lines`` (``ok``, ``too_few_fields``, ``bad_number``)."""
    return judge_all_feeds(landing).groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("lines"))


def ingest_landing(landing: DataFrame, output: str, feeds: Collection[str] = tuple(FEEDS), part: str = "") -> None:
    """Write each feed's accepted rows to ``output/<feed>`` and all rejected lines to ``output/quarantine``.

    Lines are read once: the judged lines are kept (memory and disk, rebuilt
    from the source if an executor is lost) while the outputs are written.
    ``part`` names a partition folder, ``column=value``, that this load fills in every
    table. Loading a part again replaces it, so a repeated load changes nothing.
    Lines of unknown feeds are rejected as ``unknown_feed``.
    """
    judged = judge_all_feeds(landing).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name in feeds:
            rows = judge_lines(judged.filter((F.col("feed") == name) & (F.col("reason") == "ok")).select("line"), FEEDS[name])
            rows.select(*[n for n, _ in FEEDS[name].fields]).write.mode("overwrite").parquet(f"{output}/{name}/{part}")
        judged.filter(F.col("reason") != "ok").write.mode("overwrite").parquet(f"{output}/{QUARANTINE}/{part}")
    finally:
        judged.unpersist()


def typed_table(spark: SparkSession, output: str, feed: str) -> DataFrame:
    """The accepted rows of ``feed`` that :func:`ingest_landing` wrote to ``output``, of all parts."""
    return spark.read.schema(FEEDS[feed].schema).parquet(f"{output}/{feed}").select(*[name for name, _ in FEEDS[feed].fields])


def quarantine_table(spark: SparkSession, output: str) -> DataFrame:
    """The rejected lines that :func:`ingest_landing` wrote to ``output``: ``feed, line, reason``."""
    return spark.read.schema("feed string, line string, reason string").parquet(f"{output}/{QUARANTINE}").select("feed", "line", "reason")


def loaded_lines(spark: SparkSession, output: str) -> DataFrame:
    """Lines in the written tables per feed and reason: ``feed, reason, lines``."""
    counts = quarantine_table(spark, output).groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("lines"))
    for feed in FEEDS:
        accepted = typed_table(spark, output, feed).agg(F.count(F.lit(1)).alias("lines")).filter("lines > 0")
        counts = counts.unionByName(accepted.select(F.lit(feed).alias("feed"), F.lit("ok").alias("reason"), "lines"))
    return counts


def daily_figures(behavior: DataFrame, ad_clicks: DataFrame, logins: DataFrame, orders: DataFrame,
                  receipts: DataFrame) -> DataFrame:
    """One row per UTC day on which any feed has a row, with the shop's key figures; 0 where a feed has none.

    Rows count each time they occur; visitors and orders are distinct ids.
    """
    day = utc_day("ts").alias("day")

    def orders_with(event: str):
        return F.count_distinct(F.when(F.col("event_type") == event, F.col("order_id")))

    figures = {
        "page_views": (behavior, F.count_if(F.col("behavior") == "pv")),
        "visitors": (behavior, F.count_distinct("user_id")),
        "ad_clicks": (ad_clicks, F.count(F.lit(1))),
        "failed_logins": (logins, F.count_if(F.col("event_type") == "fail")),
        "orders_created": (orders, orders_with("create")),
        "orders_paid": (orders, orders_with("pay")),
        "receipts": (receipts, F.count(F.lit(1))),
    }
    daily = None
    for table in (behavior, ad_clicks, logins, orders, receipts):
        counted = table.groupBy(day).agg(*[figure.alias(name) for name, (source, figure) in figures.items() if source is table])
        daily = counted if daily is None else daily.unionByName(counted, allowMissingColumns=True)
    # At most five rows per day are left, one of each feed.
    return daily.groupBy("day").agg(*[F.coalesce(F.max(name), F.lit(0)).alias(name) for name in figures])


def daily_summary_of_files(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """:func:`daily_figures` of the text files in ``inbox/feed=<feed>``.

    The files are first loaded into typed tables and a quarantine under ``output``.
    """
    ingest_landing(read_records(spark, inbox), output)
    return daily_figures(*[typed_table(spark, output, feed) for feed in ("user_behavior", "ad_click", "login", "order", "receipt")])


def _feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    output = run_dir(spark, f"ingest_{feed}")
    ingest_landing(read_table(spark, folder, "landing_lines").filter(F.col("feed") == feed), output, [feed])
    return typed_table(spark, output, feed)


def ingest_user_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """The typed table of user behaviour written from the landing lines."""
    return _feed(spark, folder, "user_behavior")


def ingest_ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """The typed table of ad clicks written from the landing lines."""
    return _feed(spark, folder, "ad_click")


def ingest_logins(spark: SparkSession, folder: str) -> DataFrame:
    """The typed table of sign-ins written from the landing lines."""
    return _feed(spark, folder, "login")


def ingest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The typed table of order events written from the landing lines; empty transaction ids become null."""
    return _feed(spark, folder, "order")


def ingest_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """The typed table of receipts written from the landing lines; empty transaction ids become null."""
    return _feed(spark, folder, "receipt")


def landing_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine left by loading all feeds: rejected lines with their reason."""
    output = run_dir(spark, "landing_quarantine")
    ingest_landing(read_table(spark, folder, "landing_lines"), output)
    return quarantine_table(spark, output)


def landing_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and rejected landing lines per feed and reason."""
    return quality_report(read_table(spark, folder, "landing_lines"))


# --- reference SQL (DuckDB) -----------------------------------------------------------------

def _int_ok(index: int, kind: str) -> str:
    field = f"f[{index + 1}]"
    cast = "INTEGER" if kind == "int" else "BIGINT"
    check = f"(regexp_full_match({field}, '[+-]?[0-9]+') AND try_cast({field} AS {cast}) IS NOT NULL)"
    if kind == "epoch":
        check = f"({check} AND abs(try_cast({field} AS BIGINT)) <= 9223372036854)"
    return check


def _reason_sql(feed: str) -> str:
    fields = FEEDS[feed].fields
    checks = " AND ".join(_int_ok(i, k) for i, (_, k) in enumerate(fields) if k in ("bigint", "int", "epoch"))
    return (f"CASE WHEN len(f) < {len(fields)} THEN 'too_few_fields' WHEN NOT ({checks}) THEN 'bad_number' "
            f"ELSE 'ok' END")


_JUDGED = ("(SELECT feed, line, CASE "
           + " ".join(f"WHEN feed = '{name}' THEN {_reason_sql(name)}" for name in FEEDS)
           + " ELSE 'unknown_feed' END AS reason, f FROM (SELECT feed, line, string_split(line, ',') AS f "
           "FROM landing_lines))")

LANDING_QUALITY_REPORT_SQL = f"SELECT feed, reason, count(*) AS lines FROM {_JUDGED} GROUP BY ALL"

LANDING_QUARANTINE_SQL = f"SELECT feed, line, reason FROM {_JUDGED} WHERE reason <> 'ok'"


def _ingest_sql(feed: str, columns: str) -> str:
    return f"SELECT {columns} FROM {_JUDGED} WHERE feed = '{feed}' AND reason = 'ok'"


_TS = "make_timestamp(CAST(f[{i}] AS BIGINT) * 1000000) AS ts"
INGEST_USER_BEHAVIOR_SQL = _ingest_sql(
    "user_behavior", "CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id, "
    "CAST(f[3] AS INTEGER) AS category_id, f[4] AS behavior, " + _TS.format(i=5))
INGEST_AD_CLICKS_SQL = _ingest_sql(
    "ad_click", "CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS ad_id, f[3] AS province, f[4] AS city, "
    + _TS.format(i=5))
INGEST_LOGINS_SQL = _ingest_sql(
    "login", "CAST(f[1] AS BIGINT) AS user_id, f[2] AS ip, f[3] AS event_type, " + _TS.format(i=4))
INGEST_ORDERS_SQL = _ingest_sql(
    "order", "CAST(f[1] AS BIGINT) AS order_id, f[2] AS event_type, nullif(f[3], '') AS tx_id, " + _TS.format(i=4))
INGEST_RECEIPTS_SQL = _ingest_sql(
    "receipt", "nullif(f[1], '') AS tx_id, f[2] AS pay_channel, " + _TS.format(i=3))
