"""Rendered reports and written outputs: the text top-n report per window and the
day-partitioned page-view table that is written and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import utc_day
from eventlens.plans.storefront import hot_items, page_views
from eventlens.session import run_dir
from eventlens.sources.sinks import overwrite_partitions, read_folder
from eventlens.sources.tables import read_table


def utc_text(ts: F.Column) -> F.Column:
    """``yyyy-MM-dd HH:mm:ss`` of a timestamp in UTC, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")


def render_top_items(top: DataFrame) -> DataFrame:
    """One text report per window from ``window_end, rank, item_id, clicks`` rows.

    The report is a header ``window end: <UTC time>`` and one line per rank,
    ``No<rank>: item=<item_id> views=<clicks>``, joined by newlines.
    """
    lines = F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "item_id", "clicks"))),
        lambda r: F.format_string("No%d: item=%d views=%d", r["rank"], r["item_id"], r["clicks"]))
    per_window = top.groupBy("window_end").agg(lines.alias("_lines"))
    header = F.concat(F.lit("window end: "), utc_text(F.col("window_end")))
    return per_window.select("window_end", F.array_join(F.concat(F.array(header), F.col("_lines")), "\n").alias("report"))


def write_page_views(views: DataFrame, path: str) -> None:
    """Write hourly page views under ``path/day=<UTC date>``; a rerun replaces the days it writes."""
    overwrite_partitions(views.withColumn("day", utc_day("window_start")), path, ["day"])


def read_page_views(spark: SparkSession, path: str) -> DataFrame:
    return read_folder(spark, path).select("window_start", "window_end", "page_views")


def topn_report(spark: SparkSession, folder: str) -> DataFrame:
    """Text report of the top 3 viewed items of each 1 hour window sliding by 5 minutes."""
    return render_top_items(hot_items(read_table(spark, folder, "user_behavior")))


def sink_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly page views written to a day-partitioned folder (twice, as a rerun would) and read back."""
    path = f"{run_dir(spark, 'sink_roundtrip')}/page_views_hourly"
    views = page_views(read_table(spark, folder, "user_behavior"))
    write_page_views(views, path)
    write_page_views(views, path)
    return read_page_views(spark, path)


TOPN_REPORT_SQL = """
WITH v AS (SELECT item_id, epoch_us(ts) AS us FROM user_behavior WHERE behavior = 'pv'),
e AS (SELECT item_id, (us // 300000000 + i) * 300000000 AS end_us FROM v, range(1, 13) r(i)),
c AS (SELECT end_us, item_id, count(*) AS clicks FROM e GROUP BY end_us, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY end_us ORDER BY clicks DESC, item_id) AS rnk FROM c)
SELECT make_timestamp(end_us) AS window_end,
       'window end: ' || strftime(make_timestamp(end_us), '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('No' || rnk || ': item=' || item_id || ' views=' || clicks, chr(10) ORDER BY rnk) AS report
FROM r WHERE rnk <= 3 GROUP BY end_us
"""

SINK_ROUNDTRIP_SQL = """
SELECT make_timestamp(h) AS window_start, make_timestamp(h + 3600000000) AS window_end, count(*) AS page_views
FROM (SELECT epoch_us(ts) - epoch_us(ts) % 3600000000 AS h FROM user_behavior WHERE behavior = 'pv') GROUP BY h
"""
