"""Streaming analyses and their replay jobs.

Each ``*_stream`` function turns streaming DataFrames into a streaming result
and works on any source (Kafka, files, a table).  Each ``stream_*(spark,
folder)`` job replays the tables in ``folder`` through it with
:class:`eventlens.streaming.replay.Replay` until the input is drained and every
window and deadline has fired, then returns what the sink holds.  Read as one
micro-batch, or in files that follow each other in time, a replay gives exactly the
batch result of the same analysis.  Jobs pass further arguments on to the
replay: ``run_folder`` to stop and resume a job, ``files_per_batch`` to bound its micro-batches.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from eventlens.functions.time import DAY_US, duration_us, epoch_floor, from_us, to_us
from eventlens.functions.visitors import visitor_offset
from eventlens.operators.topn import top_counts
from eventlens.plans.upserts import RunningVisitors, merge_firsts, order_statuses, order_table
from eventlens.sources.access_log import judge_access_lines, REQUEST_COLUMNS
from eventlens.sources.schemas import TABLES
from eventlens.streaming import processors as P
from eventlens.streaming.replay import END_OF_INPUT_US, Replay, batch_writer, read_batches

EVENT_TIME = GroupStateTimeout.EventTimeTimeout
ORDER_RETENTION = "1 day"
HOUR_US = duration_us("1 hour")
#: Columns of the tables that hold click counts as runs of windows.
CLICK_RUNS = ["province", "ad_id", "first_end_us", "last_end_us", "count"]


def _window_bounds(size: str) -> list:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def _read(replay: Replay, name: str, schema: T.StructType, columns: list[str]) -> DataFrame:
    return replay.spark.read.schema(schema).parquet(replay.path(name)).select(*columns)


# --- windowed counts on built-in state ------------------------------------------------------

def page_views_stream(behavior: DataFrame, delay: str = "1 millisecond") -> DataFrame:
    views = behavior.withWatermark("ts", delay).filter(F.col("behavior") == "pv")
    counts = views.groupBy(F.window("ts", "1 hour")).agg(F.count(F.lit(1)).alias("page_views"))
    return counts.select(*_window_bounds("1 hour"), "page_views")


def _per_hour(behavior: DataFrame, delay: str) -> DataFrame:
    return behavior.withWatermark("ts", delay).select("user_id", "ts", to_us("ts").alias("_us"),
                                                      epoch_floor(to_us("ts"), HOUR_US).alias("start_us"))


def unique_visitors_stream(behavior: DataFrame, delay: str = "1 millisecond") -> DataFrame:
    """Exact visitors per hour once it closes, counted in parts: each user belongs to one part of an hour.

    All parts of an hour leave in one micro-batch, where :func:`visitors_per_hour` adds them up.
    """
    rows = _per_hour(behavior, delay).select("start_us", "_us", "ts", F.coalesce("user_id", F.lit(0)).alias("user_id"),
                                             F.col("user_id").isNull().alias("anonymous"))
    return _per_group(rows, ["user_id"], P.distinct_visitors(HOUR_US), P.VISITORS_OUTPUT)


def visitors_per_hour(parts: DataFrame) -> DataFrame:
    """``foreachBatch`` transform adding up the parts of :func:`unique_visitors_stream`."""
    hours = parts.groupBy("start_us").agg(F.sum("visitors").alias("visitors"))
    return hours.select(from_us(F.col("start_us")).alias("window_start"), from_us(F.col("start_us") + HOUR_US).alias("window_end"), "visitors")


def new_visitors_stream(behavior: DataFrame, delay: str = "1 millisecond") -> DataFrame:
    """A row as soon as a (hour, bitmap offset) pair is first seen."""
    rows = _per_hour(behavior, delay).withColumn("offset", visitor_offset("user_id"))
    first = _per_group(rows, ["start_us", "offset"], P.first_visits(HOUR_US), P.VISIT_OUTPUT)
    return first.select(from_us(F.col("start_us") + HOUR_US).alias("window_end"), "offset", "user_id", from_us(F.col("_us")).alias("first_ts"))


#: Up to this many windows per row, Spark's own windowed aggregation is used for sliding counts.
NATIVE_WINDOWS_PER_ROW = 24


def sliding_counts_stream(rows: DataFrame, keys: list[str], size: str, slide: str, delay: str,
                          native_windows_per_row: int = NATIVE_WINDOWS_PER_ROW) -> DataFrame:
    """Rows per key and sliding window, one row per window once the watermark passes its end.

    Spark's own sliding-window aggregation keeps a state row per key and
    window, ``size / slide`` of them per row (720 for 1 hour sliding by 5
    seconds).  That is cheap when a row falls in few windows, so up to
    ``native_windows_per_row`` it is used as it is.  Beyond that, a key's
    state is its count per slide-sized pane over the last ``size``, and
    window counts are computed from those panes when the windows close; this
    costs some work in Python per active key and micro-batch instead of state that
    grows with the overlap.  Output: ``*keys, window_end, count``.
    """
    if duration_us(size) // duration_us(slide) <= native_windows_per_row:
        counts = rows.withWatermark("ts", delay).groupBy(F.window("ts", size, slide), *keys).agg(F.count(F.lit(1)).alias("count"))
        return counts.select(*keys, F.col("window.end").alias("window_end"), "count")
    return each_window(sliding_runs_stream(rows, keys, size, slide, delay), keys, slide)


def sliding_runs_stream(rows: DataFrame, keys: list[str], size: str, slide: str, delay: str, top: int | None = None) -> DataFrame:
    """Runs of successive sliding windows in which a key has the same count: ``*keys, first_end_us, last_end_us, count``.

    With ``top``, only those that may be among the ``top`` highest counts of a window.
    """
    marked = rows.withWatermark("ts", delay)
    fields = [marked.schema[k] for k in keys]
    whole = [f.name for f in fields if isinstance(f.dataType, T.IntegralType)]
    return _per_group(_with_us(marked, *keys), keys, P.sliding_counts(duration_us(size), duration_us(slide), keys, whole, top),
                      P.sliding_output(fields))


def each_window(runs: DataFrame, keys: list[str], slide: str) -> DataFrame:
    """A row per window of ``runs``: ``*keys, window_end, count``."""
    ends = F.explode(F.sequence("first_end_us", "last_end_us", F.lit(duration_us(slide))))
    return runs.select(*keys, ends.alias("_end"), "count").select(*keys, from_us(F.col("_end")).alias("window_end"), "count")


def channel_counts_stream(events: DataFrame, delay: str = "1 millisecond") -> DataFrame:
    counts = sliding_counts_stream(events, ["channel", "behavior"], "1 minute", "5 seconds", delay)
    start = F.col("window_end") - F.expr(f"INTERVAL {duration_us('1 minute')} MICROSECONDS")
    return counts.select(start.alias("window_start"), "window_end", "channel", "behavior",
                         F.col("count").alias("events"))


def clicks_by_province_stream(clicks: DataFrame, delay: str = "1 millisecond") -> DataFrame:
    return _clicks_per_window(click_runs_stream(clicks, delay))


def click_runs_stream(clicks: DataFrame, delay: str = "1 millisecond") -> DataFrame:
    """The counts of :func:`clicks_by_province_stream` as runs of windows, which take far less room in a table."""
    return sliding_runs_stream(clicks, ["province", "ad_id"], "1 hour", "5 seconds", delay)


def _clicks_per_window(runs: DataFrame) -> DataFrame:
    counts = each_window(runs, ["province", "ad_id"], "5 seconds")
    return counts.select("window_end", "province", "ad_id", F.col("count").alias("clicks"))


#: Ranks of the top lists.
TOP = 3


def top_per_window(key: str, slide: str, n: int = TOP):
    """``foreachBatch`` transform ranking a micro-batch of closed windows, given as runs (all rows of a window arrive together)."""
    def transform(runs: DataFrame) -> DataFrame:
        counts = each_window(runs, [key], slide).withColumnRenamed("count", "clicks")
        ranked = top_counts(counts, [], "clicks", key, n, slide)
        return ranked.select("window_end", F.col("rank").cast("int"), key, "clicks")
    return transform


# --- keyed state processors -----------------------------------------------------------------

def _with_us(df: DataFrame, *columns: str) -> DataFrame:
    """``columns`` plus the event time as microseconds; ``ts`` stays so the state operator sees the watermark."""
    return df.select(*columns, "ts", to_us("ts").alias("_us"))


def _per_key(rows: DataFrame, keys: list[str], process, output: T.StructType, mode: str = "append") -> DataFrame:
    """The output of the keyed state processor ``process``, which sees the columns of ``rows`` other than ``ts``."""
    columns = [c for c in rows.columns if c not in (*keys, "ts")]
    grouped = rows.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(P.KEY_GROUPS))).groupBy("_group")
    return grouped.applyInPandasWithState(P.by_hash(process, keys, columns, output), output, P.GROUP_STATE, mode, EVENT_TIME)


def _per_group(rows: DataFrame, keys: list[str], process, output: T.StructType) -> DataFrame:
    """The output of ``process``, which sees all keys of a group together."""
    grouped = rows.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(P.TABLE_GROUPS))).groupBy("_group")
    return grouped.applyInPandasWithState(P.by_table(process), output, P.GROUP_STATE, "append", EVENT_TIME)


def login_failures_stream(logins: DataFrame, delay: str = "10 seconds", max_gap: str = "5 seconds") -> DataFrame:
    rows = _with_us(logins.withWatermark("ts", delay), "user_id", "event_type", "ip")
    pairs = _per_group(rows, ["user_id"], P.adjacent_failures(duration_us(max_gap), False, True), P.PAIR_OUTPUT)
    return _pairs_out(pairs)


def login_fail_repeated_stream(logins: DataFrame, delay: str = "10 seconds", max_gap: str = "2 seconds") -> DataFrame:
    failures = logins.withWatermark("ts", delay).filter(F.col("event_type") == "fail")
    rows = _with_us(failures, "user_id", "event_type", "ip")
    pairs = _per_group(rows, ["user_id"], P.adjacent_failures(duration_us(max_gap), True, False), P.PAIR_OUTPUT)
    return _pairs_out(pairs)


def _pairs_out(pairs: DataFrame) -> DataFrame:
    return pairs.select("user_id", from_us(F.col("first_us")).alias("first_ts"), "first_ip",
                        from_us(F.col("second_us")).alias("second_ts"), "second_ip")


def _create_or_pay(events: DataFrame, delay: str) -> DataFrame:
    return _with_us(events.withWatermark("ts", delay).filter(F.col("event_type").isin("create", "pay")),
                    "order_id", "event_type")


def paid_in_time_stream(events: DataFrame, delay: str = "1 millisecond", within: str = "15 minutes") -> DataFrame:
    matched = _per_key(_create_or_pay(events, delay), ["order_id"], P.paid_in_time(duration_us(within)), P.FOLLOW_OUTPUT)
    paid = F.col("pay_us").isNotNull()
    return matched.select(
        "order_id", from_us(F.col("create_us")).alias("create_ts"), from_us(F.col("pay_us")).alias("pay_ts"),
        ((F.col("pay_us") - F.col("create_us")) / 1_000_000).cast("bigint").alias("elapsed_seconds"),
        F.when(paid, F.lit("paid")).otherwise(F.lit("timed_out")).alias("status"))


def order_deadlines_stream(events: DataFrame, delay: str = "1 millisecond", pay_wait: str = "15 minutes",
                           create_wait: str = "5 minutes", retention: str = ORDER_RETENTION) -> DataFrame:
    fire = P.payment_deadlines(duration_us(pay_wait), duration_us(create_wait), duration_us(retention))
    alerts = _per_key(_create_or_pay(events, delay), ["order_id"], fire, P.DEADLINE_OUTPUT)
    return alerts.select("order_id", "status", from_us(F.col("event_us")).alias("event_ts"),
                         from_us(F.col("deadline_us")).alias("deadline_ts"))


def order_status_stream(events: DataFrame, delay: str = "1 millisecond", retention: str = ORDER_RETENTION) -> DataFrame:
    """Updates of each order's earliest create and pay (update mode)."""
    firsts = _per_key(_create_or_pay(events, delay), ["order_id"], P.earliest_events(duration_us(retention)),
                      P.STATUS_OUTPUT, "update")
    return firsts.select("order_id", from_us(F.col("create_us")).alias("create_ts"),
                         from_us(F.col("pay_us")).alias("pay_ts"))


def receipt_join_stream(events: DataFrame, receipts: DataFrame, delay: str = "1 millisecond",
                        within: str = "5 minutes") -> DataFrame:
    """Stream-stream interval join; each side's rows are evicted once the other side's watermark passes their range."""
    seconds = duration_us(within) // 1_000_000
    o = (events.withWatermark("ts", delay).filter(F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
         .select("tx_id", "order_id", "event_type", F.col("ts").alias("order_ts")))
    r = (receipts.withWatermark("ts", delay).filter(F.col("tx_id").isNotNull())
         .select(F.col("tx_id").alias("r_tx_id"), "pay_channel", F.col("ts").alias("receipt_ts")))
    cond = F.expr(f"tx_id = r_tx_id AND receipt_ts >= order_ts - INTERVAL {seconds} SECONDS "
                  f"AND receipt_ts <= order_ts + INTERVAL {seconds} SECONDS")
    return o.join(r, cond, "inner").select("tx_id", "order_id", "event_type", "order_ts", "pay_channel", "receipt_ts")


def reconcile_stream(events: DataFrame, receipts: DataFrame, delay: str = "1 millisecond",
                     retention: str | None = None) -> DataFrame:
    o = events.filter(F.col("tx_id").isNotNull() & (F.col("tx_id") != "")).select("tx_id", "ts", F.lit(0).alias("side"))
    r = receipts.filter(F.col("tx_id").isNotNull() & (F.col("tx_id") != "")).select("tx_id", "ts", F.lit(1).alias("side"))
    rows = _with_us(o.unionByName(r).withWatermark("ts", delay), "tx_id", "side")
    matches = _per_key(rows, ["tx_id"], P.match_once(duration_us(retention) if retention else None), P.MATCH_OUTPUT)
    return matches.select("tx_id", from_us(F.col("matched_us")).alias("matched_ts"))


def _cap_keys(clicks: DataFrame, delay: str) -> DataFrame:
    rows = clicks.withWatermark("ts", delay)
    us = to_us("ts")
    return rows.select("province", "ad_id", ((us - F.pmod(us, F.lit(DAY_US))) / F.lit(DAY_US)).cast("bigint")
                       .alias("day_index"), "user_id", "city", "ts", us.alias("_us"))


def blacklist_stream(clicks: DataFrame, delay: str = "1 millisecond", threshold: int = 100) -> DataFrame:
    alerts = _per_group(_cap_keys(clicks, delay), ["province", "ad_id", "day_index"], P.daily_cap(threshold, "alerts"),
                       P.ALERT_OUTPUT)
    return alerts.select(F.date_from_unix_date(F.col("day_index").cast("int")).alias("day"), "province", "ad_id",
                         from_us(F.col("alert_us")).alias("alert_ts"))


def capped_clicks_stream(clicks: DataFrame, delay: str = "1 millisecond", threshold: int = 100) -> DataFrame:
    """Every click tagged ``pass``, ``alert`` or ``drop``, released in event-time order per province, ad and day."""
    tagged = _per_group(_cap_keys(clicks, delay), ["province", "ad_id", "day_index"], P.daily_cap(threshold, "clicks"),
                       P.TAGGED_OUTPUT)
    return tagged.select("user_id", "ad_id", "province", "city", from_us(F.col("_us")).alias("ts"), "status")


# --- replay jobs ----------------------------------------------------------------------------

def _single(spark: SparkSession, folder: str, job: str, table: str, build, columns: list[str],
            replay_options: dict) -> DataFrame:
    replay = Replay(spark, job, **replay_options)
    result = build(replay.source(folder, table))
    replay.to_files(result, "result")
    return _read(replay, "result", result.schema, columns)


def _ranked(spark: SparkSession, folder: str, job: str, table: str, rows_of, key: str, size: str, slide: str,
            delay: str, replay_options: dict) -> DataFrame:
    replay = Replay(spark, job, **replay_options)
    runs = sliding_runs_stream(rows_of(replay.source(folder, table)), [key], size, slide, delay, TOP)
    out = replay.path("result")
    write = batch_writer(out, top_per_window(key, slide))

    def rank(batch: DataFrame, batch_id: int) -> None:
        # The ranking reads the runs twice, and the stream's state must change only once.
        batch.persist(StorageLevel.DISK_ONLY)
        try:
            write(batch, batch_id)
        finally:
            batch.unpersist()

    replay.to_batches(runs, "result", rank)
    return read_batches(spark, out, ["window_end", "rank", key, "clicks"])


def stream_page_views(spark: SparkSession, folder: str, **replay_options) -> DataFrame:
    """Hourly page views, one row per hour as it closes."""
    return _single(spark, folder, "stream_page_views", "user_behavior", page_views_stream,
                   ["window_start", "window_end", "page_views"], replay_options)


def stream_unique_visitors(spark: SparkSession, folder: str, **replay_options) -> DataFrame:
    """Exact distinct visitors per hour."""
    replay = Replay(spark, "stream_unique_visitors", **replay_options)
    parts, out = unique_visitors_stream(replay.source(folder, "user_behavior")), replay.path("result")
    replay.to_batches(parts, "result", batch_writer(out, visitors_per_hour))
    return read_batches(spark, out, ["window_start", "window_end", "visitors"])


def stream_visitors_running(spark: SparkSession, folder: str, **replay_options) -> DataFrame:
    """Bitmap visitors per hour in a result table that is right after every micro-batch, while the hour is still open.

    Rows count however late they come, as the table keeps each hour's bitmap.
    """
    replay = Replay(spark, "stream_visitors_running", **replay_options)
    table = RunningVisitors(spark, replay.path("table"))
    replay.to_batches(replay.source(folder, "user_behavior", end_of_input=False), "visitors", lambda batch, _: table.add(batch))
    return table.read()


def stream_new_visitors(spark: SparkSession, folder: str, **replay_options) -> DataFrame:
    """Feed of new visitors: a row when a user first sets a bitmap offset within an hour."""
    return _single(spark, folder, "stream_new_visitors", "user_behavior", new_visitors_stream,
                   ["window_end", "offset", "user_id", "first_ts"], replay_options)


def stream_channel_counts(spark: SparkSession, folder: str, **replay_options) -> DataFrame:
    """Marketing events per channel and behaviour per 1 minute window sliding by 5 seconds."""
    return _single(spark, folder, "stream_channel_counts", "market_events", channel_counts_stream,
                   ["window_start", "window_end", "channel", "behavior", "events"], replay_options)


def stream_ad_clicks_by_province(spark: SparkSession, folder: str, **replay_options) -> DataFrame:
    """Ad clicks per province and ad per 1 hour window sliding by 5 seconds."""
    runs = _single(spark, folder, "stream_ad_clicks_by_province", "ad_clicks", click_runs_stream, CLICK_RUNS, replay_options)
    return _clicks_per_window(runs)


def stream_hot_items(spark: SparkSession, folder: str, **replay_options) -> DataFrame:
    """Top 3 viewed items per 1 hour window sliding by 5 minutes, as each window closes."""
    return _ranked(spark, folder, "stream_hot_items", "user_behavior",
                   lambda b: b.filter(F.col("behavior") == "pv"), "item_id", "1 hour", "5 minutes", "1 millisecond",
                   replay_options)


def stream_hot_urls(spark: SparkSession, folder: str, **replay_options) -> DataFrame:
    """Top 3 URLs per 10 minute window sliding by 5 seconds from raw log lines, 1 minute of disorder tolerated."""
    def requests_of(lines: DataFrame) -> DataFrame:
        return judge_access_lines(lines).filter(F.col("reason") == "ok").select("url", "ts")
    return _ranked(spark, folder, "stream_hot_urls", "access_lines", requests_of, "url", "10 minutes", "5 seconds",
                   "1 minute", replay_options)


def stream_login_failures(spark: SparkSession, folder: str, **replay_options) -> DataFrame:
    """Adjacent failed sign-ins less than 5 seconds apart, 10 seconds of disorder tolerated."""
    return _single(spark, folder, "stream_login_failures", "logins", login_failures_stream,
                   ["user_id", "first_ts", "first_ip", "second_ts", "second_ip"], replay_options)


def stream_login_fail_repeated(spark: SparkSession, folder: str, **replay_options) -> DataFrame:
    """A failed sign-in at most 2 seconds after the user's previous failure."""
    return _single(spark, folder, "stream_login_fail_repeated", "logins", login_fail_repeated_stream,
                   ["user_id", "first_ts", "first_ip", "second_ts", "second_ip"], replay_options)


def stream_order_paid_in_time(spark: SparkSession, folder: str, **replay_options) -> DataFrame:
    """Creates matched with a pay within 15 minutes, timeouts emitted as the 15 minutes pass."""
    return _single(spark, folder, "stream_order_paid_in_time", "order_events", paid_in_time_stream,
                   ["order_id", "create_ts", "pay_ts", "elapsed_seconds", "status"], replay_options)


def stream_order_deadlines(spark: SparkSession, folder: str, **replay_options) -> DataFrame:
    """Unpaid creates after 15 minutes and pays without a create after 5 minutes, fired in event time."""
    return _single(spark, folder, "stream_order_deadlines", "order_events", order_deadlines_stream,
                   ["order_id", "status", "event_ts", "deadline_ts"], replay_options)


def stream_order_status(spark: SparkSession, folder: str, **replay_options) -> DataFrame:
    """Per-order payment status kept in a table keyed by order id, updated as events arrive."""
    replay = Replay(spark, "stream_order_status", **replay_options)
    table = order_table(spark, replay.path("orders"))
    updates = order_status_stream(replay.source(folder, "order_events"))
    replay.to_batches(updates, "orders", lambda batch, _: merge_firsts(batch, table), mode="update")
    return order_statuses(table)


def stream_payment_receipt_join(spark: SparkSession, folder: str, **replay_options) -> DataFrame:
    """Order events and receipts of the same transaction within plus or minus 5 minutes."""
    replay = Replay(spark, "stream_payment_receipt_join", **replay_options)
    result = receipt_join_stream(replay.source(folder, "order_events"), replay.source(folder, "receipts"))
    replay.to_files(result, "result")
    return _read(replay, "result", result.schema,
                 ["tx_id", "order_id", "event_type", "order_ts", "pay_channel", "receipt_ts"])


def stream_payment_reconcile(spark: SparkSession, folder: str, **replay_options) -> DataFrame:
    """Match-once reconciliation of order-side and receipt-side transactions."""
    replay = Replay(spark, "stream_payment_reconcile", **replay_options)
    result = reconcile_stream(replay.source(folder, "order_events"), replay.source(folder, "receipts"))
    replay.to_files(result, "result")
    return _read(replay, "result", result.schema, ["tx_id", "matched_ts"])


def stream_ad_blacklist(spark: SparkSession, folder: str, **replay_options) -> DataFrame:
    """Alert when a province and ad reaches 100 clicks in a UTC day; counters cleared after the day."""
    return _single(spark, folder, "stream_ad_blacklist", "ad_clicks", blacklist_stream,
                   ["day", "province", "ad_id", "alert_ts"], replay_options)


def stream_ad_clicks_filtered(spark: SparkSession, folder: str, **replay_options) -> DataFrame:
    """Daily-capped clicks counted per 1 hour window sliding by 5 seconds.

    Two queries: the first tags every click under the cap and writes it to a
    folder partitioned by status (alert and drop are the side outputs); the
    second reads the passed clicks from that folder as a stream and counts them.
    """
    replay = Replay(spark, "stream_ad_clicks_filtered", **replay_options)
    tagged = capped_clicks_stream(replay.source(folder, "ad_clicks"))
    replay.to_files(tagged, "tagged", partition_by=["status"])
    schema = T.StructType([*TABLES["ad_clicks"].fields, T.StructField("status", T.StringType())])
    passed = spark.readStream.schema(schema).parquet(replay.path("tagged")).filter(F.col("status") == "pass")
    runs = click_runs_stream(passed.drop("status"))
    replay.to_files(runs, "result")
    return _clicks_per_window(_read(replay, "result", runs.schema, CLICK_RUNS))


def stream_access_log_ingest(spark: SparkSession, folder: str, **replay_options) -> DataFrame:
    """Parse arriving access-log lines into a typed table and a quarantine, batch by batch."""
    replay = Replay(spark, "stream_access_log_ingest", **replay_options)
    typed, quarantine = replay.path("requests"), replay.path("quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = judge_access_lines(batch)
        judged.filter(F.col("reason") == "ok").select(*REQUEST_COLUMNS) \
            .write.mode("overwrite").parquet(f"{typed}/batch_id={batch_id}")
        judged.filter(F.col("reason") != "ok").select("host", "line", "reason") \
            .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")

    replay.to_batches(replay.source(folder, "access_lines", end_of_input=False), "ingest", handle)
    return read_batches(spark, typed, REQUEST_COLUMNS)
