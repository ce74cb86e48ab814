"""Order-payment analyses over ``order_events``: creates followed by a payment in
time, settled payment status, deadline alerts, latency quantiles and duplicate
deliveries.

Only ``event_type`` exactly ``'create'`` or ``'pay'`` counts; ``'cancel'``,
``'refund'`` and ``'PAY'`` are ignored.  The settled views use each order's
earliest create and earliest pay, so repeated deliveries change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import to_us, utc_day
from eventlens.operators.quantiles import exact_quantiles
from eventlens.operators.sequences import followed_by
from eventlens.session import run_dir
from eventlens.sources.sinks import routed
from eventlens.sources.tables import read_table

PAY_WITHIN = "15 minutes"
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def seconds_between(start: Column, end: Column) -> Column:
    return F.unix_seconds(end) - F.unix_seconds(start)


def payment_matches(events: DataFrame, within: str = PAY_WITHIN) -> DataFrame:
    """Every create row with the earliest pay of its order at or after it and less than ``within`` later.

    ``order_id, create_ts, pay_ts, elapsed_seconds, status`` with status
    ``paid`` or, without such a pay, ``timed_out`` (pay and seconds null).
    Several creates may share a pay; lone pays give nothing.
    """
    matched = followed_by(events, F.col("event_type") == "create", F.col("event_type") == "pay", "order_id", "ts", within)
    return matched.select(
        "order_id", F.col("start_ts").alias("create_ts"), F.col("end_ts").alias("pay_ts"),
        seconds_between(F.col("start_ts"), F.col("end_ts")).alias("elapsed_seconds"),
        F.when(F.col("end_ts").isNotNull(), F.lit("paid")).otherwise(F.lit("timed_out")).alias("status"))


def earliest_create_and_pay(events: DataFrame) -> DataFrame:
    """One row per order with a create or pay: ``order_id, create_ts, pay_ts`` (earliest of each)."""
    rows = events.filter(F.col("event_type").isin("create", "pay"))
    return rows.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("ts"))).alias("create_ts"),
        F.min(F.when(F.col("event_type") == "pay", F.col("ts"))).alias("pay_ts"))


def settle(firsts: DataFrame, paid_within_seconds: int = 900) -> DataFrame:
    """Status of ``order_id, create_ts, pay_ts`` rows: paid, paid_late, unpaid or pay_without_create."""
    elapsed = seconds_between(F.col("create_ts"), F.col("pay_ts"))
    status = (F.when(F.col("create_ts").isNull(), F.lit("pay_without_create"))
              .when(F.col("pay_ts").isNull(), F.lit("unpaid"))
              .when(F.abs(to_us("pay_ts") - to_us("create_ts")) <= paid_within_seconds * 1_000_000, F.lit("paid"))
              .otherwise(F.lit("paid_late")))
    return firsts.select("order_id", "create_ts", "pay_ts", elapsed.alias("elapsed_seconds"), status.alias("status"))


def payment_status(events: DataFrame) -> DataFrame:
    """Settled status of every order: ``order_id, create_ts, pay_ts, elapsed_seconds, status``."""
    return settle(earliest_create_and_pay(events))


def deadline_alerts(events: DataFrame, pay_wait_seconds: int = 900, create_wait_seconds: int = 300) -> DataFrame:
    """Alerts for creates without a pay in time and pays without a create in time.

    The earliest create ``c`` and pay ``p`` pair when ``c - create_wait <= p
    <= c + pay_wait``.  An unpaired ``c`` gives ``unpaid`` due at ``c +
    pay_wait``; an unpaired ``p`` gives ``pay_without_create`` due at ``p +
    create_wait``.  Columns: ``order_id, status, event_ts, deadline_ts``.
    """
    firsts = earliest_create_and_pay(events)
    c, p = F.col("create_ts"), F.col("pay_ts")
    paired = (c.isNotNull() & p.isNotNull()
              & (p >= c - F.expr(f"INTERVAL {create_wait_seconds} SECONDS"))
              & (p <= c + F.expr(f"INTERVAL {pay_wait_seconds} SECONDS")))
    alerts = F.array(
        F.when(c.isNotNull() & ~paired, F.struct(F.lit("unpaid").alias("status"), c.alias("event_ts"),
                                                 (c + F.expr(f"INTERVAL {pay_wait_seconds} SECONDS")).alias("deadline_ts"))),
        F.when(p.isNotNull() & ~paired, F.struct(F.lit("pay_without_create").alias("status"), p.alias("event_ts"),
                                                 (p + F.expr(f"INTERVAL {create_wait_seconds} SECONDS")).alias("deadline_ts"))))
    exploded = firsts.select("order_id", F.explode(F.filter(alerts, lambda a: a.isNotNull())).alias("a"))
    return exploded.select("order_id", "a.status", "a.event_ts", "a.deadline_ts")


def status_per_day(events: DataFrame) -> DataFrame:
    """Orders per settled status and UTC day of the order's first event: ``day, status, orders``."""
    settled = payment_status(events)
    day = utc_day(F.coalesce(F.col("create_ts"), F.col("pay_ts")))
    return settled.groupBy(day.alias("day"), "status").agg(F.count(F.lit(1)).alias("orders"))


def pay_latencies(events: DataFrame) -> DataFrame:
    """``day, elapsed`` for orders with both a create and a pay, by UTC day of the create."""
    firsts = earliest_create_and_pay(events).filter(F.col("create_ts").isNotNull() & F.col("pay_ts").isNotNull())
    return firsts.select(utc_day("create_ts").alias("day"),
                         seconds_between(F.col("create_ts"), F.col("pay_ts")).alias("elapsed"))


def latency_quantiles(events: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of create-to-pay seconds per UTC day."""
    return exact_quantiles(pay_latencies(events), ["day"], "elapsed", QUANTILES, count_col="orders").select(
        "day", "orders", *QUANTILES)


def approximate_latency_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """The same quantiles from Spark's approximate percentile (rank error about 1 / ``accuracy``)."""
    lat = pay_latencies(events)
    q = F.percentile_approx("elapsed", list(QUANTILES.values()), accuracy)
    out = lat.groupBy("day").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return out.select("day", "orders", *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(QUANTILES)])


def timeout_rates(events: DataFrame, within: str = PAY_WITHIN) -> DataFrame:
    """Per UTC day of creation: creates, those paid within ``within``, those timed out, and the timed-out share.

    Every create row counts, as in :func:`payment_matches`, so a create
    delivered twice counts twice.
    """
    matches = payment_matches(events, within)
    timed_out = F.col("status") == "timed_out"
    daily = matches.groupBy(utc_day("create_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("creates"), F.count(F.when(~timed_out, True)).alias("paid_in_time"),
        F.count(F.when(timed_out, True)).alias("timed_out"))
    return daily.withColumn("timed_out_share", F.col("timed_out") / F.col("creates"))


def collapse_copies(events: DataFrame) -> DataFrame:
    """One row per exactly repeated order event with the number of ``copies`` received (nulls equal)."""
    return events.groupBy("order_id", "event_type", "tx_id", "ts").agg(F.count(F.lit(1)).alias("copies"))


def order_paid_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Creates paid within 15 minutes, with the seconds taken."""
    return payment_matches(read_table(spark, folder, "order_events")).filter(F.col("status") == "paid")


def order_payment_timeouts(spark: SparkSession, folder: str) -> DataFrame:
    """Creates with no payment of the same order within 15 minutes (the timed-out side of the match)."""
    return payment_matches(read_table(spark, folder, "order_events")).filter(F.col("status") == "timed_out")


def order_pattern_timeouts(spark: SparkSession, folder: str) -> DataFrame:
    """Every create, paid within 15 minutes or timed out; the timed-out ones are written to an output of their own."""
    return routed(payment_matches(read_table(spark, folder, "order_events")), run_dir(spark, "order_pattern_timeouts"), "status")


def order_payment_status(spark: SparkSession, folder: str) -> DataFrame:
    """Settled payment status of every order; each status, such as ``unpaid``, is written to an output of its own for alerts."""
    return routed(payment_status(read_table(spark, folder, "order_events")), run_dir(spark, "order_payment_status"), "status")


def order_deadline_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Unpaid creates after 15 minutes and pays without a create after 5 minutes."""
    return deadline_alerts(read_table(spark, folder, "order_events"))


def order_status_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per settled status and UTC day."""
    return status_per_day(read_table(spark, folder, "order_events"))


def order_pay_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact create-to-pay latency quantiles per UTC day."""
    return latency_quantiles(read_table(spark, folder, "order_events"))


def approx_order_pay_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate create-to-pay latency quantiles per UTC day."""
    return approximate_latency_quantiles(read_table(spark, folder, "order_events"))


def order_timeout_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily creates, creates paid within 15 minutes, timeouts and the timed-out share."""
    return timeout_rates(read_table(spark, folder, "order_events"))


def order_events_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly repeated order events collapsed with their copy count."""
    return collapse_copies(read_table(spark, folder, "order_events"))


_OE = "(SELECT order_id, event_type, tx_id, epoch_us(ts) AS us FROM order_events)"
_FIRSTS = f"""(SELECT order_id, min(us) FILTER (WHERE event_type = 'create') AS c,
                      min(us) FILTER (WHERE event_type = 'pay') AS p
               FROM {_OE} WHERE event_type IN ('create', 'pay') GROUP BY order_id)"""
_SETTLED = f"""(SELECT order_id, c, p, (p - c) // 1000000 AS elapsed,
       CASE WHEN c IS NULL THEN 'pay_without_create' WHEN p IS NULL THEN 'unpaid'
            WHEN abs(p - c) <= 900000000 THEN 'paid' ELSE 'paid_late' END AS status FROM {_FIRSTS})"""
_MATCHES = f"""(SELECT cr.order_id, cr.us AS c,
       (SELECT min(pa.us) FROM {_OE} pa WHERE pa.order_id = cr.order_id AND pa.event_type = 'pay'
         AND pa.us >= cr.us AND pa.us < cr.us + 900000000) AS p
FROM {_OE} cr WHERE cr.event_type = 'create')"""

ORDER_PATTERN_TIMEOUTS_SQL = f"""
SELECT order_id, make_timestamp(c) AS create_ts, make_timestamp(p) AS pay_ts, (p - c) // 1000000 AS elapsed_seconds,
       CASE WHEN p IS NULL THEN 'timed_out' ELSE 'paid' END AS status FROM {_MATCHES}
"""

ORDER_TIMEOUT_RATE_DAILY_SQL = f"""
SELECT CAST(make_timestamp(c) AS DATE) AS day, count(*) AS creates, count(p) AS paid_in_time,
       count(*) - count(p) AS timed_out, (count(*) - count(p)) / count(*) AS timed_out_share
FROM {_MATCHES} GROUP BY 1
"""

ORDER_PAYMENT_TIMEOUTS_SQL = f"""
SELECT order_id, make_timestamp(c) AS create_ts, make_timestamp(p) AS pay_ts, (p - c) // 1000000 AS elapsed_seconds,
       'timed_out' AS status FROM {_MATCHES} WHERE p IS NULL
"""

ORDER_PAID_IN_TIME_SQL = f"""
SELECT order_id, make_timestamp(c) AS create_ts, make_timestamp(p) AS pay_ts, (p - c) // 1000000 AS elapsed_seconds,
       'paid' AS status FROM {_MATCHES} WHERE p IS NOT NULL
"""

ORDER_PAYMENT_STATUS_SQL = f"""
SELECT order_id, make_timestamp(c) AS create_ts, make_timestamp(p) AS pay_ts, elapsed AS elapsed_seconds, status
FROM {_SETTLED}
"""

ORDER_DEADLINE_ALERTS_SQL = f"""
WITH f AS (SELECT *, c IS NOT NULL AND p IS NOT NULL AND p >= c - 300000000 AND p <= c + 900000000 AS paired
           FROM {_FIRSTS})
SELECT order_id, 'unpaid' AS status, make_timestamp(c) AS event_ts, make_timestamp(c + 900000000) AS deadline_ts
FROM f WHERE c IS NOT NULL AND NOT paired
UNION ALL
SELECT order_id, 'pay_without_create', make_timestamp(p), make_timestamp(p + 300000000)
FROM f WHERE p IS NOT NULL AND NOT paired
"""

ORDER_STATUS_DAILY_SQL = f"""
SELECT CAST(make_timestamp(coalesce(c, p)) AS DATE) AS day, status, count(*) AS orders FROM {_SETTLED} GROUP BY ALL
"""

ORDER_PAY_LATENCY_QUANTILES_SQL = f"""
WITH l AS (SELECT CAST(make_timestamp(c) AS DATE) AS day, elapsed FROM {_SETTLED} WHERE c IS NOT NULL AND p IS NOT NULL),
r AS (SELECT day, elapsed, count(*) OVER (PARTITION BY day) AS n,
             row_number() OVER (PARTITION BY day ORDER BY elapsed) AS k FROM l)
SELECT day, max(n) AS orders,
       min(elapsed) FILTER (WHERE k * 100 >= 50 * n) AS p50_seconds,
       min(elapsed) FILTER (WHERE k * 100 >= 90 * n) AS p90_seconds,
       min(elapsed) FILTER (WHERE k * 100 >= 99 * n) AS p99_seconds
FROM r GROUP BY day
"""

ORDER_EVENTS_DEDUP_SQL = """
SELECT order_id, event_type, tx_id, ts, count(*) AS copies FROM order_events GROUP BY ALL
"""
