"""Payment reconciliation between ``order_events`` and provider ``receipts``.

Transaction ids compare exactly (case and white space matter).  Order rows
without a transaction id (creates carry an empty one) are dropped before any
shuffle, so the empty id never becomes one huge join key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import duration_us, from_us, to_us, utc_day
from eventlens.operators.joins import interval_join, match_once
from eventlens.operators.quantiles import exact_quantiles
from eventlens.sources.tables import read_table


def order_side(events: DataFrame) -> DataFrame:
    """Order rows carrying a transaction id."""
    return events.filter(F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))


def receipts_within(events: DataFrame, receipts: DataFrame, before: int = 300, after: int = 300) -> DataFrame:
    """Every order row and receipt of the same transaction with the receipt from ``before`` s before to ``after`` s after.

    Columns: ``tx_id, order_id, event_type, order_ts, pay_channel, receipt_ts``.
    """
    left = order_side(events).select("tx_id", "order_id", "event_type", F.col("ts").alias("order_ts"))
    right = receipts.filter(F.col("tx_id").isNotNull()).select(
        "tx_id", "pay_channel", F.col("ts").alias("receipt_ts"))
    joined = interval_join(left, right, "tx_id", "order_ts", "receipt_ts", -before * 1_000_000, after * 1_000_000)
    return joined.select("tx_id", "order_id", "event_type", "order_ts", "pay_channel", "receipt_ts")


def both_sides(events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Order rows and receipts with a transaction id, as ``tx_id, ts, side``."""
    orders = order_side(events).select("tx_id", "ts", F.lit("order").alias("side"))
    return orders.unionByName(order_side(receipts).select("tx_id", "ts", F.lit("receipt").alias("side")))


def reconcile(events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Match-once reconciliation per transaction at any distance in time: ``tx_id, matched_ts``.

    Both sides are merged in time order (order rows before receipts on a tie);
    an arrival consumes the other side's pending marker or sets its own.
    """
    rank = F.when(F.col("side") == "order", F.lit(0)).otherwise(F.lit(1))
    return match_once(both_sides(events, receipts), "tx_id", "ts", "side", rank)


def reconcile_within(events: DataFrame, receipts: DataFrame, retention: str = "1 hour") -> DataFrame:
    """The same reconciliation with markers that expire: one row per marker, ``matched`` or ``expired``.

    A marker set more than ``retention`` before a row is gone when that row is looked
    at; rows of its own side leave it as it is. Each transaction's rows are read in
    time order with only its pending marker kept, however many there are.
    """
    rows = both_sides(events, receipts).select("tx_id", "side", to_us("ts").alias("us"))
    markers = (rows.repartition("tx_id").sortWithinPartitions("tx_id", "us", "side")
               .mapInArrow(_markers(duration_us(retention)), "tx_id string, side string, pending_us long, matched_us long"))
    return markers.select(
        "tx_id", "side", from_us(F.col("pending_us")).alias("pending_ts"),
        F.when(F.col("matched_us").isNull(), F.lit("expired")).otherwise(F.lit("matched")).alias("status"),
        from_us(F.col("matched_us")).alias("matched_ts"))


def _markers(kept: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From rows ``tx_id, side, us`` in this order of transaction and time to their markers."""
    names = ["tx_id", "side", "pending_us", "matched_us"]
    types = [pa.string(), pa.string(), pa.int64(), pa.int64()]

    def table(markers: list[tuple]) -> pa.RecordBatch:
        columns = zip(*markers, strict=True) if markers else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = None
        for batch in batches:
            done = []
            for tx_id, side, us in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if pending and (tx_id != pending[0] or us - pending[2] > kept):
                    done.append((*pending, None))
                    pending = None
                if pending is None:
                    pending = (tx_id, side, us)
                elif side != pending[1]:
                    done.append((*pending, us))
                    pending = None
            yield table(done)
        if pending:
            yield table([(*pending, None)])
    return run


def unmatched(events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Order rows whose transaction has no receipt, and receipts with no order row, at any distance in time.

    Columns: ``side, tx_id, ts, order_id, pay_channel``; repeated rows repeat.
    """
    orders = order_side(events)
    with_id = receipts.filter(F.col("tx_id").isNotNull())
    lone_orders = orders.join(with_id.select("tx_id").distinct(), "tx_id", "left_anti")
    lone_receipts = with_id.join(orders.select("tx_id").distinct(), "tx_id", "left_anti")
    return (lone_orders.select(F.lit("order").alias("side"), "tx_id", "ts", "order_id",
                               F.lit(None).cast("string").alias("pay_channel"))
            .unionByName(lone_receipts.select(F.lit("receipt").alias("side"), "tx_id", "ts",
                                              F.lit(None).cast("bigint").alias("order_id"), "pay_channel")))


def receipt_delays(events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per UTC day of payment and channel: matched transactions, median and maximum receipt delay in seconds.

    A transaction pairs its earliest pay with its earliest receipt (the
    receipt's channel breaks ties: smallest first, nulls last).
    """
    pays = (order_side(events).filter(F.col("event_type") == "pay")
            .groupBy("tx_id").agg(F.min("ts").alias("pay_ts")))
    first_receipt = receipts.groupBy("tx_id").agg(
        F.min(F.struct(F.col("ts"), F.col("pay_channel").isNull().alias("_null"), F.col("pay_channel"))).alias("_r"))
    pairs = pays.join(first_receipt, "tx_id").select(
        utc_day("pay_ts").alias("day"), F.col("_r.pay_channel").alias("pay_channel"),
        (F.unix_seconds(F.col("_r.ts")) - F.unix_seconds(F.col("pay_ts"))).alias("delay"))
    q = exact_quantiles(pairs, ["day", "pay_channel"], "delay", {"median_delay": 0.5, "max_delay": 1.0},
                        count_col="transactions")
    return q.select("day", "pay_channel", "transactions", "median_delay", "max_delay")


def channel_days(receipts: DataFrame) -> DataFrame:
    """Receipts and distinct transactions per UTC day and channel: ``day, pay_channel, receipts, transactions``."""
    return receipts.groupBy(utc_day("ts").alias("day"), "pay_channel").agg(
        F.count(F.lit(1)).alias("receipts"), F.count_distinct("tx_id").alias("transactions"))


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "order_events"), read_table(spark, folder, "receipts")


def settlement_ledger(events: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per order: ``order_id, create_ts, pay_ts, receipt_ts, pay_channel, cancel_ts, refund_ts``.

    Each time is the earliest of its kind. A receipt belongs to every order that paid with its
    transaction id, so receipts are first cut to the earliest one per transaction, and orders are
    kept one row per transaction until the join is done. Of several receipts at that time, the
    first channel in order counts, null last.
    """
    kinds = {"create_ts": "create", "pay_ts": "pay", "cancel_ts": "cancel", "refund_ts": "refund"}
    paid_with = F.when((F.col("event_type") == "pay") & (F.col("tx_id") != ""), F.col("tx_id"))
    orders = events.groupBy("order_id", paid_with.alias("tx_id")).agg(
        *[F.min(F.when(F.col("event_type") == kind, F.col("ts"))).alias(name) for name, kind in kinds.items()])
    settled = receipts.groupBy("tx_id").agg(F.min(F.struct("ts", F.col("pay_channel").isNull(), "pay_channel")).alias("receipt"))
    # Rows without a transaction match nothing; a second key keeps them from meeting in one task.
    apart = F.when(F.col("tx_id").isNull(), F.col("order_id")).otherwise(F.lit(-1))
    joined = orders.withColumn("apart", apart).join(settled.withColumn("apart", F.lit(-1).cast("bigint")), ["tx_id", "apart"], "left")
    ledger = joined.groupBy("order_id").agg(*[F.min(name).alias(name) for name in kinds], F.min("receipt").alias("receipt"))
    return ledger.select("order_id", "create_ts", "pay_ts", F.col("receipt.ts").alias("receipt_ts"), "receipt.pay_channel", "cancel_ts", "refund_ts")


def payment_receipt_interval_join(spark: SparkSession, folder: str) -> DataFrame:
    """Order events and receipts of the same transaction within plus or minus 5 minutes."""
    return receipts_within(*_tables(spark, folder))


def payment_receipt_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Match-once reconciliation of order-side and receipt-side transactions."""
    return reconcile(*_tables(spark, folder))


def payment_receipt_reconcile_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and receipts matched once, with pending markers that expire after an hour."""
    return reconcile_within(read_table(spark, folder, "order_events"), read_table(spark, folder, "receipts"))


def payment_receipt_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Order-side transactions without a receipt and receipts without an order."""
    return unmatched(*_tables(spark, folder))


def receipt_delay_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt delay after payment per channel and UTC day."""
    return receipt_delays(*_tables(spark, folder))


def payment_channel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts and distinct transactions per channel and UTC day."""
    return channel_days(read_table(spark, folder, "receipts"))


_O = "(SELECT order_id, event_type, tx_id, epoch_us(ts) AS us FROM order_events WHERE tx_id IS NOT NULL AND tx_id <> '')"
_R = "(SELECT tx_id, pay_channel, epoch_us(ts) AS us FROM receipts WHERE tx_id IS NOT NULL)"

def order_settlement_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every order from creation to money received, with its cancellation and refund."""
    return settlement_ledger(read_table(spark, folder, "order_events"), read_table(spark, folder, "receipts"))


PAYMENT_RECEIPT_INTERVAL_JOIN_SQL = f"""
SELECT o.tx_id, o.order_id, o.event_type, make_timestamp(o.us) AS order_ts, r.pay_channel, make_timestamp(r.us) AS receipt_ts
FROM {_O} o JOIN {_R} r ON o.tx_id = r.tx_id AND r.us BETWEEN o.us - 300000000 AND o.us + 300000000
"""

PAYMENT_RECEIPT_UNMATCHED_SQL = f"""
SELECT 'order' AS side, tx_id, make_timestamp(us) AS ts, order_id, CAST(NULL AS VARCHAR) AS pay_channel
FROM {_O} o WHERE NOT EXISTS (SELECT 1 FROM {_R} r WHERE r.tx_id = o.tx_id)
UNION ALL
SELECT 'receipt', tx_id, make_timestamp(us), CAST(NULL AS BIGINT), pay_channel
FROM {_R} r WHERE NOT EXISTS (SELECT 1 FROM {_O} o WHERE o.tx_id = r.tx_id)
"""

RECEIPT_DELAY_BY_CHANNEL_SQL = f"""
WITH p AS (SELECT tx_id, min(us) AS pay_us FROM {_O} WHERE event_type = 'pay' GROUP BY tx_id),
r AS (SELECT tx_id, us, pay_channel, row_number() OVER (PARTITION BY tx_id ORDER BY us, pay_channel NULLS LAST) AS k
      FROM {_R}),
d AS (SELECT CAST(make_timestamp(p.pay_us) AS DATE) AS day, r.pay_channel, (r.us - p.pay_us) // 1000000 AS delay
      FROM p JOIN r ON p.tx_id = r.tx_id AND r.k = 1),
x AS (SELECT *, count(*) OVER (PARTITION BY day, pay_channel) AS n,
             row_number() OVER (PARTITION BY day, pay_channel ORDER BY delay) AS j FROM d)
SELECT day, pay_channel, max(n) AS transactions, min(delay) FILTER (WHERE j * 2 >= n) AS median_delay,
       max(delay) AS max_delay
FROM x GROUP BY day, pay_channel
"""

PAYMENT_CHANNEL_DAILY_SQL = """
SELECT CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, pay_channel, count(*) AS receipts,
       count(DISTINCT tx_id) AS transactions
FROM receipts GROUP BY ALL
"""

ORDER_SETTLEMENT_LEDGER_SQL = """
WITH o AS (SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS create_ts, min(ts) FILTER (WHERE event_type = 'pay') AS pay_ts,
                  min(ts) FILTER (WHERE event_type = 'cancel') AS cancel_ts, min(ts) FILTER (WHERE event_type = 'refund') AS refund_ts
           FROM order_events GROUP BY order_id),
     t AS (SELECT DISTINCT order_id, tx_id FROM order_events WHERE event_type = 'pay' AND tx_id <> ''),
     r AS (SELECT order_id, ts AS receipt_ts, pay_channel FROM t JOIN receipts USING (tx_id)
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, pay_channel NULLS LAST) = 1)
SELECT order_id, create_ts, pay_ts, receipt_ts, pay_channel, cancel_ts, refund_ts FROM o LEFT JOIN r USING (order_id)
"""
