"""Queries whose results SQL cannot state exactly, checked against exact answers or a brute-force walk.

Approximate queries are held to their error bounds against exact DuckDB
answers; reconciliation is compared with a plain Python walk over the rows;
streaming replays are compared with their table counterparts.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from eventlens.functions.visitors import BITMAP_BITS, visitor_offset
from eventlens.functions.time import to_us
from eventlens.plans import marketing, orders, payments, storefront, weblogs
from eventlens.sources.tables import read_table
from eventlens.streaming import analyses as streams

from tests.oracle import connect, rows

FOLDERS = ["small", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def _within(got: int, exact: int, fraction: float) -> bool:
    return abs(got - exact) <= fraction * exact


def test_approx_unique_visitors_hourly_within_5_percent(spark, folder):
    exact = dict(connect(folder).execute(
        "SELECT time_bucket(INTERVAL 1 HOUR, ts), count(DISTINCT user_id) FROM user_behavior GROUP BY 1").fetchall())
    got = rows(storefront.approx_unique_visitors_hourly(spark, folder))
    assert {r["window_start"].replace(tzinfo=None) for r in got} == {k.replace(tzinfo=None) for k in exact}
    exact = {k.replace(tzinfo=None): v for k, v in exact.items()}
    for r in got:
        assert _within(r["visitors"], exact[r["window_start"].replace(tzinfo=None)], 0.05), r


def test_approx_channel_unique_users_within_5_percent(spark, folder):
    exact = {(d, c): n for d, c, n in connect(folder).execute(
        "SELECT CAST(ts AS DATE), channel, count(DISTINCT user_id) FROM market_events GROUP BY ALL").fetchall()}
    got = rows(marketing.approx_channel_unique_users(spark, folder))
    assert {(r["day"], r["channel"]) for r in got} == set(exact)
    for r in got:
        assert _within(r["users"], exact[(r["day"], r["channel"])], 0.05), r


def test_approx_hot_urls_daily_count_bounds(spark, folder):
    parsed = rows(weblogs.ingest_access_log(spark, folder).selectExpr("CAST(ts AS DATE) AS day", "url"))
    counts = defaultdict(Counter)
    for r in parsed:
        counts[r["day"]][r["url"]] += 1
    got = defaultdict(list)
    for r in rows(weblogs.approx_hot_urls_daily(spark, folder)):
        got[r["day"]].append(r)
    assert set(got) == set(counts)
    for day, c in counts.items():
        n = sum(c.values())
        listed = sorted(got[day], key=lambda r: r["rank"])
        assert [r["rank"] for r in listed] == list(range(1, len(listed) + 1))
        assert len(listed) == min(10, len(c))
        for r in listed:
            assert abs(r["hits"] - c[r["url"]]) <= 0.001 * n, (day, r)
        ordered = sorted(c.values(), reverse=True)
        c10 = ordered[9] if len(ordered) >= 10 else 0
        urls = {r["url"] for r in listed}
        for url, hits in c.items():
            if hits > c10 + 0.002 * n:
                assert url in urls, (day, url)


def test_approx_latency_quantiles_rank_error(spark, folder):
    exact = rows(orders.pay_latencies(read_table(spark, folder, "order_events")))
    by_day = defaultdict(list)
    for r in exact:
        by_day[r["day"]].append(r["elapsed"])
    got = {r["day"]: r for r in rows(orders.approx_order_pay_latency_quantiles(spark, folder))}
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        assert got[day]["orders"] == n
        for name, q in (("p50_seconds", 0.5), ("p90_seconds", 0.9), ("p99_seconds", 0.99)):
            lo = values[max(1, math.ceil((q - 0.01) * n)) - 1]
            hi = values[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= got[day][name] <= hi, (day, name)


def _reconcile_walk(folder):
    con = connect(folder)
    events = con.execute("""
        SELECT tx_id, epoch_us(ts), 0 FROM order_events WHERE tx_id IS NOT NULL AND tx_id <> ''
        UNION ALL SELECT tx_id, epoch_us(ts), 1 FROM receipts WHERE tx_id IS NOT NULL AND tx_id <> ''""").fetchall()
    by_tx = defaultdict(list)
    for tx, us, side in events:
        by_tx[tx].append((us, side))
    out = Counter()
    for tx, items in by_tx.items():
        pending = [False, False]
        for us, side in sorted(items):
            if pending[1 - side]:
                pending[1 - side] = False
                out[(tx, us)] += 1
            else:
                pending[side] = True
    return out


def _matches(df):
    return Counter((r["tx_id"], r["us"]) for r in rows(df.select("tx_id", to_us("matched_ts").alias("us"))))


def test_payment_receipt_reconcile_equals_walk(spark, folder):
    df = payments.payment_receipt_reconcile(spark, folder)
    assert df.columns == ["tx_id", "matched_ts"]
    assert _matches(df) == _reconcile_walk(folder)


def test_stream_payment_reconcile_equals_walk(spark, small):
    df = streams.stream_payment_reconcile(spark, small)
    assert df.columns == ["tx_id", "matched_ts"]
    assert _matches(df) == _reconcile_walk(small)


def test_stream_new_visitors_one_row_per_hour_and_offset(spark, small):
    got = streams.stream_new_visitors(spark, small)
    assert got.columns == ["window_end", "offset", "user_id", "first_ts"]
    feed = storefront.new_visitor_feed(spark, small).select("window_end", visitor_offset("user_id").alias("offset"))
    assert got.select("window_end", "offset").exceptAll(feed).count() == 0
    assert feed.exceptAll(got.select("window_end", "offset")).count() == 0
    # Each row carries a real row of that hour whose user sets that offset.
    behavior = spark.read.parquet(f"{small}/user_behavior.parquet")
    joined = got.join(behavior, (got.user_id == behavior.user_id) & (got.first_ts == behavior.ts), "left_semi")
    assert joined.count() == got.count()
    assert got.filter(visitor_offset("user_id") != got["offset"]).count() == 0
    assert got.filter("first_ts >= window_end OR first_ts < window_end - INTERVAL 1 HOUR").count() == 0


def test_visitor_offset_closed_form_equals_fold(spark):
    ids = [0, 1, 9, 10, 42, 999_999_999, 2**31, 2**62, 2**63 - 1, -1, -5, -10, -(2**62), -(2**63), None]
    df = spark.createDataFrame([(i,) for i in ids], "user_id long")
    got = rows(df.select(visitor_offset("user_id").alias("a")))
    for r, uid in zip(got, ids):
        if uid is None:
            assert r["a"] is None
            continue
        h = 0
        for ch in str(uid):
            h = (h * 10 + ord(ch)) % (1 << BITMAP_BITS)
        assert r["a"] == h, uid
