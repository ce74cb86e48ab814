"""Operators on small hand-built rows, each checked against a brute-force Python version.

Rows include the awkward cases: null keys, exactly repeated rows, rows tied in
time, rows on window and bucket boundaries, and keys far more active than the rest.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.time import DAY_US, duration_us
from eventlens.operators.caps import tag_by_threshold, threshold_alerts
from eventlens.operators.distinct import first_per_group
from eventlens.operators.joins import interval_join, match_once
from eventlens.operators.quantiles import exact_quantiles
from eventlens.operators.sequences import adjacent_pairs, followed_by
from eventlens.operators.sketches import frequent_items
from eventlens.operators.topn import top_n
from eventlens.operators.windows import sliding_counts, sliding_window_copies, tumbling_counts
from eventlens.plans.orders import settle
from eventlens.streaming.processors import window_ends

from tests.oracle import rows

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 5, 4, 0, 0, 0, tzinfo=UTC)
SECOND = 1_000_000


def at(us: int) -> dt.datetime:
    return T0 + dt.timedelta(microseconds=us)


def us_of(ts: dt.datetime) -> int:
    return (ts - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(microseconds=1)


def keyed_events(spark, data):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("ts", T.TimestampType())])
    return spark.createDataFrame([(k, at(u)) for k, u in data], schema)


def sample_events(seed: int = 7, n: int = 400):
    rnd = random.Random(seed)
    data = []
    for _ in range(n):
        # "hot" holds about a third of the rows; None is a null key.
        k = rnd.choice(["hot", "hot", "a", "b", "c", None])
        data.append((k, rnd.randrange(0, 3 * 3600) * SECOND + rnd.choice([0, 0, 1, 999_999])))
    data += [("a", 0), ("a", 0), ("b", 300 * SECOND), ("b", 300 * SECOND - 1), ("c", DAY_US - 1), ("c", DAY_US)]
    return data


def test_sliding_counts_equal_window_copies(spark):
    data = sample_events()
    df = keyed_events(spark, data)
    got = sliding_counts(df, ["k"], size="10 minutes", slide="5 seconds", count_col="n", chunk="30 minutes")
    copies = sliding_window_copies(df, "ts", "10 minutes", "5 seconds")
    want = copies.groupBy("k", "window_end").agg(F.count(F.lit(1)).alias("n"))
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_sliding_counts_brute_force(spark):
    data = sample_events(seed=3, n=150)
    size, slide = duration_us("1 hour"), duration_us("5 minutes")
    want = Counter()
    for k, u in data:
        # Window ends e with e - size <= u < e, e a multiple of the slide (T0 is a multiple of it).
        first_end = (u // slide + 1) * slide
        for e in range(first_end, u + size + 1, slide):
            if e - size <= u < e:
                want[(k, us_of(T0) + e)] += 1
    got = rows(sliding_counts(keyed_events(spark, data), ["k"], size="1 hour", slide="5 minutes", count_col="n"))
    assert Counter({(r["k"], us_of(r["window_end"])): r["n"] for r in got}) == want


def test_tumbling_counts_bounds(spark):
    df = keyed_events(spark, [("a", 0), ("a", 3600 * SECOND - 1), ("a", 3600 * SECOND), (None, 5)])
    got = {(r["k"], r["window_start"], r["window_end"]): r["count"] for r in rows(tumbling_counts(df, ["k"]))}
    hour = dt.timedelta(hours=1)
    assert got == {("a", T0, T0 + hour): 2, ("a", T0 + hour, T0 + 2 * hour): 1, (None, T0, T0 + hour): 1}


def test_top_n_keeps_n_per_group(spark):
    df = spark.createDataFrame([("g", "x", 5), ("g", "y", 5), ("g", "z", 4), ("g", "w", 9), ("h", "x", 1)],
                               "g string, item string, c long")
    got = rows(top_n(df, ["g"], [F.col("c").desc(), F.col("item").asc()], 2))
    assert sorted((r["g"], r["rank"], r["item"]) for r in got) == [("g", 1, "w"), ("g", 2, "x"), ("h", 1, "x")]


def _tag_brute_force(data, threshold):
    """Numbers each key's rows of a day in time order; ties in time may take any order among themselves."""
    by_key = defaultdict(list)
    for k, u in data:
        by_key[(k, u // DAY_US)].append(u)
    status = Counter()
    for key, times in by_key.items():
        for i, u in enumerate(sorted(times), start=1):
            status[(key[0], u, "pass" if i < threshold else "alert" if i == threshold else "drop")] += 1
    return status


def test_tag_by_threshold_with_ties_at_the_cut(spark):
    # Key "t": rows 2 and 3 share one time and straddle the cut of 3.
    data = [("t", 1), ("t", 5), ("t", 5), ("t", 5), ("t", 9), ("u", 1), ("u", 2), (None, 3), (None, 3), (None, 3),
            ("t", DAY_US + 1), ("t", DAY_US + 2), ("t", DAY_US + 3)]
    got = rows(tag_by_threshold(keyed_events(spark, data), ["k"], threshold=3))
    assert Counter((r["k"], us_of(r["ts"]) - us_of(T0), r["status"]) for r in got) == _tag_brute_force(data, 3)


def test_tag_by_threshold_random(spark):
    data = sample_events(seed=11, n=600)
    got = rows(tag_by_threshold(keyed_events(spark, data), ["k"], threshold=20))
    assert Counter((r["k"], us_of(r["ts"]) - us_of(T0), r["status"]) for r in got) == _tag_brute_force(data, 20)


def test_threshold_alerts_one_per_key_and_day(spark):
    data = [("a", i) for i in range(5)] + [("a", DAY_US + i) for i in range(2)] + [(None, 1), (None, 2), (None, 3)]
    got = rows(threshold_alerts(keyed_events(spark, data), ["k"], threshold=3))
    assert sorted((r["k"] or "", us_of(r["alert_ts"]) - us_of(T0)) for r in got) == [("", 3), ("a", 2)]


def test_adjacent_pairs_brute_force_across_buckets(spark):
    rnd = random.Random(5)
    data = []
    for i in range(300):
        user = rnd.choice([1, 1, 1, 2, 3])
        # Times cluster around the 1-minute bucket boundaries.
        u = rnd.choice([59, 60, 61, 119, 120, 121]) * SECOND + rnd.randrange(-3, 4) * SECOND // 2
        data.append((user, u, rnd.choice(["fail", "fail", "success"]), i))
    schema = "user_id long, ts timestamp, event_type string, seq long"
    df = spark.createDataFrame([(k, at(u), e, s) for k, u, e, s in data], schema)
    fail = F.col("event_type") == "fail"
    got = adjacent_pairs(df, "user_id", "ts", [F.col("seq")], "2 seconds", False, ["seq"],
                         is_first=fail, is_second=fail, bucket="1 minute")
    got_pairs = Counter((r["first_seq"], r["second_seq"]) for r in rows(got))
    want = Counter()
    by_user = defaultdict(list)
    for k, u, e, s in data:
        by_user[k].append((u, s, e))
    for items in by_user.values():
        items.sort()
        for (u1, s1, e1), (u2, s2, e2) in zip(items, items[1:]):
            if e1 == "fail" and e2 == "fail" and u2 - u1 < 2 * SECOND:
                want[(s1, s2)] += 1
    assert got_pairs == want


def test_followed_by_brute_force(spark):
    rnd = random.Random(9)
    starts = [(rnd.choice(["a", "b"]), rnd.randrange(0, 7200) * SECOND) for _ in range(120)]
    ends = [(rnd.choice(["a", "b"]), rnd.randrange(0, 7200) * SECOND) for _ in range(120)]
    starts += [("a", 3599 * SECOND), ("a", 3599 * SECOND)]
    ends += [("a", 3600 * SECOND), ("c", 5)]
    schema = "k string, ts timestamp"
    events = [(k, at(u), kind) for kind, made in (("start", starts), ("end", ends), ("other", ends)) for k, u in made]
    df, kind = spark.createDataFrame(events, f"{schema}, kind string"), F.col("kind")
    got = Counter((r["k"], us_of(r["start_ts"]), r["end_ts"] and us_of(r["end_ts"]))
                  for r in rows(followed_by(df, kind == "start", kind == "end", "k", "ts", "15 minutes", bucket="1 hour")))
    want = Counter()
    for k, u in starts:
        cands = [e for kk, e in ends if kk == k and u <= e < u + 15 * 60 * SECOND]
        want[(k, us_of(at(u)), us_of(at(min(cands))) if cands else None)] += 1
    assert got == want


def test_interval_join_brute_force(spark):
    rnd = random.Random(2)
    left = [(rnd.choice(["x", "y", None]), rnd.randrange(0, 4000) * SECOND, i) for i in range(150)]
    right = [(rnd.choice(["x", "y", None]), rnd.randrange(0, 4000) * SECOND, i) for i in range(150)]
    ldf = spark.createDataFrame([(k, at(u), i) for k, u, i in left], "k string, lts timestamp, li long")
    rdf = spark.createDataFrame([(k, at(u), i) for k, u, i in right], "k string, rts timestamp, ri long")
    got = Counter((r["li"], r["ri"]) for r in rows(
        interval_join(ldf, rdf, "k", "lts", "rts", -300 * SECOND, 300 * SECOND, bucket="10 minutes")))
    want = Counter((li, ri) for k, lu, li in left for kk, ru, ri in right
                   if k is not None and k == kk and lu - 300 * SECOND <= ru <= lu + 300 * SECOND)
    assert got == want


def _walk(events):
    """The pending-flag walk: per key, in order, a row matches a pending row of the other side."""
    out = Counter()
    by_key = defaultdict(list)
    for k, u, side, rank in events:
        by_key[k].append((u, rank, side))
    for k, items in by_key.items():
        pending = {"order": False, "receipt": False}
        for u, _, side in sorted(items):
            other = "receipt" if side == "order" else "order"
            if pending[other]:
                pending[other] = False
                out[(k, u)] += 1
            else:
                pending[side] = True
    return out


def test_match_once_equals_pending_flag_walk(spark):
    rnd = random.Random(4)
    events = []
    for i in range(500):
        side = rnd.choice(["order", "receipt"])
        # Sub-second offsets put several rows, and equal times, into one bucket.
        u = i * SECOND // rnd.choice([1, 2, 3]) + rnd.choice([0, 0, 250_000])
        events.append((rnd.choice(["t1", "t1", "t2", "t3"]), u, side, 0 if side == "order" else 1))
    events += [("t4", 0, "order", 0), ("t4", 0, "order", 0), ("t4", 1, "receipt", 1), ("t4", 2, "receipt", 1)]
    df = spark.createDataFrame([(k, at(u), s) for k, u, s, _ in events], "tx string, ts timestamp, side string")
    rank = F.when(F.col("side") == "order", 0).otherwise(1)
    want = _walk(events)
    # Buckets far smaller than a key's span, so parities must carry across many bucket edges.
    for bucket in ("1 second", "7 seconds", "1 minute", "1 day"):
        got = Counter((r["tx"], us_of(r["matched_ts"]) - us_of(T0))
                      for r in rows(match_once(df, "tx", "ts", "side", rank, bucket=bucket)))
        assert got == want, bucket


def test_exact_quantiles_nearest_rank(spark):
    rnd = random.Random(1)
    data = [(g, rnd.randrange(0, 50)) for g in ("a", "b") for _ in range(rnd.randrange(1, 200))]
    data += [("c", 7), ("a", None)]
    df = spark.createDataFrame(data, "g string, v long")
    got = {r["g"]: r for r in rows(exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, "n"))}
    for g in ("a", "b", "c"):
        values = sorted(v for gg, v in data if gg == g and v is not None)
        n = len(values)
        assert got[g]["n"] == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            rank = next(i for i in range(1, n + 1) if i >= q * n)
            assert got[g][name] == values[rank - 1], (g, name)


def test_frequent_items_error_bound(spark):
    rnd = random.Random(8)
    items = [rnd.choice(["hot"] * 40 + [f"u{i}" for i in range(300)]) for _ in range(5000)]
    df = spark.createDataFrame([("g", i) for i in items], "g string, item string").repartition(6)
    capacity = 50
    got = {r["item"]: r["estimate"] for r in rows(frequent_items(df, ["g"], "item", capacity=capacity))}
    exact = Counter(items)
    bound = len(items) / (capacity + 1)
    for item, count in exact.items():
        estimate = got.get(item, 0)
        assert count - bound <= estimate <= count, item
    assert max(got, key=got.get) == "hot"


def test_first_per_group_breaks_ties(spark):
    df = spark.createDataFrame([("a", at(5), 2, "x"), ("a", at(5), 1, "y"), ("a", at(9), 0, "z"), (None, at(1), 1, "n")],
                               "g string, ts timestamp, tie long, v string")
    got = {r["g"]: (r["tie"], r["v"]) for r in rows(first_per_group(df, ["g"], "ts", "tie", ["v"]))}
    assert got == {"a": (1, "y"), None: (1, "n")}


def test_window_ends_of_panes_brute_force():
    slide, size = 5, 20
    rnd = random.Random(6)
    for _ in range(200):
        panes = np.array(sorted({rnd.randrange(-40, 200) * slide for _ in range(rnd.randrange(0, 8))}), dtype=np.int64)
        lo, hi = rnd.randrange(-60, 260) * slide, rnd.randrange(-60, 260) * slide
        want = sorted({p + k * slide for p in panes.tolist() for k in range(1, size // slide + 1)
                       if lo <= p + k * slide <= hi})
        assert window_ends(panes, slide, size, lo, hi).tolist() == want


def test_payment_deadline_counts_parts_of_seconds(spark):
    gaps = {1: 900 * SECOND, 2: 900 * SECOND + 400_000, 3: -900 * SECOND, 4: -900 * SECOND - 1}
    firsts = spark.createDataFrame([(i, at(0), at(gap)) for i, gap in gaps.items()], "order_id long, create_ts timestamp, pay_ts timestamp")
    assert {r["order_id"]: r["status"] for r in settle(firsts).collect()} == {1: "paid", 2: "paid_late", 3: "paid", 4: "paid_late"}
