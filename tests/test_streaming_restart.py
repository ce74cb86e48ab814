"""Streaming analyses stopped and resumed from their checkpoints.

Input arrives in two parts.  The first part is drained, the query stops, the
second part arrives (with the end-of-input row) and the query restarts from
the same checkpoint.  The final output must equal the batch result over all
rows: nothing lost, nothing repeated, and state (pending pairs, open payment
deadlines) carried across the restart.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import DataFrame

from eventlens.plans.ads import clicks_by_province
from eventlens.plans.logins import consecutive_failures
from eventlens.plans.orders import payment_matches
from eventlens.sources.schemas import TABLES
from eventlens.streaming import analyses as streams
from eventlens.streaming.replay import Replay

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 5, 4, tzinfo=UTC)


def _same(got: DataFrame, want: DataFrame) -> None:
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def _two_part_replay(spark, tmp_path, table, first, second, build):
    """Runs ``build`` over ``first``, stops, then resumes over ``second`` up to the end of input."""
    folder = str(tmp_path / "input")
    for rows, finish in ((first, False), (second, True)):
        spark.createDataFrame(rows, TABLES[table]).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
        replay = Replay(spark, "restart", str(tmp_path / "run"), finish=finish)
        result = build(replay.source(folder, table))
        replay.to_files(result, "result")
    return replay.read("result").select(*result.columns)


def test_login_failures_resume_across_restart(spark, tmp_path):
    rnd = random.Random(3)

    def rows(lo, hi, n):
        # Made-up sign-ins; a third of them belong to one very active user.
        out = []
        for _ in range(n):
            user = rnd.choice([7, 7, 8, 9])
            ts = T0 + dt.timedelta(seconds=rnd.randrange(lo, hi), milliseconds=rnd.choice([0, 500]))
            out.append((user, rnd.choice(["10.0.0.1", "10.0.0.2", None]), rnd.choice(["fail", "fail", "success"]), ts))
        return out

    first = rows(0, 600, 150) + [(9, "10.0.0.3", "fail", T0 + dt.timedelta(seconds=598))]
    first += first[:5]  # exact repeats
    second = rows(600, 1200, 150) + [(9, "10.0.0.3", "fail", T0 + dt.timedelta(seconds=601))]
    got = _two_part_replay(spark, tmp_path, "logins", first, second, streams.login_failures_stream)
    everything = spark.createDataFrame(first + second, TABLES["logins"])
    want = consecutive_failures(everything).select("user_id", "first_ts", "first_ip", "second_ts", "second_ip")
    _same(got, want)


def test_payment_deadlines_fire_after_restart(spark, tmp_path):
    rnd = random.Random(5)

    def events(lo, hi, n):
        # Made-up order events: creates and pays of a few hundred orders.
        out = []
        for _ in range(n):
            order = rnd.randrange(1, 60)
            ts = T0 + dt.timedelta(seconds=rnd.randrange(lo, hi))
            out.append((order, rnd.choice(["create", "pay", "cancel"]), f"tx{order}", ts))
        return out

    first = events(0, 3600, 200)
    second = events(3600, 7200, 200)
    got = _two_part_replay(spark, tmp_path, "order_events", first, second, streams.paid_in_time_stream)
    want = payment_matches(spark.createDataFrame(first + second, TABLES["order_events"]))
    _same(got, want)


def test_sliding_window_counts_resume_across_restart(spark, tmp_path):
    rnd = random.Random(8)

    def clicks(lo, hi, n):
        # Made-up ad clicks; one province and ad pair takes a third of them.
        out = []
        for _ in range(n):
            province, ad = rnd.choice([("p1", 1), ("p1", 1), ("p2", 2), ("p3", 1), (None, 3)])
            ts = T0 + dt.timedelta(seconds=rnd.randrange(lo, hi), microseconds=rnd.choice([0, 1, 999_999]))
            out.append((rnd.randrange(1, 9), ad, province, "c", ts))
        return out

    first = clicks(0, 5400, 200)
    second = clicks(5400, 14400, 200)
    got = _two_part_replay(spark, tmp_path, "ad_clicks", first, second, streams.clicks_by_province_stream)
    want = clicks_by_province(spark.createDataFrame(first + second, TABLES["ad_clicks"]))
    _same(got.select(*want.columns), want)
