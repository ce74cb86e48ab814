"""Markers that expire, in batch and streaming form, and ingestion and late-row cases found in use."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventlens.plans.payments import reconcile, reconcile_within
from eventlens.sources.landing import FEEDS, judge_lines
from eventlens.streaming.processors import match_once
from tests.oracle import rows

START = dt.datetime(2026, 5, 4)
HOUR_US = 3_600_000_000


def walk(arrivals: list[tuple[int, int]], retention: float) -> list[tuple]:
    """Markers of one transaction as (side, set at second, matched at second or None)."""
    out, pending = [], None
    for second, side in sorted(arrivals):
        if pending and second - pending[1] > retention:
            out.append((*pending, None))
            pending = None
        if pending is None:
            pending = (side, second)
        elif pending[0] != side:
            out.append((*pending, second))
            pending = None
    return out + ([(*pending, None)] if pending else [])


@pytest.fixture(scope="module")
def arrivals():
    rng = random.Random(3)
    made = {f"t{k}": [(rng.choice([0, 600, 3600, 3601]) * rng.randint(0, 9), rng.randint(0, 1)) for _ in range(rng.randint(1, 9))] for k in range(60)}
    return made | {"late": [(0, 0), (18_000, 1)], "edge": [(0, 0), (3600, 1)]}


@pytest.mark.parametrize("hours", [1, 1000])
def test_expiring_markers_equal_a_walk(spark, arrivals, hours):
    def side(which):
        made = [(tx, START + dt.timedelta(seconds=s)) for tx, all_rows in arrivals.items() for s, x in all_rows if x == which]
        return spark.createDataFrame([*made, ("", START), (None, START)], "tx_id string, ts timestamp")

    got = reconcile_within(side(0), side(1), f"{hours} hours")
    seconds = [F.unix_seconds(c) - int(START.replace(tzinfo=dt.timezone.utc).timestamp()) for c in ("pending_ts", "matched_ts")]
    found = sorted(map(str, map(tuple, got.select("tx_id", (F.col("side") == "receipt").cast("int"), *seconds).collect())))
    assert found == sorted(str((tx, *m)) for tx, a in arrivals.items() for m in walk(a, hours * 3600))
    if hours > 1:
        assert got.where("status = 'matched'").count() == reconcile(side(0), side(1)).count()


def test_a_busy_transaction_is_never_held_whole(spark):
    """A row every 10 ms for 100,000 rows, alternating sides, so each marker is matched by the next row."""
    made = spark.range(100_000).select(F.lit("t").alias("tx_id"), F.timestamp_millis(F.col("id") * 10).alias("ts"), "id")
    got = reconcile_within(made.where("id % 2 = 0"), made.where("id % 2 = 1"))
    assert "collect_list" not in got._jdf.queryExecution().toString()
    assert got.groupBy("side", "status").count().collect() == [("order", "matched", 50_000)]
    assert got.where("matched_ts = pending_ts + INTERVAL 0.01 SECOND").count() == 50_000


class State:
    """What the processor uses of a group's state."""

    def __init__(self):
        self.value, self.watermark = None, 0

    exists = property(lambda self: self.value is not None)
    get = property(lambda self: self.value)
    hasTimedOut = False

    def update(self, value):
        self.value = value

    def remove(self):
        self.value = None

    def getCurrentWatermarkMs(self):
        return self.watermark

    def setTimeoutTimestamp(self, at):
        pass


@pytest.mark.parametrize("size", [1, 2, 100])
def test_streamed_retention_is_the_same_for_every_cut(arrivals, size):
    process = match_once(HOUR_US)
    for all_rows in arrivals.values():
        ordered = sorted((s + 1, side) for s, side in all_rows)
        state, out = State(), []
        for at in range(0, len(ordered) + size, size):
            part = pd.DataFrame([(s * 1_000_000, x) for s, x in ordered[at:at + size]], columns=["_us", "side"])
            for frame in process(("t",), iter([part]), state):
                out += [us // 1_000_000 for us in frame["matched_us"]]
            done = ordered[:at + size]
            state.watermark = (done[-1][0] * 1000) if at + size < len(ordered) else 10 ** 12
        for frame in process(("t",), iter([]), state):
            out += [us // 1_000_000 for us in frame["matched_us"]]
        assert sorted(out) == sorted(m[2] for m in walk(ordered, 3600) if m[2] is not None)


def test_smallest_bigint_as_time_is_rejected(spark):
    lines = spark.createDataFrame([("t1,card,-9223372036854775808",), ("t1,card,1777970000",)], "line string")
    assert sorted(r["reason"] for r in judge_lines(lines, FEEDS["receipt"]).collect()) == ["bad_number", "ok"]
