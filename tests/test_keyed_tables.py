"""Tables that are merged batch by batch: a merge is seen fully or not at all, and rewrites only what it touches."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.plans import upserts
from eventlens.plans.orders import earliest_create_and_pay
from eventlens.plans.storefront import bitmap_visitors
from eventlens.sources import keyed
from eventlens.sources.keyed import KeyedTable
from eventlens.sources.schemas import TABLES

SCHEMA = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("id", T.LongType()), T.StructField("least", T.LongType())])


def least(rows):
    return rows.groupBy("part", "id").agg(F.min("least").alias("least"))


def content(table: KeyedTable) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


def test_merges_keep_one_row_per_key_and_replace_only_touched_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "part")
    assert content(table) == []
    assert table.merge(spark.createDataFrame([], SCHEMA), least) == []
    assert sorted(table.merge(spark.createDataFrame([(1, 1, 5), (1, 1, 7), (2, 2, 3)], SCHEMA), least)) == [1, 2]
    before = table._current()[1]
    for _ in range(2):  # the second time changes nothing
        table.merge(spark.createDataFrame([(2, 2, 1), (2, 3, 9)], SCHEMA), least)
        assert content(table) == [(1, 1, 5), (2, 2, 1), (2, 3, 9)]
    after = KeyedTable(spark, str(tmp_path), SCHEMA, "part")._current()[1]
    assert after["1"] == before["1"]
    assert after["2"] != before["2"]
    assert [tuple(r) for r in table.read([1, 7]).collect()] == [(1, 1, 5)]


@pytest.mark.parametrize("step", ["_switch", "_forget"])
def test_a_merge_killed_at_any_step_loses_nothing(spark, tmp_path, monkeypatch, step):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "part")
    first, second = (spark.createDataFrame(rows, SCHEMA) for rows in ([(1, 1, 5), (2, 2, 3)], [(1, 1, 4), (3, 3, 3)]))
    table.merge(first, least)

    def dies(*args) -> None:
        raise RuntimeError("made-up failure")

    with monkeypatch.context() as patch:
        patch.setattr(keyed.KeyedTable, step, dies)
        with pytest.raises(RuntimeError, match="made-up"):
            table.merge(second, least)
    new = [(1, 1, 4), (2, 2, 3), (3, 3, 3)]
    again = KeyedTable(spark, str(tmp_path), SCHEMA, "part")
    assert content(again) == ([(1, 1, 5), (2, 2, 3)] if step == "_switch" else new)
    again.merge(second, least)
    assert content(again) == new


def test_replaced_folders_are_removed_after_some_merges(spark, tmp_path):
    earlier = KeyedTable(spark, str(tmp_path), SCHEMA, "part")
    earlier.merge(spark.createDataFrame([(1, 1, 100)], SCHEMA), least)
    kept = earlier._current()[1]["1"]
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "part")
    folders = []
    for i in range(keyed.KEPT_MERGES + 3):
        table.merge(spark.createDataFrame([(1, 1, 50 - i)], SCHEMA), least)
        folders.append(table._current()[1]["1"])
    assert [os.path.exists(f) for f in folders] == [False] * 2 + [True] * (keyed.KEPT_MERGES + 1)
    assert os.path.exists(kept)  # written by someone else
    assert content(table) == [(1, 1, 50 - keyed.KEPT_MERGES - 2)]


def test_new_orders_touch_only_their_range(spark, tmp_path):
    at = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    table = upserts.order_table(spark, str(tmp_path))

    def merge(*orders: int) -> list:
        events = spark.createDataFrame([(order, "create", "", at) for order in orders], TABLES["order_events"])
        return upserts.merge_firsts(earliest_create_and_pay(events), table)

    assert sorted(merge(5, 1_500_000, -1)) == [-1, 0, 1]
    assert merge(1_999_999) == [1]
    assert upserts.order_statuses(table).count() == 4


def test_running_visitors_are_right_after_every_batch(spark, tmp_path):
    at = dt.datetime(2026, 5, 4, 23, 50, tzinfo=dt.timezone.utc)
    batches = [[(user, 1, 1, "pv", at + dt.timedelta(minutes=minute)) for user, minute in batch]
               for batch in ([(1, 0), (2, 1)], [(2, 5), (3, 15)], [(1, 2), (4, 3), (4, 3)], [(3, 70)])]
    seen, lowest = [], {}
    for number, batch in enumerate(batches):
        seen += batch
        table = upserts.RunningVisitors(spark, str(tmp_path))  # as after a restart
        for _ in range(1 + number % 2):
            table.add(spark.createDataFrame(batch, TABLES["user_behavior"]))
        got = {r["window_start"]: r["visitors"] for r in table.read().collect()}
        assert got == {r["window_start"]: r["visitors"] for r in bitmap_visitors(spark.createDataFrame(seen, TABLES["user_behavior"])).collect()}
        assert all(got[hour] >= count for hour, count in lowest.items())
        lowest = got
