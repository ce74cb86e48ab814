"""Keyed state of streams: many keys share a call and a state row."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
import pytest

from eventlens.streaming import analyses as streams
from eventlens.streaming.processors import KEY_GROUPS, TABLE_GROUPS, may_rank
from eventlens.streaming.replay import Replay

ORDERS = 20_000


@pytest.mark.parametrize("build,mode", [(streams.order_deadlines_stream, "append"), (streams.paid_in_time_stream, "append"),
                                        (streams.order_status_stream, "update")])
def test_state_rows_do_not_grow_with_the_orders(spark, tmp_path, build, mode):
    made = spark.range(ORDERS).select(F.col("id").alias("order_id"), F.lit("create").alias("event_type"),
                                      F.lit(None).cast("string").alias("tx_id"), F.timestamp_seconds(F.col("id") + 1_777_852_800).alias("ts"))
    made.write.parquet(str(tmp_path / "in" / "order_events.parquet"))
    replay = Replay(spark, "orders", str(tmp_path / "run"), finish=False)
    events = replay.source(str(tmp_path / "in"), "order_events")
    writer = build(events).writeStream.format("noop").outputMode(mode).option("checkpointLocation", str(tmp_path / "checkpoint"))
    rows = [state["numRowsTotal"] for progress in replay.run(writer).recentProgress for state in progress["stateOperators"]]
    assert 0 < max(rows) <= KEY_GROUPS


def test_click_counts_are_kept_as_runs_of_windows(spark, tmp_path):
    # Made-up ad clicks.
    clicks = spark.range(3).select(F.lit(1).cast("long").alias("user_id"), F.col("id").alias("ad_id"), F.lit("p").alias("province"),
                                   F.lit("c").alias("city"), F.timestamp_seconds(F.lit(1_777_852_800)).alias("ts"))
    clicks.write.parquet(str(tmp_path / "in" / "ad_clicks.parquet"))
    for job in (streams.stream_ad_clicks_by_province, streams.stream_ad_clicks_filtered):
        run = str(tmp_path / job.__name__)
        assert job(spark, str(tmp_path / "in"), run_folder=run).count() == 3 * 720
        assert spark.read.parquet(f"{run}/result").count() == 3


@pytest.mark.parametrize("build", [streams.new_visitors_stream, streams.unique_visitors_stream,
                                   lambda rows: streams.sliding_runs_stream(rows, ["item_id"], "1 hour", "5 minutes", "1 millisecond")],
                         ids=["new_visitors", "unique_visitors", "item_windows"])
def test_state_rows_do_not_grow_with_the_visitors(spark, tmp_path, build):
    # Made-up page views, each of another user and item.
    made = spark.range(ORDERS).select(F.col("id").alias("user_id"), F.col("id").alias("item_id"), F.lit(1).alias("category_id"),
                                      F.lit("pv").alias("behavior"), F.timestamp_seconds(F.col("id") % 60 + 1_777_852_800).alias("ts"))
    made.write.parquet(str(tmp_path / "in" / "user_behavior.parquet"))
    replay = Replay(spark, "views", str(tmp_path / "run"), finish=False)
    views = replay.source(str(tmp_path / "in"), "user_behavior")
    writer = build(views).writeStream.format("noop").option("checkpointLocation", str(tmp_path / "checkpoint"))
    rows = [state["numRowsTotal"] for progress in replay.run(writer).recentProgress for state in progress["stateOperators"]]
    assert 0 < max(rows) <= TABLE_GROUPS


def test_only_counts_that_may_rank_leave_the_state():
    rng = np.random.default_rng(1)
    first = rng.integers(0, 60, 2_000)
    last, count = first + rng.integers(0, 8, 2_000), rng.zipf(1.5, 2_000).clip(1, 5_000)
    kept = may_rank(first * 5, last * 5, count, 5, 3)
    for window in range(67):
        held = np.flatnonzero((first <= window) & (last >= window))
        third = np.sort(count[held])[-3:].min(initial=5_000)
        assert kept[held[count[held] >= third]].all()
    assert kept.sum() < 1_000


def test_state_is_dealt_to_more_tasks_than_cores(spark, tmp_path):
    assert Replay(spark, "views", str(tmp_path)).state_partitions > 2 * spark.sparkContext.defaultParallelism
