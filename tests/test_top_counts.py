"""Ranking window counts without sorting all of them."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlens.operators.topn import top_counts, top_n


def test_top_counts_equal_a_full_ranking(spark):
    # Made-up counts with many ties, windows of fewer than three items and a missing host.
    host = F.when(F.col("id") % 3 > 0, F.concat(F.lit("web-"), F.col("id") % 3))
    counts = spark.range(3_000).select(host.alias("host"), F.timestamp_seconds(F.col("id") % 40 * 300).alias("window_end"),
                                       F.col("id").alias("item"), (F.xxhash64("id") % 7 + 8).alias("clicks"))
    counts = counts.filter("window_end > timestamp_seconds(600) OR item < 80").cache()
    for groups in ([], ["host"]):
        want = top_n(counts, [*groups, "window_end"], [F.desc("clicks"), F.asc("item")], 3)
        got = top_counts(counts, groups, "clicks", "item", 3, "5 minutes").select(*want.columns)
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).count() == 0
