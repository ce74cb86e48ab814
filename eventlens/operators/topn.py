"""Top-n rows per group.

``row_number() <= n`` over a group lets Spark plan a ``WindowGroupLimit``: each
map task keeps only its n best rows per group before the shuffle, so a group
with millions of candidates still moves at most n rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import duration_us, epoch_floor, to_us


def top_n(df: DataFrame, group_by: list[str], order_by: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order_by`` (ties must be broken by the caller's ordering)."""
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.filter(F.col(rank_col) <= n)


def top_counts(counts: DataFrame, groups: list[str], count_col: str, key: str, n: int, slide: str) -> DataFrame:
    """The ``n`` values of ``key`` with the highest counts per ``groups`` and ``window_end``, ties by ``key``.

    As :func:`top_n`, without sorting every count.  The keys of a window are dealt to a few
    parts, and the highest count of each part is summed up without a sort: the ``n``-th
    highest of these is reached by ``n`` keys at least, so lower counts cannot rank.  The lowest
    such bound of 12 successive windows then holds for all of them, which keeps the bounds few.
    """
    part = F.pmod(F.xxhash64(key), F.lit(2 * n))
    best = counts.groupBy(*groups, "window_end", part.alias("_part")).agg(F.max(count_col).alias("_best"))
    nth = F.get(F.sort_array(F.collect_list("_best"), asc=False), F.lit(n - 1))
    bounds = best.groupBy(*groups, "window_end").agg(F.coalesce(nth, F.lit(0)).alias("_bound"))
    block = epoch_floor(to_us("window_end"), 12 * duration_us(slide))
    bounds = (bounds.groupBy(*[F.col(g).alias(f"_of_{g}") for g in groups], block.alias("_block"))
              .agg(F.min("_bound").alias("_bound")))
    match = (block == F.col("_block")) & (F.col(count_col) >= F.col("_bound"))
    for g in groups:
        match &= F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    able = counts.join(F.broadcast(bounds), match, "left_semi")
    return top_n(able, [*groups, "window_end"], [F.col(count_col).desc(), F.col(key).asc()], n)
