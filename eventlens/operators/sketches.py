"""Mergeable frequent-item summaries (Misra-Gries).

Each task counts its rows per group and item, keeps the ``capacity`` largest
counts per group and lowers them by the next largest count; such summaries
merge by adding them (Agarwal et al., "Mergeable Summaries", PODS 2012).  A
merged estimate undercounts an item by at most N / (capacity + 1), N being the
group's rows, and the shuffle carries at most ``capacity`` rows per task and
group whatever the number of distinct items.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _reduce(counts: pd.Series, capacity: int) -> pd.Series:
    """Keep the ``capacity`` largest counts per group, lowered by the next largest."""
    if counts.empty:
        return counts
    groups = counts.index.droplevel(-1)
    kept = []
    for _, part in counts.groupby(groups, sort=False):
        if len(part) > capacity:
            part = part.sort_values(ascending=False)
            floor = part.iloc[capacity]
            part = part.iloc[:capacity] - floor
            part = part[part > 0]
        kept.append(part)
    return pd.concat(kept) if kept else counts.iloc[:0]


def frequent_items(df: DataFrame, group_by: list[str], item: str, capacity: int = 1000,
                   estimate_col: str = "estimate") -> DataFrame:
    """``*group_by, item, estimate_col``: items whose merged summary count is positive."""
    fields = [df.schema[c] for c in [*group_by, item]]
    out_schema = T.StructType([*[T.StructField(f.name, f.dataType, True) for f in fields],
                               T.StructField(estimate_col, T.LongType(), False)])
    keys = [*group_by, item]

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = None
        for batch in batches:
            counts = batch.groupby(keys, dropna=False, sort=False).size()
            summary = counts if summary is None else summary.add(counts, fill_value=0)
            if len(summary) > 4 * capacity:
                summary = _reduce(summary, capacity)
        if summary is not None:
            summary = _reduce(summary, capacity)
            frame = summary.astype("int64").rename(estimate_col).reset_index()
            yield frame[[*keys, estimate_col]]

    partial = df.select(*keys).mapInPandas(summarize, out_schema)
    return partial.groupBy(*keys).agg(F.sum(estimate_col).alias(estimate_col))
