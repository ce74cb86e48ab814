"""Exact nearest-rank quantiles per group.

The q-quantile of n values is the smallest value v with at least q * n values
at most v.  Values are first counted per group and distinct value (partial
aggregation, any group size), then a running sum over each group's distinct
values finds the ranks; a group's work is bounded by its number of distinct
values, not its number of rows.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, group_by: list[str], value: str, quantiles: dict[str, float],
                    count_col: str | None = None) -> DataFrame:
    """``*group_by, [count_col,] <name>...`` with the nearest-rank quantile for each ``name: q``."""
    hist = df.filter(F.col(value).isNotNull()).groupBy(*group_by, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group_by)
    cum = F.sum("_c").over(w.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hist = hist.select(*group_by, value, cum.alias("_cum"), F.sum("_c").over(w).alias("_n"))
    aggs = []
    if count_col:
        aggs.append(F.first("_n").alias(count_col))
    for name, q in quantiles.items():
        frac = Fraction(str(q))
        reached = F.col("_cum") * frac.denominator >= F.col("_n") * frac.numerator
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    return hist.groupBy(*group_by).agg(*aggs)
