"""Numbering a key's events against a threshold (click-fraud caps).

Events of each key and period (a UTC day by default) are numbered in time
order from 1.  Numbers below the threshold *pass*, the one equal to it is the
*alert* and later ones are *dropped*.  Rows tied in time are interchangeable
for every count, so which of them takes which number is left open.

Only the first ``threshold`` events of a key matter, so the cut is found with
``row_number() <= threshold``, which Spark evaluates with a partial
``WindowGroupLimit`` before the shuffle: a key with millions of clicks sends at
most ``threshold`` rows per task.  Tagging every event then joins the (small)
table of cuts back and numbers only the rows tied exactly at a cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import utc_day


def _period_keys(df: DataFrame, keys: list[str], ts: str, per_day: bool) -> tuple[DataFrame, list[str]]:
    if per_day:
        return df.withColumn("day", utc_day(ts)), [*keys, "day"]
    return df, list(keys)


def threshold_alerts(df: DataFrame, keys: list[str], ts: str = "ts", threshold: int = 100,
                     per_day: bool = True) -> DataFrame:
    """One row per key (and UTC ``day``) reaching ``threshold`` events: ``[day,] *keys, alert_ts``."""
    rows, group = _period_keys(df, keys, ts, per_day)
    w = Window.partitionBy(*group).orderBy(ts)
    numbered = rows.select(*group, ts, F.row_number().over(w).alias("_n")).filter(F.col("_n") <= threshold)
    alerts = numbered.filter(F.col("_n") == threshold).select(*group, F.col(ts).alias("alert_ts"))
    return alerts.select(*(["day"] if per_day else []), *keys, "alert_ts")


def cuts(df: DataFrame, keys: list[str], ts: str = "ts", threshold: int = 100, per_day: bool = True) -> DataFrame:
    """Per key reaching the threshold: the cut time and how many events come strictly before it."""
    rows, group = _period_keys(df, keys, ts, per_day)
    w = Window.partitionBy(*group).orderBy(ts)
    numbered = (rows.select(*group, ts, F.row_number().over(w).alias("_n"), F.rank().over(w).alias("_rank"))
                .filter(F.col("_n") <= threshold))
    return numbered.filter(F.col("_n") == threshold).select(
        *group, F.col(ts).alias("_cut_ts"), (F.col("_rank") - 1).alias("_before"))


def tag_by_threshold(df: DataFrame, keys: list[str], ts: str = "ts", threshold: int = 100,
                     per_day: bool = True, status_col: str = "status") -> DataFrame:
    """Every row of ``df`` with ``status_col`` set to ``pass``, ``alert`` or ``drop``."""
    rows, group = _period_keys(df, keys, ts, per_day)
    cut = cuts(df, keys, ts, threshold, per_day)
    # The cut table has at most one row per key and period; AQE broadcasts it
    # once its measured size is small, otherwise it stays a shuffle join.
    # Null-safe equality: a null key still finds its own cut.
    cut = cut.select(*[F.col(c).alias(f"_cut_{c}") for c in group], "_cut_ts", "_before")
    match = [rows[c].eqNullSafe(cut[f"_cut_{c}"]) for c in group]
    tagged = rows.join(cut, on=match, how="left").drop(*[f"_cut_{c}" for c in group])
    clear = (F.when(F.col("_cut_ts").isNull() | (F.col(ts) < F.col("_cut_ts")), F.lit("pass"))
             .when(F.col(ts) > F.col("_cut_ts"), F.lit("drop")))
    tagged = tagged.withColumn(status_col, clear)
    settled = tagged.filter(F.col(status_col).isNotNull())
    tied = tagged.filter(F.col(status_col).isNull())
    w = Window.partitionBy(*group).orderBy(*[c for c in df.columns if c != ts])
    position = F.col("_before") + F.row_number().over(w)
    tied = tied.withColumn(status_col, F.when(position < threshold, F.lit("pass"))
                           .when(position == threshold, F.lit("alert")).otherwise(F.lit("drop")))
    out_cols = [*df.columns, status_col]
    return settled.select(*out_cols).unionByName(tied.select(*out_cols))
