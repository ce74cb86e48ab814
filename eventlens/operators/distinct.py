"""Distinct counts: exact, through the visitor bitmap, and approximate.

The bitmap count mirrors a bitmap of 2**29 bits per window: users are hashed
to a bit offset (:func:`eventlens.functions.visitor_offset`) and the count is
the number of set bits.  Spark's ``bitmap_*`` functions keep one 4 KiB bitmap
per window and bucket of 32,768 offsets, built with partial aggregation, so
memory per window is bounded by the bitmap size whatever the number of users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bitmap_chunks(df: DataFrame, group_by: list[str | Column], offset: Column) -> DataFrame:
    """Per group and bitmap bucket, the bitmap of offsets set: ``*group_by, bucket, bitmap``."""
    return df.groupBy(*group_by, F.bitmap_bucket_number(offset).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(offset)).alias("bitmap"))


def bitmap_counts(chunks: DataFrame, group_by: list[str], count_col: str) -> DataFrame:
    """Set bits per group from :func:`bitmap_chunks` rows."""
    return chunks.groupBy(*group_by).agg(F.sum(F.bitmap_count("bitmap")).alias(count_col))


def first_per_group(df: DataFrame, group_by: list[str | Column], ts: str, tie: str, carry: list[str]) -> DataFrame:
    """Earliest row per group by ``(ts, tie)``: ``*group_by`` plus ``ts`` and ``carry`` columns of that row."""
    first = F.min(F.struct(F.col(ts), F.col(tie), *[F.col(c) for c in carry if c != tie]))
    out = df.groupBy(*group_by).agg(first.alias("_first"))
    names = [ts, tie, *[c for c in carry if c != tie]]
    return out.select(*[c for c in out.columns if c != "_first"], *[F.col(f"_first.{n}").alias(n) for n in names])
