"""Intermediate tables in the shared folder, which cut the lineage between the steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlens.session import run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps then read files that outlive any executor instead of computing ``df`` again.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
