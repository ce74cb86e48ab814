"""Writing results to partitioned Parquet folders and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` to ``path``, replacing only the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def routed(df: DataFrame, path: str, column: str) -> DataFrame:
    """Write ``df`` with an output of its own, ``path/column=<value>``, for each value of ``column``, and read all of it back."""
    df.write.partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_folder(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a written Parquet folder back (partition columns included)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
