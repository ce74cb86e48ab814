"""Locating and reading the input tables.

A table ``name`` lives at ``<folder>/<name>.parquet``, which may be a single
Parquet file or a folder of part files.  Batch reads use the fixed schema from
:mod:`eventlens.sources.schemas`; streaming reads use the same schema, since a
file stream cannot infer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.sources.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of table ``name`` from ``folder`` with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of table ``name``: new files in its folder arrive as micro-batches."""
    path = table_path(folder, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    # A single-file table: watch its folder but take only that file.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
