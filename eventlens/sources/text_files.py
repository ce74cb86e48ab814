"""Folders of text files as a source of raw records.

A record ends at a line feed, a carriage return or both. Spark's text reader
drops a byte-order mark at the start of a file, although the sender's first
field holds it, and a record must be judged as it was sent. So the first
bytes of each file are looked at, and files that begin with a mark get it back.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"
_MARK_BYTES = list(BYTE_ORDER_MARK.encode())
#: Files whose first bytes are read at the same time.
_OPEN_FILES = 32


def marked_files(spark: SparkSession, files: list[str]) -> list[str]:
    """Those of ``files`` whose text begins with a byte-order mark. Reads three bytes of each."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def begins_with_mark(file: str) -> bool:
        path = jvm.org.apache.hadoop.fs.Path(file)
        stream, codec = path.getFileSystem(conf).open(path), codecs.getCodec(path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            return all(stream.read() == byte for byte in _MARK_BYTES)
        finally:
            stream.close()

    with ThreadPoolExecutor(_OPEN_FILES) as pool:
        return [file for file, marked in zip(files, pool.map(begins_with_mark, files), strict=True) if marked]


def _restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts the mark before the first record of every file. A task reads a file's records one after the other."""
    before = None
    for batch in batches:
        files, starts = batch.column("file").to_pylist(), batch.column("start").to_pylist()
        first = [start == 0 and file != last for file, start, last in zip(files, starts, [before, *files], strict=False)]
        line = batch.column("line")
        line = pc.if_else(pa.array(first, pa.bool_()), pc.binary_join_element_wise(BYTE_ORDER_MARK, line, ""), line)
        yield batch.set_column(batch.schema.get_field_index("line"), "line", line)
        before = files[-1] if files else before


def read_records(spark: SparkSession, root: str, files: list[str] | None = None) -> DataFrame:
    """Every record of the text files under ``root`` as ``line``, plus a column per folder level named ``name=value``.

    ``files`` limits the read to some of them. Empty records count, and an empty
    folder gives no rows. Only files that begin with a byte-order mark pass through Python.
    """
    reader = spark.read.option("basePath", root)
    if files is None:
        files = [unquote(file) for file in reader.text(root).inputFiles()]
    levels = [c for c in reader.text(root).columns if c != "value"]
    marked = set(marked_files(spark, files))
    plain = [file for file in files if file not in marked]
    parts = []
    if plain or not marked:
        found = reader.text(plain) if plain else reader.text(root).limit(0)
        parts.append(found.select(F.col("value").alias("line"), *levels))
    if marked:
        found = reader.text(sorted(marked)).select(
            F.col("value").alias("line"), *levels, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
        parts.append(found.mapInArrow(_restored, found.schema).drop("file", "start"))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
