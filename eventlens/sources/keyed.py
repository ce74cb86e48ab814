"""Result tables with one row per key that are merged batch by batch.

A table is a set of partitions (days, ranges of ids) that are replaced as a whole.
A merge writes new folders for the partitions it touches and then a small
version file that says which folders the table consists of. Readers follow the
latest version file, which appears in one step, so they see a merge fully or not at
all, and a merge that dies at any point leaves the table as it was.

One writer at a time is assumed; a second one fails when it switches.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Merges after which a replaced folder is removed, so that readers of recent versions can finish.
KEPT_MERGES = 3


class KeyedTable:
    """The table at ``path`` with the columns of ``schema``, one of which is ``partition_column`` (a date or an integer)."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_column: str):
        self.spark, self.path, self.schema, self.partition_column = spark, path, schema, partition_column
        self._written: set[str] = set()
        self._replaced: list[list[str]] = []

    def read(self, partitions: list | None = None) -> DataFrame:
        """The table's current rows, or those of some partitions."""
        folders = self._current()[1]
        if partitions is not None:
            folders = {str(value): folders[str(value)] for value in partitions if str(value) in folders}
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*folders.values()).select(*self.schema.fieldNames())

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> list:
        """Merge ``batch`` into the table and return the values of the partitions that it touched.

        ``combine`` receives the touched partitions' current rows with the batch's
        and returns one row per key. It has to be idempotent (merging the same batch
        twice gives the same rows), as minima, maxima and bit-or are.
        """
        batch = batch.select(*self.schema.fieldNames()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # The touched partitions are few, so they are listed on the driver.
            touched = [row[0] for row in batch.select(self.partition_column).distinct().collect()]
            if not touched:
                return []
            number, folders = self._current()
            version = f"{self.path}/data/version={number + 1}-{uuid.uuid4().hex[:8]}"
            merged = combine(self.read(touched).unionByName(batch)).select(*self.schema.fieldNames())
            merged.write.partitionBy(self.partition_column).parquet(version)
        finally:
            batch.unpersist()
        new = {str(value): f"{version}/{self.partition_column}={value}" for value in touched}
        self._switch(number + 1, folders | new)
        self._forget([folders[value] for value in new if value in folders], list(new.values()))
        return touched

    def _file_system(self):
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(f"{self.path}/versions")
        return jvm, root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), root

    def _current(self) -> tuple[int, dict[str, str]]:
        """Number and folders, by partition value, of the latest version; number 0 is the empty table."""
        jvm, fs, root = self._file_system()
        names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
        number = max((int(name) for name in names if name.isdigit()), default=0)
        if not number:
            return 0, {}
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(root, str(number)))
        try:
            return number, json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _switch(self, number: int, folders: dict[str, str]) -> None:
        """Make ``folders`` the table by renaming a complete version file to its number."""
        jvm, fs, root = self._file_system()
        draft = jvm.org.apache.hadoop.fs.Path(root, f"draft-{uuid.uuid4().hex}")
        stream = fs.create(draft)
        stream.write(json.dumps(folders).encode())
        stream.close()
        final = jvm.org.apache.hadoop.fs.Path(root, str(number))
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"version {number} of {self.path} was written by someone else")

    def _forget(self, replaced: list[str], written: list[str]) -> None:
        """Remove folders that this object wrote and replaced some merges ago."""
        self._replaced.append([folder for folder in replaced if folder in self._written])
        self._written.update(written)
        if len(self._replaced) > KEPT_MERGES:
            jvm, fs, _ = self._file_system()
            for folder in self._replaced.pop(0):
                fs.delete(jvm.org.apache.hadoop.fs.Path(folder), True)
                self._written.remove(folder)
