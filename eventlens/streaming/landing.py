"""Continuous loading of text files into the typed tables of the landing zone.

The stream carries file names: its checkpoint knows which files have been
loaded, and each micro-batch reads the files it got with the batch reader,
which keeps every record as it was sent. A micro-batch writes its own
partition of every table, so one that is repeated after a failure replaces what it
had written, and no line is lost or loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.landing import ingest_landing
from eventlens.sources.text_files import read_records

#: What a binary file stream says of a file. The content is not selected, so it is not read.
_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def load_text_folders(spark: SparkSession, inbox: str, output: str, files_per_batch: int = 1_000) -> None:
    """Load all files of ``inbox/feed=<feed>`` that ``output`` has not loaded yet, then stop.

    The checkpoint lies in ``output``: a later call goes on where this one ended, or
    was interrupted. Tables are read back with :mod:`eventlens.plans.landing`.
    """
    files = spark.readStream.format("binaryFile").schema(_FILE).option("maxFilesPerTrigger", files_per_batch).load(inbox)

    def load(batch: DataFrame, batch_id: int) -> None:
        names = [row["path"] for row in batch.collect()]  # at most files_per_batch
        ingest_landing(read_records(spark, inbox, names), output, part=f"batch={batch_id}")

    query = (files.select("path").writeStream.foreachBatch(load).option("checkpointLocation", f"{output}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
