"""Running a streaming query over table files to completion, in one run or several.

A file stream has no natural end, so windows and deadlines that are still
open when the files run out would never fire.  A replay therefore first drains
its input, in as many micro-batches as it takes, and then adds one
*end-of-input* row per source, far in the future (year 2200, inside the range pandas can hold): it moves the
watermark past every real row, so the next micro-batch closes every window
and fires every timer.  The end row passes the query's filters so that it
reaches the watermark, but it never appears in a result: its own windows never
close, it matches nothing, and the state processors ignore it.

Results go to Parquet: the file sink for append-only outputs (exactly once
through its commit log) or a ``foreachBatch`` writer that writes each
micro-batch to its own ``batch_id=<n>`` folder, so a batch re-run after a
failure overwrites its own output instead of duplicating it.  Checkpoints
and results live in the run's folder: a replay that names the folder of an
earlier one goes on where that one stopped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlens.session import run_dir
from eventlens.sources.schemas import TABLES
from eventlens.sources.tables import is_directory, stream_table

#: Event time of the end-of-input rows.
END_OF_INPUT = dt.datetime(2200, 1, 1, tzinfo=dt.timezone.utc)
END_OF_INPUT_US = int((END_OF_INPUT - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))

#: State partitions of a query for each core of the cluster.
PARTITIONS_PER_CORE = 3

#: End-of-input row of each table: values that pass the analyses' filters and
#: keys that no real row uses.
END_ROWS: dict[str, dict] = {
    "user_behavior": {"user_id": -1, "item_id": -1, "category_id": -1, "behavior": "pv"},
    "access_lines": {"host": "<end-of-input>", "line": "0.0.0.0 - - 01/01/2200:00:00:00 +0000 GET /<end-of-input>"},
    "market_events": {"user_id": -1, "behavior": "<end-of-input>", "channel": "<end-of-input>"},
    "ad_clicks": {"user_id": -1, "ad_id": -1, "province": "<end-of-input>", "city": None},
    "logins": {"user_id": -1, "ip": None, "event_type": "fail"},
    "order_events": {"order_id": -1, "event_type": "create", "tx_id": "<end-of-orders>"},
    "receipts": {"tx_id": "<end-of-receipts>", "pay_channel": None},
}


def end_row(table: str) -> dict:
    row = dict(END_ROWS[table])
    if "ts" in TABLES[table].fieldNames():
        row["ts"] = END_OF_INPUT
    return row


class Replay:
    """One streaming job: its folder, its sources and its queries.

    ``run_folder`` names the job's folder (default: a new one under the session's
    shared ``spark.checkpoint.dir``).  ``files_per_batch`` bounds a micro-batch; by
    default it takes all files there are.  With ``finish=False`` the
    replay stops once the files are drained and leaves windows and deadlines open,
    so that a later replay in the same folder can go on with files that arrived since.

    A streaming query fixes its number of state partitions when it first
    starts (and keeps it across restarts, through the checkpoint).  Queries
    started here get ``state_partitions``, by default a few per core of the
    cluster (``defaultParallelism``), rather than the session's batch shuffle
    setting: with one per core, the largest would hold up all others.
    """

    def __init__(self, spark: SparkSession, job: str, run_folder: str | None = None, files_per_batch: int | None = None,
                 finish: bool = True, state_partitions: int | None = None):
        self.spark = spark
        self.dir = run_folder or run_dir(spark, job)
        self.files_per_batch = files_per_batch
        self.finish = finish
        self.state_partitions = state_partitions or PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
        self.ending: list[str] = []  # tables whose end-of-input row is still to come

    def run(self, writer: DataStreamWriter) -> StreamingQuery:
        """Run ``writer`` until its input is drained, leaving the session's own settings as they were."""
        key = "spark.sql.shuffle.partitions"
        before = self.spark.conf.get(key)
        self.spark.conf.set(key, str(self.state_partitions))
        try:
            query = writer.trigger(availableNow=True).start()
        finally:
            self.spark.conf.set(key, before)
        query.awaitTermination()
        if query.exception():
            raise query.exception()
        return query

    def drain(self, writer: DataStreamWriter) -> None:
        """Run ``writer`` over all input and then, unless the replay is to go on later, over the end-of-input rows."""
        self.run(writer)
        if self.finish and self.ending:
            for table in self.ending:
                self._write_end(table, [end_row(table)])
            self.ending = []
            self.run(writer)

    def _write_end(self, table: str, rows: list[dict]) -> None:
        schema = TABLES[table]
        self.spark.createDataFrame([tuple(row.get(f) for f in schema.fieldNames()) for row in rows], schema) \
            .coalesce(1).write.mode("append").parquet(self.path(f"end_of_input/{table}"))

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}"

    def source(self, folder: str, table: str, end_of_input: bool = True) -> DataFrame:
        """Stream of ``table`` from ``folder``, followed by its end-of-input row once everything is drained."""
        data = stream_table(self.spark, folder, table, self.files_per_batch)
        if not end_of_input:
            return data
        ends = self.path(f"end_of_input/{table}")
        if not is_directory(self.spark, ends):
            self._write_end(table, [])
        if table not in self.ending:
            self.ending.append(table)
        return data.unionByName(self.spark.readStream.schema(TABLES[table]).parquet(ends))

    def to_files(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        """Drain ``df`` into the Parquet file sink ``name`` (append only)."""
        writer = (df.writeStream.format("parquet").option("path", self.path(name))
                  .option("checkpointLocation", self.path(f"checkpoints/{name}")).outputMode("append"))
        self.drain(writer.partitionBy(*partition_by) if partition_by else writer)

    def to_batches(self, df: DataFrame, name: str, handle: Callable[[DataFrame, int], None],
                   mode: str = "append") -> None:
        """Drain ``df`` into ``handle(batch, batch_id)``, which must be idempotent per batch id."""
        self.drain(df.writeStream.foreachBatch(handle).option("checkpointLocation", self.path(f"checkpoints/{name}"))
                   .outputMode(mode))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None
                 ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler writing each micro-batch to ``path/batch_id=<n>`` (overwrite: idempotent)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return handle


def read_batches(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """All micro-batch outputs written by :func:`batch_writer`, without the batch id."""
    return spark.read.option("basePath", path).parquet(f"{path}/batch_id=*").select(*columns)
