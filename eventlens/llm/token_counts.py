"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A batch of changes becomes a few signed sums, which are added to those of earlier
batches. Nothing counted before is counted again, and a batch that is replayed
after a failure changes nothing.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import packing
from eventlens.llm.rows import TextFunction, with_text_result
from eventlens.session import run_dir

KEYS = ["source", "lang", "tokenizer"]
_DELTA = "source string, lang string, tokenizer string, documents long, tokens long"


def with_token_count(docs: DataFrame, tokenizer: str, text_column: str = "text", *, output: str = "tokens",
                     keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the number of tokens of every whole text, 0 for null and empty ones.

    ``tokenizer`` is a file of the tokenizers library whose tokens don't reach across
    white space, which every executor can read.
    """
    def prepare() -> TextFunction:
        word_ids = packing.word_ids(tokenizer)

        def count(texts: pa.Array) -> pa.StructArray:
            return pa.StructArray.from_arrays([pa.array(np.diff(word_ids.encode(texts)[1]))], ["n"])
        return count

    counted = with_text_result(docs, text_column, output, "n long", prepare, keep)
    return counted.withColumn(output, F.col(output)["n"])


class TokenTotals:
    """A rollup in the folder ``path``, written by one job at a time.

    Each batch's sums are written aside and then renamed into place, so a batch is
    there as a whole or not at all. The folder needs a file system with atomic renames.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def commit(self, batch: int, changes: DataFrame) -> bool:
        """Add ``changes`` under the number ``batch``; returns False, and does nothing, if that is there already.

        A change has the KEYS, ``old_tokens`` and ``new_tokens``: an insert has no old
        count, a delete no new one, and a revised count both. A document that moves
        to other keys is a delete and an insert. Null keys are a group of their own;
        changes with neither count do nothing.
        """
        target = self._path(f"batches/batch={int(batch)}")
        files = target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if files.exists(target):
            return False
        aside = f"{self.path}/{os.path.basename(run_dir(self.spark, 'token-totals'))}"
        old, new = F.col("old_tokens"), F.col("new_tokens")
        (changes.groupBy(*KEYS)
         .agg(F.sum(new.isNotNull().cast("long") - old.isNotNull().cast("long")).alias("documents"),
              F.sum(F.coalesce(new, F.lit(0)) - F.coalesce(old, F.lit(0))).cast("long").alias("tokens"))
         .write.parquet(aside))
        files.mkdirs(target.getParent())
        if not files.rename(self.spark._jvm.org.apache.hadoop.fs.Path(aside), target):
            raise OSError(f"cannot rename {aside} to {target}")
        return True

    def totals(self) -> DataFrame:
        """The ``documents`` and ``tokens`` by KEYS after all batches, without groups that are empty again."""
        parts = self._path("batches")
        if not parts.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(parts):
            return self.spark.createDataFrame([], _DELTA)
        return (self.spark.read.schema(_DELTA).parquet(f"{self.path}/batches").groupBy(*KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents <> 0 OR tokens <> 0"))

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")


def document_token_totals(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Documents and tokens by source and language over the whole ``documents`` table, inserted as one batch.

    ``tokenizer_folder`` holds ``word_bpe_49k.json``; by default TOKENIZER_DIR names it.
    """
    tokenizer = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = with_token_count(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, keep=["source", "lang"])
    rollup = TokenTotals(spark, run_dir(spark, "token-totals"))
    rollup.commit(0, counted.select("source", "lang", F.lit("word_bpe_49k").alias("tokenizer"),
                                    F.lit(None).cast("long").alias("old_tokens"), F.col("tokens").alias("new_tokens")))
    return rollup.totals()
