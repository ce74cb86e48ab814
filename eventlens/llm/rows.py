"""Adding a column computed by an Arrow function to every row of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventlens.llm.words import text_chunks

TextFunction = Callable[[pa.Array], pa.StructArray]


def with_text_result(docs: DataFrame, text_column: str, output: str, result: str,
                     prepare: Callable[[], TextFunction], keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the struct column ``output``, which a function computes from arrays of texts.

    ``prepare`` runs once in every task and returns that function; ``result`` is
    the struct's type. An existing column named ``output`` is replaced. ``keep``
    names the columns to return (default: all), so that unused ones need not pass
    through Python.
    """
    keep = [c for c in (keep or docs.columns) if c != output]
    rest = F.struct(*[F.col(f"`{c}`") for c in keep if c != text_column], F.lit(0).alias("__row"))
    rows = docs.select(rest.alias("rest"), F.col(f"`{text_column}`").cast("string").alias("text"))
    with_text = text_column in keep
    result_type = StructType.fromDDL(result)
    fields = [rows.schema["rest"], *([StructField("text", StringType())] if with_text else []), StructField("result", result_type)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = None
        for batch in text_chunks(batches, "text"):
            compute = compute or prepare()
            columns = batch.columns if with_text else batch.columns[:1]
            yield pa.RecordBatch.from_arrays([*columns, compute(batch.column("text"))], [f.name for f in fields])

    made = rows.mapInArrow(run, StructType(fields))
    return made.select(*[(F.col("text") if c == text_column else F.col("rest").getField(c)).alias(c) for c in keep],
                       F.col("result").alias(output))
