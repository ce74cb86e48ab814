"""A corpus from raw documents to training sequences, in five stages.

Each stage works on all rows that the one before it kept, written as Parquet in
between. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.decontamination import hit_words, is_contaminated, with_contamination
from eventlens.llm.language import language_dictionaries, with_language
from eventlens.llm.packing import packed, tokenized_pieces
from eventlens.llm.quality import fit_quality, with_quality
from eventlens.llm.similarity_join import near_duplicate_groups
from eventlens.llm.storage import saved


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised. The languages are learned from the documents' own labels."""
    judged = with_language(docs, language_dictionaries(docs), output="__language")
    return judged.where("__language.accepted").select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score as quality 1, learned from all ``labels``."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_quality(docs, model, output="__quality").where("__quality.score >= 0.5").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates, the first by id: five-word shingles, 80 percent alike.

    Rows are told apart by a stored number, as ids can be missing or repeated.
    """
    rows = saved(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicate_groups(rows, "__row", words=5, percent=80).select("__row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))["__row"]
    kept = rows.select("__row", "doc_id").join(groups, "__row").groupBy("component_id").agg(first.alias("__row"))
    return rows.join(kept.select("__row"), "__row", "left_semi").select(*docs.columns)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that benchmark passages cover to a twentieth or more."""
    found = with_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), output="__found")
    bad = is_contaminated(hit_words(F.col("__found.spans")), F.col("__found.n_words"))
    return found.where(~bad).select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's tokens, packed into sequences of at most 4096: a row per piece with its ids and place."""
    pieces = tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = saved(pieces.withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    # Only lengths are needed to find the places; the ids join them by the stored row number.
    places = packed(pieces.select("row", "doc_id", "piece", "length")).select("row", "sequence_id", "offset")
    return pieces.join(places, "row").drop("row")


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("decontamination", free_of_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
