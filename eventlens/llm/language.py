"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language's
dictionary is raw sample text; a document gets the language whose dictionary
makes it smallest, and is rejected where the second best comes close.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.rows import TextFunction, with_text_result

UNKNOWN = "und"
#: The sample that a language is learned from: so many documents, and so many characters from the middle of each.
SAMPLE_DOCUMENTS = 150
SAMPLE_CHARS = 1500
#: Texts are compressed in parts of so many bytes, so that a long text can't become its own dictionary.
PART_BYTES = 2048
#: A document is accepted when its second-best language needs so many bytes more for every byte that the best needs.
LEAST_MARGIN = 0.004
#: Words are told apart by short matches, which zstandard's fast levels skip.
_SETTINGS = {"strategy": zstandard.STRATEGY_GREEDY, "min_match": 4, "window_log": 19, "hash_log": 17, "chain_log": 17,
             "search_log": 4, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
#: Digits, punctuation and control characters of ASCII say nothing about the language.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def language_dictionaries(docs: DataFrame, text_column: str = "text", language_column: str = "lang",
                          order_column: str = "doc_id") -> dict[str, bytes]:
    """Sample text of every language in ``docs``, to compress with; the most frequent language comes first.

    At most SAMPLE_DOCUMENTS a language, in the order of a hash of ``order_column``.
    Rows without a language or text are left out.
    """
    learned = docs.where(F.col(language_column).isNotNull() & (F.length(text_column) > 0))
    frequent = learned.groupBy(F.col(language_column).alias("lang")).count().orderBy(F.desc("count"), "lang").collect()
    middle = F.greatest(F.lit(1), (F.length(text_column) - SAMPLE_CHARS) / 2).cast("int")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place", "text"))
    sample = (learned.select(F.col(language_column).alias("lang"), F.xxhash64(order_column).alias("place"),
                      F.substring(F.col(text_column), middle, F.lit(SAMPLE_CHARS)).alias("text"))
              .withColumn("rank", rank).where(F.col("rank") <= SAMPLE_DOCUMENTS))
    texts: dict[str, list[bytes]] = {row["lang"]: [] for row in frequent}
    for row in sample.orderBy("lang", "rank").collect():
        texts[row["lang"]].append(_letters(row["text"]))
    # zstandard wants eight bytes at least.
    return {lang: b" ".join(parts).ljust(8) for lang, parts in texts.items()}


def _letters(text: str) -> bytes:
    return b" ".join(text.lower().encode().translate(_LETTERS).split())


def with_language(docs: DataFrame, dictionaries: dict[str, bytes], text_column: str = "text", *,
                  output: str = "language", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct of the predicted ``lang``, its ``score`` from 0 to 1, and whether it is ``accepted``.

    Null texts and texts without a letter are ``und`` with score 0 and aren't
    accepted, and neither is anything when no language was learned. Other texts
    always get the language that compresses them best, the more frequent one on a tie;
    they are accepted unless the margin to the second best is narrow. Every row is
    judged by its whole text.
    """
    languages = list(dictionaries)
    learned = docs.sparkSession.sparkContext.broadcast([dictionaries[x] for x in languages])
    return with_text_result(docs, text_column, output, "lang string, score double, accepted boolean",
                            _classifier(languages, learned), keep)


def _classifier(languages: list[str], learned) -> Callable[[], TextFunction]:
    def prepare() -> TextFunction:
        settings = zstandard.ZstdCompressionParameters(**_SETTINGS)
        compressors = []
        for sample in learned.value:
            words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=settings)
            compressors.append(zstandard.ZstdCompressor(dict_data=words, compression_params=settings))

        def judge(text: str | None) -> tuple[str, float, bool]:
            if not compressors or not text or not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0, False
            letters = _letters(text)
            parts = [letters[i:i + PART_BYTES] for i in range(0, len(letters), PART_BYTES)]
            sizes = np.array([sum(len(c.compress(x)) for x in parts) for c in compressors], dtype=float)
            best = int(sizes.argmin())
            score = 1 / np.exp2(-(sizes - sizes[best])).sum()
            second = np.delete(sizes, best).min(initial=np.inf)
            return languages[best], float(score), bool(second - sizes[best] > LEAST_MARGIN * sizes[best])

        def classify(texts: pa.Array) -> pa.StructArray:
            lang, score, accepted = zip(*map(judge, texts.to_pylist()), strict=True) if len(texts) else ((), (), ())
            return pa.StructArray.from_arrays(
                [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())],
                ["lang", "score", "accepted"])
        return classify
    return prepare


def held_out(id_column: str = "doc_id") -> Column:
    """The third of the documents that models never learn from, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every row of ``documents``, learned from its rows that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    dictionaries = language_dictionaries(docs.where(~held_out()))
    return with_language(docs, dictionaries, keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"),
        F.col("language.accepted").alias("accepted"))
