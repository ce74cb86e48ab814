"""Benchmark passages inside training documents, found by winnowing.

Of every ``span`` words in a row, the smallest hash of their k-grams is the
fingerprint. Equal spans have equal fingerprints, so every shared span is found;
and neighbouring spans mostly have the same one, so few need a look-up. A hit
is then extended: the whole spans around it are compared.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.rows import TextFunction, with_text_result
from eventlens.llm.storage import saved
from eventlens.llm.words import byte_values, mix, word_hashes

#: Characters of benchmark text that every task holds at once. A larger benchmark is compared block by block.
BLOCK_CHARS = 20_000_000
#: Words are runs of ASCII letters, digits and everything beyond ASCII.
_WORDS = byte_values(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
_RESULT = "n_words long, spans array<struct<begin:int,end:int>>, items array<string>"


def with_contamination(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
                       item_text_column: str = "text", *, span: int = 13, output: str = "contamination",
                       keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct of ``n_words``, the word ranges (``spans``) found in the benchmark, and their ``items``.

    An item's spans are all its runs of ``span`` words, or the whole item if it is
    shorter. Ranges count words from 0, exclude their end, and neither overlap nor
    touch. ``items`` are the distinct ids, as sorted strings, of items with a span
    in the document. Null and empty texts have no words and no hits; items without
    an id or words find nothing; an empty benchmark gives documents without hits.
    Rows are kept as they are, repeated ones too.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).cast("string").alias("text"))
    items = items.where("item IS NOT NULL AND text IS NOT NULL")
    chars = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(chars // BLOCK_CHARS) + 1
    keep = [c for c in (keep or docs.columns) if c != output]
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        spans = docs.sparkSession.sparkContext.broadcast(_benchmark_spans(part, span))
        last = block == blocks - 1
        found = with_text_result(docs, text_column, "__found", _RESULT, _finder(spans, span),
                                 keep if last and not block else list(dict.fromkeys([*keep, text_column, *(["__before"] if block else [])])))
        if block:
            found = found.withColumn("__found", F.struct(
                F.col("__found.n_words").alias("n_words"), _merged(F.concat("__before.spans", "__found.spans")).alias("spans"),
                F.array_sort(F.array_union("__before.items", "__found.items")).alias("items"))).drop("__before")
        docs = found if last else saved(found.withColumnRenamed("__found", "__before"), "contamination")
    return docs.select(*keep, F.col("__found").alias(output))


def _merged(spans):
    """The union of word ranges, as ranges that neither overlap nor touch."""
    kind = "array<struct<begin:int,end:int>>"

    def add(done, x):
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["begin"].alias("begin"), F.greatest(last["end"], x["end"]).alias("end"))
        joins = (F.size(done) > 0) & (last["end"] >= x["begin"])
        return F.when(joins, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(x))).cast(kind)

    return F.aggregate(F.array_sort(spans), F.array().cast(kind), add)


def _runs(words: np.ndarray, begins: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the runs of ``length`` words that begin at ``begins``."""
    out = np.full(len(begins), length, dtype=np.uint64)
    for i in range(length):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[begins + i])
    return out


def _fingerprints(words: np.ndarray, span: int) -> np.ndarray:
    """For every position, the smallest hash of the k-grams in the span that begins there."""
    k = span // 2 + 1
    grams = _runs(words, np.arange(max(0, len(words) - k + 1)), k)
    count = max(0, len(words) - span + 1)
    out = grams[:count].copy()
    for i in range(1, span - k + 1):
        np.minimum(out, grams[i:i + count], out=out)
    return out


def _benchmark_spans(items: pa.Table, span: int) -> dict:
    """The fingerprints of the items' spans, and by length the spans' hashes with their items."""
    names = items.column("item").to_pylist()
    words, first = word_hashes(items.column("text").combine_chunks() if len(names) else pa.array([], pa.string()), _WORDS)
    counts = np.diff(first)
    by_length = {}
    for length in sorted({*np.minimum(counts[counts > 0], span).tolist()}):
        mine = np.flatnonzero(np.minimum(counts, span) == length)
        begins = np.concatenate([np.arange(first[i], first[i + 1] - length + 1) for i in mine])
        hashes, owner = _runs(words, begins, length), np.repeat(mine, counts[mine] - length + 1)
        order = np.argsort(hashes, kind="stable")
        by_length[length] = hashes[order], owner[order], np.unique(words[begins])
    full = np.flatnonzero(counts >= span)
    prints = [_fingerprints(words[first[i]:first[i + 1]], span) for i in full]
    return {"names": names, "by_length": by_length, "prints": np.unique(np.concatenate([np.zeros(0, np.uint64), *prints]))}


def _finder(spans, span: int) -> Callable[[], TextFunction]:
    def prepare() -> TextFunction:
        benchmark = spans.value
        names, prints = np.array(benchmark["names"], dtype=object), benchmark["prints"]

        def find(texts: pa.Array) -> pa.StructArray:
            words, first = word_hashes(texts, _WORDS)
            marks = np.zeros(len(words) + 1, np.int32)
            pairs = [np.zeros((0, 2), np.int64)]
            for length, (hashes, owner, openings) in benchmark["by_length"].items():
                if length == span:
                    own = _fingerprints(words, span)
                    changed = np.flatnonzero(np.diff(own, prepend=~own[:1]))
                    hit = np.isin(own[changed], prints)
                    begins = np.flatnonzero(np.repeat(hit, np.diff(np.append(changed, len(own)))))
                else:
                    begins = np.flatnonzero(np.isin(words, openings))
                text = np.searchsorted(first, begins, side="right") - 1
                inside = begins + length <= first[text + 1]
                begins, text = begins[inside], text[inside]
                mine = _runs(words, begins, length)
                low, high = np.searchsorted(hashes, mine), np.searchsorted(hashes, mine, side="right")
                begins, text, low, runs = (x[high > low] for x in (begins, text, low, high - low))
                np.add.at(marks, begins, 1)
                np.add.at(marks, begins + length, -1)
                at = np.arange(runs.sum()) + np.repeat(low - (np.cumsum(runs) - runs), runs)
                pairs.append(np.unique(np.stack([np.repeat(text, runs), owner[at]], axis=1), axis=0))
            covered = np.cumsum(marks)[:-1] > 0
            # A range ends where the next word isn't covered or belongs to the next text.
            opens = np.zeros(len(words) + 1, dtype=bool)
            opens[first] = True
            begins = np.flatnonzero(covered & (opens[:-1] | ~np.concatenate([[False], covered[:-1]])[:len(covered)]))
            ends = np.flatnonzero(covered & (opens[1:] | ~np.concatenate([covered[1:], [False]])[:len(covered)])) + 1
            owner = np.searchsorted(first, begins, side="right") - 1
            ranges = pa.StructArray.from_arrays([pa.array((x - first[owner]).astype(np.int32)) for x in (begins, ends)], ["begin", "end"])
            found = [[] for _ in range(len(texts))]
            for i, item in np.concatenate(pairs).tolist():
                found[i].append(names[item])
            return pa.StructArray.from_arrays([
                pa.array(np.diff(first)),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)), ranges),
                pa.array([sorted(set(x)) for x in found], pa.list_(pa.string()))], ["n_words", "spans", "items"])
        return find
    return prepare


def is_contaminated(n_hit, n_words):
    """The library's rule for removal: benchmark passages cover at least a twentieth of the words."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def hit_words(spans):
    """How many words the ranges cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["begin"])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per row of ``documents``, how many of its words lie in passages of ``benchmark`` items, and a digest of the items."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    found = with_contamination(docs, benchmark, keep=["doc_id"])
    n_words, n_hit = F.col("contamination.n_words"), hit_words(F.col("contamination.spans"))
    items = F.col("contamination.items")
    return found.select("doc_id", n_words.alias("n_words"), n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        is_contaminated(n_hit, n_words).alias("contaminated"))
