"""Groups of documents whose SimHash fingerprints differ in few bits.

A fingerprint has 64 bits: eight bytes at fixed positions. Two fingerprints that
differ in two bits share at least six positional bytes, so links are found in an
inverted index from positional bytes to fingerprints. A list of a single byte
would hold a 256th of the whole corpus; therefore the positions are dealt into
one group more than twice the radius needs, and a list stands for the bytes of
two groups. Scanning a list tallies the positional bytes that its members share;
only pairs that reach the guaranteed number are compared bit by bit.

Lists can still grow long where thousands of near copies differ in few bits.
Members of long lists are indexed again by as many bytes as linked fingerprints
must share. Such a list can hold no more than the 65,536 values of the two
remaining bytes, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.llm.storage import saved
from eventlens.llm.words import text_chunks

POSITIONS = 8
SEED = 42
#: Shingles whose bits are counted at once: 4 MB of votes.
_VOTES = 1 << 16
#: Longer lists are split by more positional bytes.
LONG_LIST = 1_000


def simhash(text: bytes, words: int) -> int:
    """The fingerprint of UTF-8 text: a bit is set if it is set in over half of the XXH64 hashes of its shingles.

    A-Z count as a-z, words are separated by ASCII white space, and a shingle is
    ``words`` words joined by spaces, counted as often as it occurs. A shorter text is
    one shingle; without words the fingerprint is zero.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(len(tokens) - words + 1, 1)
    ends = ends[-n:]
    votes = np.zeros(64, np.int64)
    for at in range(0, n, _VOTES):
        spans = zip(starts[at:min(at + _VOTES, n)].tolist(), ends[at:at + _VOTES].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def _fingerprinted(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            prints = [simhash(t.as_buffer().to_pybytes() if t.is_valid else b"", words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints, pa.int64())], ["id", "fingerprint"])
    return run


def _listed(prints: DataFrame, sets: list[tuple[int, ...]]) -> DataFrame:
    """``key, fingerprint``: each fingerprint once for every set of positions, under the bytes that it has there."""
    def key(number: int, positions: tuple[int, ...]) -> Column:
        mask = sum(0xFF << 8 * p for p in positions)
        signed = mask - (1 << 64) if mask >> 63 else mask
        return F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(signed)))
    return prints.select("fingerprint", F.explode(F.array(*[key(i, s) for i, s in enumerate(sets)])).alias("key"))


def linked_fingerprints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Rows ``a, b``: all pairs of distinct values of ``fingerprint`` that differ in 1 to ``radius`` bits; some come repeatedly.

    ``radius`` can be up to 6. Nulls are ignored; an empty table gives no rows.
    """
    prints = prints.where("fingerprint IS NOT NULL").select("fingerprint").distinct()
    # Of radius + 2 groups of positions, two at least are the same in both fingerprints.
    groups = [tuple(range(i, POSITIONS, radius + 2)) for i in range(radius + 2)]
    lists = _listed(prints, [a + b for a, b in combinations(groups, 2)])
    sizes = lists.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    lists = saved(lists.join(sizes, "key"), "fingerprint-lists")
    crowded = lists.where(F.col("size") > LONG_LIST).select("fingerprint").distinct()
    split = _listed(crowded, list(combinations(range(POSITIONS), POSITIONS - radius)))
    lists = lists.where(F.col("size") <= LONG_LIST).select("fingerprint", "key").unionByName(split)
    return lists.repartition("key").sortWithinPartitions("key").mapInArrow(_scanned(radius), "a long, b long")


def _scanned(radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compares every member of a list with the ones before it, for lists that follow each other in order of their keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            old = len(keys)
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            prints = np.concatenate([prints, batch.column("fingerprint").to_numpy()])
            first = np.concatenate([[True], keys[1:] != keys[:-1]])
            begin = np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))
            rows, back = np.arange(old, len(keys)), 1
            while len(rows := rows[rows - back >= begin[rows]]):
                differing = prints[rows] ^ prints[rows - back]
                shared = (differing.view(np.uint8).reshape(-1, POSITIONS) == 0).sum(axis=1)
                near = np.flatnonzero(shared >= POSITIONS - radius)
                near = rows[near[np.bitwise_count(differing[near].view(np.uint64)) <= radius]]
                if len(near):
                    yield pa.RecordBatch.from_arrays([pa.array(prints[near]), pa.array(prints[near - back])], ["a", "b"])
                back += 1
            # The last list may go on in the next batch.
            keys, prints = keys[begin[-1]:], prints[begin[-1]:]
    return run


def fingerprint_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                       words: int = 5, radius: int = 2) -> DataFrame:
    """One row per document: its id, its ``fingerprint`` (16 hexadecimal digits) and its ``component_id``.

    Documents link when their fingerprints differ in ``radius`` bits or fewer;
    ``component_id`` is the smallest id reachable by links. Null, empty and blank
    texts have the fingerprint zero, and link like any other. Rows without an
    id are returned with a null component and take no part. Rows that repeat an
    id are fingerprinted each by its own text. An empty table gives no rows. Other
    columns are ignored.
    """
    docs = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    prints = saved(docs.mapInArrow(_fingerprinted(words), "id long, fingerprint long"), "fingerprints")
    firsts = prints.where("id IS NOT NULL").groupBy("fingerprint").agg(F.min("id").alias("first"))
    components = connected_components(linked_fingerprints(firsts, radius)).withColumnRenamed("node", "fingerprint")
    rooted = firsts.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    grouped = rooted.join(smallest, "component").select("fingerprint", "component_id")
    return (prints.join(grouped, "fingerprint", "left")
            .select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")))


def document_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the ``documents`` table by fingerprints of three-word shingles that differ in at most two bits."""
    return fingerprint_groups(spark.read.parquet(f"{folder}/documents.parquet"), words=3, radius=2)
