"""Packing tokenised documents into training sequences of a fixed length.

How many pieces there are of each length is all that a packing depends on, and
lengths end at the sequence length. So the plan is made from that small table
of counts, whatever the number of documents, and each piece then finds its
place from its length and its rank among pieces of that length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from eventlens.llm.storage import saved
from eventlens.llm.words import byte_values, text_chunks, word_hashes

END_OF_DOCUMENT = 1
#: Distinct words whose ids a Python worker remembers, about 35 bytes each.
MEMORY_WORDS = 2_000_000
_SPACES = byte_values(b" \t\n\v\f\r")
_PLAIN = re.compile(rb"([a-z]+)([!-&(-/:-@\[-`{-~]*)")
_PIECES = "doc_id long, piece int, start long, length long, ids array<int>, ids_crc32 long"


class WordIds:
    """Token ids of words, remembered from batch to batch.

    The tokenizer drops white space and never joins characters across it, so a
    text's ids are those of its words in turn. Plain words skip the tokenizer's
    normalisation, which leaves them as they are. What is remembered lies in sorted
    tables that double in size, so that a new batch seldom sorts the old words again.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # word hashes, numbers of ids, ids

    def _learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        parts: dict[bytes, list[int]] = {b"": []}
        plain = [_PLAIN.fullmatch(word) for word in words]
        for part in {part for match in plain if match for part in match.groups()} - {b""}:
            parts[part] = [t.id for t in self.tokenizer.model.tokenize(part.decode())]
        others = iter(self.tokenizer.encode_batch_fast([w.decode() for w, m in zip(words, plain, strict=True) if not m],
                                                       add_special_tokens=False))
        ids = [parts[m[1]] + parts[m[2]] if m else next(others).ids for m in plain]
        table = keys, np.array([len(x) for x in ids]), np.array([i for x in ids for i in x], dtype=np.uint32)
        if sum(len(t[0]) for t in self.tables) > MEMORY_WORDS:
            self.tables = []
        while self.tables and len(self.tables[-1][0]) < 2 * len(table[0]):
            keys, sizes, ids = (np.concatenate(x) for x in zip(self.tables.pop(), table, strict=True))
            order = np.argsort(keys)
            table = keys[order], sizes[order], ids[_ranges((np.cumsum(sizes) - sizes)[order], sizes[order])]
        self.tables.append(table)

    def _recall(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word hash the number of its ids, -1 if it is new, and their place in the returned ids."""
        sizes, starts, ids, total = np.full(len(keys), -1), np.zeros(len(keys), np.int64), [], 0
        for known, lengths, own in self.tables:
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            here = known[at] == keys
            sizes[here] = lengths[at[here]]
            starts[here] = (np.cumsum(lengths) - lengths)[at[here]] + total
            ids.append(own)
            total += len(own)
        return sizes, starts, np.concatenate([np.zeros(0, np.uint32), *ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and for each text the position of its first id."""
        hashes, first = word_hashes(texts, _SPACES)
        keys, example, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        sizes, starts, ids = self._recall(keys)
        while (new := sizes < 0).any():  # again only if the memory was full and began anew
            self._learn(keys[new], _words_at(texts, first, example[new]))
            sizes, starts, ids = self._recall(keys)
        sizes, starts = sizes[inverse], starts[inverse]
        return ids[_ranges(starts, sizes)], np.concatenate([[0], np.cumsum(sizes)])[first]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each of the ranges in turn."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _words_at(texts: pa.Array, first: np.ndarray, at: np.ndarray) -> list[bytes]:
    """The words with these numbers, counted over all texts, with A-Z in lower case."""
    out: list[bytes] = [b""] * len(at)
    order = np.argsort(at)
    owner = np.searchsorted(first, at[order], side="right") - 1
    text, words = -1, []
    for k, i in zip(order.tolist(), owner.tolist(), strict=True):
        if i != text:
            text, words = i, texts[i].as_py().encode().lower().split()
        out[k] = words[at[k] - first[i]]
    return out


def tokenized_pieces(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                     limit: int = 4096) -> DataFrame:
    """The token ids of every document, cut into pieces of at most ``limit``.

    A document's ids are those of its text and then END_OF_DOCUMENT, so a null or
    empty text has one. Only longer documents are cut, and only their last piece
    may be shorter. ``ids_crc32`` is the CRC-32 of the piece's ids as unsigned
    little-endian 32-bit numbers. Null ids stay null, repeated rows repeat their
    pieces, an empty table has none, and other columns are ignored.
    ``tokenizer`` is a file of the tokenizers library that every executor can read.
    """
    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(_tokenize(tokenizer, limit), _PIECES))


@lru_cache(maxsize=2)
def word_ids(tokenizer: str) -> WordIds:
    """One memory for each tokenizer and Python worker, which outlives a task."""
    return WordIds(tokenizer)


def _tokenize(tokenizer: str, limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        for batch in text_chunks(batches, "text"):
            ids, first = words.encode(batch.column("text"))
            ids = np.insert(ids, first[1:], END_OF_DOCUMENT)
            first = first + np.arange(len(first))
            sizes = np.diff(first)
            pieces = -(-sizes // limit)
            piece = _ranges(np.zeros(len(pieces), np.int64), pieces)
            begins = np.repeat(first[:-1], pieces) + piece * limit
            ends = np.minimum(begins + limit, np.repeat(first[1:], pieces))
            crc = [zlib.crc32(ids[a:b].astype("<u4", copy=False)) for a, b in zip(begins, ends, strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(pieces)), pieces))),
                pa.array(piece.astype(np.int32)), pa.array(piece * limit), pa.array(ends - begins),
                pa.ListArray.from_arrays(pa.array(np.append(begins, len(ids)).astype(np.int32)), pa.array(ids.view(np.int32))),
                pa.array(crc, pa.int64())], ["doc_id", "piece", "start", "length", "ids", "ids_crc32"])
    return run


def packed(pieces: DataFrame, limit: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in a sequence of at most ``limit`` tokens.

    Places in a sequence follow each other without gaps from 0. ``pieces`` needs
    ``doc_id``, ``piece`` and ``length`` from 1 to ``limit``; it should be a stored
    table, as it is read twice. Repeated rows get places of their own.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``limit`` rows
    shares = sum(counts.values()) // 1_000_000 + 8
    # Ranks within a length, found share by share, so that a very common length isn't one task's work.
    placed = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = (placed.groupBy("length", "share").count()
              .select("length", "share", (F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count")).alias("before")))
    within = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece"))
    ranked = (placed.withColumn("within", within).join(before, ["length", "share"])
              .withColumn("rank", F.col("before") + F.col("within") - 1).drop("share", "within", "before"))
    slots = packing_plan(counts, limit)
    schema = StructType([*ranked.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranked.mapInArrow(_place(slots), schema).drop("rank")


def _place(slots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = slots[:, 0] << 48 | slots[:, 1]
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            slot = slots[np.searchsorted(keys, batch.column("length").to_numpy() << 48 | rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])],
                                             [*batch.schema.names, "sequence_id", "offset"])
    return run


def packing_plan(counts: dict[int, int], limit: int) -> np.ndarray:
    """Rows ``length, first rank, first sequence, offset`` sorted by the first two, for pieces counted by length.

    The longest pieces left come first. Their gap is filled exactly by one, two or
    three pieces whose lengths sum to it, found in a bitmap of the lengths in stock;
    the combination is used as often as the stock allows. Only where none fits
    exactly does the longest piece that fits go in, and the search goes on with the
    smaller gap. Each step uses up a length, so the number of steps is bounded by
    ``limit``.
    """
    stock = _Stock(counts, limit)
    slots, sequence = [], 0
    while stock.bits:
        length = stock.bits.bit_length() - 1
        filled = [length]
        stock.take(length)
        while gap := limit - sum(filled):
            more = stock.exactly(gap) or stock.longest(gap)
            if not more:
                break
            for x in more:
                stock.take(x)
            filled += more
        again = min(stock.left[x] // filled.count(x) for x in set(filled))
        offset = 0
        for x in filled:
            slots.append((x, stock.used[x], sequence, offset))
            stock.used[x] += again + 1
            offset += x
        for x in filled:
            stock.take(x, again)
        sequence += again + 1
    return np.array(sorted(slots), dtype=np.int64).reshape(-1, 4)


class _Stock:
    """Counts of the lengths left, with bitmaps of the lengths in stock, upwards and downwards."""

    def __init__(self, counts: dict[int, int], limit: int):
        self.limit = limit
        self.left = {n: c for n, c in counts.items() if c}
        self.used = dict.fromkeys(self.left, 0)
        self.bits = sum(1 << n for n in self.left)
        self.mirror = sum(1 << limit - n for n in self.left)

    def take(self, length: int, times: int = 1) -> None:
        self.left[length] -= times
        if times and not self.left[length]:
            self.bits ^= 1 << length
            self.mirror ^= 1 << self.limit - length

    def exactly(self, gap: int) -> list[int]:
        """One, two or three lengths in stock that sum to ``gap``, longest first, or none."""
        if self.bits >> gap & 1:
            return [gap]
        if pair := self._pair(gap):
            return pair
        below = self.bits & (1 << gap) - 1
        while below:
            longest = below.bit_length() - 1
            if 3 * longest < gap:
                break
            below ^= 1 << longest
            pair = self._pair(gap - longest)
            if pair and self.left[longest] > pair.count(longest):
                return [longest, *pair]
        return []

    def _pair(self, total: int) -> list[int]:
        """Lengths a >= b with a + b = total: the bits that both bitmaps have once they are aligned at the total."""
        if total < 2:
            return []
        both = self.bits & self.mirror >> self.limit - total & (1 << total) - 1
        if total % 2 == 0 and both >> total // 2 & 1 and self.left[total // 2] < 2:
            both ^= 1 << total // 2
        longest = both.bit_length() - 1
        return [longest, total - longest] if longest > 0 else []

    def longest(self, gap: int) -> list[int]:
        fits = self.bits & (2 << gap) - 1
        return [fits.bit_length() - 1] if fits else []


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Every piece of the ``documents`` table with its place in sequences of 4096 tokens.

    ``tokenizer_folder`` holds ``word_bpe_49k.json``; by default TOKENIZER_DIR names it.
    """
    tokenizer = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = saved(tokenized_pieces(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer), "token-pieces")
    return packed(pieces.drop("ids")).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
