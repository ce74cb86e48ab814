"""Compression of vectors to short codes: one codebook entry for each part of a vector.

Codebooks are learned by k-means over all vectors. Every task assigns its own
vectors and adds them up per entry, so only sums of fixed size leave it. The
nearest entry is found with a geometric near-neighbour access tree over the
entries: its split points know how near and how far the entries of every branch
are, and the distance from a vector to a split point rules out whole branches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.storage import saved
from eventlens.llm.vectors import integer_rows, is_finite, longest

#: Split points of a tree node, and entries that a leaf compares directly.
SPLITS, LEAF = 8, 16
#: Distances are roots and so rounded; a branch must be farther away than any rounding error to be ruled out.
_ROUNDING = 1e-9


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two integer matrices."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    # Floating-point products are fast, and exact while all sums stay below 2**53.
    exact = 4 * a.shape[1] * int(max(np.abs(a).max(), np.abs(b).max())) ** 2 < 1 << 53
    x, y = (a.astype(np.float64), b.astype(np.float64)) if exact else (a, b)
    return ((x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)).astype(np.int64)


class EntryTree:
    """A tree over codebook entries that finds the nearest one of each vector, the lowest index among equally near ones."""

    def __init__(self, entries: np.ndarray, indexes: np.ndarray | None = None):
        indexes = np.arange(len(entries)) if indexes is None else indexes
        self.branches: list[EntryTree] = []
        if len(entries) <= LEAF:
            self.points, self.indexes = entries, indexes
            return
        splits = [0]  # each next split point is the entry farthest from those before it
        apart = squared_distances(entries, entries[:1])
        while len(splits) < SPLITS:
            splits.append(int(apart.min(axis=1).argmax()))
            apart = np.hstack([apart, squared_distances(entries, entries[splits[-1:]])])
        splits = np.unique(splits)
        self.points, self.indexes = entries[splits], indexes[splits]
        others = np.setdiff1d(np.arange(len(entries)), splits)
        apart = squared_distances(entries[others], self.points)
        owner = apart.argmin(axis=1)
        nearest, farthest = [], []
        for split in np.unique(owner):
            mine = owner == split
            self.branches.append(EntryTree(entries[others[mine]], indexes[others[mine]]))
            nearest.append(np.sqrt(apart[mine].min(axis=0)) * (1 - _ROUNDING))
            farthest.append(np.sqrt(apart[mine].max(axis=0)) * (1 + _ROUNDING))
        self.nearest, self.farthest = nearest, farthest

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector, the index of its nearest entry and their squared distance."""
        index, best = np.full(len(vectors), np.iinfo(np.int64).max), np.full(len(vectors), np.iinfo(np.int64).max)
        self._search(vectors, np.arange(len(vectors)), index, best)
        return index, best

    def _search(self, vectors: np.ndarray, rows: np.ndarray, index: np.ndarray, best: np.ndarray) -> None:
        apart = squared_distances(vectors[rows], self.points)
        near = apart.argmin(axis=1)  # points are in order of their indexes, so the first of equal ones is right
        found, at = apart[np.arange(len(rows)), near], self.indexes[near]
        better = (found < best[rows]) | (found == best[rows]) & (at < index[rows])
        best[rows[better]], index[rows[better]] = found[better], at[better]
        apart = np.sqrt(apart)
        for branch, nearest, farthest in zip(self.branches, self.nearest if self.branches else [], self.farthest if self.branches else [], strict=True):
            reach = np.sqrt(best[rows])[:, None]
            # An entry as near as the best one may still have a lower index, so only farther branches go.
            too_far = (apart + reach < nearest) | (apart * (1 - _ROUNDING) - reach > farthest)
            left = rows[~too_far.any(axis=1)]
            if len(left):
                branch._search(vectors, left, index, best)


def _split(batch: pa.RecordBatch, size: int, scale: int, parts: int) -> np.ndarray:
    """The parts of a batch's vectors: part, row, component. ``size`` is a multiple of ``parts``."""
    return integer_rows(batch.column("vector"), size, scale).reshape(batch.num_rows, parts, size // parts).transpose(1, 0, 2)


def _sums(codebooks: np.ndarray, size: int, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per part and entry, the sums of the components of this task's vectors, and their number as the last one."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in codebooks]
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for part, vectors in enumerate(_split(batch, size, scale, parts)):
                index, _ = trees[part].search(vectors)
                np.add.at(sums[part], index, np.pad(vectors, ((0, 0), (0, 1)), constant_values=1))
        part, entry = np.nonzero(sums[:, :, -1])
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), *map(pa.array, sums[part, entry].T)],
                                         ["part", "entry", *[f"s{i}" for i in range(width + 1)]])
    return run


def learned_codebooks(vectors: DataFrame, size: int, *, scale: int, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, component) for ``id, vector``, starting from the vectors with the smallest ids.

    Each round moves every entry to the rounded-down mean of its vectors; unused
    entries stay. Only sums per entry, ``parts * entries`` rows, reach the driver.
    """
    first = vectors.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").toArrow()
    codebooks = np.concatenate([np.zeros((parts, 0, size // parts), np.int64),
                                *[_split(batch, size, scale, parts) for batch in first.to_batches()]], axis=1)
    names = [f"s{i}" for i in range(size // parts + 1)]
    schema = ", ".join(f"{c} long" for c in ["part", "entry", *names])
    for _ in range(rounds if first.num_rows else 0):
        sums = vectors.select("vector").mapInArrow(_sums(codebooks, size, scale), schema).groupBy("part", "entry").agg(*[F.sum(c) for c in names])
        found = np.array([list(row) for row in sums.collect()], np.int64)
        codebooks[found[:, 0], found[:, 1]] = found[:, 2:-1] // found[:, -1:]
    return codebooks


def _coded(codebooks: np.ndarray, size: int, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in codebooks]
        for batch in batches:
            found = [tree.search(part) for tree, part in zip(trees, _split(batch, size, scale, len(trees)), strict=True)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([row.tobytes().hex() for row in codes], pa.string()),
                 pa.array(sum(error for _, error in found))], ["id", "label", "code", "error"])
    return run


def compressed(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", *,
               scale: int = 1024, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """One row per usable vector: its id, ``code``, ``error``, ``label_error`` and ``codebooks_sha256``.

    A component ``x`` counts as ``floor(scale * x)``, held within 2**26. ``code`` has
    the index of each part's nearest entry, two hexadecimal digits each, so
    ``entries`` is at most 256. ``error`` is the squared distance to what the code stands
    for, and ``label_error`` its sum over all rows of the label, null being one. Rows
    whose vector is null or holds a null or a non-finite number are dropped. Shorter
    vectors count as filled up with zeros. Repeated rows count each time; rows
    without an id come last where ids decide. An empty table gives no rows. Other columns are ignored.
    """
    rows = (vectors.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{vector_column}`").cast("array<double>").alias("vector"),
                           F.col(f"`{label_column}`").alias("label")).where(is_finite("vector")))
    size = -(-longest(rows, "vector") // parts) * parts
    codebooks = learned_codebooks(rows.select("id", "vector"), size, scale=scale, parts=parts, entries=entries, rounds=rounds)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    label_type = rows.schema["label"].dataType.simpleString()
    codes = saved(rows.mapInArrow(_coded(codebooks, size, scale), f"id long, label {label_type}, code string, error long"), "vector-codes")
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (codes.join(totals, F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("id").alias(id_column), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The ``embeddings`` table as codes of four bytes."""
    return compressed(spark.read.parquet(f"{folder}/embeddings.parquet"))
