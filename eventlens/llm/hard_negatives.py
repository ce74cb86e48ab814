"""Hard negatives: vectors of other labels that score almost as high as an anchor's own kind.

Every anchor is scored against all rows. Anchors are taken in blocks of fixed
size, which go to every task; the rows stay where they are read, and a task returns
only the best few of each anchor. Scores are inner products of integers, several
at once: the components of a few candidates, made non-negative, lie side by side in
separate fields of one wide number. Multiplying it by an anchor's component
multiplies them all, and no field can run over into the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.vectors import integer_rows, is_finite, longest
from eventlens.session import run_dir

#: Anchors that are scored in one pass over the rows: 2 MB at 64 components.
ANCHORS_PER_PASS = 4_096
#: Scores that a task holds at once.
_SCORES = 1 << 21
#: Integers up to this many bits are exact in a floating-point number, whose products are the fastest.
_WIDE = 53


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The inner product of every anchor with every row, exact as long as it fits into a long."""
    if not anchors.size or not rows.size:
        return np.zeros((len(anchors), len(rows)), np.int64)
    low_a, low_r = anchors.min(), rows.min()
    a, r = anchors - low_a, rows - low_r
    width = max(1, (a.shape[1] * int(a.max()) * int(r.max())).bit_length())
    fields = _WIDE // width
    if not fields:  # the numbers are too large to share one
        return anchors @ rows.T
    padded = np.pad(r, ((0, -len(r) % fields), (0, 0))).reshape(-1, fields, r.shape[1])
    shifts = width * np.arange(fields)
    wide = (padded << shifts[:, None]).sum(axis=1)
    products = (a.astype(np.float64) @ wide.T.astype(np.float64)).astype(np.int64)
    scores = (products[:, :, None] >> shifts & (1 << width) - 1).reshape(len(a), -1)[:, :len(r)]
    return scores + low_r * a.sum(axis=1)[:, None] + low_a * r.sum(axis=1) + a.shape[1] * low_a * low_r


class _Best:
    """The best ``keep`` rows of each of several lists: the highest scores, then the smallest ids."""

    def __init__(self, lists: int, keep: int):
        self.keep, self.least = keep, np.full(lists, np.iinfo(np.int64).min)
        self.of, self.ids, self.scores = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, of: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        of, ids, scores = (np.concatenate(x) for x in ((self.of, of), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, of))
        of = of[order]
        rank = np.arange(len(of)) - np.searchsorted(of, of)
        order, of, rank = order[rank < self.keep], of[rank < self.keep], rank[rank < self.keep]
        self.of, self.ids, self.scores = of, ids[order], scores[order]
        full = rank == self.keep - 1
        self.least[of[full]] = self.scores[full]  # anything lower is not among the best


def _chunks(batches: Iterator[pa.RecordBatch], anchors: np.ndarray, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and scores (anchor, row) of the task's rows, some at a time."""
    step = max(1, _SCORES // len(anchors))
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            yield (part.column("id").to_numpy(), part.column("label").to_numpy(),
                   packed_products(anchors, integer_rows(part.column("vector"), anchors.shape[1], scale)))


def _result(best: _Best) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(best.of), pa.array(best.ids), pa.array(best.scores)], ["list", "id", "score"])


def _own_kind(ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, scale: int, keep: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best other rows of each anchor's label within a task; ``list`` is the anchor's number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(anchors), keep)
        for row_ids, row_labels, scores in _chunks(batches, anchors, scale):
            found = (scores >= best.least[:, None]) & (row_labels == labels[:, None]) & (row_ids != ids[:, None])
            anchor, row = np.nonzero(found)
            best.add(anchor, row_ids[row], scores[anchor, row])
        yield _result(best)
    return run


def _other_kinds(labels: np.ndarray, anchors: np.ndarray, scale: int, keep: int, of: np.ndarray, low: np.ndarray,
                 high: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best rows of other labels with scores from ``low`` to ``high``; ``list`` is the number of a positive, whose anchor is ``of``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(of), keep)
        # The positives of an anchor are compared one after the other, so that scores are not repeated for each.
        turn = np.arange(len(of)) - np.searchsorted(of, of)
        for row_ids, row_labels, scores in _chunks(batches, anchors, scale):
            other = row_labels != labels[:, None]
            for k in range(turn.max(initial=-1) + 1):
                lists = np.flatnonzero(turn == k)
                mine = scores[of[lists]]
                found = (mine >= np.maximum(best.least, low)[lists, None]) & (mine <= high[lists, None]) & other[of[lists]]
                place, row = np.nonzero(found)
                best.add(lists[place], row_ids[row], mine[place, row])
        yield _result(best)
    return run


def _first(found: DataFrame, keep: int) -> DataFrame:
    """The best ``keep`` rows of each list over all tasks, with their ``rank``."""
    order = Window.partitionBy("list").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label", *, scale: int = 256, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """Rows ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A component ``x`` counts as ``floor(scale * x)``, held within 2**26, and a score is the
    inner product with the anchor. The highest come first, among equal ones the
    smallest id. An anchor, a row for which ``is_anchor`` holds, has the first
    ``positives`` other rows of its label. Each of those is returned with the first
    ``negatives`` rows of other labels that score between ``percent`` of its own score,
    bounds included.

    Rows take no part if their id, label or vector is null or the vector holds a
    null or a non-finite number. Labels are integers. Shorter vectors count as filled up with zeros.
    Repeated rows count each time, but no row with an anchor's id is its positive. An
    empty table gives no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{label_column}`").cast("long").alias("label"),
                           F.col(f"`{vector_column}`").cast("array<double>").alias("vector"), is_anchor.alias("anchor"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite("vector")))
    size = longest(rows, "vector")
    out = run_dir(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(f"{out}/block=-1")
    task_rows = rows.select("id", "label", "vector")
    for number, block in enumerate(batched(rows.where("anchor").drop("anchor").toLocalIterator(), ANCHORS_PER_PASS)):
        ids, labels = (np.array([row[c] for row in block], np.int64) for c in ("id", "label"))
        anchors = integer_rows(pa.array([row["vector"] for row in block], pa.list_(pa.float64())), size, scale)
        found = task_rows.mapInArrow(_own_kind(ids, labels, anchors, scale, positives), "list long, id long, score long")
        own = np.array([list(row) for row in _first(found, positives).orderBy("list", "rank").select("list", "id", "score").collect()],
                       np.int64).reshape(-1, 3)
        low, high = -(-percent[0] * own[:, 2] // 100), percent[1] * own[:, 2] // 100
        found = task_rows.mapInArrow(_other_kinds(labels, anchors, scale, negatives, own[:, 0], low, high), "list long, id long, score long")
        pairs = spark.createDataFrame(pa.table({"list": np.arange(len(own)), "anchor_id": ids[own[:, 0]], "positive_id": own[:, 1],
                                                "positive_score": own[:, 2]}))
        (_first(found, negatives).join(pairs, "list")
         .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
         .write.parquet(f"{out}/block={number}"))
    return spark.read.schema(schema).parquet(f"{out}/block=*")


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth row of the ``embeddings`` table. Every seventh row first moves to the next label."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)
