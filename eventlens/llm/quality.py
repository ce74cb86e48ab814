"""Text quality by nearest-neighbour voting in a latent-semantic space.

The terms of a text are hashed character trigrams, which show its vocabulary
and punctuation, and hashed trigrams of character kinds, which show its form:
letter case, digits and marks. One more term counts words that repeat the one before. A truncated singular
value decomposition of the labelled sample turns term weights into short
vectors. Every document is compared with every sample vector, in blocks, and the
nearest ones vote with weights by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.language import held_out
from eventlens.llm.rows import TextFunction, with_text_result
from eventlens.llm.words import byte_values, word_hashes

#: Labelled documents that the model is fitted on, for each label: the first by a hash of their id.
SAMPLE_PER_LABEL = 1500
#: Hash buckets for the two kinds of terms.
TRIGRAMS, FORMS = 2048, 256
#: Characters that a word counts for in the term of repeated words.
REPEAT_WEIGHT = 50
DIMENSIONS = 48
NEIGHBOURS = 15
_SPACES = byte_values(b" \t\n\v\f\r")


def _byte_kinds() -> np.ndarray:
    """What a byte shows of a text's form: white space 0, small 1, capital 2, digit 3, beyond ASCII 4, marks 5 to 31."""
    kinds = np.array([5 + b % 27 for b in range(256)], dtype=np.uint32)
    for begin, end, kind in (("a", "z", 1), ("A", "Z", 2), ("0", "9", 3)):
        kinds[ord(begin):ord(end) + 1] = kind
    kinds[0x80:] = 4
    kinds[[9, 10, 11, 12, 13, 32]] = 0
    return kinds


_KINDS = _byte_kinds()


def term_weights(texts: pa.Array) -> np.ndarray:
    """One row per text: damped term frequencies, with the trigrams and the forms each of length 1, or 0 without any."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[:len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[:offsets[-1]]
    words, first = word_hashes(texts, _SPACES)
    repeats = np.concatenate([[False], words[1:] == words[:-1]])[:len(words)]
    out = np.zeros((len(texts), TRIGRAMS + FORMS), np.float32)
    trigrams, forms = _trigrams(data.astype(np.uint32), 8, TRIGRAMS), _trigrams(_KINDS[data], 5, FORMS - 1)
    for i in range(len(texts)):
        own = slice(offsets[i], max(offsets[i], offsets[i + 1] - 2))
        out[i, :TRIGRAMS] = np.bincount(trigrams[own], minlength=TRIGRAMS)
        out[i, TRIGRAMS:-1] = np.bincount(forms[own], minlength=FORMS - 1)
        out[i, -1] = REPEAT_WEIGHT * np.count_nonzero(repeats[first[i]:first[i + 1]])
    np.sqrt(out, out=out)
    for part in (out[:, :TRIGRAMS], out[:, TRIGRAMS:]):
        part /= np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-9)
    return out


def _trigrams(symbols: np.ndarray, bits: int, buckets: int) -> np.ndarray:
    """A bucket for each three symbols in a row."""
    if len(symbols) < 3:
        return np.zeros(0, np.int64)
    grams = (symbols[:-2] << np.uint32(2 * bits) | symbols[1:-1] << np.uint32(bits) | symbols[2:]) * np.uint32(2654435761)
    return ((grams >> np.uint32(12)) % np.uint32(buckets)).astype(np.int64)


@dataclass
class QualityModel:
    """The labelled sample in latent-semantic space."""

    weights: np.ndarray  # of each term
    axes: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # sample x dimensions, each of length 1
    labels: np.ndarray  # 0 or 1
    shares: np.ndarray  # how many documents of its label a sample vector stands for

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The nearest neighbours' share of label 1, from 0 to 1."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        cosines = _unit(term_weights(texts) * self.weights @ self.axes) @ self.vectors.T
        nearest = min(NEIGHBOURS, len(self.labels))
        at = np.argpartition(-cosines, nearest - 1, axis=1)[:, :nearest]
        votes = np.clip(np.take_along_axis(cosines, at, axis=1), 1e-6, None) ** 4 * self.shares[at]
        return np.clip((votes * self.labels[at]).sum(axis=1) / votes.sum(axis=1), 0, 1).astype(float)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality") -> QualityModel:
    """Fit on the documents whose ids have a label of 0 or 1 in ``labels``.

    At most SAMPLE_PER_LABEL of each label are used, picked by a hash of the id, and
    each vote counts for as many labelled documents as it stands for. Other labels,
    labels without a document and null texts are left out; with nothing left, every
    score is 0.5.
    """
    labelled = labels.where(F.col(label_column).isin(0, 1)).select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("id IS NOT NULL")
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    picked = [labelled.where(F.col("label") == x).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_PER_LABEL) for x in (0, 1)]
    texts = docs.where(F.col(text_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sample = texts.join(F.broadcast(picked[0].unionByName(picked[1])), "id")
    terms = with_text_result(sample, "text", "terms", "weights array<float>", lambda: _listed_weights, keep=["id", "label"])
    # One task fits the whole sample, whose size is bounded; the driver receives the finished model only.
    fitted = terms.select("id", "label", "terms.weights").repartition(1).mapInArrow(_fitted, "labels binary, rarity binary, axes binary, vectors binary").first()
    if fitted is None:
        return QualityModel(*(np.zeros((0, 0)) for _ in range(3)), np.zeros(0, np.int64), np.zeros(0))
    found = np.frombuffer(fitted["labels"], np.int64)
    rarity, axes, vectors = (np.frombuffer(fitted[c], np.float32) for c in ("rarity", "axes", "vectors"))
    size = np.bincount(found, minlength=2)
    share = np.array([counts.get(x, 0) / max(size[x], 1) for x in (0, 1)])
    return QualityModel(rarity, axes.reshape(len(rarity), -1), vectors.reshape(len(found), -1), found, share[found])


def _listed_weights(texts: pa.Array) -> pa.StructArray:
    blocks = [term_weights(texts.slice(i, 200)) for i in range(0, len(texts), 200)]
    weights = np.concatenate([np.zeros((0, TRIGRAMS + FORMS), np.float32), *blocks])
    ends = np.arange(len(weights) + 1, dtype=np.int32) * weights.shape[1]
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(weights.ravel()))], ["weights"])


def _fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The arrays of the model, fitted on ``id, label, weights`` of all batches together; nothing without rows."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    order = np.argsort(np.concatenate([batch.column("id").to_numpy() for batch in batches]), kind="stable")
    labels = np.concatenate([batch.column("label").to_numpy() for batch in batches])[order].astype(np.int64)
    weights = np.concatenate([batch.column("weights").flatten().to_numpy() for batch in batches]).reshape(len(labels), -1)[order]
    rarity = np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0))).astype(np.float32) + 1
    spread = (weights * rarity).astype(np.float64)
    values, axes = np.linalg.eigh(spread.T @ spread)  # the right singular vectors, without the large left ones
    axes = axes[:, np.argsort(-values)[:DIMENSIONS]].astype(np.float32)
    vectors = _unit(weights * rarity @ axes).astype(np.float32)
    yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (labels, rarity, axes, vectors)],
                                     ["labels", "rarity", "axes", "vectors"])


def with_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", *, output: str = "quality",
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` with a struct of ``score`` from 0 to 1, higher where label 1 is likelier.

    Every row is scored by its whole text; null and empty texts get the score of a
    text without terms. The model, a few megabytes, is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare() -> TextFunction:
        def score(texts: pa.Array) -> pa.StructArray:
            blocks = [shared.value.scores(texts.slice(i, 500)) for i in range(0, len(texts), 500)]
            return pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0), *blocks]))], ["score"])
        return score

    return with_text_result(docs, text_column, output, "score double", prepare, keep)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every row of ``documents``, learned from ``labels`` of ids that aren't held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_quality(docs, labels.where(~held_out()))
    score = F.col("quality.score")
    return with_quality(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
