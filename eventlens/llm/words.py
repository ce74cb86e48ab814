"""Word and shingle hashes of whole text columns, computed on the bytes of Arrow batches with numpy.

A word is a run of bytes that a 256-entry table maps to something other than
zero; the table also folds A-Z to a-z. Working on bytes costs a task a few
nanoseconds a character and never builds a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once. A task needs about 60 times this, or 60 times its longest text.
CHUNK_BYTES = 1_000_000
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(separators: bytes) -> np.ndarray:
    """Table from byte to a random-looking odd number: A-Z as a-z, and zero for ``separators``."""
    table = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    table[np.frombuffer(separators, dtype=np.uint8)] = 0
    return table


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_chunks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of at most CHUNK_BYTES of ``column``, or of one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < batch.num_rows:
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def word_hashes(texts: pa.Array, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and for each text the position of its first word.

    The second array has one more entry, the number of words. Equal words have
    equal hashes wherever they stand; null texts have no words.
    """
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0]) if len(texts) else 0
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    raw = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    number = values[raw]
    inside = number != 0
    cut = np.zeros(size + 1, dtype=bool)  # a text begins here, so no word runs across
    cut[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    starts = np.flatnonzero(begins)
    cut[:-1] |= ~inside
    stops = np.flatnonzero(cut)
    ends = stops[np.searchsorted(stops, starts, side="right")]
    room = 1 << (size - 1).bit_length()
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(number * _powers(_BASE, room)[:size], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, room)[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within a text, and for each text the position of its first run.

    A text with some words, but fewer than ``length``, has its whole sequence as its one run.
    """
    counts = np.diff(first)
    short = np.minimum(counts, length)
    runs = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    begins = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begins[-1]) - np.repeat(begins[:-1] - first[:-1], runs)
    short = np.repeat(short, runs)
    padded = np.concatenate([words, np.zeros(length, np.uint64)])
    out = short.astype(np.uint64)
    for i in range(length):
        out = mix(out * np.uint64(_BASE) + np.where(i < short, padded[at + i], np.uint64(0)))
    return out, begins
