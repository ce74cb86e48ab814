"""Fingerprint groups, vector codes and hard negatives against plain versions, on small made-up rows with odd cases among them."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from eventlens.llm import hard_negatives as negatives
from eventlens.llm import simhash_groups
from eventlens.llm.hard_negatives import hard_negatives, packed_products
from eventlens.llm.simhash_groups import fingerprint_groups, linked_fingerprints
from eventlens.llm.vector_codes import EntryTree, compressed

VECTORS = "vec_id long, embedding array<float>, label int, error string"


def plain_simhash(text: str | None, words: int) -> int:
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(tokens[i:i + words]), 42) for i in range(max(1, len(tokens) - words + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_linked(values: dict, linked) -> dict:
    """The smallest key reachable from each key by links between values."""
    group = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for i in values:
            for j in values:
                if group[j] < group[i] and linked(values[i], values[j]):
                    group[i], changed = group[j], True
    return group


def test_fingerprint_groups_equal_all_pairs(spark):
    rng = random.Random(4)
    base = ["".join(rng.choice("aeioulrstn") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    texts = [None, "", " \t\n", "One", "one", "two words", "Two\x0bWORDS", "naïve Straße é"]
    for i in range(60):
        words = list(base)
        for at in rng.sample(range(400), i % 7):
            words[at] = f"new{i}"
        texts.append(" ".join(words))
    texts.append(" ".join(base * 200))
    rows = [(i, t, "own") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [(None, "One", "own"), (3, "One", "own")], "doc_id long, text string, fingerprint string")
    prints = {i: plain_simhash(t, 3) for i, t, _ in rows}
    group = smallest_linked(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    got = fingerprint_groups(docs, words=3, radius=2).collect()
    want = [(i, f"{prints[i]:016x}", group[i]) for i in prints] + [(None, f"{prints[3]:016x}", None), (3, f"{prints[3]:016x}", group[3])]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert fingerprint_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("long_list", [1_000, 3])
@pytest.mark.parametrize("radius", [0, 2, 5])
def test_close_fingerprints_are_found_in_short_and_long_lists(spark, monkeypatch, radius, long_list):
    monkeypatch.setattr(simhash_groups, "LONG_LIST", long_list)
    rng = random.Random(radius)
    prints = {0, -1, -(1 << 63)}
    for _ in range(12):
        center = rng.getrandbits(64)
        for _ in range(25):
            near = center
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                near ^= 1 << bit
            prints.add(near - (1 << 64) if near >> 63 else near)
    table = spark.createDataFrame([(p,) for p in prints] * 2 + [(None,)], "fingerprint long")
    got = {frozenset((a, b)) for a, b in linked_fingerprints(table, radius).collect()}
    want = {frozenset((a, b)) for a in prints for b in prints if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= radius}
    assert got == want


def made_up_vectors(n: int, seed: int) -> list[tuple]:
    """Clustered vectors, with repeated, unusable and short ones."""
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(12, 8))
    rows = [(i, (centers[i % 12] + rng.normal(scale=0.2, size=8)).tolist(), i % 5 if i % 11 else None, "own") for i in range(n)]
    rows += [(n, None, 1, "own"), (n + 1, [1.0] * 7 + [None], 1, "own"), (n + 2, [float("nan")] * 8, 1, "own"),
             (n + 3, [float("inf")] + [0.0] * 7, 1, "own"), (n + 4, [0.5] * 3, 2, "own"), (n + 5, [], 2, "own"), (n + 6, [1e30] * 8, 3, "own")]
    return rows + [(n + 10 + i, rows[i][1], 2, "own") for i in range(20)]


def as_integers(vector: list | None, scale: int) -> np.ndarray | None:
    if vector is None or any(x is None or not np.isfinite(x) for x in vector):
        return None
    whole = np.floor(np.array(vector + [0.0] * (8 - len(vector)), np.float32).astype(np.float64) * scale)
    return np.clip(whole, -(1 << 26), 1 << 26).astype(np.int64)


def test_entry_tree_finds_the_lowest_of_the_nearest_entries():
    rng = np.random.default_rng(1)
    for spread in (2, 40, 1 << 25):
        entries = rng.integers(-spread, spread, size=(256, 4))
        vectors = np.concatenate([rng.integers(-spread, spread, size=(3_000, 4)), entries])
        apart = ((vectors[:, None] - entries) ** 2).sum(axis=2)
        index, best = EntryTree(entries).search(vectors)
        assert (index == apart.argmin(axis=1)).all()
        assert (best == apart.min(axis=1)).all()


def test_vector_codes_equal_plain_clustering(spark):
    rows = made_up_vectors(400, 2)
    kept = [(i, v, label) for i, vector, label, _ in rows if (v := as_integers(vector, 1024)) is not None]
    vectors = np.stack([v for _, v, _ in kept]).reshape(-1, 4, 2)
    books = vectors[:32].transpose(1, 0, 2).copy()

    def nearest(part: int) -> tuple[np.ndarray, np.ndarray]:
        apart = ((vectors[:, part, None] - books[part]) ** 2).sum(axis=2)
        return apart.argmin(axis=1), apart.min(axis=1)

    for _ in range(4):
        for part in range(4):
            index, _ = nearest(part)
            for entry in set(index.tolist()):
                mine = vectors[index == entry, part]
                books[part, entry] = mine.sum(axis=0) // len(mine)
    found = [nearest(part) for part in range(4)]
    errors = sum(error for _, error in found)
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    want = [(i, "".join(f"{index[n]:02x}" for index, _ in found), int(errors[n]),
             int(sum(e for e, (_, _, other) in zip(errors, kept, strict=True) if other == label)), digest)
            for n, (i, _, label) in enumerate(kept)]
    table = spark.createDataFrame(rows, VECTORS).repartition(3)
    assert sorted(map(tuple, compressed(table, entries=32).collect())) == sorted(want)
    assert compressed(table.limit(0)).count() == 0
    assert compressed(table.where("vec_id < 3")).count() == 3


def test_packed_products_are_exact():
    rng = np.random.default_rng(5)
    for largest in (1, 200, 30_000, 1 << 26):
        a, b = rng.integers(-largest, largest + 1, size=(9, 16)), rng.integers(-largest, largest + 1, size=(23, 16))
        assert (packed_products(a, b) == a @ b.T).all()


@pytest.mark.parametrize("anchors_per_pass", [4_096, 7])
def test_hard_negatives_equal_all_scores(spark, monkeypatch, anchors_per_pass):
    monkeypatch.setattr(negatives, "ANCHORS_PER_PASS", anchors_per_pass)
    rows = made_up_vectors(400, 3)
    kept = [(i, v, label) for i, vector, label, _ in rows if label is not None and (v := as_integers(vector, 256)) is not None]
    want = []
    for anchor, v, label in kept:
        if anchor % 20:
            continue
        scored = sorted((-int(v @ w), i, other) for i, w, other in kept)
        for score, positive, _ in [x for x in scored if x[2] == label and x[1] != anchor][:5]:
            near = [x for x in scored if x[2] != label and 30 * -score <= 100 * -x[0] <= 90 * -score][:10]
            want += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near, 1)]
    table = spark.createDataFrame(rows + [(None, [1.0] * 8, 1, "own")], VECTORS).repartition(3)
    got = hard_negatives(table, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert hard_negatives(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
