"""The text operators against plain Python versions, on small made-up rows with odd cases among them."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm import decontamination, language, packing, quality, similarity_join
from eventlens.llm.components import connected_components
from eventlens.llm.similarity_join import near_duplicate_groups
from eventlens.llm.token_counts import TokenTotals, with_token_count

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
DOCS = "doc_id long, text string, n_words string"


def prose(seed: int, words: int) -> list[str]:
    """Made-up words; the same seed gives the same ones."""
    rng = random.Random(seed)
    return ["".join(rng.choice("aeioulrstnéß") for _ in range(rng.randint(1, 9))) for _ in range(words)]


@pytest.fixture(scope="module")
def docs(spark):
    """Near copies, exact copies, short, blank, null and long texts, and a column named like a result."""
    rows, base = [], prose(1, 300)
    for i in range(40):
        words = list(base)
        for at in random.Random(i).sample(range(300), i % 12):
            words[at] = f"new{i}x{at}"
        rows.append((i, " ".join(words)))
    short = prose(2, 9)
    rows += [(100 + i, " ".join(short[:9 - i % 2] + [["x", "y"][i % 2]] * (i // 2))) for i in range(6)]
    rows += [(200, None), (201, ""), (202, " \n\t"), (203, "One"), (204, "one"), (205, "two words"), (206, "Two\x0bWORDS"), (None, "One"), (7, rows[7][1])]
    rows += [(300, " ".join(prose(3, 40_000))), (301, "it's 12,5% <|endoftext|> naïve—Σας ΟΔΟΣ é  x y"), (302, "!!! ??? 'S 'll")]
    return spark.createDataFrame([(i, t, "own") for i, t in rows], DOCS).cache()


def shingles(text: str | None, n: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


@pytest.mark.parametrize(("words", "percent", "block_shingles"), [(4, 85, 2_000_000), (5, 80, 2_000_000), (5, 80, 3_000)])
def test_near_duplicate_groups_equal_all_pairs(docs, monkeypatch, words, percent, block_shingles):
    # With small blocks the near copies of one group are compared in several tasks.
    monkeypatch.setattr(similarity_join, "BLOCK_SHINGLES", block_shingles)
    rows = [(r["doc_id"], shingles(r["text"], words)) for r in docs.collect()]
    group = {i: i for i, _ in rows if i is not None}
    changed = True
    while changed:
        changed = False
        for i, a in rows:
            for j, b in rows:
                if None not in (i, j) and a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    links = [sum(100 * len(a & b) >= percent * len(a | b) for y, (j, b) in enumerate(rows) if x != y and None not in (i, j) and a and b)
             for x, (i, a) in enumerate(rows)]
    assert max(links) > 5
    got = near_duplicate_groups(docs, words=words, percent=percent).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((i, len(s), group.get(i), n)) for (i, s), n in zip(rows, links, strict=True))


def test_links_of_sets_in_strips_and_lists(monkeypatch):
    rng = np.random.default_rng(4)
    sets = [np.unique(np.concatenate([rng.choice(30, 24, replace=False), rng.choice(3000, 2) + 100])) for _ in range(90)]
    offsets, copies = np.concatenate([[0], np.cumsum([len(s) for s in sets])]), rng.integers(1, 5, 90)
    alike = np.array([[100 * len(np.intersect1d(a, b)) >= 70 * len(np.union1d(a, b)) for b in sets] for a in sets]) & ~np.eye(90, dtype=bool)
    between = alike & (np.arange(90)[:, None] < 40) ^ alike & (np.arange(90) < 40)
    for entries, pairs in ((1 << 25, 1 << 22), (90 * 7, 500), (1, 1)):
        monkeypatch.setattr(similarity_join, "MATRIX_ENTRIES", entries)
        monkeypatch.setattr(similarity_join, "STRIP_PAIRS", pairs)
        for second, expected in ((0, alike), (40, between)):
            label, partners = similarity_join._links_of(offsets, np.concatenate(sets), copies, second, 70)
            assert (partners == expected @ copies).all() and expected.any()
            assert all((label[expected[i]] == label[i]).all() for i in range(90))


def test_components_follow_long_chains(spark):
    chain = [(i, i + 1) for i in range(1, 200)] + [(1000, 1001), (5, 5), (2000, 2000), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a long, b long").repartition(7)).collect()}
    assert found == {**dict.fromkeys(range(1, 201), 1), 1000: 1000, 1001: 1000, 2000: 2000}


def test_packing_round_trip(docs, spark):
    from eventlens.llm.storage import saved
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = sorted((str(r["doc_id"]), tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [1]) for r in docs.collect())
    got = packing.packed(saved(packing.tokenized_pieces(docs, TOKENIZER), "test-pieces")).collect()
    whole: dict = {}
    for r in sorted(got, key=lambda r: (r["piece"], r["sequence_id"])):
        assert len(r["ids"]) == r["length"] and r["start"] == 4096 * r["piece"]
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], dtype="<u4").tobytes())
        if r["doc_id"] != 7:  # that one is there twice
            whole.setdefault(str(r["doc_id"]), []).extend(r["ids"])
    assert sorted(whole.items()) == [x for x in expected if x[0] != "7"]
    places: dict = {}
    for r in sorted(got, key=lambda r: r["offset"]):
        assert r["offset"] == places.get(r["sequence_id"], 0)
        places[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(places.values()) <= 4096
    assert len(places) <= -(-sum(places.values()) // 4096) + 1


def test_packing_plan_uses_every_piece_once():
    rng = random.Random(5)
    counts = {rng.randint(1, 64): rng.randint(1, 50) for _ in range(40)}
    plan = packing.packing_plan(counts, 64)
    places = []
    for length, total in counts.items():
        starts = [tuple(x) for x in plan if x[0] == length]
        ends = [x[1] for x in starts[1:]] + [total]
        assert starts[0][1] == 0
        places += [(sequence + k, offset, length) for (_, rank, sequence, offset), end in zip(starts, ends, strict=True) for k in range(end - rank)]
    filled: dict = {}
    for sequence, offset, length in sorted(places):
        assert offset == filled.get(sequence, 0)
        filled[sequence] = offset + length
    assert len(places) == sum(counts.values()) and max(filled.values()) <= 64
    assert packing.packing_plan({}, 64).shape == (0, 4)


@pytest.mark.parametrize("block_chars", [decontamination.BLOCK_CHARS, 400])
def test_contamination_equals_comparing_all_spans(docs, spark, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    base = prose(1, 300)
    items = [(1, " ".join(base[20:40])), (2, " ".join(base[30:52]).upper().replace("É", "é")), (3, "two, words"), (4, None), (5, ""), (None, "one"),
             (6, " ".join(prose(9, 30))), (6, " ".join(base[100:113])), (7, "ONE"), (8, " ".join(base[:12]))]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    got = decontamination.with_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), output="found").collect()
    for row in got:
        own, hit, names = words(row["text"]), set(), set()
        for item, text in items:
            w = words(text)
            n = min(13, len(w))
            for span in {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if item is not None and w else ():
                for at in range(len(own) - n + 1):
                    if tuple(own[at:at + n]) == span:
                        hit |= set(range(at, at + n))
                        names.add(str(item))
        ranges = [range(s["begin"], s["end"]) for s in row["found"]["spans"]]
        assert (row["found"]["n_words"], row["found"]["items"]) == (len(own), sorted(names)), row["doc_id"]
        assert [x for r in ranges for x in r] == sorted(hit)
        assert row["n_words"] == "own"
    assert len(got) == docs.count()


def test_language_and_quality_of_odd_texts(docs, spark):
    learned = spark.createDataFrame([(i, " ".join(prose(lang, 80)), f"l{lang}") for i in range(5) for lang in (1, 2)] + [(9, "x", None), (9, None, "l1")],
                                    "doc_id long, text string, lang string")
    named = language.with_language(docs, language.language_dictionaries(learned), output="n_words")
    by_id = {r["doc_id"]: r["n_words"] for r in named.collect()}
    assert by_id[0]["lang"] == "l1" and by_id[0]["accepted"] and by_id[0]["score"] > 0.9
    assert {by_id[i]["lang"] for i in (200, 201, 202, 302)} <= {"und", "l1", "l2"}
    assert [tuple(by_id[i]) for i in (200, 201, 202)] == [("und", 0.0, False)] * 3
    assert {r["n_words"]["lang"] for r in language.with_language(docs, {}, output="n_words").collect()} == {"und"}
    labels = spark.createDataFrame([(0, 1), (1, 1), (100, 0), (102, 0), (999, 1), (None, 0), (3, None)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["quality"]["score"] for r in quality.with_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[2] > 0.5
    nothing = quality.fit_quality(docs, labels.where("false"))
    assert {r["quality"]["score"] for r in quality.with_quality(docs, nothing).collect()} == {0.5}


def test_quality_on_held_out_labels(spark, medium):
    scored = quality.document_quality(spark, medium).where("held_out").join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_languages_on_held_out_documents(spark, medium):
    found = language.document_languages(spark, medium).where("held_out").join(spark.read.parquet(f"{medium}/documents.parquet"), "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95


def test_token_totals_are_signed_and_idempotent(spark, docs, tmp_path):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for row in with_token_count(docs, TOKENIZER, keep=["doc_id", "text"]).collect():
        assert row["tokens"] == len(tokenizer.encode(row["text"] or "", add_special_tokens=False).ids)
    totals = TokenTotals(spark, str(tmp_path / "totals"))
    assert totals.totals().count() == 0
    kind = "source string, lang string, tokenizer string, old_tokens long, new_tokens long"
    first = spark.createDataFrame([("a", "en", "v1", None, 10), ("a", "en", "v1", None, 5), (None, "de", "v1", None, 7), ("a", "en", "v1", None, None)], kind)
    assert totals.commit(0, first) and not totals.commit(0, first)
    assert totals.commit(1, spark.createDataFrame([("a", "en", "v1", 5, None), ("a", "en", "v1", 10, 12), (None, "de", "v1", 7, None)], kind))
    assert totals.commit(2, first.where("false"))
    assert [tuple(r) for r in totals.totals().collect()] == [("a", "en", "v1", 1, 12)]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert near_duplicate_groups(none).count() == 0
    assert packing.packed(packing.tokenized_pieces(none, TOKENIZER)).count() == 0
    assert decontamination.with_contamination(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert language.language_dictionaries(none.withColumn("lang", F.lit("a"))) == {}
    assert quality.with_quality(none, quality.fit_quality(none, none.selectExpr("doc_id", "1 AS quality"))).count() == 0
