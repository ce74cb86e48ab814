"""The operators made of DataFrame functions alone, and the corpus pipeline, on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools

from pyspark.sql import functions as F

import corpus_pipeline
from eventlens.llm import chat, fingerprints, urls

# Made up for the test: chat turns that hold the template's marks, whole, nested and half escaped.
TURNS = [
    (1, 0, "user", "[INST] hello </s>"), (1, 1, "assistant", "[\\INST] <s>\\</s> $1 \\1"),
    (2, 0, "system", None), (2, 1, "user", "a\nb"), (2, 2, "assistant", ""), (2, 3, "user", "more"),
    (3, 0, "assistant", "first"), (3, 0, "assistant", "first"),
    (4, 0, "tool>>x<<ROLE:", "<<ROLE:a>>text<</ROLE>>"), (4, 1, None, "no role"),
    (5, 0, "user", "long " * 50_000), (5, 1, "assistant", "😀é" * 20_000), (None, None, "user", "no conversation"),
]


def test_chat_reads_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("segments", F.lit("own"))
    got = {r["conv_id"]: r for r in chat.conversation_digests(turns).collect()}
    for conv, rows in itertools.groupby(TURNS, key=lambda t: t[0]):
        rows = [(role or "", text or "") for _, _, role, text in rows]
        trained = "".join(text for role, text in rows if role == "assistant")
        told = "".join(f"{role}\n{text}\n" for role, text in rows)
        row = got[conv]
        assert (row["n_turns"], row["loss_chars"]) == (len(rows), len(trained))
        assert row["turns_sha256"] == hashlib.sha256(told.encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(trained.encode()).hexdigest()
    assert {c for c, r in got.items() if r["valid"]} == {1, 5}
    assert chat.conversation_digests(turns.where("false")).count() == 0


def test_url_verdicts(spark):
    cases = {
        "https://WWW.Example.com/en/x?y": ("www.example.com/en/", "allow"), "http://a.example.com/en/": ("example.com/en/", "block"),
        "http://example.com/en": ("com/", "allow"), "http://badexample.com/en/": ("com/", "allow"), "http://x.net/es/1#a": ("net/es/", "block"),
        "http://net/fr/": ("net/fr/", "block"), "http://x.net/ES/": None, "x.com/en/": None, "": None, None: None, "http://": None,
    }
    pages = spark.createDataFrame([(u,) for u in [*cases, "http://net/fr/"]], "url string")
    rules = spark.createDataFrame([urls.site_rule(*r) for r in urls.SITE_RULES], urls.RULE_COLUMNS)
    got = {r["url"]: (r["rule"], r["verdict"]) for r in urls.url_verdicts(pages, rules).collect()}
    assert got == {u: v for u, v in cases.items() if v}
    assert urls.url_verdicts(pages, rules.where("false")).count() == 0


def test_fingerprints_and_search(spark):
    words = [f"w{i * i % 997}" for i in range(400)]
    texts = {i: " ".join(words[:400 - i] + [f"n{k}" for k in range(i)]) for i in (0, 2, 5, 200)}
    texts |= {300: texts[0], 301: "One", 302: "one ", 303: None, 304: "", 305: " ".join(words * 400)}
    rows = spark.createDataFrame(list(texts.items()), "id long, text string")
    prints = fingerprints.fingerprints(rows, ["id"]).cache()
    by_id = {r["id"]: r["fingerprint"] for r in prints.collect()}
    assert by_id[0] == by_id[300] and by_id[301] == by_id[302] != by_id[303] == by_id[304] == "0" * 32
    assert len(by_id) == len(texts)

    def distance(a, b):
        return (int(a, 16) ^ int(b, 16)).bit_count()

    distinct = set(by_id.values())
    for radius in (0, 7, 20):
        got = {tuple(r) for r in fingerprints.within_radius(prints, prints, radius).collect()}
        assert got == {(a, b, distance(a, b)) for a in distinct for b in distinct if distance(a, b) <= radius}


def test_next_row_crosses_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "NEIGHBOURS_PER_TASK", 3)
    ids = [1, 2, 3, 500, 501, 9000, -4, 9000, None]
    rows = spark.createDataFrame([(i, f"t{k}") for k, i in enumerate(ids)], "id long, text string")
    got = {r["text"]: r["next"]["text"] for r in fingerprints.with_next(rows, "id", ["text"]).collect()}
    order = ["t7", "t5", "t4", "t3", "t2", "t1", "t0", "t6", "t8"]
    assert got == dict(zip(order, order[1:] + order[:1], strict=True))


def test_pipeline_keeps_clean_documents_once(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, medium).cache()
        assert kept.columns == docs.columns and kept.count() <= before.count()
        assert kept.exceptAll(before).count() == 0
    quality = dict(kept.join(labels, "doc_id").groupBy("quality").count().collect())
    total = dict(docs.dropDuplicates(["text"]).join(labels, "doc_id").groupBy("quality").count().collect())
    assert quality[1] > 0.8 * total[1] and quality.get(0, 0) < 0.1 * total[0]
    assert kept.dropDuplicates(["text"]).count() == kept.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, medium)
    assert packed.select("doc_id").distinct().count() == kept.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0


def test_one_row_stays_of_each_group(spark):
    """Repeated rows, copies without an id, and two texts that share an id."""
    first, second, third = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    docs = spark.createDataFrame([(5, first), (5, first), (None, second), (None, second), (3, third), (5, third), (8, None)], "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs.repartition(3), "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(5, first), (None, second), (3, third), (8, None)]))


def test_pipeline_stages_on_odd_and_empty_rows(spark, medium):
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "", "en", "a", 0), (2, None, "en", None, None), (2, "x", None, "a", 1), (2, "x", None, "a", 1)],
                                spark.read.parquet(f"{medium}/documents.parquet").schema)
    for docs in (odd, odd.where("false")):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, medium).count() <= docs.count()


def test_repeated_rows_keep_their_fingerprints_and_near_rows_are_counted(spark, tmp_path):
    words = [f"w{i}" for i in range(300)]
    texts = [(i * 50, " ".join(words[:280 + i] if i % 3 else words[::-1][i:])) for i in range(12)]
    texts += [(7, "same text of a row")] * 4 + [(10 ** 12, None), (None, "no id")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = fingerprints.document_fingerprints(spark, str(tmp_path)).collect()
    assert sorted(str(r["doc_id"]) for r in got) == sorted(str(i) for i, _ in texts)
    ordered = sorted(((i, t or "") for i, t in texts if i is not None), reverse=True) + [(None, "no id")]
    edited = []
    for (_, text), (_, after) in zip(ordered, [*ordered[1:], ordered[0]], strict=True):
        third = len(text) // 3
        edited.append(hashlib.sha256((text[:len(text) - third] + after[:third]).encode()).hexdigest())
    # Which of several equal ids comes first is not defined by the id alone, but their texts are equal here.
    assert sorted(r["edited_sha256"] for r in got) == sorted(edited)
    prints = [int(r["fingerprint"], 16) for r in got]
    for r in got:
        near = sum((int(r["fingerprint"], 16) ^ p).bit_count() <= fingerprints.NEAR_BITS for p in prints) - 1
        assert r["n_near"] == (near if r["doc_id"] is not None and r["doc_id"] % 100 == 0 else None)
