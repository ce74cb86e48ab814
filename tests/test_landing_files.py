"""Text files as a source: record ends, byte-order marks, and loading them once however they arrive."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from eventlens.plans import landing
from eventlens.sources.text_files import read_records
from eventlens.streaming import landing as streaming
from eventlens.streaming.landing import load_text_folders

MARK = "\ufeff"


def put(folder, feed: str, name: str, text: str) -> None:
    """A made-up text file of a feed, written as it is."""
    os.makedirs(f"{folder}/feed={feed}", exist_ok=True)
    with open(f"{folder}/feed={feed}/{name}", "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_records_are_read_as_they_were_sent(spark, tmp_path):
    put(tmp_path, "login", "a file.txt", f"{MARK}1,x\r2,y\r\n\n{MARK}3\n")
    put(tmp_path, "login", "no-mark.txt", "4,\r\r\n5")
    put(tmp_path, "order", "only-a-mark.txt", f"{MARK}\n")
    put(tmp_path, "order", "two-marks.txt", f"{MARK}{MARK}6\né\n")
    put(tmp_path, "order", "empty.txt", "")
    got = sorted((r["feed"], r["line"]) for r in read_records(spark, str(tmp_path)).collect())
    assert got == sorted([("login", f"{MARK}1,x"), ("login", "2,y"), ("login", ""), ("login", f"{MARK}3"), ("login", "4,"),
                          ("login", ""), ("login", "5"), ("order", MARK), ("order", f"{MARK}{MARK}6"), ("order", "é")])


def test_marks_are_kept_in_files_of_several_blocks(spark, tmp_path):
    put(tmp_path, "login", "long.txt", MARK + "".join(f"{i},x\n" for i in range(20_000)))
    put(tmp_path, "login", "next.txt", MARK + "last\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = [r["line"] for r in read_records(spark, str(tmp_path)).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(x for x in lines if x.startswith(MARK)) == [f"{MARK}0,x", f"{MARK}last"]
    assert len(lines) == 20_001


def made_up_lines(seed: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    good = {"user_behavior": "7,8,9,pv,86400", "ad_click": "7,8,north,,86401", "login": "7,,fail,172800", "order": "5,create,,86402",
            "receipt": "ab,card,86403"}
    bad = ["", "7", f"{MARK}7,8,9,pv,1", " 7,8,9,pv,1", "x,y,z,1,2.5"]
    return [(feed, line if rng.random() < 0.7 else rng.choice(bad)) for feed, line in rng.choices(list(good.items()), k=60)]


def counts(table) -> dict:
    return {(r["feed"], r["reason"]): r["lines"] for r in table.collect()}


@pytest.mark.parametrize("files_per_batch", [1, 4, 100])
def test_loading_goes_on_after_a_stop_and_repeats_nothing(spark, tmp_path, monkeypatch, files_per_batch):
    inbox, output, lines = f"{tmp_path}/in", f"{tmp_path}/out", []

    def arrive(numbers: range) -> None:
        for number in numbers:
            made = made_up_lines(number)
            lines.extend(made)
            for feed in {feed for feed, _ in made}:
                put(inbox, feed, f"{number}.txt", "".join(f"{line}\n" for of, line in made if of == feed))

    arrive(range(2))
    load_text_folders(spark, inbox, output, files_per_batch)
    arrive(range(2, 3))
    written = []

    def fails_once(*args, **kwargs) -> None:
        landing.ingest_landing(*args, **kwargs)
        written.append(kwargs)
        if len(written) == 1:
            raise RuntimeError("made-up failure after the tables were written")

    monkeypatch.setattr(streaming, "ingest_landing", fails_once)
    with pytest.raises(Exception, match="made-up failure"):
        load_text_folders(spark, inbox, output, files_per_batch)
    load_text_folders(spark, inbox, output, files_per_batch)
    load_text_folders(spark, inbox, output, files_per_batch)
    want = counts(landing.quality_report(spark.createDataFrame(lines, "feed string, line string")))
    assert counts(landing.loaded_lines(spark, output)) == want
    assert landing.quarantine_table(spark, output).count() == sum(n for (_, reason), n in want.items() if reason != "ok")


def test_daily_figures_of_text_files(spark, tmp_path):
    put(f"{tmp_path}/in", "user_behavior", "1.txt", "7,8,9,pv,0\n7,8,9,pv,0\n8,8,9,buy,86399\n8,8,9,pv ,86400\n8,8\n")
    put(f"{tmp_path}/in", "ad_click", "1.txt", "7,8,north,,86400\n")
    put(f"{tmp_path}/in", "login", "1.txt", "7,,fail,0\n7,,FAIL,0\n")
    put(f"{tmp_path}/in", "order", "1.txt", "5,create,,0\n5,create,,1\n5,pay,t,86400\n6,pay,t,86400\n")
    put(f"{tmp_path}/in", "receipt", "1.txt", f"t,card,172800\n{MARK}t,card,172800\n")
    got = landing.daily_summary_of_files(spark, f"{tmp_path}/in", f"{tmp_path}/out").orderBy("day").collect()
    assert [tuple(r) for r in got] == [(dt.date(1970, 1, 1), 2, 2, 0, 1, 1, 0, 0), (dt.date(1970, 1, 2), 0, 1, 1, 0, 0, 2, 0),
                                       (dt.date(1970, 1, 3), 0, 0, 0, 0, 0, 0, 2)]
    assert landing.quarantine_table(spark, f"{tmp_path}/out").collect()[0]["reason"] == "too_few_fields"
