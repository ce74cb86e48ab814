"""Strict parsing of raw text: integers, access-log times and access-log lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventlens.functions.parsing import log_time, strict_int
from eventlens.functions.time import duration_us

from tests.oracle import rows

UTC = dt.timezone.utc


def test_strict_int_rejects_padding_and_overflow(spark):
    texts = ["12", "-7", "+3", " 12", "12 ", "1.0", "", "abc", "9223372036854775807", "9223372036854775808", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["v"] for r in rows(df.select(strict_int(F.col("t")).alias("v")))]
    assert got == [12, -7, 3, None, None, None, None, None, 9223372036854775807, None, None]


def test_log_time_accepts_two_and_four_digit_years(spark):
    tokens = ["17/05/2015:10:05:03", "17/05/15:10:05:03", "31/02/2015:10:05:03", "17/05/2015:10:05:60",
              "17/5/2015:10:05:03", "17/05/2015:24:00:00", "[17/05/2015:10:05:03", None]
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    got = [r["ts"] for r in rows(df.select(log_time(F.col("t")).alias("ts")))]
    stamp = dt.datetime(2015, 5, 17, 10, 5, 3, tzinfo=UTC)
    assert got == [stamp, stamp, None, None, None, None, None, None]
    # A doubled space makes an empty token, so later fields shift.


def test_duration_us_units():
    assert duration_us("5 seconds") == 5_000_000
    assert duration_us("1 hour") == 3_600_000_000
    assert duration_us("15 minutes") == 900_000_000
    assert duration_us("1 millisecond") == 1_000
    assert duration_us(dt.timedelta(days=1)) == 86_400_000_000
