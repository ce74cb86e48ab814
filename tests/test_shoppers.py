"""Sessions, retention, attribution and the ledger: the laws that their results keep, and made-up edge cases."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from eventlens.functions.time import utc_day
from eventlens.operators.joins import latest_before
from eventlens.plans import ads, payments, shoppers, storefront
from eventlens.sources.schemas import TABLES
from eventlens.sources.tables import read_table

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def test_laws_hold(spark, medium):
    behavior = read_table(spark, medium, "user_behavior")
    assert shoppers.shopper_sessions(spark, medium).agg(F.sum("actions")).first()[0] == behavior.count()
    retained = shoppers.visitor_retention_daily(spark, medium).cache()
    assert retained.where("days_later = 0 AND retained <> 1").count() == 0
    assert retained.where("days_later = 0").agg(F.sum("visitors")).first()[0] == behavior.select("user_id").distinct().count()
    by_day = retained.groupBy(F.date_add("cohort_day", F.col("days_later")).alias("day")).agg(F.sum("visitors").alias("n"))
    daily = storefront.unique_visitors_daily(spark, medium)
    assert {tuple(r) for r in by_day.collect()} == {tuple(r) for r in daily.select(daily.columns[0], "visitors").collect()}
    sold = ads.ad_purchase_attribution(spark, medium).agg(F.sum("purchases")).first()[0]
    assert 0 < sold <= behavior.where("behavior = 'buy'").count()
    orders = read_table(spark, medium, "order_events").select("order_id").distinct().count()
    assert payments.order_settlement_ledger(spark, medium).count() == orders


def test_sessions_of_a_busy_user_cross_buckets(spark):
    rng = random.Random(2)
    times, at = [], 0
    for _ in range(600):
        at += rng.choice([0, 0, 5, 600, 1799, 1800, 1801, 30_000 if rng.random() < 0.1 else 60])
        times.append(at)
    rows = [(7, rng.randint(1, 5), None, rng.choice(["pv", "buy", None]), T0 + dt.timedelta(seconds=t)) for t in times]
    want = []
    for row in rows:
        if not want or (row[4] - want[-1][-1][4]).total_seconds() > 1800:
            want.append([])
        want[-1].append(row)
    got = shoppers.sessions(spark.createDataFrame(rows, TABLES["user_behavior"]), bucket="1 hour").orderBy("session_start").collect()
    assert [(r["actions"], r["items"], r["page_views"], r["buys"]) for r in got] == [
        (len(s), len({r[1] for r in s}), sum(r[3] == "pv" for r in s), sum(r[3] == "buy" for r in s)) for s in want]
    assert sum((r["session_end"] - r["session_start"]).total_seconds() for r in got) == sum((s[-1][4] - s[0][4]).total_seconds() for s in want)


def test_latest_before_equals_looking_at_every_pair(spark):
    rng = random.Random(5)
    marks = [(rng.randint(1, 3), rng.randint(1, 9), T0 + dt.timedelta(minutes=rng.randint(-3_000, 6_000))) for _ in range(60)]
    asked = [(rng.randint(1, 4), n // 2, T0 + dt.timedelta(minutes=rng.randint(-3_000, 6_000))) for n in range(200)]
    asked += [(key, 500 + n, at + dt.timedelta(minutes=wait)) for n, (key, _, at) in enumerate(marks) for wait in (0, 600, 601)]
    want = []
    for key, number, at in asked:
        near = [(-stamp.timestamp(), value) for k, value, stamp in marks if k == key and dt.timedelta(0) <= at - stamp <= dt.timedelta(minutes=600)]
        want.append((key, number, min(near)[1] if near else None))
    rows = spark.createDataFrame(asked, "user_id long, n long, ts timestamp")
    earlier = spark.createDataFrame(marks + marks[:9], "user_id long, ad_id long, ts timestamp")
    for bucket in ("1 hour", "7 hours", "2 days"):
        got = latest_before(rows, earlier, "user_id", "ts", "ad_id", "10 hours", bucket)
        assert sorted(map(str, map(tuple, got.select("user_id", "n", "ad_id").collect()))) == sorted(map(str, want))


def test_recommendations_are_new_and_hit_about_as_often_as_popular_items(spark, medium):
    rows = read_table(spark, medium, "user_behavior").select("user_id", "item_id", utc_day("ts").alias("day")).toPandas()
    train, last = rows[rows.day < rows.day.max()], rows[rows.day == rows.day.max()]
    known = train.groupby("user_id")["item_id"].agg(set)
    got = shoppers.item_recommendations(spark, medium).toPandas().sort_values(["user_id", "rank"])
    given = got.groupby("user_id")
    assert set(given.groups) == set(known.index)
    everything = train.item_id.nunique()
    for user, items in given["item_id"]:
        assert len(set(items)) == len(items) == min(10, everything - len(known[user]))
        assert not known[user] & set(items)
    assert given["rank"].agg(list).map(lambda ranks: ranks == list(range(1, len(ranks) + 1))).all()
    assert given["score"].agg(lambda scores: scores.is_monotonic_decreasing).all()
    reach = train.drop_duplicates(["user_id", "item_id"]).item_id.value_counts()
    popular = sorted(reach.index, key=lambda item: (-reach[item], item))
    wanted = last.groupby("user_id")["item_id"].agg(set)
    hits = popular_hits = 0
    for user in set(wanted.index) & set(known.index):
        hits += len(wanted[user] & set(given["item_id"].get_group(user)))
        new = (item for item in popular if item not in known[user])
        popular_hits += len(wanted[user] & {item for item, _ in zip(new, range(10))})
    assert popular_hits > 0
    assert 2 * hits >= popular_hits


def test_recommendations_of_few_items_and_days(spark):
    day = dt.timedelta(days=1)
    rows = [(1, 10, None, "pv", T0), (1, 11, None, "pv", T0), (2, 10, None, "pv", T0), (2, 12, None, None, T0 + day), (9, 99, None, "pv", T0 + 2 * day)]
    table = spark.createDataFrame(rows, TABLES["user_behavior"])
    got = shoppers.recommendations(shoppers.before_last_day(table)).select("user_id", "rank", "item_id").collect()
    assert sorted(map(tuple, got)) == [(1, 1, 12), (2, 1, 11)]
    assert shoppers.recommendations(shoppers.before_last_day(table.where("user_id = 9"))).count() == 0
    assert shoppers.recommendations(shoppers.before_last_day(table.limit(0))).count() == 0


def test_recommendations_look_at_each_user_once(spark, small):
    plan = shoppers.recommendations(read_table(spark, small, "user_behavior"))._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in plan
