"""Ingestion of the raw comma-separated landing lines.

Each feed has a fixed field order.  A line is split on ``,`` with no quoting or
trimming; fields beyond the needed ones are ignored.  A line is rejected with
reason ``too_few_fields`` when fields are missing, else ``bad_number`` when an
integer field is not a sign and ASCII digits that fit its type.  Times are
epoch seconds and become UTC timestamps.  Accepted rows go to the feed's typed
table and rejected lines to a quarantine table, or, in ``fail`` mode, the first
bad line stops the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.parsing import field, strict_int

# Largest epoch second whose microseconds still fit a bigint.
_MAX_EPOCH_SECONDS = 9_223_372_036_854


@dataclass(frozen=True)
class Feed:
    """Field order of one landing feed: ``(name, kind)`` with kind bigint, int, string, text_or_null or epoch."""
    name: str
    fields: tuple[tuple[str, str], ...]

    @property
    def schema(self) -> str:
        """The typed table's columns as DDL."""
        types = {"bigint": "bigint", "int": "int", "epoch": "timestamp"}
        return ", ".join(f"{name} {types.get(kind, 'string')}" for name, kind in self.fields)


#: The five landing feeds and their field order.
FEEDS: dict[str, Feed] = {
    "user_behavior": Feed("user_behavior", (("user_id", "bigint"), ("item_id", "bigint"), ("category_id", "int"),
                                            ("behavior", "string"), ("ts", "epoch"))),
    "ad_click": Feed("ad_click", (("user_id", "bigint"), ("ad_id", "bigint"), ("province", "string"),
                                  ("city", "string"), ("ts", "epoch"))),
    "login": Feed("login", (("user_id", "bigint"), ("ip", "string"), ("event_type", "string"), ("ts", "epoch"))),
    "order": Feed("order", (("order_id", "bigint"), ("event_type", "string"), ("tx_id", "text_or_null"),
                            ("ts", "epoch"))),
    "receipt": Feed("receipt", (("tx_id", "text_or_null"), ("pay_channel", "string"), ("ts", "epoch"))),
}


def _typed(parts: Column, index: int, kind: str) -> tuple[Column, Column | None]:
    """(value, validity) of one field; validity is None for fields that cannot be invalid."""
    raw = field(parts, index)
    if kind in ("bigint", "int"):
        value = strict_int(raw, kind)
        return value, value.isNotNull()
    if kind == "epoch":
        seconds = strict_int(raw, "bigint")
        usable = seconds.isNotNull() & (seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS))
        return F.when(usable, F.timestamp_seconds(seconds)), usable
    if kind == "text_or_null":
        return F.nullif(raw, F.lit("")), None
    return raw, None


def judge_lines(lines: DataFrame, feed: Feed, line_col: str = "line") -> DataFrame:
    """Every line with its typed fields and a ``reason``: ``ok``, ``too_few_fields`` or ``bad_number``."""
    parts = F.split(F.col(line_col), ",", -1)
    values, checks = [], []
    for i, (name, kind) in enumerate(feed.fields):
        value, valid = _typed(parts, i, kind)
        values.append(value.alias(name))
        if valid is not None:
            checks.append(valid)
    numbers_ok = F.lit(True)
    for check in checks:
        numbers_ok = numbers_ok & check
    reason = (F.when(F.size(parts) < len(feed.fields), F.lit("too_few_fields"))
              .when(~numbers_ok, F.lit("bad_number"))
              .otherwise(F.lit("ok")))
    return lines.select("*", *values, reason.alias("reason"))


def ingest_feed(landing: DataFrame, feed_name: str, on_bad: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, rejected lines with reason) of one feed of ``landing (feed, line)``.

    With ``on_bad='fail'`` the accepted rows raise on the first rejected line instead.
    """
    feed = FEEDS[feed_name]
    judged = judge_lines(landing.filter(F.col("feed") == feed_name), feed)
    names = [name for name, _ in feed.fields]
    if on_bad == "fail":
        checked = judged.filter(
            F.when(F.col("reason") == "ok", F.lit(True))
            .otherwise(F.raise_error(F.concat(F.lit(f"malformed {feed_name} line ("), F.col("reason"),
                                              F.lit("): "), F.col("line")))))
        return checked.select(*names), judged.limit(0).select("feed", "line", "reason")
    if on_bad != "quarantine":
        raise ValueError("on_bad must be 'quarantine' or 'fail'")
    accepted = judged.filter(F.col("reason") == "ok").select(*names)
    rejected = judged.filter(F.col("reason") != "ok").select("feed", "line", "reason")
    return accepted, rejected


def judge_all_feeds(landing: DataFrame) -> DataFrame:
    """``(feed, line, reason)`` for every landing line, each judged by its own feed's rules.

    One pass over the landing table: the reason is a ``CASE`` over the feed
    column, so no feed is scanned separately.  Lines of an unknown feed get
    reason ``unknown_feed``.
    """
    parts = F.split(F.col("line"), ",", -1)
    reason = None
    for feed in FEEDS.values():
        ints = [_typed(parts, i, kind)[1] for i, (_, kind) in enumerate(feed.fields)
                if kind in ("bigint", "int", "epoch")]
        ok = F.lit(True)
        for check in ints:
            ok = ok & check
        feed_reason = (F.when(F.size(parts) < len(feed.fields), F.lit("too_few_fields"))
                       .when(~ok, F.lit("bad_number")).otherwise(F.lit("ok")))
        cond = F.col("feed") == feed.name
        reason = F.when(cond, feed_reason) if reason is None else reason.when(cond, feed_reason)
    return landing.select("feed", "line", reason.otherwise(F.lit("unknown_feed")).alias("reason"))
