"""URL filters: many pattern rules, of which each URL runs only the few that could fit.

A rule is a regular expression with the literal tokens that every fitting URL
holds. It is filed under the rarest of them among all URLs, so the tokens of a
URL fetch few rules, and only those run.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULE_COLUMNS = "rule string, verdict string, pattern string, tokens array<string>, priority int"
#: Sites by host and path. The longest rule that fits a URL decides.
SITE_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]
#: Further patterns over host and path, for URLs that no site rule fits: name, verdict, pattern, its literal tokens.
PATTERN_RULES = [
    ("gambling", "block", r"^[^/]*\bcasino\b", ["casino"]),
    ("shopping cart", "block", r"/cart(?:/|$)", ["cart"]),
    ("sign-in page", "block", r"/login(?:/|$)", ["login"]),
]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1),
                                  "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_rule(rule: str, verdict: str) -> tuple:
    """A rule for a host with all subdomains, and for paths that begin like the rule's."""
    host, slash, path = rule.partition("/")
    # The path's last token may go on in the URL unless the rule closes it.
    whole = re.split(r"[^a-z0-9]+", host) + re.split(r"[^a-z0-9]+", path.lower())[:-1]
    return rule, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", [t for t in whole if t], len(rule)


def url_verdicts(urls: DataFrame, rules: DataFrame, url_column: str = "url") -> DataFrame:
    """Rows ``url, rule, verdict`` for every distinct URL that a rule fits.

    ``rules`` has the columns of RULE_COLUMNS; patterns run over host and path. Of
    several fitting rules the one of highest priority decides, then the first by
    name. Rules without tokens or pattern, null URLs and URLs without ``://`` never fit.
    """
    sites = (urls.select(F.col(url_column).alias("url")).where(F.col(url_column).contains("://")).distinct()
             .withColumn("site", F.concat(host_of(F.col("url")), path_of(F.col("url")))))
    tokens = sites.select("url", "site", F.explode(F.array_distinct(F.split(F.lower("site"), "[^a-z0-9]+"))).alias("token"))
    named = rules.select("*", F.explode(F.array_distinct("tokens")).alias("token"))
    frequency = tokens.join(F.broadcast(named.select("token").distinct()), "token").groupBy("token").count()
    index = (named.join(frequency, "token", "left").groupBy("rule", "verdict", "pattern", "priority")
             .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token")))
    fitting = tokens.join(F.broadcast(index), "token").where(F.expr("regexp_like(site, pattern)"))
    best = F.min_by(F.struct("rule", "verdict"), F.struct(-F.col("priority"), F.col("rule")))
    return fitting.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding site rule and verdict of every row of ``pages``; what no rule blocks is allowed."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    sites = [site_rule(*r) for r in SITE_RULES]
    rules = spark.createDataFrame([*sites, *((*r, 0) for r in PATTERN_RULES)], RULE_COLUMNS)
    found = url_verdicts(pages, rules)
    is_site = F.col("rule").isin([r[0] for r in SITE_RULES])
    return pages.join(found, "url", "left").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        F.when(is_site, F.col("rule")).alias("rule"), F.coalesce("verdict", F.lit("allow")).alias("verdict"),
        F.when(~is_site, F.col("rule")).alias("pattern_rule"))
