"""Allow and block rules for URLs, looked up by their rarest literal word."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapekit.session import stage

BROADCAST_RULES = 100_000
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Rule:
    """A regular expression over host and path.

    ``words`` are literal words that every fitting URL holds, whole between
    separators. ``site`` rules decide before all others, the longest first.
    """

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    site: bool = False


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``."""
    whole = re.findall(WORD, host) + re.findall(WORD, path[: max(map(path.rfind, "/.-_="), default=0) + 1])
    return Rule(host + path, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{'(?=/|$)' if not path else re.escape(path)}", tuple(whole), True)


SITE_RULES = (site_rule("net", "/", "block"), site_rule("example.net", "/en/", "allow"),
              site_rule("example.com", "/de/", "block"), site_rule("org", "/fr/", "allow"))

#: Sites of kinds that no training corpus wants, told by a word of their host.
UNWANTED_HOSTS = tuple(
    Rule(f"host word {word}", "block", rf"^[^/]*(?<![^./-]){word}(?![^./-])[^/]*", (word,))
    for word in ("casino", "poker", "porn", "xxx", "viagra", "warez", "torrent", "escort"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a URL, both empty if it is null or has no ``://``."""
    url, parts = F.coalesce(url, F.lit("")), r"(?s)://([^/?#]*)([^?#]*)"
    lower = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.regexp_extract(url, parts, 2)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = SITE_RULES + UNWANTED_HOSTS) -> DataFrame:
    """Per row of ``pages(page_id, url)``: ``page_id, host, path, rule, verdict, pattern``.

    The longest fitting site rule decides and is named in ``rule`` (equal
    lengths: the first by name). Without one, a fitting rule of the other kind
    decides and is named in ``pattern``, a block before an allow; a URL that
    fits none is allowed, as are null URLs. Repeated rows are all returned.
    Other columns are ignored.

    Every rule is filed under the one of its words that the fewest URLs hold.
    A URL's words fetch the rules filed there, and only their expressions run.
    A rule without a whole literal word is tried on every URL. Up to
    ``BROADCAST_RULES`` rules are sent to all executors; more are joined.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("place", F.concat("host", "path"))
    found = F.regexp_extract_all("place", F.lit(f"({WORD})"))
    found = found if all(rule.words for rule in rules) else F.array_append(found, F.lit(""))
    distinct = stage(urls.select("place").distinct(), "urls").withColumn("word", F.explode(F.array_distinct(found)))

    spark = pages.sparkSession

    def sent(rows: list[tuple], schema: str) -> DataFrame:
        frame = spark.createDataFrame(rows, schema)
        return F.broadcast(frame) if len(rules) <= BROADCAST_RULES else frame

    words = sent([(w,) for w in sorted({w for rule in rules for w in rule.words})], "word string")
    held = dict(distinct.groupBy("word").count().join(words, "word").collect())
    filed = sent([(min(rule.words, key=lambda w: (held.get(w, 0), w), default=""), rule.name, rule.verdict, rule.pattern, rule.site, len(rule.name))
                  for rule in rules], "word string, name string, verdict string, pattern string, site boolean, length int")
    fitting = distinct.join(filed, "word").where(F.regexp_like("place", F.col("pattern")))
    best = fitting.groupBy("place").agg(F.min(F.struct(
        (~F.col("site")).alias("other"), F.when(F.col("site"), -F.col("length")).otherwise(0).alias("rank"),
        F.when(~F.col("site") & (F.col("verdict") != "block"), 1).otherwise(0).alias("first"),
        "name", "verdict")).alias("best"))
    return urls.join(best, "place", "left").select(
        "page_id", "host", "path", F.when(~F.col("best.other"), F.col("best.name")).alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"), F.when(F.col("best.other"), F.col("best.name")).alias("pattern"))
