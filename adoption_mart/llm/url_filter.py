"""Allow or block URLs by host and path rules.

A URL is expanded into every host suffix and path prefix that a rule could
name. Those expressions meet the rules on a short hash prefix; the full
digest then confirms the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Hex digits of the digest that the join compares: 32 bits.
SHORT = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffixes(host: Column) -> Column:
    """The host and all its parent domains."""
    return F.transform(F.sequence(F.lit(1), F.size(F.split(host, r"\."))),
                       lambda i: F.call_function("substring_index", host, F.lit("."), -i))


def path_prefixes(path: Column, lengths: list[int]) -> Column:
    """The path's prefixes of the given ``lengths``."""
    return F.array_compact(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains where the URL's path starts with the rule's path. The
    longest fitting rule decides, then the one with the longer host; if equal
    rules disagree, ``block`` wins. Rules with a null part are ignored. A URL
    that no rule fits gets a null ``rule`` and the ``default`` verdict, as do
    null URLs and those without ``://``, whose host and path are empty.
    Columns of ``pages`` that carry one of the four names are replaced.
    """
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("rule_host"),
                         F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict")).dropna()
    # A URL's path is empty or starts with a slash, so no other rule can fit.
    rules = rules.where(F.col("rule_path").rlike("^(/|$)"))
    named = rules.withColumn("rule", F.concat("rule_host", "rule_path"))
    digested = named.withColumn("rule_digest", F.sha2("rule", 256)).select(
        F.substring("rule_digest", 1, SHORT).alias("short"), "rule_digest",
        # Compared field by field: rule length, host length, and block before allow.
        F.struct(F.length("rule").alias("size"), F.length("rule_host").alias("host_size"),
                 F.col("rule_verdict").alias("verdict"), F.col("rule").alias("rule")).alias("fit"))
    # A rule's path can be as long as a URL, so there are few lengths.
    lengths = [row[0] for row in rules.select(F.length("rule_path")).distinct().collect()]
    urls = (pages.select(F.col(url_col).alias("_url")).where(F.col("_url").contains("://")).distinct()
            .select("_url", url_host(F.col("_url")).alias("host"), url_path(F.col("_url")).alias("path"))
            .select("_url", "path", F.explode(host_suffixes(F.col("host"))).alias("host"))
            .select("_url", "host", F.explode(path_prefixes(F.col("path"), sorted(lengths))).alias("prefix"))
            .select("_url", F.concat("host", "prefix").alias("expression"))
            .withColumn("digest", F.sha2("expression", 256))
            .withColumn("short", F.substring("digest", 1, SHORT)))
    best = (urls.join(digested, "short").where(F.col("digest") == F.col("rule_digest"))
            .groupBy("_url").agg(F.max("fit").alias("_fit")))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    keyed = pages.withColumn("_url", F.col(url_col))
    return keyed.join(best, "_url", "left").select(
        *kept, url_host(F.col("_url")).alias("host"), url_path(F.col("_url")).alias("path"),
        F.col("_fit.rule").alias("rule"),
        F.coalesce("_fit.verdict", F.lit(default)).alias("verdict"))
