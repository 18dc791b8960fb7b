"""Allow and block rules for URLs, matched through hashed expressions.

A rule is a host and a path prefix such as ``example.com/private/``.  Every
URL is expanded into the host suffixes and path prefixes that a rule could
name.  Expressions meet rules in an equi-join on the first digits of their
digests; the full digest then confirms the match, and of all matching rules
the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
PREFIX_DIGITS = 8
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty for null and for text without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, URL, i), F.lit(""))
    return F.translate(part(1), CAPITALS, SMALL), part(2)


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored.
    ``rules`` has ``rule`` (host, then the path's beginning) and ``verdict``.
    A rule fits its host and all subdomains if the path starts with the
    rule's; among several the longest wins, of equally long ones the last in
    code-point order.  A URL without a fitting rule gets no rule and the
    verdict ``default``.  A rule listed twice counts once, ``block`` first.

    Each distinct host and path is judged once, so a page address that fills
    much of the table is expanded only once.
    """
    split = F.regexp_extract("rule", r"(?s)^([^/]*)(.*)$", 1)
    rules = (rules.where(F.col("rule").isNotNull()).groupBy("rule").agg(F.max("verdict").alias("verdict"))
             .withColumn("labels", _labels(split)).withColumn("path_length", F.length("rule") - F.length(split)))
    # the shapes a rule can have: few, however many rules there are
    shapes = rules.agg(F.sort_array(F.collect_set("labels")).alias("labels"), F.sort_array(F.collect_set("path_length")).alias("lengths")).first()
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    suffixes = F.transform(F.filter(F.lit(shapes.labels).cast("array<int>"), lambda n: n <= _labels(F.col("host"))), lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    prefixes = F.transform(F.filter(F.lit(shapes.lengths).cast("array<int>"), lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))

    def hashed(df: DataFrame, expression: str) -> DataFrame:
        return df.withColumn("digest", F.sha2(expression, 256)).withColumn("short", F.substring("digest", 1, PREFIX_DIGITS))

    asked = hashed(urls.select("host", "path").distinct().select("host", "path", F.explode(expressions).alias("expression")), "expression").drop("expression")
    known = hashed(rules.select("rule", "verdict"), "rule").withColumnRenamed("digest", "rule_digest")
    decided = (asked.join(known, "short").where(F.col("digest") == F.col("rule_digest"))
               .groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best")))
    return (urls.join(decided, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
