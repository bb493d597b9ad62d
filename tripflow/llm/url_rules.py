"""Allow and block URLs by host and path rules.

A rule names a host and the beginning of a path.  Every URL is expanded
into host-suffix and path-prefix expressions, only at the depths and lengths
that some rule has.  Expressions meet rules in an equi-join on a short
prefix of their SHA-256 digests; the full digest confirms each meeting, and
the longest confirmed rule decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGEST_PREFIX = 8  # hex digits, so 4 bytes
BROADCAST_RULES = 100_000


def host_of(url: Column) -> Column:
    """Host after the first ``://``, A-Z in lower case; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """Path up to the query or fragment; empty without a host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row per input row: page_id, host, path, rule, verdict.

    ``rules`` are (verdict, host and path) pairs such as
    ``("block", "example.org/es/")``.  A rule fits its host and all
    subdomains when the path starts with the rule's path.  The longest
    fitting rule decides; of equally long ones the one with the longer
    host, then ``block``.  No fitting rule gives a null rule and
    ``default``, and so does a null URL or one without ``://``.
    """
    spark = pages.sparkSession
    split = [(rule.partition("/")[0], "/" + rule.partition("/")[2], rule, verdict) for verdict, rule in rules]
    depths = sorted({host.count(".") + 1 for host, *_ in split})
    lengths = sorted({len(path) for _, path, *_ in split})
    listed = spark.createDataFrame(split, "rule_host string, rule_path string, rule string, rule_verdict string").select(
        F.sha2("rule", 256).alias("rule_digest"),
        F.struct(F.length("rule").alias("length"), F.length("rule_host").alias("host_length"), (F.col("rule_verdict") == "block").alias("block"), "rule", F.col("rule_verdict").alias("verdict")).alias("fit"),
    ).withColumn("prefix", F.substring("rule_digest", 1, DIGEST_PREFIX))
    if len(rules) <= BROADCAST_RULES:
        listed = F.broadcast(listed)

    urls = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url")).select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.monotonically_increasing_id().alias("row")
    )
    labels = F.size(F.split("host", r"\."))
    expressions = [
        F.when((labels >= depth) & (F.length("path") >= length), F.sha2(F.concat(F.substring_index("host", ".", -depth), F.substring("path", 1, length)), 256))
        for depth in depths
        for length in lengths
    ]
    expanded = urls.withColumn("digest", F.explode_outer(F.array_compact(F.array(*expressions)) if expressions else F.lit(None).cast("array<string>")))
    met = expanded.withColumn("prefix", F.substring("digest", 1, DIGEST_PREFIX)).join(listed, "prefix", "left")
    confirmed = F.when(F.col("digest") == F.col("rule_digest"), F.col("fit"))
    return (
        met.groupBy("row", "page_id", "host", "path")
        .agg(F.max(confirmed).alias("fit"))
        .select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", F.lit(default)).alias("verdict"))
    )
