"""URL allowlist and blocklist filtering by host suffix and path prefix.

Each URL is expanded into candidate host-and-path expressions, so matching is an equi-join
regardless of the number of rules. The join key is a four-byte prefix of each expression's SHA-256,
and matches are verified against the full digest. Candidates are generated only for the host label
counts and path lengths that occur in the rules.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.rows import materialize_and_release
from wardlens.operators.joins import join_dimension
from wardlens.sources.scratch import materialize
from wardlens.sources.tables import literal_table

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for paths starting with ``path`` on a host and its subdomains."""

    verdict: str
    host: str
    path: str = ""


def create_rules_df(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    records = [rule._asdict() for rule in rules]
    return literal_table(spark, records, "verdict string, host string, path string")


def url_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``, lower-casing A-Z."""
    return _lower_ascii(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path that follows the host, up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Classify each page's ``url``, returning ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` has the columns of :class:`Rule` and may be of any size. The longest matching rule
    takes precedence; ties prefer the longer host, then block over allow. ``rule`` is the matched
    rule's host and path. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. URLs may be
    of any length, duplicate rows get the same verdict, ``page_id`` may be null, and empty input
    gives empty output. A null rule path is treated as empty. Rules with a missing host, an unknown
    verdict, or a non-empty path that doesn't start with ``/`` are ignored.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    url = F.col("url").cast("string")
    parsed = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    parsed = parsed.withColumn("key", _digest(F.concat("host", "path")))
    best_matches = materialize_and_release(
        pages.sparkSession, partial(_find_best_matching_rules, parsed, rules)
    )
    verdict = F.coalesce("verdict", F.lit(default)).alias("verdict")
    classified = join_dimension(
        parsed, best_matches, "key", spread_by="page_id", how="left"
    )
    return classified.select("page_id", "host", "path", "rule", verdict)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _hash_prefix(digest: str) -> Column:
    return F.conv(F.hex(F.substring(digest, 1, PREFIX_BYTES)), 16, 10).cast("long")


def _index_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)")
    return (
        rules.filter(is_valid & F.col("verdict").isin(ALLOW, BLOCK))
        .select(
            F.concat(host, path).alias("rule"),
            "verdict",
            F.size(F.split(host, r"\.")).alias("labels"),
            F.length(path).alias("path_length"),
        )
        .distinct()
        .withColumn("rule_digest", _digest(F.col("rule")))
        .withColumn("prefix", _hash_prefix("rule_digest"))
    )


def _find_best_matching_rules(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each ``key`` with a match."""
    rule_index = materialize(_index_rules(rules))

    # Safe to collect: the size of these lists is bounded by the length of the longest rule.
    label_counts, path_lengths = (
        F.lit(sorted(values)).cast("array<int>")
        for values in rule_index.agg(
            F.collect_set("labels"), F.collect_set("path_length")
        ).first()
    )
    host_labels = F.col("parts")
    suffixes = F.transform(
        F.filter(label_counts, lambda count: count <= F.size(host_labels)),
        lambda count: F.array_join(F.slice(host_labels, -count, count), "."),
    )
    prefix_lengths = F.filter(path_lengths, lambda length: length <= F.length("path"))
    candidates = (
        parsed.withColumn("parts", F.split("host", r"\."))
        .withColumn("suffix", F.explode(suffixes))
        .withColumn("length", F.explode(prefix_lengths))
        .withColumn("digest", _digest(F.concat("suffix", F.left("path", "length"))))
        .select("page_id", "key", "digest", _hash_prefix("digest").alias("prefix"))
    )
    precedence = F.struct(
        F.length("rule"), "labels", F.col("verdict") == BLOCK, "rule", "verdict"
    )
    return (
        join_dimension(candidates, rule_index, "prefix", spread_by="page_id")
        .filter(F.col("digest") == F.col("rule_digest"))
        .groupBy("key")
        .agg(F.max(precedence).alias("winner"))
        .select("key", "winner.rule", "winner.verdict")
    )
