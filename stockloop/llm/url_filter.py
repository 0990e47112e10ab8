"""Allow or block web pages based on URL rules and host reputation.

Trust propagates from trusted hosts along outgoing links (TrustRank; Gyöngyi et al., 2004).
Distrust propagates backward from blocked hosts to those linking to them (Krishnan and Raj, 2006).
Both are personalised PageRank over the host graph, computed together with joins and aggregations.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloop.functions.aggregates import total
from stockloop.llm.cluster import stored
from stockloop.operators.joins import join_aggregate

ALLOW, BLOCK = "allow", "block"
DAMPING = 0.85
TOLERANCE = 1e-3
MIN_DISTRUST = 0.05

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """An allow or block rule for a ``path`` prefix on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the longest matching ``rule`` and its ``verdict``.

    The host follows the first ``://`` of ``url``, with A-Z lower-cased; the path ends at ``?`` or
    ``#``. Both are empty for a null url or one without ``://``. Ties go to the rule listed first.
    If no rule matches, both ``rule`` and ``verdict`` are null.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    return pages.select(
        "page_id",
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).withColumns({"rule": longest_match[0], "verdict": longest_match[1]})


def select_seed_hosts(
    rule_results: DataFrame, blocked_words: Sequence[str] = ()
) -> DataFrame:
    """Select seeds (``host``, ``verdict``) from the output of ``apply_rules``.

    A host is blocked if rules block most of its pages, or if a dot- or dash-separated part of its
    name is one of ``blocked_words``. Otherwise it is trusted if rules allow most of its pages.
    """

    def has_majority(verdict: str) -> Column:
        return 2 * F.count_if(F.col("verdict") == verdict) > F.count("*")

    has_blocked_word = F.exists(
        F.split("host", "[.-]"), lambda word: word.isin(*blocked_words)
    )
    verdict = F.when(has_blocked_word | has_majority(BLOCK), BLOCK).when(
        has_majority(ALLOW), ALLOW
    )
    return (
        rule_results.filter(F.col("host") != "")
        .groupBy("host")
        .agg(verdict.alias("verdict"))
        .dropna()
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract the distinct (``source``, ``target``) links between hosts, excluding self-links."""
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN))
    )
    return (
        pages.select("url", F.explode(targets).alias("target"))
        .select(
            _ascii_lower(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, 1)).alias(
                "source"
            ),
            _ascii_lower(F.col("target")).alias("target"),
        )
        .filter((F.col("source") != "") & (F.col("source") != F.col("target")))
        .distinct()
    )


def compute_host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    min_distrust: float = MIN_DISTRUST,
) -> DataFrame:
    """Compute ``trust``, ``distrust`` and ``verdict`` for every ``host`` reachable from ``seeds``.

    Each seed starts with a score of 1, so scores are comparable across graph sizes. In each
    iteration a host splits ``damping`` times its latest increment evenly among its neighbours,
    until the remaining iterations could add at most ``tolerance`` to any score. A seed keeps its
    own verdict, with block taking precedence. Any other host is blocked if its distrust is at least
    ``min_distrust`` and exceeds its trust. Links with a null endpoint are ignored, and links and
    seeds are deduplicated.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges = stored(_build_propagation_edges(links))
    seeds = stored(
        seeds.select(F.col("verdict").alias("kind"), "host").dropna().distinct()
    )
    scores = seeds.withColumns({"score": F.lit(1.0), "moving": F.lit(1.0)})
    residual = seeds.count()
    # Many small contributions can accumulate at one host, so bound the total residual.
    while residual * damping / (1 - damping) > tolerance:
        scores = stored(_propagate_scores(scores, edges, damping))
        residual = scores.agg(total("moving")).first()[0]

    def sum_scores(kind: str) -> Column:
        return total(F.when(F.col("kind") == kind, F.col("score")))

    is_distrusted = (sum_scores(BLOCK) >= min_distrust) & (
        sum_scores(BLOCK) > sum_scores(ALLOW)
    )
    verdict = F.coalesce(F.max("seeded"), F.when(is_distrusted, BLOCK).otherwise(ALLOW))
    return (
        scores.unionByName(
            seeds.withColumn("seeded", F.col("kind")), allowMissingColumns=True
        )
        .groupBy("host")
        .agg(
            sum_scores(ALLOW).alias("trust"),
            sum_scores(BLOCK).alias("distrust"),
            verdict.alias("verdict"),
        )
    )


def classify_pages(rule_results: DataFrame, reputation: DataFrame) -> DataFrame:
    """Join host scores to the output of ``apply_rules``, using the host verdict if no rule matches.

    Hosts unreachable from any seed have scores of 0 and are allowed.
    """
    hosts = reputation.withColumnRenamed("verdict", "host_verdict")
    return join_aggregate(rule_results, hosts, ["host"], "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "host_verdict", F.lit(ALLOW)).alias("verdict"),
        *(F.coalesce(name, F.lit(0.0)).alias(name) for name in ("trust", "distrust")),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_propagation_edges(links: DataFrame) -> DataFrame:
    """Build directed edges for each ``kind`` of score, with the sending ``host``'s out-degree."""

    def build_edge(kind: str, src_col: str, dst_col: str) -> Column:
        endpoints = (F.col(src_col).alias("host"), F.col(dst_col).alias("receiver"))
        return F.struct(F.lit(kind).alias("kind"), *endpoints)

    edge_pair = F.array(
        build_edge(ALLOW, "source", "target"), build_edge(BLOCK, "target", "source")
    )
    distinct_links = stored(links.select("source", "target").dropna().distinct())
    edges = distinct_links.select(F.inline(edge_pair))
    out_degrees = edges.groupBy("kind", "host").agg(F.count("*").alias("receivers"))
    return join_aggregate(edges, out_degrees, ["kind", "host"])


def _propagate_scores(scores: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    delta = damping * F.col("moving") / F.col("receivers")
    contributions = edges.join(
        scores.filter(F.col("moving") > 0), ["kind", "host"]
    ).select(
        "kind",
        F.col("receiver").alias("host"),
        delta.alias("score"),
        delta.alias("moving"),
    )
    return (
        contributions.unionByName(scores.withColumn("moving", F.lit(0.0)))
        .groupBy("kind", "host")
        .agg(F.sum("score").alias("score"), F.sum("moving").alias("moving"))
    )
