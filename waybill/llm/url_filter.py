"""Filter URLs with allow and block rules, falling back to host reputation in the link graph.

Trust propagates from trusted hosts along their links (Gyöngyi et al., "Combating Web Spam with
TrustRank", 2004). Distrust propagates backwards from blocked hosts to the hosts that link to
them (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006). Both are personalised
PageRank, computed together. This module uses only built-in DataFrame functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from waybill.plans.lookup import Lookup
from waybill.plans.workspace import stage

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?(?:https?:)?//([^/?#\s"'<>]+)"""
)


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains under the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class PropagationSettings:
    """Score propagation parameters and thresholds for blocking a host.

    Each seed starts with a mass of 1. A blocked seed's mass is split among the hosts that link to
    it, so their scores shrink as its in-degree grows. The minimum threshold therefore applies to
    undivided distrust: the score a host would have without degree normalization.

    Attributes:
        damping: The fraction of its incoming mass that a host propagates.
        hops: The number of PageRank iterations. The residual mass per seed after them is at
            most ``damping ** (hops + 1)``.
        min_distrust: The minimum undivided distrust required to block a host.
        distrust_ratio: A host is blocked if its distrust exceeds this multiple of its trust.
    """

    damping: float = 0.85
    hops: int = 20
    min_distrust: float = 0.01
    distrust_ratio: float = 1.0


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to host reputation.

    Reads ``page_id``, ``url`` and ``html``, and ignores other columns. Returns ``page_id``,
    ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` for each input row,
    including duplicates and rows with a null id. Empty input returns no rows. A URL that is null
    or has no ``://`` gets an empty host and path, and is excluded from the graph. HTML is scanned
    in full regardless of length; null or empty HTML has no links. A host is allowed if it is
    unreachable from every seed, or if its trust and distrust tie.
    """
    linked_hosts = regexp_extract_all("html", lit(_LINKED_HOST))
    parsed_urls = pages.select(
        "page_id",
        _ascii_lower(_url_part(1)).alias("host"),
        _url_part(2).alias("path"),
        array_distinct(transform(linked_hosts, _ascii_lower)).alias("linked"),
    )
    labeled_urls = stage(with_rule(parsed_urls, rules), "urls")
    urls_with_host = labeled_urls.where(col("host") != "")
    links = urls_with_host.select(
        col("host").alias("source"), explode("linked").alias("target")
    )
    scores = _propagate_scores(links, _build_seed_hosts(urls_with_host), settings)

    trust = zeroifnull("trust")
    distrust = zeroifnull("distrust")
    meets_min_distrust = zeroifnull("undivided_distrust") >= settings.min_distrust
    is_blocked = meets_min_distrust & (distrust > settings.distrust_ratio * trust)
    return (
        Lookup(scores, "host")
        .attach(labeled_urls.drop("linked"), rereadable=True)
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            coalesce("verdict", when(is_blocked, "block").otherwise("allow")).alias(
                "verdict"
            ),
            trust.alias("trust"),
            distrust.alias("distrust"),
        )
    )


def _url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def with_rule(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the longest ``rule`` matching ``host`` and ``path``, and its ``verdict``.

    Both are null if no rule matches. Block rules take precedence among rules of equal length.
    """
    dot_prefixed_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dot_prefixed_host.endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(
            rules, key=lambda r: (len(r.host + r.path), r.verdict), reverse=True
        )
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    return urls.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def _build_seed_hosts(labeled_urls: DataFrame) -> DataFrame:
    """Label hosts as trusted or blocked by the majority verdict of their pages, dropping ties."""
    net_allowed = count_if(col("verdict") == "allow") - count_if(
        col("verdict") == "block"
    )
    return (
        labeled_urls.groupBy("host")
        .agg(net_allowed.alias("balance"))
        .where(col("balance") != 0)
        .select("host", (col("balance") > 0).alias("trusted"))
    )


def host_reputation(
    links: DataFrame,
    seeds: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from a seed.

    Args:
        links: ``source`` and ``target`` hosts. Pairs are deduplicated, so repeating a link does
            not affect the scores. Nulls and self-links are ignored.
        seeds: ``host`` and ``trusted``, which is false for a blocked host.

    Each iteration propagates only the mass received in the previous one and is materialized, so
    losing an executor recomputes at most one iteration. Mass at dangling nodes is not
    redistributed.
    """
    return _propagate_scores(links, seeds, settings).select("host", "trust", "distrust")


def _propagate_scores(
    links: DataFrame, seeds: DataFrame, settings: PropagationSettings
) -> DataFrame:
    """Compute each host's ``trust``, ``distrust`` and ``undivided_distrust``."""
    edges = _build_propagation_edges(links)
    initial_mass = dict.fromkeys(("mass", "undivided"), lit(1.0))
    seed_scores = (
        seeds.select("trusted", "host").dropna().distinct().withColumns(initial_mass)
    )
    frontiers = [Lookup(seed_scores, "trusted", "host")]
    while len(frontiers) <= settings.hops and frontiers[-1].size:
        contributions = (
            frontiers[-1]
            .attach(edges, "inner", rereadable=True)
            .groupBy("trusted", col("next").alias("host"))
            .agg(
                F.sum(settings.damping * col("mass") / col("degree")).alias("mass"),
                F.sum(settings.damping * col("undivided")).alias("undivided"),
            )
        )
        frontiers.append(Lookup(contributions, "trusted", "host"))

    def sum_retained_mass(condition: Column, mass_col: str = "mass") -> Column:
        return (1 - settings.damping) * F.sum(
            when(condition, col(mass_col)).otherwise(0.0)
        )

    return (
        reduce(DataFrame.unionByName, (frontier.rows for frontier in frontiers))
        .groupBy("host")
        .agg(
            sum_retained_mass(col("trusted")).alias("trust"),
            sum_retained_mass(~col("trusted")).alias("distrust"),
            sum_retained_mass(~col("trusted"), "undivided").alias("undivided_distrust"),
        )
    )


def _build_propagation_edges(links: DataFrame) -> DataFrame:
    """Build forward edges for trust and reverse edges for distrust, with each out-``degree``."""

    def make_edge(trusted: bool, src_col: str, dst_col: str) -> Column:
        return struct(
            lit(trusted).alias("trusted"),
            col(src_col).alias("host"),
            col(dst_col).alias("next"),
        )

    distinct_links = (
        links.select("source", "target")
        .where(col("source") != col("target"))
        .distinct()
    )
    edge_pair = array(
        make_edge(True, "source", "target"), make_edge(False, "target", "source")
    )
    edges = stage(distinct_links, "edges").select(inline(edge_pair))
    degrees = edges.groupBy("trusted", "host").agg(count("*").alias("degree"))
    return stage(
        Lookup(degrees, "trusted", "host").attach(edges, rereadable=True), "steps"
    )
