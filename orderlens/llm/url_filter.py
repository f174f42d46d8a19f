"""Classify web pages with allow/block rules, falling back to host trust scores from the link graph.

Trust is personalised PageRank seeded from trusted hosts (Gyöngyi et al., "Combating Web Spam with
TrustRank", 2004). Distrust propagates in reverse, from blocked hosts to those that link to them (Krishnan and Raj,
"Web Spam Detection with Anti-Trust Rank", 2006), since a host controls its outbound links but not its inbound ones.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    when,
)

from orderlens.frames import skew_safe_join, create_small_df, union_all
from orderlens.llm.relational import column, lower_ascii, packed, unpack_row
from orderlens.session import materialize

# Matches an anchor tag whose href includes a host, and captures that host.
LINK_PATTERN = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation parameters and blocking thresholds.

    Each seed starts with a score of 1, regardless of graph size. Each iteration scales a host's incoming score by
    ``damping`` and splits it evenly among its neighbours, until no host receives more than ``tolerance``.
    A host is blocked if its distrust exceeds its trust by at least ``margin``, or if its trust is below ``min_trust``.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    margin: float = 0.1
    min_trust: float = 0.0

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "scores only settle with a damping below 1 and a tolerance above 0"
            )


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Rules such as ``("block", "example.com/en/")`` as a table of ``verdict``, ``host`` and ``path``."""
    rows = [
        (verdict, host, slash + path)
        for verdict, rule in rules
        for host, slash, path in [rule.partition("/")]
    ]
    if invalid_verdicts := {verdict for verdict, _, _ in rows} - {"allow", "block"}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")
    return create_small_df(spark, rows, "verdict string, host string, path string")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    config: PropagationConfig = PropagationConfig(),
    *,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and the host's ``trust`` and ``distrust``.

    A rule fits its host and all subdomains if the path starts with its own. The longest rule wins; among equally
    long ones, a block and then the last in text order. Rules with a null are ignored. A host is a trusted or a
    blocked seed if rules allow or block more than half of its pages, or its home page if it is only linked to. Pages
    without a rule follow their host's scores.

    A null url, or one without ``://``, has an empty host and path, no rule and no links. A null html has no links.
    Repeated rows are all judged, and each counts as a page.
    """
    parsed_pages = packed(
        pages, host=extract_host(column(url)), path=extract_path(column(url))
    )
    links = materialize(extract_host_links(pages, url=url, html=html))
    crawled_hosts = parsed_pages.select("host").distinct()
    uncrawled_hosts = (
        links.selectExpr("target AS host")
        .distinct()
        .join(crawled_hosts, "host", "left_anti")
    )
    host_rules = materialize(
        _rules_per_host(crawled_hosts.union(uncrawled_hosts), rules)
    )

    def with_best_rule(urls: DataFrame) -> DataFrame:
        best_rule = expr(
            "array_max(filter(rules, rule -> startswith(path, rule.path)))"
        )
        return urls.join(host_rules, "host", "left").withColumn("best", best_rule)

    rule_matches = with_best_rule(
        parsed_pages.select("host", "path").union(
            uncrawled_hosts.withColumn("path", lit("/"))
        )
    )
    host_labels = rule_matches.groupBy("host").agg(
        expr("2 * count_if(best.verdict = 'allow') > count(*) AS trusted"),
        expr("2 * count_if(best.verdict = 'block') > count(*) AS blocked"),
    )
    scores = propagate_trust(links, host_labels.filter("trusted OR blocked"), config)
    trust, distrust = (coalesce(name, lit(0.0)) for name in ("trust", "distrust"))
    is_suspect = (distrust - trust >= config.margin) | (trust < config.min_trust)
    return unpack_row(
        skew_safe_join(with_best_rule(parsed_pages), scores, "host", "left"),
        {
            "host": col("host"),
            "path": col("path"),
            "rule": col("best.name"),
            "verdict": coalesce(
                "best.verdict", when(is_suspect, "block").otherwise("allow")
            ),
            "trust": trust,
            "distrust": distrust,
        },
    )


def extract_host(url: Column) -> Column:
    """Extract the host, from after the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase its ASCII letters."""
    return lower_ascii(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def extract_host_links(
    pages: DataFrame, *, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return the distinct (``source``, ``target``) edges of the host link graph, excluding self-links."""
    targets = array_distinct(regexp_extract_all(column(html), lit(LINK_PATTERN), 1))
    links = pages.select(
        extract_host(column(url)).alias("source"), explode(targets).alias("target")
    )
    return (
        links.withColumn("target", lower_ascii(col("target")))
        .filter("source NOT IN ('', target)")
        .distinct()
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reached from the seeds (``host``, ``trusted``).

    ``links`` must be distinct. Each iteration propagates both scores, processing only the previous iteration's deltas.
    Scores that reach a dangling node are not redistributed. Contributions to a host are summed before the shuffle.
    """
    edges = links.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (trusted, host, neighbour)"
    )
    weights = edges.groupBy("trusted", "host").agg(
        (config.damping / count("*")).alias("share")
    )
    edges = materialize(skew_safe_join(edges, weights, ["trusted", "host"]))

    deltas = [materialize(seeds.select("trusted", "host", lit(1.0).alias("score")))]
    while not deltas[-1].filter(col("score") > config.tolerance).isEmpty():
        contributions = edges.join(deltas[-1], ["trusted", "host"]).groupBy(
            "trusted", col("neighbour").alias("host")
        )
        deltas.append(
            materialize(contributions.agg(expr("sum(score * share) AS score")))
        )
    totals = expr("sum(if(trusted, score, 0)) AS trust"), expr(
        "sum(if(trusted, 0, score)) AS distrust"
    )
    return union_all(deltas).groupBy("host").agg(*totals)


def _rules_per_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each host and its parent domains. Uses a join, so it scales to millions of rules."""
    rules = (
        rules.select("verdict", "path", lower_ascii(col("host")).alias("domain"))
        .dropna()
        .filter("domain != ''")
    )
    max_depth = rules.agg(expr("max(size(split(domain, '[.]')))")).first()[0] or 1
    domains_sql = f"array_distinct(transform(sequence(1, {max_depth}), labels -> substring_index(host, '.', -labels)))"
    rule_sql = "struct(length(domain || path) AS length, verdict, domain || path AS name, path)"
    candidates = hosts.selectExpr("host", f"explode({domains_sql}) AS domain").join(
        rules, "domain"
    )
    return candidates.groupBy("host").agg(expr(f"collect_set({rule_sql}) AS rules"))
