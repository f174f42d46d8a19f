"""Rules and link propagation. All hosts and pages are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from orderlens.frames import create_small_df
from orderlens.llm.queries import URL_RULES
from orderlens.llm.url_filter import (
    PropagationConfig,
    extract_host_links,
    classify_urls,
    propagate_trust,
    build_rule_table,
)
from tests.comparing import rows
from tests.llm.corpus import with_conflicting_columns


def pages(spark, records):
    return create_small_df(
        spark,
        [(page_id, *page) for page_id, page in enumerate(records)],
        "page_id long, url string, html string",
    )


def make_html_links(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/page">link</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.com/en/a?x=/b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://É.net/fr/http://com/\n": (
            "É.net",
            "/fr/http://com/\n",
            "net/fr/",
            "block",
        ),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        f"http://{'a.' * 20_000}net/es/": (
            "a." * 20_000 + "net",
            "/es/",
            "net/es/",
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        pages(spark, [(url, None) for url in cases]), build_rule_table(spark, URL_RULES)
    )
    assert [
        row[1:]
        for row in rows(classified_df, "page_id", "host", "path", "rule", "verdict")
    ] == list(cases.values())


def test_host_links_are_deduplicated_and_exclude_self_links(spark):
    html = """<A class="x" HREF = 'HTTP://B.org/1'> <a href=//c.org> <a href="/own"> <a href="http://a.org/">
        <a href="https://b.org?2"> <img src="http://d.org/"> <abbr href="http://e.org"> <a data-href="//f.org">"""
    links_df = extract_host_links(
        pages(
            spark,
            [("http://a.org/", html)] * 2 + [(None, html), ("http://g.org/", None)],
        )
    )
    assert rows(links_df) == [("a.org", "b.org"), ("a.org", "c.org")]


def test_blocking_propagates_to_linking_hosts_unless_trusted(spark):
    html_by_host = {
        "good.com": make_html_links("friend.org"),
        "bad.net": make_html_links("victim.org"),
        "friend.org": make_html_links("bad.net"),
        "farm.org": make_html_links("bad.net"),
        "feeder.org": make_html_links("farm.org"),
        "victim.org": None,
        "stranger.org": "",
        "fan.org": make_html_links("never.crawled.bad.net"),
    }
    pages_df = pages(
        spark, [(f"http://{host}/", html) for host, html in html_by_host.items()]
    )
    classified_df = classify_urls(
        pages_df, build_rule_table(spark, [("allow", "good.com"), ("block", "bad.net")])
    )
    blocked_hosts = [
        host for (host,) in rows(classified_df.filter("verdict = 'block'"), "host")
    ]
    assert blocked_hosts == ["bad.net", "fan.org", "farm.org", "feeder.org"]


def test_scores_match_personalised_pagerank_solution(spark):
    rng = random.Random(5)
    n_hosts = 12
    config = PropagationConfig(damping=0.3, tolerance=1e-4)
    links = {
        (src, dst)
        for src in range(n_hosts)
        for dst in [0, *rng.sample(range(n_hosts), 2)]
        if src != dst and src != 7
    }
    scores_df = propagate_trust(
        create_small_df(
            spark,
            [(f"h{src}", f"h{dst}") for src, dst in links],
            "source string, target string",
        ),
        create_small_df(
            spark,
            [("h1", True), ("h2", True), ("h0", False)],
            "host string, trusted boolean",
        ),
        config,
    )
    actual = np.zeros((2, n_hosts))
    adjacency = np.zeros((n_hosts, n_hosts))
    for host, *scores in scores_df.collect():
        actual[:, int(host[1:])] = scores
    adjacency[tuple(zip(*links))] = 1
    for scores, link_matrix, seeds in zip(
        actual, (adjacency, adjacency.T), ([1, 2], [0])
    ):
        transition = (
            config.damping
            * link_matrix
            / np.maximum(link_matrix.sum(axis=1, keepdims=True), 1)
        )
        assert scores == pytest.approx(
            np.linalg.solve(
                np.eye(n_hosts) - transition.T, np.isin(range(n_hosts), seeds)
            ),
            abs=2e-4,
        )


def test_handles_rule_ties_duplicate_rows_and_conflicting_columns(spark):
    rules_df = build_rule_table(
        spark, [("allow", "a.org/"), ("block", "a.org/"), ("allow", "A.org/")]
    )
    pages_df = with_conflicting_columns(
        pages(spark, [("http://a.org/", None), ("http://b.org/", None)]),
        "host",
        "verdict",
        "rules",
    )
    classified_df = classify_urls(
        pages_df.union(pages_df), rules_df, PropagationConfig(min_trust=0.01)
    )
    assert rows(classified_df, "host", "rule", "verdict", "rules") == (
        [("a.org", "a.org/", "block", "extra")] * 2
        + [("b.org", None, "block", "extra")] * 2
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert classify_urls(pages(spark, []), build_rule_table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="allow or block"):
        build_rule_table(spark, [("deny", "a.org")])
    with pytest.raises(ValueError, match="only settle"):
        PropagationConfig(damping=1)
