"""Tests for URL rules and host trust propagation. All hosts and pages are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from fleetwright.llm import extrapolation, url_filters
from fleetwright.llm.tables import SCHEMAS
from fleetwright.llm.url_filters import PropagationConfig, UrlRule
from fleetwright.sources.landing import literal_table
from tests.llm.corpus import documents
from tests.support import collect_rows

RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule.parse("block", "x.org/en/1"),
    UrlRule("block", "bad"),
]


def pages(spark, rows):
    return documents(spark, rows, SCHEMAS["pages"])


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://A.X.ORG/en/12?q=/a#b": ("a.x.org", "/en/12", "x.org/en/1", "block"),
        "http://ax.org/en/1": ("ax.org", "/en/1", "org/", "allow"),
        "http://x.org/EN/1": ("x.org", "/EN/1", "org/", "allow"),
        "http://x.org?next=http://y.org/": ("x.org", "", None, None),
        "http://É.bad#/": ("É.bad", "", "bad", "block"),
        "http://x.org:80/": ("x.org:80", "/", None, None),
        "x.org/en/1": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages_df = pages(spark, [(n, url, None) for n, url in enumerate(cases)])
    assert [
        row[1:] for row in collect_rows(url_filters.apply_rules(pages_df, RULES))
    ] == [*cases.values()]


def test_rule_order_breaks_length_ties(spark):
    rules = [UrlRule.parse("block", "x.org/"), UrlRule.parse("allow", "org/en")]
    pages_df = pages(spark, [(1, "http://x.org/en", None)])
    for ordered_rules in (rules, rules[::-1]):
        assert (
            url_filters.apply_rules(pages_df, ordered_rules).first().verdict
            == ordered_rules[0].verdict
        )


NUM_HOSTS = 25
RANDOM_LINKS = np.random.default_rng(0).integers(NUM_HOSTS, size=(60, 2)).tolist()


@pytest.mark.parametrize(
    ("pairs", "most_passes"),
    [
        ([pair for n in range(NUM_HOSTS) for pair in ([n, 0], [0, n])], 5),
        ([[n, n + 1] for n in range(12)], 13),
        ([*RANDOM_LINKS, *[[n, 0] for n in range(NUM_HOSTS)]], 20),
    ],
    ids=["star", "chain", "random"],
)
def test_host_scores_match_forward_and_reverse_personalised_pagerank(
    spark, monkeypatch, pairs, most_passes
):
    passes = []
    original_gather = extrapolation._gathered
    monkeypatch.setattr(
        extrapolation,
        "_gathered",
        lambda *args: passes.append(original_gather(*args)) or passes[-1],
    )
    edges = literal_table(
        spark, [map(str, pair) for pair in pairs], "src string, dst string"
    )
    seeds = literal_table(
        spark,
        [("1", 1.0, 0.0), ("2", 0.5, 0.5)],
        "host string, trust double, distrust double",
    )
    score_rows = url_filters.host_standing(edges, seeds).collect()
    assert len(passes) <= most_passes and not any(
        result.folder.exists() for result in passes
    )

    adjacency = np.zeros((NUM_HOSTS, NUM_HOSTS))
    adjacency[tuple(np.transpose(pairs))] = 1
    np.fill_diagonal(adjacency, 0)
    for signal, matrix, seed_scores in (
        ("trust", adjacency, [0, 1, 0.5]),
        ("distrust", adjacency.T, [0, 0, 0.5]),
    ):
        transitions = 0.85 * matrix / np.maximum(matrix.sum(1, keepdims=True), 1)
        exact = np.linalg.solve(
            np.eye(NUM_HOSTS) - transitions.T,
            0.15 * np.pad(seed_scores, (0, NUM_HOSTS - 3)),
        )
        scores = {int(row.host): row[signal] for row in score_rows}
        assert (
            sum(abs(scores.get(host, 0) - exact[host]) for host in range(NUM_HOSTS))
            < 0.00002
        )


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trusted(spark):
    def make_html(*hosts: str) -> str:
        return "<p>" * 50_000 + "".join(
            f"<A class=x HREF='//{host}/page'>" for host in hosts
        )

    sites = {
        "spam.bad": (make_html("victim.net"), "block"),
        "farm.net": (make_html("SPAM.bad"), "block"),
        "feeder.net": (make_html("farm.net"), "block"),
        "shop.farm.net": (None, "block"),
        "victim.net": ("<img src='http://spam.bad/'> http://spam.bad/", "allow"),
        "good.org": (make_html("news.net"), "allow"),
        "news.net": (make_html("spam.bad"), "allow"),
        "fan.net": (make_html("listed.net"), "block"),
    }
    rows = [
        (n, f"https://{host}/", html)
        for n, (host, (html, _)) in enumerate(sites.items())
    ]
    pages_df = pages(spark, [*rows, rows[-1], (None, None, make_html("spam.bad"))])
    seeds = literal_table(
        spark, [("listed.net", 0, 1)], "host string, trust int, distrust int"
    )
    verdicts = url_filters.judge_urls(
        pages_df, RULES, PropagationConfig(0.5, 0.05), seeds
    )
    actual = collect_rows(verdicts, "host", "verdict")
    assert dict(actual) == {
        "": "allow",
        **{host: site[1] for host, site in sites.items()},
    }
    assert len(actual) == len(rows) + 2


def test_unrelated_hosts_do_not_affect_verdicts(spark):
    rules = [UrlRule.parse("block", "com/de/"), UrlRule.parse("allow", "org/")]
    site_rows = [(0, "https://a.x.com/de/1", None), (1, "https://b.x.com/en/1", None)]
    unrelated_rows = [
        (n, f"https://s{n}.org/", "<a href=//far.net>" * (n % 2)) for n in range(2, 102)
    ]

    def collect_verdicts(rows: list[tuple]) -> list[tuple]:
        verdicts = url_filters.judge_urls(
            pages(spark, rows), rules, PropagationConfig(damping=0.3)
        )
        return collect_rows(
            verdicts.filter("page_id < 2"), "host", "verdict", "distrust"
        )

    baseline = collect_verdicts(site_rows)
    assert [verdict for _, verdict, _ in baseline] == ["block", "block"]
    assert collect_verdicts(site_rows + unrelated_rows) == baseline


def test_small_distrust_scores_accumulate_at_hub(spark):
    leaves = [f"leaf{n}" for n in range(1_000)]
    edges = literal_table(
        spark, [("hub", leaf) for leaf in leaves], "src string, dst string"
    )
    seed_rows = [("apart", 1.0, 0.0), *[(leaf, 0.0, 1e-5) for leaf in leaves]]
    seeds = literal_table(
        spark, seed_rows, "host string, trust double, distrust double"
    )
    distrust = dict(
        collect_rows(url_filters.host_standing(edges, seeds), "host", "distrust")
    )
    assert distrust.get("hub", 0) > PropagationConfig.min_distrust


def test_subdomains_link_only_within_their_site(spark):
    hostnames = ["a.b.c.net", "shop.co.uk", "10.0.0.1", "c.net", "x." * 100_000 + "net"]
    hosts = literal_table(spark, [(name,) for name in hostnames], "host string")
    parent_links = url_filters.build_domain_links(hosts).filter(
        "length(src) > length(dst)"
    )
    assert collect_rows(parent_links) == [
        ("a.b.c.net", "b.c.net"),
        ("b.c.net", "c.net"),
    ]


def test_empty_pages_and_rules_return_empty_result(spark):
    assert url_filters.judge_urls(pages(spark, []), []).isEmpty()
