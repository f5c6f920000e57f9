"""Filter URLs using allow/block rules and host reputation in the link graph.

Good sites rarely link to bad ones, so trust propagates from trusted hosts along their outlinks as a
personalised PageRank, and distrust propagates from blocked hosts back to the hosts linking to them
(Gyongyi et al., 2004; Krishnan and Raj, 2006). A host with more distrust than trust is blocked.

Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwright.llm.extrapolation import compute_total_mass
from fleetwright.llm.scratch import stage_and_release_shuffle, skew_join
from fleetwright.llm.tables import null_to_empty
from fleetwright.operators.joins import PIECE_ROWS, Salting
from fleetwright.sources.staging import staging_only_the_result

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#\s"'<>]+)"""
)

_MAX_DOMAIN_LENGTH = 253
_SCORE_DIGITS = 10
# Scores this close are treated as tied, since they differ only by floating-point summation order.
_TIE_TOLERANCE = 1e-8

_SIGNALS = ["trust", "distrust"]
_NODE_KEYS = ["signal", "host"]


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains, with ``path`` as a prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @classmethod
    def parse(cls, verdict: Literal["allow", "block"], pattern: str) -> UrlRule:
        """Parse a rule from a ``host`` or ``host/path`` string."""
        host, slash, rest = pattern.partition("/")
        return cls(verdict, host, slash + rest)

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        """Return a predicate that matches this rule against the ``host`` and ``path`` columns."""
        host_matches = F.concat(F.lit("."), "host").endswith(f".{self.host}")
        return host_matches & F.col("path").startswith(self.path)


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for score propagation and the threshold for blocking a host.

    Each full-weight seed contributes a mass of one regardless of the number of seeds, so
    ``min_distrust`` is comparable across corpora. Propagation stops when no host's score can rise
    by more than ``tolerance * min_distrust``, even if it received all the residual mass.
    """

    damping: float = 0.85
    tolerance: float = 0.02
    min_distrust: float = 0.001

    def __post_init__(self) -> None:
        if not 0 < self.damping < 1 or self.tolerance <= 0:
            raise ValueError("damping must lie between 0 and 1, and tolerance above 0")


@staging_only_the_result
def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    propagation: PropagationConfig = PropagationConfig(),
    known_hosts: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and both scores.

    The longest matching rule wins, with ties going to the first listed. Unmatched pages get their
    host's verdict. A host's trust and distrust seeds are the fractions of its pages that rules allow
    and block. ``known_hosts`` adds any number of seeds as ``host``, ``trust`` and ``distrust``.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Null ``html`` has
    no links, and long ``html`` is scanned in full by a single task. Rows are not deduplicated.
    A host with tied scores is allowed, and empty input produces an empty result.
    """
    staged_pages = stage_and_release_shuffle(apply_rules(pages, rules))
    seeds = stage_and_release_shuffle(
        staged_pages.rows.filter(F.col("host") != "")
        .groupBy("host")
        .agg(*[_share(*pair) for pair in (("allow", "trust"), ("block", "distrust"))])
    ).rows
    edges = extract_host_links(pages).union(build_domain_links(seeds))
    if known_hosts is not None:
        seeds = seeds.unionByName(known_hosts.select(seeds.columns))
    scores_df = host_standing(edges, seeds, propagation)
    trust = F.zeroifnull("trust")
    distrust = F.zeroifnull("distrust")
    is_distrusted = (distrust > trust + _TIE_TOLERANCE) & (
        distrust >= propagation.min_distrust
    )
    return skew_join(staged_pages, scores_df, ["host"], "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.when(is_distrusted, "block").otherwise("allow")).alias(
            "verdict"
        ),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, and the matching ``rule`` and ``verdict`` or nulls."""
    rule_matches = [
        F.when(rule.fits(), F.lit([str(rule), rule.verdict]))
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    path = F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, 2)
    return pages.select(
        "page_id", _page_host().alias("host"), path.alias("path")
    ).withColumns({"rule": best_match[0], "verdict": best_match[1]})


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract (``src``, ``dst``) edges from each page's host to the hosts its anchors link to."""
    linked_hosts = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN))
    )
    links_df = pages.select(
        _page_host().alias("src"), F.explode(linked_hosts).alias("dst")
    )
    return links_df.withColumn("dst", _ascii_lower(F.col("dst"))).filter(
        F.col("src") != ""
    )


def build_domain_links(hosts: DataFrame) -> DataFrame:
    """Build bidirectional edges along each ``host``'s chain of parent domains, down to two labels.

    These connect a site's subdomains, which often link only to themselves.
    """
    # Match every suffix of the host that starts at a label and has at least three labels.
    suffixes = F.regexp_extract_all("host", F.lit(r"(?<![^.])(?=([^.]+\.[^.]+\..+))"))
    is_domain_name = (F.length("host") <= _MAX_DOMAIN_LENGTH) & ~F.col("host").rlike(
        r"^[\d.:]+$"
    )
    domains_df = hosts.filter(is_domain_name).select(F.explode(suffixes).alias("name"))
    domain = F.col("name")
    parent = F.regexp_replace("name", r"^[^.]+\.", "")
    bidirectional_edges = [
        F.struct(src.alias("src"), dst.alias("dst"))
        for src, dst in ((domain, parent), (parent, domain))
    ]
    # Sites that share only a public suffix such as co.uk are unrelated.
    is_public_suffix = parent.rlike(r"^(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}$")
    return domains_df.filter(~is_public_suffix).select(
        F.inline(F.array(*bidirectional_edges))
    )


@staging_only_the_result
def host_standing(
    edges: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reached by either signal.

    ``seeds`` has the same three columns. Both signals propagate in the same iterations, trust along
    the edges and distrust in reverse. Edges are deduplicated, and dangling hosts propagate nothing.
    The edges keep their partitioning between iterations; only the per-host masses are shuffled.
    """
    transitions = stage_and_release_shuffle(_build_transitions(edges))
    salting = Salting.measure(transitions.rows, _NODE_KEYS)
    max_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(math.ceil(transitions.count / PIECE_ROWS) + 1, max_partitions)
    seed_mass_df = seeds.unpivot("host", _SIGNALS, "signal", "mass").filter("mass > 0")
    # The damped total residual mass bounds how much later iterations can change a score. The largest
    # single mass is not a valid bound, since many small masses can accumulate at one host.
    max_error = max(
        propagation.tolerance * propagation.min_distrust, 10**-_SCORE_DIGITS
    )

    def residual_norm(mass: Column) -> Column:
        return F.greatest(*[_sum_signal_mass(signal, mass) for signal in _SIGNALS])

    with salting.held_for_joins(
        transitions.rows, _NODE_KEYS, num_partitions
    ) as join_transitions:

        def propagate(mass_df: DataFrame) -> DataFrame:
            mass = (F.col("mass") * propagation.damping / F.col("degree")).alias("mass")
            return join_transitions(mass_df).select(
                "signal", F.col("next").alias("host"), mass
            )

        total_mass_df = compute_total_mass(
            seed_mass_df,
            _NODE_KEYS,
            propagate,
            residual_norm,
            max_error / propagation.damping,
        )

    def score(signal: str) -> Column:
        retained_mass = _sum_signal_mass(signal, F.greatest("mass", F.lit(0))) * (
            1 - propagation.damping
        )
        return F.round(retained_mass, _SCORE_DIGITS).alias(signal)

    return total_mass_df.groupBy("host").agg(*map(score, _SIGNALS))


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Build each ``signal``'s transitions from ``host`` to ``next``, with the host's out-degree."""
    directions = [
        F.struct(
            F.lit(signal).alias("signal"),
            F.col(from_col).alias("host"),
            F.col(to_col).alias("next"),
        )
        for signal, from_col, to_col in (
            ("trust", "src", "dst"),
            ("distrust", "dst", "src"),
        )
    ]
    distinct_edges_df = (
        edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct()
    )
    transitions = stage_and_release_shuffle(
        distinct_edges_df.select(F.inline(F.array(*directions)))
    )
    degrees = stage_and_release_shuffle(
        transitions.rows.groupBy(_NODE_KEYS).agg(F.count("*").alias("degree"))
    )
    return skew_join(transitions, degrees.rows, _NODE_KEYS)


def _sum_signal_mass(signal: str, mass: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(F.col("signal") == signal, mass)))


def _share(verdict: str, output_col: str) -> Column:
    return (F.count_if(F.col("verdict") == verdict) / F.count("*")).alias(output_col)


def _page_host() -> Column:
    return _ascii_lower(
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, 1)
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
