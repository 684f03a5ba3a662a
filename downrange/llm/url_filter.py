"""Classify pages by URL rules, falling back to link-based host reputation if no rule matches.

Trust propagates along links from trusted hosts, as personalised PageRank (Gyöngyi et al.,
"Combating Web Spam with TrustRank", 2004). Distrust propagates along reversed links from blocked
hosts (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006). Only built-in Spark
expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downrange.operators.skew import salted_join
from downrange.workspace import materialize, materialize_and_clean_up

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s[^<>]*?(?<=\s)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class Rule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}")

    @property
    def name(self) -> str:
        """How the rule is reported, such as ``example.com/en/``."""
        return self.host + self.path

    def fits(self) -> Column:
        """Return a predicate matching the rule against the ``host`` and ``path`` columns."""
        host_matches = F.concat(F.lit("."), "host").endswith(f".{self.host}")
        return host_matches & F.col("path").startswith(self.path)


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for trust and distrust propagation.

    Each seed starts with a score of 1. Each iteration propagates the score a host just received,
    scaled by ``damping``, until no host receives more than ``tolerance``. A host is blocked if its
    distrust is at least ``least_distrust`` and exceeds its trust.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    least_distrust: float = 0.1

    def __post_init__(self):
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError("damping must be in [0, 1) and tolerance above 0")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, the host's ``trust`` and ``distrust``, and ``verdict``.

    The longest rule matching ``url`` sets the verdict. Unmatched pages are classified by their
    host's scores in the link graph built from the anchors in ``html``. A host is a trusted or
    blocked seed if the rules allow or block most of its pages; ``seeds`` can supply additional
    ones as ``host`` and ``verdict``.

    A null URL, or one without ``://``, gets an empty host and path, matches no rule, is excluded
    from the graph, and is allowed. Null HTML has no links. Duplicate rows get the same verdict.
    Existing columns with these names are overwritten.
    """
    with_rules = apply_rules(pages, rules)
    pages_with_host = with_rules.where(F.col("host") != "")
    all_seeds = _seeds_by_rule(pages_with_host)
    if seeds is not None:
        all_seeds = all_seeds.union(
            seeds.select(_ascii_lower(F.col("host")), "verdict")
        )
    scores = materialize_and_clean_up(
        pages.sparkSession,
        lambda: host_scores(host_links(pages_with_host), all_seeds, propagation),
    )
    scored = salted_join(
        with_rules.drop("trust", "distrust"), scores, "host", "left", salted_by=["url"]
    )

    trust = F.zeroifnull("trust")
    distrust = F.zeroifnull("distrust")
    is_host_blocked = (distrust >= propagation.least_distrust) & (distrust > trust)
    host_verdict = F.when(is_host_blocked, BLOCK).otherwise(ALLOW)
    return scored.withColumns(
        {
            "trust": trust,
            "distrust": distrust,
            "verdict": F.coalesce("verdict", host_verdict),
        }
    )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path
    runs from there to ``?`` or ``#``. Block rules take precedence among rules of equal length.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed = pages.withColumns(
        {
            "host": _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH, 2),
        }
    )
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    null_string = F.lit(None).cast("string")
    return parsed.withColumns(
        {
            "rule": F.coalesce(
                *(F.when(rule.fits(), rule.name) for rule in sorted_rules), null_string
            ),
            "verdict": F.coalesce(
                *(F.when(rule.fits(), rule.verdict) for rule in sorted_rules),
                null_string,
            ),
        }
    )


def host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct links from ``source`` host to ``target`` host, excluding self-links."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST), 1))
    return (
        pages.select(
            F.col("host").alias("source"), F.explode_outer(targets).alias("target")
        )
        .withColumn("target", _ascii_lower(F.col("target")))
        .where(F.col("source") != F.col("target"))
        .distinct()
    )


def host_scores(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from a seed.

    Scores are in units of one seed rather than normalized over the graph, so a threshold means
    the same for a thousand hosts as for a billion. Both scores propagate through the same joins,
    which salt high-degree hosts, and each iteration is materialized to the shared folder.
    """
    edges = materialize(_propagation_edges(materialize(links), propagation.damping))
    seed_nodes = seeds.select(F.struct("verdict", "host").alias("node")).distinct()
    delta = materialize(seed_nodes.withColumn("amount", F.lit(1.0)))
    deltas = [delta]
    while not delta.where(F.col("amount") > propagation.tolerance).isEmpty():
        delta = materialize(
            salted_join(edges, delta, "node")
            .groupBy(F.col("next").alias("node"))
            .agg(F.sum(F.col("amount") * F.col("share")).alias("amount"))
        )
        deltas.append(delta)

    def sum_scores(verdict):
        return F.sum(
            F.when(F.col("node.verdict") == verdict, F.col("amount")).otherwise(0.0)
        )

    return (
        reduce(DataFrame.unionByName, deltas)
        .groupBy(F.col("node.host").alias("host"))
        .agg(sum_scores(ALLOW).alias("trust"), sum_scores(BLOCK).alias("distrust"))
    )


def _propagation_edges(links: DataFrame, damping: float) -> DataFrame:
    """Build edges from ``node`` to ``next``, weighted by ``share``. Nodes are (verdict, host) pairs."""

    def build_edge(verdict, src_col, dst_col):
        verdict_col = F.lit(verdict).alias("verdict")
        node, next_node = (
            F.struct(verdict_col, F.col(name).alias("host"))
            for name in (src_col, dst_col)
        )
        return F.struct(node.alias("node"), next_node.alias("next"))

    edge_pair = F.array(
        build_edge(ALLOW, "source", "target"), build_edge(BLOCK, "target", "source")
    )
    edges = links.select(F.inline(edge_pair))
    weights = edges.groupBy("node").agg((damping / F.count("*")).alias("share"))
    return salted_join(edges, weights, "node")


def _seeds_by_rule(pages: DataFrame) -> DataFrame:
    def has_majority(verdict):
        return 2 * F.count_if(F.col("verdict") == verdict) > F.count("*")

    majority_verdict = F.when(has_majority(ALLOW), ALLOW).when(
        has_majority(BLOCK), BLOCK
    )
    return pages.groupBy("host").agg(majority_verdict.alias("verdict")).dropna()


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
