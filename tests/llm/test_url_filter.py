"""Test URL rules on hand-written cases and propagation against a linear solver. Hosts are fake."""

import random

import numpy as np
import pytest

from downrange.llm.queries import URL_RULES
from downrange.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    Rule,
    host_scores,
    classify_urls,
)
from tests.support.compare import assert_same_rows


def pages(spark, rows):
    df = spark.createDataFrame(rows, "url string, html string")
    return df.selectExpr(
        "*", *(f"1 AS {name}" for name in ("host", "rule", "trust", "source"))
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        ("https://A.Com/x?y#z", "a.com", "/x", "com/", ALLOW),
        ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", BLOCK),
        ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", BLOCK),
        (
            "ftp://m.WWW.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", ALLOW),
        ("http://a.net/es/://b.com/", "a.net", "/es/://b.com/", "net/es/", BLOCK),
        ("http://a.net/ES/", "a.net", "/ES/", None, ALLOW),
        ("http://É.com?/en/", "É.com", "", None, ALLOW),
        ("http://a.com:80/\n", "a.com:80", "/\n", None, ALLOW),
        ("example.com/en/", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    result = classify_urls(
        pages(spark, [(row[0], None) for row in expected]), URL_RULES
    )
    assert_same_rows(
        result.select("url", "host", "path", "rule", "verdict").collect(), expected
    )


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trusted(spark, any_join):
    def make_page(host, *targets):
        links = (
            f"<A class=x\nHREF = 'https://{target.upper()}/p'>more</a>"
            for target in targets
        )
        return f"http://{host}/", "".join(
            [*links, '<a href="/local">', "<img src=//spam.test>"]
        )

    rows = [
        make_page("good.test", "vouched.test"),
        make_page("vouched.test", "spam.test"),
        make_page("farm.test", "spam.test", "farm.test"),
        make_page("feeder.test", "farm.test"),
        make_page("spam.test", "victim.test"),
        make_page("victim.test"),
    ]
    seeds_df = spark.createDataFrame(
        [("Spam.test", BLOCK)], "host string, verdict string"
    )
    result = classify_urls(pages(spark, rows), [Rule(ALLOW, "good.test")], seeds_df)
    blocked_hosts = {row.host for row in result.collect() if row.verdict == BLOCK}
    assert blocked_hosts == {"spam.test", "farm.test", "feeder.test"}


def test_host_scores_match_exact_personalised_pagerank(spark):
    rng = random.Random(9)
    num_hosts = 30
    damping = 0.5
    links = {
        (rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(120)
    }
    seeds = {ALLOW: [1, 2], BLOCK: [0, 3]}
    seed_rows = [(host, verdict) for verdict, hosts in seeds.items() for host in hosts]
    result = host_scores(
        spark.createDataFrame(sorted(links), "source int, target int"),
        spark.createDataFrame(seed_rows, "host int, verdict string"),
        PropagationConfig(damping, tolerance=1e-4),
    )
    scores = np.zeros((num_hosts, 2))
    for host, *score_pair in result.collect():
        scores[host] = score_pair

    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*links))] = 1
    for actual, edges, hosts in zip(scores.T, (adjacency, adjacency.T), seeds.values()):
        transitions = edges / edges.sum(axis=1, keepdims=True).clip(1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transitions.T,
            np.isin(range(num_hosts), hosts),
        )
        assert actual == pytest.approx(expected, abs=2e-4)
