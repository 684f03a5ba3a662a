"""Test the Jaccard similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter

import pytest

from downrange.llm import jaccard
from downrange.llm.jaccard import JaccardJoin, drop_near_duplicates
from downrange.llm.shingles import SimilarityRule, link_tile
from tests.llm import plain
from tests.llm.corpora import documents, edge_case_rows, random_words
from tests.support.compare import assert_same_rows


def apply_random_edits(words, rng, num_edits):
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"edit{rng.random()}"
        ] * rng.randint(0, 1)
    return words


@pytest.fixture(scope="module")
def rows():
    """Build clusters and chains near the similarity thresholds, plus texts sharing boilerplate."""
    rng, texts = random.Random(3), []
    for cluster in range(12):
        original, num_copies = random_words(
            cluster, rng.choice([8, 25, 60, 200])
        ), rng.choice([2, 6, 30])
        texts += [
            apply_random_edits(original, rng, rng.randint(0, 5))
            for _ in range(num_copies)
        ]
    chain = random_words("chain", 400)
    texts += [chain[start : start + 100] for start in range(0, 200, 5)]
    texts += [
        random_words("licence", 90) + random_words(f"own {n}", rng.randint(1, 25))
        for n in range(40)
    ]
    texts += [random_words(n, 12, ["a"]) for n in range(30)]
    ids = rng.sample(range(800), len(texts))
    # The last row reuses an existing ID with a different text.
    return [
        *zip(ids, map(" ".join, texts)),
        *edge_case_rows(),
        (ids[0], " ".join(random_words("other", 40))),
    ]


@pytest.mark.parametrize(
    ("rule", "huge"),
    [(SimilarityRule(3, 90), False), (SimilarityRule(5, 80), True)],
    ids=["90", "80"],
)
def test_groups_links_and_pairs_match_reference(spark, rows, request, rule, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    join = JaccardJoin(
        documents(spark, rows), rule, block_shingles=4_000 if huge else 400_000
    )
    links = plain.jaccard_links(rows, rule.shingle_words, rule.percent)
    groups = plain.jaccard_clusters(rows, rule.shingle_words, rule.percent)
    assert_same_rows(join.groups().collect(), groups)

    degrees = Counter(i for pair in links for i in pair)
    expected = [(doc_id, degrees[i]) for i, (doc_id, _) in enumerate(rows)]
    assert_same_rows(join.link_counts().select("doc_id", "n_links").collect(), expected)

    non_null_rows = [row for row in rows if None not in row]
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(non_null_rows, reverse=True)
    }
    pairs = {
        (*sorted(min_id_by_text[rows[i][1]] for i in pair), similarity)
        for pair, similarity in links.items()
        if rows[pair[0]][1] != rows[pair[1]][1]
    }
    assert len(pairs) > 100
    assert_same_rows(join.pairs().collect(), pairs)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(12)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:11]).upper()),
        (3, " ".join(words[:10])),
    ]
    groups = jaccard.near_duplicate_groups(
        documents(spark, rows), SimilarityRule(3, 90)
    )
    assert sorted(groups.collect()) == [(1, 10, 1), (2, 9, 1), (3, 8, 3)]


def test_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(4)
    original = random_words("crowd", 120)
    rows = [
        (doc_id, " ".join(apply_random_edits(original, rng, 1)))
        for doc_id in range(1_500)
    ]
    num_compared = spark.sparkContext.accumulator(0)

    def link_tile_spy(tile, rule):
        num_compared.add(len(tile))
        return link_tile(tile, rule)

    monkeypatch.setattr(jaccard, "link_tile", link_tile_spy)
    groups = JaccardJoin(documents(spark, rows), block_shingles=50_000).groups()
    assert {row.component_id for row in groups.collect()} == {0}
    assert 500 < num_compared.value < len(rows)


def test_cluster_is_not_replicated_per_neighbour(spark, monkeypatch):
    original = [f"w{i}" for i in range(199)]
    texts = [original]
    for variant in range(150):
        suffix = [f"end{variant}"]
        # Too long to match the original, but exactly at the threshold with its near-duplicate.
        extended = original + suffix + [f"more{variant}.{i}" for i in range(22)]
        texts += [original + suffix, extended]
    rows = list(enumerate(map(" ".join, texts)))
    num_compared = spark.sparkContext.accumulator(0)

    def link_tile_spy(tile, rule):
        num_compared.add(len(tile))
        return link_tile(tile, rule)

    monkeypatch.setattr(jaccard, "link_tile", link_tile_spy)
    groups = JaccardJoin(documents(spark, rows), SimilarityRule(3, 90)).groups()
    assert_same_rows(groups.collect(), plain.jaccard_clusters(rows, 3, 90))
    assert num_compared.value < 3 * len(rows)


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    original = random_words("original", 100)
    rows = [
        *edge_case_rows(),
        (7, " ".join(original)),
        (5, " ".join(original[1:])),
        (9, "other words"),
    ]
    df = documents(spark, rows)
    deduped_df = drop_near_duplicates(df)

    duplicates = [(7, " ".join(original)), (904, "ONE\n"), *edge_case_rows()[9:11]]
    assert deduped_df.columns == df.columns
    assert Counter(deduped_df.select("doc_id", "text").collect()) == Counter(
        rows
    ) - Counter(duplicates)
