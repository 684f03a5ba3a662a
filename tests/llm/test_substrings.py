"""Test substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from downrange.llm.substrings import remove_repeated_passages
from tests.llm import plain
from tests.llm.corpora import documents, edge_case_rows, random_words
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("window", [3, 20])
def test_deduplicated_text_matches_reference(spark, any_join, window):
    rng = random.Random(6)
    passage = random_words("passage", 80)
    rows = [*edge_case_rows(), (50, "ha " * 100)]
    for doc_id in rng.sample(range(-40, 40, 2), 40):
        start = rng.randrange(60)
        excerpt = passage[start : start + rng.choice([19, 20, 21, 60])]
        words = (
            random_words(doc_id, rng.randrange(30))
            + excerpt
            + random_words(-doc_id, 5)
            + excerpt[:25]
        )
        rows.append(
            (doc_id, "".join(word + rng.choice([" ", "\n", "\t "]) for word in words))
        )

    remaining_words = plain.remove_repeated_spans(rows, window)
    expected = []
    for row in rows:
        count = len(plain.words(row[1]))
        expected.append(
            (
                row[0],
                remaining_words[row],
                count,
                count - len(remaining_words[row]),
                row[1] is None,
            )
        )
    result = remove_repeated_passages(documents(spark, rows), window).collect()
    actual = [
        (
            row.doc_id,
            plain.words(row.text),
            row.n_words,
            row.n_removed,
            row.text is None,
        )
        for row in result
    ]
    assert_same_rows(actual, expected)


def test_merges_removed_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c d"),
        (2, "x y z"),
        (3, " Keep\n\nthis a b c d x y z and\tthat a b c "),
    ]
    result = (
        remove_repeated_passages(documents(spark, rows), window=3)
        .where("doc_id = 3")
        .first()
    )
    assert result.text == " Keep\n\nthis and\tthat "
    assert result.removed == [(2, 9), (11, 14)]


def test_different_texts_with_same_id_are_processed_separately(spark):
    rows = [(1, "a b c"), (2, "a b c d"), (2, "w x y z")]
    result = remove_repeated_passages(documents(spark, rows), window=3)
    assert sorted(row.text for row in result.collect()) == ["a b c", "d", "w x y z"]
