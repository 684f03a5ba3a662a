"""Test repetition metrics against a pure Python reference."""

import random

from downrange.llm.queries import repetition_verdicts
from downrange.llm.repetition import apply_repetition_rules, measure_repetition
from tests.llm import plain
from tests.llm.corpora import documents, edge_case_rows
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows


def test_repetition_metrics_match_reference(spark):
    rng, fragments = random.Random(8), [
        "a ",
        "a ",
        "bé ",
        "🚀# ",
        "a\n",
        "\n",
        " \n",
        "a\r\n",
        "<|>",
    ]
    rows = edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ]
    result = measure_repetition(
        documents(spark, rows, clashing=False), lengths=(2, 5, 6)
    )
    expected = [
        (doc_id, *plain.repetition_counts(text, (2, 5, 6))) for doc_id, text in rows
    ]
    assert_same_rows(result.drop("text").collect(), expected)


def test_rules_fail_just_past_their_thresholds(spark):
    words = [f"w{i:03}" for i in range(100)]
    texts = {
        "at the least length": words[:50],
        "too_short": words[:49],
        "at the limit for ten words": words[:90] + words[:10],
        "dup_10grams": words[:89] + words[:11],
        "dup_lines": words[:73] + [f"{word}\nmenu\n" for word in words[73:]],
    }
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts.values())]
    for name, row in zip(
        texts, apply_repetition_rules(documents(spark, rows)).sort("doc_id").collect()
    ):
        assert row.failed_rules == ([] if name.startswith("at the") else [name])
        assert row.kept == name.startswith("at the")


def test_keeps_high_quality_documents(spark, sample):
    high_quality_ids = {
        row["doc_id"] for row in read_rows(sample, "labels") if row["quality"] == 1
    }
    result = repetition_verdicts(spark, sample).toPandas()
    too_repetitive = 100 * result.n_repeat_words > 50 * result.n_words
    assert (result.base_failed == ((result.n_words < 50) | too_repetitive)).all()
    assert not (result.base_failed & result.kept).any()
    assert (
        result[result.doc_id.isin(high_quality_ids) & ~result.base_failed].kept.mean()
        > 0.99
    )
