"""Test PII detection and redaction. All names, numbers, addresses and keys are synthetic."""

import random

import numpy as np
import pytest

from downrange.llm.pii import (
    LabelModel,
    detect_pii,
    redact_pii,
    train_span_classifier,
)
from downrange.llm.pii_labelers import BASE_KINDS
from downrange.llm.queries import personal_data_spans
from tests.llm import plain
from tests.llm.corpora import documents, edge_case_rows
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows

EXPECTED_REDACTIONS = {
    "🚀 Write to ann.lee@mail.example.org.": "🚀 Write to [EMAIL].",
    "card 4111 1111 1111 1111 from 203.0.113.9": "card [CARD] from [IP]",
    "a typo in my card 4111 1111 1111 1112": "a typo in my card [CARD]",
    "call +1 (555) 010-0199 or (555) 010-0123": "call [PHONE] or [PHONE]",
    'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"': 'token = "[SECRET]"',
    "key 7f3a9c4111111111111111e5b2d8": "key [SECRET]",
    "SSN 123-45-6789, IBAN DE89 3704 0044 0532 0130 00": "SSN [SSN], IBAN [IBAN]",
    "so Maria Quill lives at 12 Old Mill Road": "so [NAME] lives at [ADDRESS]",
}
NON_PII_TEXTS = [
    "order 9000000000000002 of version 300.1.2.3",
    "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9 in New Quillton",
    "Ha Ha Ha and 3 Blind Mice",
]


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [
        f"{text} #{i}"
        for text in [*EXPECTED_REDACTIONS, *NON_PII_TEXTS]
        for i in range(5)
    ]
    return train_span_classifier(
        documents(spark, [*enumerate(texts), *edge_case_rows()])
    )


def test_base_spans_match_reference(spark, classifier):
    rng = random.Random(10)
    fragments = [
        *"@@..+- (é\na1",
        *"b.c @x.y 25 256 007 1.2.3.4 +49 0000".split(),
        "4242 4242",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=60))) for n in range(1_500)]
    result = detect_pii(documents(spark, rows), classifier).collect()

    assert {span.kind for row in result for span in row.spans if span.base} == set(
        BASE_KINDS
    )
    for row in result:
        assert [span[:3] for span in row.spans if span.base] == plain.base_spans(
            row.text
        )


def test_redacts_pii_and_preserves_other_content(spark, classifier):
    pathological_texts = [
        "1" * 300_000 + ".1.1.1",
        "a" * 300_000 + " @",
        "+1" + " " * 300_000,
        "1 " * 150_000,
    ]
    rows = [
        *enumerate([*EXPECTED_REDACTIONS, *NON_PII_TEXTS, *pathological_texts]),
        *edge_case_rows(),
    ]
    df = documents(spark, rows)
    result = redact_pii(df, classifier)

    assert result.columns == df.columns
    expected = [(doc_id, EXPECTED_REDACTIONS.get(text, text)) for doc_id, text in rows]
    assert_same_rows(result.select("doc_id", "text").collect(), expected)


def test_expectation_maximisation_identifies_unreliable_labeler():
    rng = np.random.default_rng(11)
    labels = np.where(rng.random(20_000) < 0.3, 1, -1)
    is_correct = rng.random((len(labels), 3)) < [0.95, 0.9, 0.55]
    votes = np.where(is_correct, 1, -1) * labels[:, None]
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))

    assert model.personal_share == pytest.approx(0.3, abs=0.05)
    likelihood_ratios = model.reliability[:, 1, 2] / model.reliability[:, 0, 2]
    assert min(likelihood_ratios[:2]) > 5 and likelihood_ratios[2] < 1.5
    negative_case_prob, positive_case_prob = model.probabilities(
        np.array([[-1, -1, 1], [1, 1, -1]])
    )
    assert negative_case_prob < 0.05 and positive_case_prob > 0.95


def test_report_includes_base_spans_and_their_hash(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample, "documents")}
    for row in personal_data_spans(spark, sample).collect():
        spans = [
            "{}:{}:{}".format(*span) for span in plain.base_spans(texts[row.doc_id])
        ]
        assert row[1:5] == tuple(
            sum(span.startswith(k) for span in spans) for k in BASE_KINDS
        )
        assert row.base_sha256 == plain.sha256(",".join(spans))
        assert set(spans) <= set(row.spans.split(","))
        assert ("secret" in row.spans) >= ('token = "' in texts[row.doc_id])
        assert any(map(str.isdigit, texts[row.doc_id])) or not row.spans
