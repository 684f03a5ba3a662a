"""Test toxicity scoring on held-out rows and the index against brute force. Insults are fake."""

import numpy as np
import pytest

from downrange.llm.block_max import BlockMaxIndex
from downrange.llm.queries import toxicity_scores
from downrange.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpora import documents, edge_case_rows, random_words
from tests.support.tables import read_rows

INSULTS = ("grobnik", "zarfhead", "blorg")
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def labelled(spark):
    """Build 200 documents (every fifth toxic) plus edge cases, with dirty and duplicate labels."""
    rows = [
        (
            n,
            " ".join(
                random_words(n, 60) + [f"{INSULTS[n % 3].title()}!"] * (n % 5 == 0)
            ),
        )
        for n in range(200)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(200)]
    labels += [(0, 1), (1, None), (None, 1), (900, 0), (908, 0), (908, 1), (5_000, 1)]
    return documents(spark, rows + edge_case_rows()), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )


def test_index_returns_exact_neighbours_and_prunes_blocks(monkeypatch):
    rng = np.random.default_rng(5)
    dense = rng.integers(1, 4, (4_000, 40)) * (rng.random((4_000, 40)) < 0.05).astype(
        float
    )
    dense = dense[dense.any(axis=1)]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    dense = dense[np.lexsort((dense.max(axis=1), dense.argmax(axis=1)))]
    index = BlockMaxIndex.build(
        *np.nonzero(dense), dense[dense > 0], 40, block_vectors=8
    )
    score_blocks = BlockMaxIndex._score_blocks
    visited_blocks = []

    def score_blocks_spy(self, terms, weights, blocks):
        visited_blocks.extend(blocks)
        return score_blocks(self, terms, weights, blocks)

    monkeypatch.setattr(BlockMaxIndex, "_score_blocks", score_blocks_spy)
    query_ids = range(0, len(dense), 20)
    for query_id in query_ids:
        (terms,) = np.nonzero(dense[query_id])
        neighbours, scores = index.nearest(
            terms, dense[query_id, terms], 10, without=query_id
        )
        cosines = (dense @ dense[query_id]).round(10) * (
            np.arange(len(dense)) != query_id
        )
        assert neighbours.tolist() == np.argsort(-cosines, kind="stable")[:10].tolist()
        assert scores == pytest.approx(cosines[neighbours])
    assert len(visited_blocks) < 0.4 * len(query_ids) * len(dense) / 8


def test_held_out_scores_are_accurate_and_calibrated(spark, sample_data):
    folder = str(sample_data / "sf0.1")
    true_labels = {row["doc_id"]: row["toxic"] for row in read_rows(folder, "labels")}
    result = toxicity_scores(spark, folder).toPandas()
    held_out = (
        result[result.held_out].assign(toxic=result.doc_id.map(true_labels)).dropna()
    )

    assert (result.predicted == (result.score >= 0.7)).all()
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.85
    assert held_out[held_out.toxic == 0].predicted.mean() < 0.008
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.02)


def test_detects_insult_in_long_document_and_returns_evidence(spark, labelled):
    rows = [
        *edge_case_rows(),
        (1, " ".join([*random_words("new", 30_000), "(ZARFHEADS)"])),
    ]
    result = score_toxicity(documents(spark, rows), train_toxicity(*labelled)).collect()

    (toxic_row,) = [row for row in result if row.score > 0.1]
    assert (len(result), toxic_row.doc_id) == (len(rows), 1) and toxic_row.score > 0.9
    assert {example.doc_id % 15 for example in toxic_row.evidence} == {10}
    assert all(row.score > 0 and not row.evidence for row in result if not row.text)


def test_training_respects_max_examples(labelled):
    assert 0 < len(train_toxicity(*labelled, max_examples=120).example_ids) < 35


def test_max_postings_shrinks_index_without_missing_insults(spark):
    texts = [
        (n, " ".join(random_words(n, 60) + [INSULTS[n % 3]] * (n % 2)))
        for n in range(400)
    ]
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(400)], LABELS_SCHEMA)
    training_data = documents(spark, texts), labels_df
    total_postings = len(train_toxicity(*training_data).index.vectors)
    model = train_toxicity(*training_data, max_postings=total_postings - 1)
    rows = [
        (n, " ".join([*random_words("new", 60), insult]))
        for n, insult in enumerate(INSULTS)
    ]
    assert len(model.index.vectors) < total_postings
    assert all(
        row.score > 0.7
        for row in score_toxicity(documents(spark, rows), model).collect()
    )


def test_vocabulary_scales_to_thousands_of_toxic_terms(spark):
    toxic_terms = sorted(set(random_words("slurs", 40_000)))
    rows = [(n, f"{n} {' '.join(toxic_terms) * (n % 2)}") for n in range(30)]
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(30)], LABELS_SCHEMA)
    model = train_toxicity(documents(spark, rows), labels_df)
    assert len(model.vocabulary.hashes) > len(toxic_terms) > 5_000


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([0] * 9, 0, 0.1), ([1] * 9, 0.9, 1)]
)
def test_empty_or_single_class_labels_predict_base_rate(spark, labels, low, high):
    docs_df = documents(spark, [(n, " ".join(random_words(n, 9))) for n in range(9)])
    model = train_toxicity(
        docs_df, spark.createDataFrame(list(enumerate(labels)), LABELS_SCHEMA)
    )
    assert all(
        low <= row.score <= high for row in score_toxicity(docs_df, model).collect()
    )
