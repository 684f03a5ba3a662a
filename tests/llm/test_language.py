"""Test language identification on held-out, synthetic and edge-case texts."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from downrange.llm.language import (
    LanguageFilters,
    identify_language,
    filter_by_language,
    train_language_filters,
)
from downrange.llm.queries import document_languages
from tests.llm.corpora import documents, edge_case_rows, random_words
from tests.support.tables import read_rows

LANGUAGES = [f"tongue {i}" for i in range(11)]


def generate_text(language, seed, length):
    rng = random.Random(language)
    syllables = ["".join(rng.choices("abcdefghiklmnoprstuéß", k=2)) for _ in range(15)]
    return " ".join(random_words(seed, length, syllables))


@pytest.fixture(scope="module")
def filters(spark):
    """Train on more languages than fit in a one-byte mask, each quoting a line from the first."""
    quote = generate_text(LANGUAGES[0], "quote", 5)
    rows = [
        (n, f"{generate_text(lang, n, 300)}\n{quote}", lang)
        for lang in LANGUAGES
        for n in range(4)
    ]
    rows += [(None, None, LANGUAGES[0]), (1, "unlabelled", None)]
    training_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return train_language_filters(training_df)


def test_identifies_language_of_held_out_documents(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample, "documents")}
    result = document_languages(spark, sample).collect()
    assert len(result) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in result
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        > 0.99
    )


def test_prediction_uses_full_text(spark, filters):
    texts = [
        generate_text(lang, "new", 20).upper().replace("SS", "ß") for lang in LANGUAGES
    ]
    texts.append(
        generate_text(LANGUAGES[1], 1, 2_000)
        + " "
        + generate_text(LANGUAGES[9], 2, 5_000)
    )
    result = identify_language(documents(spark, list(enumerate(texts))), filters)
    assert [row.lang_pred for row in result.sort("doc_id").collect()] == [
        *LANGUAGES,
        LANGUAGES[9],
    ]


def test_only_texts_without_letters_are_undetermined(spark, filters):
    result = identify_language(documents(spark, edge_case_rows()), filters).collect()
    assert len(result) == len(edge_case_rows())
    for row in result:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (LANGUAGES if has_letter else ["und"])
        assert 0 <= row.score <= has_letter


def test_scores_are_corrected_for_false_positive_rate():
    planes = np.random.default_rng(1).integers(0, 2, (1, 1 << 20), np.uint8)
    noise_filter = LanguageFilters(
        ["noise"], planes, false_positive_rates=np.array([0.25])
    )
    text = "".join(random.Random(2).choices("abcdefghijklmnopqrstuvwxyz", k=50_000))
    assert noise_filter.shares(pa.array([text]))[0, 0] < 0.02


def test_drops_rejected_rows_and_preserves_others(spark, filters):
    texts = [
        generate_text(LANGUAGES[2], 1, 30),
        generate_text(LANGUAGES[3], 1, 30),
        "Совсем другое",
        "1",
        None,
    ]
    df = documents(spark, list(enumerate(texts)))
    assert sorted(filter_by_language(df, filters).collect()) == sorted(df.collect())[:2]
    assert filter_by_language(df, filters, [LANGUAGES[3]]).select(
        "doc_id"
    ).collect() == [(1,)]


def test_language_is_undetermined_without_training_labels(spark):
    df = documents(spark, [(1, "words"), (2, "...")]).selectExpr("*", "null AS lang")
    empty_filters = train_language_filters(df)
    assert {
        row.lang_pred for row in identify_language(df, empty_filters).collect()
    } == {"und"}
    assert filter_by_language(df, empty_filters).select("doc_id").collect() == [(1,)]
