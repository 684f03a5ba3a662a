"""Test context-mixing normalisation, quality and determinism, and exact unigram scoring."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from downrange.llm.context_mixing import score_texts, train_context_mixer
from downrange.llm.frames import BROADCAST_BYTES_SETTING
from downrange.llm.mixer import ContextMixer, BitCounts, byte_grams, hash_outcomes
from downrange.llm.queries import language_model_scores
from downrange.llm.unigram import unigram_scores
from tests.llm import plain
from tests.llm.corpora import documents, edge_case_rows, random_words
from tests.support.compare import assert_same_rows

TRAINING_ROWS = [(n, " ".join(random_words(n, 150))) for n in range(100)] + [
    (None, None)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_context_mixer(documents(spark, TRAINING_ROWS))


def extract_byte_ngrams(*texts):
    return byte_grams(pa.array(texts, pa.string())).values


def evidence(ngrams):
    """Compute bit counts for the n-grams over the full training set, without sharding."""
    outcome_hashes = hash_outcomes(
        extract_byte_ngrams(*(text for _, text in TRAINING_ROWS))
    ).ravel()
    return BitCounts.of(ngrams, *np.unique(outcome_hashes, return_counts=True))


def bits_per_byte(mixer, text):
    ngrams, counts = np.unique(extract_byte_ngrams(text), return_counts=True)
    return np.average(mixer.bits(evidence(ngrams)), weights=counts)


def test_ngram_context_is_four_bytes_or_current_word_prefix():
    text_ngrams, null_ngrams = byte_grams(pa.array([" An\t\nelephant's ear", None]))
    decoded = [
        int(ngram).to_bytes(8, "little").lstrip(b"\0").decode() for ngram in text_ngrams
    ]
    assert decoded[:8] == [
        "a",
        "an",
        "an ",
        "an e",
        "an el",
        "n ele",
        " elep",
        " eleph",
    ]
    assert decoded[12:] == [
        "ephant's",
        "phant's ",
        "t's e",
        "'s ea",
        "s ear",
        " ear ",
        "ear \n",
    ]
    assert null_ngrams.tolist() == [ord("\n") << 56]


def test_model_counts_all_training_ngrams(model):
    ngrams = extract_byte_ngrams(*(text for _, text in TRAINING_ROWS))
    assert dict(model.grams.collect()) == Counter(ngrams.view(np.int64).tolist())


def test_bit_counts_match_reference():
    def iter_bit_events(text):
        data = (
            bytes(7)
            + "".join(f"{word} " for word in plain.words(text)).encode()
            + b"\n"
        )
        for offset in range(7, len(data)):
            history, bits = data[offset - 7 : offset], f"{data[offset]:08b}"
            word = history[max(history.rfind(b" "), history.rfind(0), 0) :]
            for context in enumerate(
                [*(history[-order:] for order in (1, 2, 3, 4)), word]
            ):
                yield from (
                    (context, bits[:i], bit == "1") for i, bit in enumerate(bits)
                )

    text = " ".join(random_words("new", 40)) + " qqq"
    counts = Counter(
        event
        for _, train_text in TRAINING_ROWS
        for event in iter_bit_events(train_text)
    )
    expected = [
        [counts[*node, bit], counts[*node, not bit]]
        for *node, bit in iter_bit_events(text)
    ]
    actual = evidence(extract_byte_ngrams(text))
    assert actual.counts[actual.rows.T].reshape(-1, 2).tolist() == expected


def test_next_byte_probabilities_sum_to_one(model):
    for ngram in extract_byte_ngrams("kalomi qqq"):
        continuations = evidence(
            ngram % 2**56 + np.arange(256, dtype=np.uint64) * 2**56
        )
        assert np.exp2(-model.mixer.bits(continuations)).sum() == pytest.approx(
            1, abs=1e-4
        )


def test_training_lowers_loss_on_unseen_text_and_penalises_gibberish(spark, model):
    text = " ".join(random_words("new", 2_000))
    scrambled = "".join(random.Random(1).sample(text, len(text)))
    sharded_model = train_context_mixer(
        documents(spark, TRAINING_ROWS), shard_grams=3_000
    )
    for mixer in (model.mixer, sharded_model.mixer):
        assert bits_per_byte(mixer, text) < bits_per_byte(
            ContextMixer.untrained(), text
        )
        assert bits_per_byte(mixer, text) < 2 and bits_per_byte(mixer, scrambled) > 6


def test_training_does_not_depend_on_partitions(spark, model, settings):
    settings({"spark.sql.shuffle.partitions": 3})
    retrained = train_context_mixer(
        documents(spark, TRAINING_ROWS[::-1]).repartition(7)
    )
    assert retrained.mixer.parameters == pytest.approx(model.mixer.parameters)


@pytest.mark.parametrize(
    ("shard_grams", "broadcast_bytes"),
    [(200_000, 1 << 25), (150, 20_000)],
    ids=["one shard, all broadcast", "many shards, most joined"],
)
def test_edge_case_rows_are_scored_independently_without_truncation(
    spark, model, settings, shard_grams, broadcast_bytes
):
    settings({BROADCAST_BYTES_SETTING: broadcast_bytes})
    df = documents(spark, edge_case_rows())
    result = score_texts(df, replace(model, shard_grams=shard_grams)).collect()
    assert len(result) == len(edge_case_rows())
    for row in result:
        assert row.n_bytes == 1 + sum(
            len(word.encode()) + 1 for word in plain.words(row.text)
        )
        assert row.bits_per_byte == pytest.approx(bits_per_byte(model.mixer, row.text))
        assert row.log10_probability == pytest.approx(-row.bits * np.log10(2))


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained = train_context_mixer(documents(spark, []))
    scored_df = score_texts(documents(spark, [(1, "any")]), untrained)
    assert scored_df.first().bits_per_byte == pytest.approx(8)


@pytest.mark.parametrize(
    ("training", "broadcast_words"),
    [(TRAINING_ROWS, 500_000), (TRAINING_ROWS, 300), ([], 5)],
    ids=["all broadcast", "most joined", "untrained"],
)
def test_unigram_scores_match_reference(spark, training, broadcast_words):
    dfs = (documents(spark, rows) for rows in (edge_case_rows(), training))
    result = unigram_scores(*dfs, broadcast_words=broadcast_words)
    columns = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
    assert_same_rows(
        result.select(*columns).collect(),
        plain.unigram_stats(edge_case_rows(), training),
    )


def test_held_out_loss_is_only_slightly_above_training_loss(spark, sample):
    result = language_model_scores(spark, sample).toPandas()
    train_loss, held_out_loss = result.groupby("held_out").bits_per_byte.mean()
    assert train_loss < held_out_loss < 2.5
    assert (result.score < 0).all() and result.score.corr(result.base_score) > 0.95
