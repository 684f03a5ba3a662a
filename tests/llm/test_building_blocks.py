"""Test word splitting, hashing and packed blocks against pure Python references."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from downrange.llm import blocks
from downrange.llm.arrays import RaggedArray, duplicate_masks
from downrange.llm.words import RollingHash, WordSpans, encode_utf8
from tests.llm import plain
from tests.llm.corpora import documents, edge_case_rows

TEXTS = st.lists(
    st.none() | st.text("ab \n\té🚀\x00\x1f\u00a0", max_size=60), min_size=1
)
deterministic = settings(deadline=None, derandomize=True, database=None)


@deterministic
@given(TEXTS, st.integers(1, 4))
def test_window_hashes_match_iff_words_match(texts, length):
    words = WordSpans.of(encode_utf8(pa.array(["cut off", *texts], pa.string())[1:]))
    hashes = (
        RollingHash(words.hashes()).of(words.windows(length).values, length).tolist()
    )
    expected = [
        window for text in texts for window in plain.windows(plain.words(text), length)
    ]

    assert words.counts.tolist() == [len(plain.words(text)) for text in texts]
    assert (
        len(set(zip(hashes, expected, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (40 - i) for i in range(41)]
    assert len(set(WordSpans.of(encode_utf8(pa.array(variants))).hashes())) == len(
        variants
    )


@deterministic
@given(st.lists(st.integers(0, 5), max_size=30))
def test_duplicate_masks_flag_repeated_keys(keys):
    repeated, seen_before = duplicate_masks(np.array(keys, np.int64))
    assert repeated.tolist() == [keys.count(key) > 1 for key in keys]
    assert seen_before.tolist() == [key in keys[:i] for i, key in enumerate(keys)]


def test_distinct_deduplicates_each_list_independently():
    distinct, counts = RaggedArray(
        np.array([2, 1, 2, 2, 3]), np.array([0, 3, 3, 5, 5])
    ).distinct()
    assert [values.tolist() for values in distinct] == [[1, 2], [], [2, 3], []]
    assert counts.tolist() == [1, 2, 1, 1]


def test_key_counts_are_exact_when_buffer_limit_is_exceeded(spark, monkeypatch):
    def get_word_lengths(texts):
        words = WordSpans.of(encode_utf8(texts))
        return (words.ends - words.starts).astype(np.uint64)

    monkeypatch.setattr(blocks, "_MOST_PENDING_KEYS", 3)
    counts = blocks.count_keys(
        documents(spark, edge_case_rows()), get_word_lengths, buckets=300
    )
    expected = Counter(
        len(word.encode()) for _, text in edge_case_rows() for word in plain.words(text)
    )
    assert dict(counts.collect()) == expected
