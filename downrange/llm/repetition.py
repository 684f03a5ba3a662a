"""Quality rules based on repetition within a document.

The rules and thresholds follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downrange.llm.arrays import (
    duplicate_masks,
    mix64,
    offsets_to_row_ids,
    segment_sums,
)
from downrange.llm.frames import Columns, add_columns
from downrange.llm.words import (
    LINE_FEED,
    RollingHash,
    WordSpans,
    hash_spans,
    encode_utf8,
)

SYMBOLS = b"#*$%&|<>"

# Maximum fraction of word characters in duplicate n-grams, by n-gram length.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_SHORT_WINDOW = 3
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "dup_line_chars",
    "n_repeat_words",
)


@dataclass(frozen=True)
class RepetitionRules:
    """Quality thresholds. A text fails if it is shorter than ``least_words`` or exceeds a limit."""

    least_words: int = 50
    repeat_word_percent: int = 50
    line_limit: float = 0.20
    ngram_limits: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)

    def violations(self) -> dict[str, Column]:
        """Map each rule name to its failure condition on the :func:`measure_repetition` columns."""
        n_words = F.col("n_words")
        word_chars = F.col("word_chars")
        return {
            "too_short": n_words < self.least_words,
            "repeat_words": 100 * F.col("n_repeat_words")
            > self.repeat_word_percent * n_words,
            "dup_lines": F.col("dup_line_chars") > self.line_limit * word_chars,
        } | {
            f"dup_{length}grams": F.col(f"dup_{length}gram_chars") > limit * word_chars
            for length, limit in self.ngram_limits.items()
        }


def apply_repetition_rules(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics, the ``failed_rules`` names, and ``kept`` (true if no rule failed).

    A null or empty text fails as too short. A text exactly at a limit passes.
    """
    failed_rules = (
        F.when(is_violated, name) for name, is_violated in rules.violations().items()
    )
    return (
        measure_repetition(documents, tuple(rules.ngram_limits))
        .withColumn("failed_rules", F.array_compact(F.array(*failed_rules)))
        .withColumn("kept", F.size("failed_rules") == 0)
    )


def measure_repetition(
    documents: DataFrame, lengths: tuple[int, ...] = tuple(NGRAM_LIMITS)
) -> DataFrame:
    """Add repetition metrics for each full ``text``. Characters are code points inside words.

    - ``n_words``, ``word_chars``, and ``n_symbols`` (characters in ``SYMBOLS``);
    - ``n_dup_lines``, ``dup_line_chars``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in repeated 3-grams, including the first occurrence;
    - ``dup_<n>gram_chars``: characters in repeated word n-grams, excluding the first occurrence.

    All counts are 0 for a null or empty text. Rows, including duplicates, are measured
    independently, and existing columns with these names are overwritten. No shuffle is required.
    """
    column_names = [*_COUNT_COLUMNS, *(f"dup_{length}gram_chars" for length in lengths)]
    schema = ", ".join(f"{name} long" for name in column_names)
    return add_columns(
        documents, schema, lambda texts: _compute_metrics(texts, lengths)
    )


def _compute_metrics(texts: pa.Array, lengths: tuple[int, ...]) -> Columns:
    words = WordSpans.of(encode_utf8(texts))
    data = words.texts.values
    continuations = np.flatnonzero(data >> 6 == 0b10)
    word_ids = np.searchsorted(words.starts, continuations, "right") - 1
    word_chars = (
        words.ends - words.starts - np.bincount(word_ids, minlength=len(words.starts))
    )
    is_symbol = np.isin(np.arange(256), list(SYMBOLS)).take(data)

    def mark_windows(starts, length):
        mask = np.zeros(len(word_chars), bool)
        for offset in range(length):
            mask[starts + offset] = True
        return mask

    repeats = dict(_find_repeated_windows(words, sorted({_SHORT_WINDOW, *lengths})))
    return [
        words.counts,
        segment_sums(word_chars, words.offsets),
        words.texts.where(is_symbol).sizes,
        *_count_duplicate_lines(words, word_chars),
        segment_sums(
            mark_windows(repeats[_SHORT_WINDOW][0], _SHORT_WINDOW), words.offsets
        ),
        *(
            segment_sums(word_chars * mark_windows(repeats[n][1], n), words.offsets)
            for n in lengths
        ),
    ]


def _find_repeated_windows(
    words: WordSpans, lengths: list[int]
) -> Iterator[tuple[int, tuple]]:
    """Yield the start indices of repeated windows per length, with and without first occurrences.

    A window can only repeat if its prefix does, so each pass sorts only the windows that were
    repeated at the previous length.
    """
    rolling_hash = RollingHash(words.hashes())
    row_ids = offsets_to_row_ids(words.offsets)
    starts = np.arange(len(row_ids))
    for length in lengths:
        starts = starts[starts + length <= words.offsets[row_ids[starts] + 1]]
        repeated, seen_before = duplicate_masks(
            rolling_hash.of(starts, length) + mix64(row_ids[starts])
        )
        yield length, (starts[repeated], starts[seen_before])
        starts = starts[repeated]


def _count_duplicate_lines(
    words: WordSpans, word_chars: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the duplicate lines in each text and the word characters they contain."""
    data = words.texts.values
    ends = np.flatnonzero(data == LINE_FEED)
    bounds = np.append(0, ends + 1)
    line_offsets = np.searchsorted(ends, words.texts.offsets)
    line_chars = segment_sums(word_chars, np.searchsorted(words.starts, bounds))
    keys = hash_spans(data, bounds[:-1], ends) + mix64(
        offsets_to_row_ids(line_offsets), seed=-7
    )
    dup_chars = line_chars * duplicate_masks(keys)[1]
    return segment_sums(dup_chars > 0, line_offsets), segment_sums(
        dup_chars, line_offsets
    )
