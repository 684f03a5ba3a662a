"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters share their hash
functions and are stored together, one bit per language in each slot, so the AND of an n-gram's
slots is the bitmask of all languages that contain it. A text's hits are counted per language and
corrected for each filter's false positive rate, and the language with the highest count is chosen.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downrange.llm.arrays import RaggedArray, mix64, concat_ranges
from downrange.llm.frames import add_columns, map_chunks, share, unique_column_name
from downrange.llm.words import LOW_BYTE_MASKS, SPACE, uint64_windows, normalize_letters
from downrange.workspace import materialize, temporary_steps

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_NGRAM_BYTES = (2, 3, 5)
_SLOT_BITS = 20
_PROBES = 2
_CAPACITY = 200_000
_MIN_RELATIVE_RATE = 0.3
_TRAINING_CHUNK_BYTES = 1 << 21
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for all languages, most frequent first, using 1 MB per eight languages.

    Bit ``b`` of ``planes[p, slot]`` belongs to language ``8 * p + b``.
    """

    languages: list[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language."""
        hits = np.zeros((len(texts), len(self.planes), 8))
        ngram_counts = np.zeros(len(texts))
        for ngrams in _extract_ngrams(texts):
            slots, bin_offsets = _hash_to_slots(ngrams.values), ngrams.owners * 256
            ngram_counts += ngrams.sizes
            for plane_index, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane.take(probe) for probe in slots])
                histograms = np.bincount(
                    bin_offsets + masks, minlength=256 * len(texts)
                )
                hits[:, plane_index] += histograms.reshape(-1, 256) @ _BITS_OF_BYTE
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / ngram_counts.clip(1)[:, None]
        )
        fp_rates = self.false_positive_rates
        return ((hit_rates - fp_rates) / (1 - fp_rates)).clip(0, 1)


def train_language_filters(
    labelled: DataFrame, documents_per_language: int = 5_000
) -> LanguageFilters:
    """Train filters on the rows that have both ``text`` and ``lang``.

    About ``documents_per_language`` rows per language are sampled by a hash of ``doc_id`` and
    text, then deduplicated. An n-gram is added to a language's filter if its relative frequency
    is at least 1 in 200,000 and at least 0.3 times that in any other language, so a quotation or
    a foreign boilerplate line does not put one language's n-grams into another's filter. Without
    labelled rows, the model has no languages.
    """
    training_df = labelled.select(
        "doc_id", "text", F.col("lang").cast("string")
    ).dropna(subset="lang")
    counts_df = training_df.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    doc_counts = dict(counts_df.take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    planes = np.zeros(((len(doc_counts) + 7) // 8, 1 << _SLOT_BITS), np.uint8)
    if doc_counts:
        sample_key = F.pmod(F.xxhash64("doc_id", "text"), _lookup(doc_counts, "lang"))
        language_index = _lookup(
            {name: index for index, name in enumerate(doc_counts)}, "lang"
        )
        sample = training_df.where(sample_key < documents_per_language).select(
            "text", language_index.alias("language")
        )
        with temporary_steps(labelled.sparkSession):
            slot_masks = _build_slot_masks(
                _select_language_ngrams(sample.distinct())
            ).toArrow()
        planes[slot_masks["plane"].to_numpy(), slot_masks["slot"].to_numpy()] = (
            slot_masks["mask"].to_numpy()
        )
    fill_ratios = [
        np.mean(planes[index // 8] >> index % 8 & 1) for index in range(len(doc_counts))
    ]
    return LanguageFilters(list(doc_counts), planes, np.array(fill_ratios) ** _PROBES)


def identify_language(
    documents: DataFrame,
    filters: LanguageFilters,
    output_cols: tuple[str, str] = ("lang_pred", "score"),
) -> DataFrame:
    """Add each row's predicted language and score, the fraction of its n-grams in that language.

    Only ``text`` is read, in full. If it is null or has no letters, or the model has no languages,
    the result is ``und`` with score 0. Ties go to the language with more training rows. Every row
    is scored independently, including duplicates, and columns of the same names are replaced.
    """
    get_model = share(documents.sparkSession, filters)

    def predict(texts, has_letter):
        model = get_model()
        if not model.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        scores = model.shares(texts)
        is_scorable = has_letter.to_numpy(zero_copy_only=False)
        predictions = np.array(model.languages, object)[scores.argmax(axis=1)]
        return (
            np.where(is_scorable, predictions, UNDETERMINED),
            scores.max(axis=1) * is_scorable,
        )

    return add_columns(
        documents, "{} string, {} double".format(*output_cols), predict, _has_letter()
    )


def filter_by_language(
    documents: DataFrame,
    filters: LanguageFilters,
    languages: Collection[str] | None = None,
    min_score: float = 0.1,
) -> DataFrame:
    """Return the rows in ``languages`` (by default, any trained language), unchanged.

    Drops texts without letters and those scoring below ``min_score``, such as texts in an unknown
    script. If no language was trained and ``languages`` is None, all texts with a letter are kept.
    """
    if languages is None and not filters.languages:
        return documents.where(_has_letter())
    language_col = unique_column_name(documents, "_language")
    score_col = unique_column_name(documents, "_score")
    is_allowed = F.col(language_col).isin(
        list(filters.languages if languages is None else languages)
    )
    scored = identify_language(documents, filters, (language_col, score_col))
    return scored.where(is_allowed & (F.col(score_col) >= min_score)).drop(
        language_col, score_col
    )


def _extract_ngrams(texts: pa.Array) -> Iterator[RaggedArray]:
    """Yield integer-encoded n-grams of each text's letters and single spaces, one array per length."""
    letters = normalize_letters(texts)
    space_mask = letters.values == SPACE
    keep_mask = ~(space_mask & np.roll(space_mask, 1))
    keep_mask[letters.offsets[:-1]] = True
    letters = letters.where(keep_mask)
    windows = uint64_windows(letters.values)
    for length in _NGRAM_BYTES:
        tail_sizes = np.minimum(letters.sizes, length - 1)
        in_bounds = np.ones(len(windows), bool)
        in_bounds[concat_ranges(letters.offsets[1:] - tail_sizes, tail_sizes)] = False
        yield RaggedArray(windows & LOW_BYTE_MASKS[length], letters.offsets).where(
            in_bounds
        )


def _hash_to_slots(ngrams: np.ndarray) -> list[np.ndarray]:
    hashes = mix64(ngrams).view(np.int64)
    return [
        hashes >> probe * _SLOT_BITS & (1 << _SLOT_BITS) - 1 for probe in range(_PROBES)
    ]


def _select_language_ngrams(sample: DataFrame) -> DataFrame:
    """Select up to ``_CAPACITY`` characteristic ``ngram`` values for each ``language``."""

    def count_ngrams(chunks):
        for chunk in chunks:
            languages = chunk["language"].to_numpy()
            for language in np.unique(languages):
                for ngrams in _extract_ngrams(
                    chunk["text"].filter(languages == language)
                ):
                    distinct, counts = np.unique(ngrams.values, return_counts=True)
                    yield np.full(len(distinct), language), distinct, counts

    schema = "language int, ngram long, uses long"
    counts = materialize(
        map_chunks(sample, schema, count_ngrams, _TRAINING_CHUNK_BYTES)
        .groupBy("language", "ngram")
        .agg(F.sum("uses").alias("uses"))
    )
    totals = counts.groupBy("language").agg(F.sum("uses").alias("total"))
    rate = F.col("uses") / F.col("total")
    return (
        counts.join(F.broadcast(totals), "language")
        .where(rate >= 1 / _CAPACITY)
        .withColumn("best_rate", F.max(rate).over(Window.partitionBy("ngram")))
        .where(rate >= _MIN_RELATIVE_RATE * F.col("best_rate"))
        .select("language", "ngram")
    )


def _build_slot_masks(ngrams: DataFrame) -> DataFrame:
    """Build the language ``mask`` for each ``plane`` and ``slot`` with at least one bit set."""

    @F.arrow_udf("array<long>")
    def compute_slots(column):
        slots = np.column_stack(_hash_to_slots(column.to_numpy()))
        return pa.ListArray.from_arrays(
            np.arange(len(column) + 1) * _PROBES, slots.ravel()
        )

    return (
        ngrams.select("language", F.explode(compute_slots("ngram")).alias("slot"))
        .groupBy(F.expr("language div 8").alias("plane"), "slot")
        .agg(F.bit_or(F.expr("shiftleft(1, language % 8)")).alias("mask"))
    )


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _lookup(mapping: dict[str, int], key_col: str) -> Column:
    return F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))[
        F.col(key_col)
    ]
