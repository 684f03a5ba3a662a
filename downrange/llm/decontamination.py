"""Detect benchmark contamination in training data and remove the affected passages or documents.

The benchmark's word windows (n-grams) are broadcast as a hash set, documents are scanned against
it, and each match is verified word by word. Only the matches are shuffled. This module uses only
built-in Spark expressions.
"""

from __future__ import annotations

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downrange.llm.frames import join_lookup, broadcast_limit, unique_column_name
from downrange.workspace import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

# Every non-alphanumeric ASCII character is a word separator. They are listed individually because
# Java regex uses a lookup table for single characters but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark of ``item_id`` and ``text`` rows.

    Matching ignores ASCII case and punctuation. Each item contributes every sliding window of
    ``window`` words, or a single window of all its words if it is shorter. The following columns
    are added, replacing any with the same names:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match;
    - ``hit_spans``: the merged index ranges of matched words, end exclusive;
    - ``item_ids``: the IDs of matching items, as distinct, sorted strings;
    - ``contaminated``: whether matches exist and cover at least ``percent`` percent of the words.

    A null text has no words. Items with a null ID still match but are not listed. Each row is
    evaluated on its own text, even if ``doc_id`` is null or duplicated.
    """
    with_word_counts = documents.withColumn("n_words", _word_count())
    overlaps = _find_overlaps(documents, benchmark, window).drop("n_words")
    row_bytes = 96 + 32 * F.size("hit_spans") + _estimate_array_bytes("item_ids")
    return (
        _join_to_documents(with_word_counts, overlaps, row_bytes)
        .withColumns(
            {
                "n_hit": F.coalesce("n_hit", F.lit(0)),
                "hit_spans": F.coalesce("hit_spans", F.array()),
                "item_ids": F.coalesce("item_ids", F.array()),
            }
        )
        .withColumn("contaminated", _is_contaminated(percent))
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, leaving the rest unchanged."""
    flag_col = unique_column_name(documents, "_contaminated")
    contaminated = (
        _find_overlaps(documents, benchmark, window)
        .where(_is_contaminated(percent))
        .select("doc_id", "text_hash", F.lit(True).alias(flag_col))
    )
    return (
        _join_to_documents(documents, contaminated, 48)
        .where(F.col(flag_col).isNull())
        .drop(flag_col)
    )


def remove_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their preceding separators from ``text``, keeping all rows."""
    spans_col = unique_column_name(documents, "_spans")
    overlaps = _find_overlaps(documents, benchmark, window).select(
        "doc_id", "text_hash", F.col("hit_spans").alias(spans_col)
    )

    def is_unmatched(_, index):
        return ~F.exists(
            spans_col, lambda span: (span["start"] <= index) & (index < span["end"])
        )

    segments = F.regexp_extract_all(
        "text", F.lit(f"[{_SEPARATORS}]*+[^{_SEPARATORS}]*+"), 0
    )
    cleaned = F.array_join(F.filter(segments, is_unmatched), "")
    return (
        _join_to_documents(documents, overlaps, 64 + 32 * F.size(spans_col))
        .withColumn(
            "text", F.when(F.col(spans_col).isNull(), F.col("text")).otherwise(cleaned)
        )
        .drop(spans_col)
    )


def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Materialize one row per ``doc_id`` and ``text_hash`` that has benchmark matches.

    A benchmark over the broadcast limit is split into shards that fit, with one scan per shard.
    """
    windows = materialize(_benchmark_windows(benchmark, window))
    total_bytes = windows.agg(
        F.sum(_estimate_array_bytes("window") + _estimate_array_bytes("item_ids"))
    ).first()[0]
    n_shards = math.ceil(
        (total_bytes or 1) / max(broadcast_limit(documents.sparkSession), 1)
    )
    shard_id = F.pmod(F.xxhash64("window"), F.lit(n_shards))
    hits = [
        materialize(_find_window_matches(documents, windows.where(shard_id == n)))
        for n in range(n_shards)
    ]
    per_document = (
        reduce(DataFrame.unionByName, hits)
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(
            F.array_sort(F.collect_set(F.struct("start", "end"))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    word_indices = F.transform(
        "hits", lambda hit: F.sequence(hit["start"], hit["end"] - 1)
    )
    return materialize(
        per_document.withColumn(
            "hit_words", F.array_distinct(F.flatten(word_indices))
        ).select(
            "doc_id",
            "text_hash",
            "n_words",
            F.size("hit_words").cast("long").alias("n_hit"),
            _consecutive_intervals("hit_words").alias("hit_spans"),
            "item_ids",
        )
    )


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct ``window`` (an array of words) with the ``item_ids`` that contain it."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (
        benchmark.select(F.col("item_id").cast("string"), _words().alias("words"))
        .select("item_id", "words", F.explode(starts).alias("start"))
        .groupBy(F.slice("words", F.col("start"), F.lit(window)).alias("window"))
        .agg(F.collect_set("item_id").alias("item_ids"))
        .where(F.size("window") > 0)
    )


def _find_window_matches(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Return verified window matches with their ``start`` and ``end`` word indices.

    A join on the first word gives the candidate window lengths at each position. Only those
    candidates are hashed, so short items are cheap. The word array is never copied per position.
    """
    lengths_by_first_word = windows.groupBy(
        F.xxhash64(F.col("window")[0]).alias("first_hash")
    ).agg(F.collect_set(F.size("window")).alias("lengths"))
    hashed_windows = windows.select(
        F.xxhash64("window").alias("window_hash"), "window", "item_ids"
    )
    candidate = F.slice("words", F.col("start") + 1, F.col("length"))
    # Avoid a plain equality, which Spark would turn into a second, expensive join key.
    is_exact_match = F.array_contains(F.array("window"), candidate)
    return (
        documents.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), _words().alias("words")
        )
        .select("*", F.posexplode_outer("words").alias("start", "word"))
        .join(
            F.broadcast(lengths_by_first_word),
            F.xxhash64("word") == F.col("first_hash"),
        )
        .select(
            "doc_id",
            "text_hash",
            "words",
            "start",
            F.explode("lengths").alias("length"),
        )
        .join(
            F.broadcast(hashed_windows),
            (F.xxhash64(candidate) == F.col("window_hash")) & is_exact_match,
        )
        .select(
            "doc_id",
            "text_hash",
            F.size("words").cast("long").alias("n_words"),
            "start",
            (F.col("start") + F.size("window")).alias("end"),
            "item_ids",
        )
    )


def _consecutive_intervals(indices_col: str) -> Column:
    """Collapse consecutive values in a sorted array of distinct integers into half-open intervals."""
    successors = F.transform(indices_col, lambda index: index + 1)
    return F.zip_with(
        F.array_except(indices_col, successors),
        F.array_except(successors, indices_col),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _join_to_documents(
    documents: DataFrame, lookup_df: DataFrame, fact_bytes: Column | int
) -> DataFrame:
    hash_col = unique_column_name(documents, "_hash")
    join_keys = {"doc_id": F.col("doc_id"), "text_hash": F.col(hash_col)}
    hashed_documents = documents.withColumn(hash_col, F.xxhash64("text"))
    return join_lookup(hashed_documents, lookup_df, join_keys, fact_bytes).drop(
        hash_col
    )


def _words() -> Column:
    lowercased = F.translate("text", ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0)


def _word_count() -> Column:
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD)).cast("long")


def _is_contaminated(percent: int) -> Column:
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))


def _estimate_array_bytes(array_col: str) -> Column:
    return 32 + 16 * F.size(array_col) + F.octet_length(F.array_join(array_col, ""))
