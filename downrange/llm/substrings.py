"""Substring deduplication: remove passages that already occur earlier in the corpus.

Every sliding window of a fixed number of words gets a Rabin-Karp hash. Windows are grouped by
hash, first within a task and then across the corpus, and all but the first occurrence are marked
as duplicates. Each document's duplicates are merged into maximal intervals and removed.

A window is identified by a 64-bit hash within a bucket chosen by a second, independent hash. A
bucket holds about a million windows at any corpus size, so the collision rate is about one window
in 10**13.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downrange.llm.arrays import (
    run_start_mask,
    duplicate_masks,
    mix64,
    concat_ranges,
    segment_sums,
)
from downrange.llm.blocks import (
    BLOCKS,
    SHUFFLE_CHUNK_BYTES,
    bucket_count,
    assign_buckets,
    encode_buffered_blocks,
    reduce_buckets,
    encode_blocks,
)
from downrange.llm.frames import (
    Columns,
    add_columns,
    join_lookup,
    map_chunks,
    total_text_bytes,
)
from downrange.llm.words import RollingHash, WordSpans, decode_utf8, encode_utf8
from downrange.workspace import materialize

_BYTES_PER_WORD = 6
_MAX_ID = 2**63 - 1
_INTERVALS_SCHEMA = "id long, variant int, removed array<struct<start: int, end: int>>"

# A record identifies a position by id, variant and start word index. Its last field is the window
# hash or, once the window is known to be a duplicate, the number of words to remove.
_RECORD_DTYPES = (np.int64, np.int32, np.int32, np.int64)


def remove_repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs earlier.

    Earlier means in a smaller ``doc_id``, or at a lower offset in the same text. Duplicates are
    detected on the original input, not on the text left after removal. Each word is removed with
    its trailing whitespace; everything else is preserved. Adds ``n_words`` (before removal),
    ``n_removed``, and ``removed``: the maximal intervals of word indices, end exclusive. Existing
    columns with these names are overwritten.

    No rows are dropped. A null text stays null and has no words. Null ids sort last. Rows with
    the same id and text count as one document and get the same result; different texts with the
    same id are separate documents, ordered by a hash of the text.
    """
    text_bytes, row_count, id_count = documents.agg(
        total_text_bytes(), F.count("*"), F.count_distinct("doc_id")
    ).first()
    doc_key = {
        "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)),
        "variant": F.lit(0) if id_count == row_count else F.hash("text"),
    }
    n_buckets = bucket_count(text_bytes / _BYTES_PER_WORD)
    intervals = materialize(
        _find_repeated_intervals(documents, doc_key, window, n_buckets)
    )
    joined = join_lookup(
        documents, intervals, doc_key, fact_bytes=64 + 32 * F.size("removed")
    )
    joined = joined.withColumn("removed", F.coalesce("removed", F.array()))
    return add_columns(
        joined,
        "text string, n_words long, n_removed long",
        _remove_intervals,
        F.col("removed"),
    )


def _find_repeated_intervals(
    documents: DataFrame, doc_key: dict[str, Column], window: int, n_buckets: int
) -> DataFrame:
    """Return the intervals to remove for each document that contains duplicates.

    Buckets below ``n_buckets`` group windows by hash; the rest group duplicates by document.
    Each task emits a hash only once, so a frequent passage does not become a hot key.
    """

    def bucket_duplicates(ids, variants, starts, lengths):
        ids, variants, starts, ends = _merge(ids, variants, starts, starts + lengths)
        doc_buckets = n_buckets + assign_buckets(
            mix64(ids) + variants.astype(np.uint64), n_buckets
        )
        return doc_buckets, ids, variants, starts, (ends - starts).astype(np.int64)

    def hash_windows(chunks):
        for chunk in chunks:
            words = WordSpans.of(encode_utf8(chunk["text"]))
            word_hashes = words.hashes()
            windows = words.windows(window)
            row_indices = windows.owners
            positions = (
                chunk["id"].to_numpy()[row_indices],
                chunk["variant"].to_numpy()[row_indices],
                (windows.values - words.offsets[row_indices]).astype(np.int32),
            )
            hashes = RollingHash(word_hashes).of(windows.values, window).view(np.int64)
            is_first, is_duplicate = _first_and_repeat_masks(hashes, *positions)
            yield bucket_duplicates(
                *(column[is_duplicate] for column in positions), window
            )
            bucket_hashes = RollingHash(word_hashes, seed=1).of(
                windows.values[is_first], window
            )
            records = (column[is_first] for column in (*positions, hashes))
            yield assign_buckets(bucket_hashes, n_buckets), *records

    def encode_shuffle_blocks(chunks):
        return encode_buffered_blocks(hash_windows(chunks), n_buckets)

    def find_duplicates_in_bucket(bucket, *records):
        if bucket >= n_buckets:
            return encode_blocks(*bucket_duplicates(*records))
        *positions, hashes = records
        _, is_duplicate = _first_and_repeat_masks(hashes, *positions)
        return encode_blocks(
            *bucket_duplicates(*(column[is_duplicate] for column in positions), window)
        )

    texts = documents.select(
        "text", *(value.alias(name) for name, value in doc_key.items())
    )
    # A window's target bucket depends on its chunk, so a retried task must form the same chunks.
    sorted_texts = texts.sortWithinPartitions(*doc_key)
    hashed = map_chunks(
        sorted_texts, BLOCKS, encode_shuffle_blocks, SHUFFLE_CHUNK_BYTES
    )
    duplicates = reduce_buckets(
        hashed, _RECORD_DTYPES, BLOCKS, find_duplicates_in_bucket
    )
    return reduce_buckets(
        duplicates, _RECORD_DTYPES, _INTERVALS_SCHEMA, _group_intervals_by_document
    )


def _first_and_repeat_masks(
    hashes: np.ndarray, *positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for each hash's first and later positions, selecting one record per position."""
    has_duplicates, _ = duplicate_masks(hashes)
    candidates = np.flatnonzero(has_duplicates)
    columns = [column[candidates] for column in (hashes, *positions)]
    order = np.lexsort(columns[::-1])
    candidates, columns = candidates[order], [column[order] for column in columns]
    is_first = ~has_duplicates
    is_duplicate = np.zeros(len(hashes), bool)
    is_first[candidates] = run_start_mask(columns[0])
    is_duplicate[candidates] = run_start_mask(*columns) & ~is_first[candidates]
    return is_first, is_duplicate


def _merge(
    ids: np.ndarray, variants: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple:
    """Merge each document's overlapping or adjacent intervals and return them sorted."""
    order = np.lexsort((starts, variants, ids))
    ids = ids[order]
    variants = variants[order]
    starts = starts[order]
    ends = ends[order]
    # Offset each document into a disjoint range so a single running maximum covers all of them.
    doc_offsets = np.cumsum(run_start_mask(ids, variants)) << 32
    max_ends = np.maximum.accumulate(doc_offsets + ends)
    is_start = doc_offsets + starts > np.append(-1, max_ends)[:-1]
    return (
        ids[is_start],
        variants[is_start],
        starts[is_start],
        (max_ends - doc_offsets)[np.roll(is_start, -1)],
    )


def _group_intervals_by_document(_, ids, variants, starts, lengths) -> Columns:
    ids, variants, starts, ends = _merge(ids, variants, starts, starts + lengths)
    doc_starts = np.flatnonzero(run_start_mask(ids, variants))
    intervals = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    interval_lists = pa.ListArray.from_arrays(
        np.append(doc_starts, len(ids)), intervals
    )
    return ids[doc_starts], variants[doc_starts], interval_lists


def _remove_intervals(texts: pa.Array, removed: pa.ListArray) -> Columns:
    words = WordSpans.of(encode_utf8(texts))
    offsets = removed.offsets.to_numpy() - removed.offsets[0].as_py()
    row_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    starts, ends = (
        words.offsets[row_indices] + field.to_numpy()
        for field in removed.flatten().flatten()
    )

    text_ends = words.texts.offsets[1:] - 1
    byte_ends = np.append(words.starts, text_ends[-1])[ends]
    byte_starts = words.starts[starts]
    keep_mask = np.ones(len(words.texts.values), bool)
    keep_mask[
        concat_ranges(
            byte_starts, np.minimum(byte_ends, text_ends[row_indices]) - byte_starts
        )
    ] = False
    keep_mask[text_ends] = False
    deduplicated = pc.if_else(
        texts.is_valid(), decode_utf8(words.texts.where(keep_mask)), None
    )
    return deduplicated, words.counts, segment_sums(ends - starts, offsets)
