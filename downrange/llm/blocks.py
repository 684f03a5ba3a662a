"""Block-based shuffle for large numbers of small records, such as one per word of a corpus.

As Spark rows, these records would take several times the space of the text. Instead, each task
groups its records by bucket and emits one compressed block per bucket. Spark shuffles the blocks,
and each bucket is reduced independently. The bucket count scales with the input, and tasks
pre-aggregate by key on the map side, so buckets stay small even with skewed keys.

With more buckets, a task must buffer more records to fill its blocks. Beyond about 20,000 buckets,
blocks are too small to be worth compressing even with buffering. Records are then shuffled
uncompressed, with no per-block Python overhead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from downrange.llm.arrays import run_start_mask, mix64, sum_by_key
from downrange.llm.frames import Columns, map_chunks, map_groups

BLOCKS = "bucket long, packed_records long, block binary"
COUNT_TYPES = (np.uint64, np.int64)
SHUFFLE_CHUNK_BYTES = 1 << 21

_BUCKET_RECORDS = 1_000_000
_LEAST_BUCKETS = 64
_MOST_PENDING_KEYS = 1_000_000
_MOST_PENDING_RECORDS = 2_000_000
_LEAST_PACKED_RECORDS = 100
_FULL_BLOCK_RECORDS = 1_000


def bucket_count(records: float) -> int:
    """Return the number of buckets needed for each to fit in task memory, given a record estimate."""
    return max(_LEAST_BUCKETS, int(records // _BUCKET_RECORDS) + 1)


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Hash-partition 64-bit keys and return the bucket ID of each."""
    return (mix64(keys) % np.uint64(buckets)).view(np.int64)


def encode_blocks(buckets: np.ndarray, *columns: np.ndarray) -> Columns:
    """Encode integer columns as ``BLOCKS`` rows. Nearly sorted columns compress best."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets, columns = buckets[order], [column[order] for column in columns]
    bounds = np.append(np.flatnonzero(run_start_mask(buckets)), len(order))
    starts, ends = bounds[:-1], bounds[1:]
    if len(order) >= _LEAST_PACKED_RECORDS * len(starts):
        parts = (
            [column[start:end] for column in columns]
            for start, end in zip(starts, ends)
        )
        return buckets[starts], ends - starts, list(map(_compress_columns, parts))
    records = np.rec.fromarrays(columns)
    buffers = map(
        pa.py_buffer, [(bounds * records.itemsize).astype(np.int32), records.tobytes()]
    )
    raw_blocks = pa.Array.from_buffers(pa.binary(), len(starts), [None, *buffers])
    return buckets[starts], np.zeros_like(starts), raw_blocks


def encode_buffered_blocks(
    parts: Iterable[Sequence[np.ndarray]], buckets: int
) -> Iterator[Columns]:
    """Apply :func:`encode_blocks` to a stream, flushing when the blocks or the buffer are full."""
    flush_threshold, pending = (
        min(_FULL_BLOCK_RECORDS * buckets, _MOST_PENDING_RECORDS),
        [],
    )
    for part in parts:
        pending.append(part)
        if sum(len(columns[0]) for columns in pending) >= flush_threshold:
            yield encode_blocks(*map(np.concatenate, zip(*pending)))
            pending = []
    if pending:
        yield encode_blocks(*map(np.concatenate, zip(*pending)))


def reduce_buckets(
    blocks: DataFrame,
    dtypes: Sequence[type],
    schema: str,
    reduce_fn: Callable[..., Columns],
) -> DataFrame:
    """Call ``reduce_fn(bucket, *columns)`` with all records of each bucket, in arbitrary order."""

    def reduce_group(group):
        sizes = group["packed_records"].to_numpy()
        raw_bytes = b"".join(group["block"].filter(sizes == 0).to_numpy())
        raw_records = np.frombuffer(raw_bytes, [("", dtype) for dtype in dtypes])
        columns = [
            np.pad(raw_records[name], (sizes.sum(), 0))
            for name in raw_records.dtype.names
        ]
        compressed_blocks, sizes = group["block"].filter(sizes > 0), sizes[sizes > 0]
        for block, size, end in zip(compressed_blocks, sizes, np.cumsum(sizes)):
            _decompress_columns(
                block.as_buffer(), [column[end - size : end] for column in columns]
            )
        return reduce_fn(group["bucket"][0].as_py(), *columns)

    return map_groups(blocks, ["bucket"], schema, reduce_group)


def combine_counts(
    parts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Partially aggregate a stream of keys and counts in bounded memory."""
    pending = []
    for part in parts:
        pending.append(part)
        if sum(len(keys) for keys, _ in pending) > _MOST_PENDING_KEYS:
            pending = [sum_by_key(*map(np.concatenate, zip(*pending)))]
            if 2 * len(pending[0][0]) > _MOST_PENDING_KEYS:
                yield pending.pop()
    if pending:
        yield sum_by_key(*map(np.concatenate, zip(*pending)))


def count_keys(
    documents: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray], buckets: int
) -> DataFrame:
    """Return the exact ``count`` of each 64-bit ``key`` that ``extract_keys`` finds in the texts."""

    def count_partition(chunks):
        parts = (
            np.unique(extract_keys(chunk["text"]), return_counts=True)
            for chunk in chunks
        )
        for keys, counts in combine_counts(parts):
            yield encode_blocks(assign_buckets(keys, buckets), keys, counts)

    def sum_counts(_, keys, counts):
        return sum_by_key(keys.view(np.int64), counts)

    blocks = map_chunks(documents.select("text"), BLOCKS, count_partition)
    return reduce_buckets(blocks, COUNT_TYPES, "key long, count long", sum_counts)


def _compress_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Compress columns with zstd, delta-encoding and byte-shuffling first to group zero bytes."""
    byte_planes = []
    for column in columns:
        deltas = column.copy()
        deltas[1:] -= column[:-1]
        byte_planes.append(deltas.view(np.uint8).reshape(len(column), -1).T.tobytes())
    return pa.compress(b"".join(byte_planes), "zstd", asbytes=True)


def _decompress_columns(block: pa.Buffer, columns: Sequence[np.ndarray]) -> None:
    end_offsets = np.cumsum([column.nbytes for column in columns])
    data = np.frombuffer(pa.decompress(block, int(end_offsets[-1]), "zstd"), np.uint8)
    for column, byte_planes in zip(columns, np.split(data, end_offsets[:-1])):
        deltas = byte_planes.reshape(column.itemsize, -1).T.ravel().view(column.dtype)
        np.cumsum(deltas, dtype=column.dtype, out=column)
