"""Pack documents into training sequences whose lengths are powers of two.

Each document is split by the binary decomposition of its token count, and pieces of equal length
form a bucket from which batches are sampled. No sequence crosses a document boundary or needs
padding (Pouransari et al., "Dataset Decomposition", 2024).
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from downrange.llm.arrays import sizes_to_offsets
from downrange.llm.frames import map_chunks
from downrange.llm.tokens import ID_TYPE, Encoder, default_tokenizer_file

MAX_LENGTH = 2048
END_OF_DOCUMENT = 1

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)
_CHUNK_BYTES = 1 << 21
_SHARD_BITS = 24
_RANK_BITS = 32


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | Path | None = None,
    max_length: int = MAX_LENGTH,
    eos_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Build training sequences with :func:`split_documents`, adding checksums and sequence ids."""
    pieces = split_documents(documents, tokenizer_file, max_length, eos_token_id)
    return assign_sequence_ids(with_checksum(pieces))


def split_documents(
    documents: DataFrame,
    tokenizer_file: str | Path | None = None,
    max_length: int = MAX_LENGTH,
    eos_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_token_id`` and split it into pieces, longest first.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``token_ids`` as little-endian uint32 values. Every token of every row is
    in exactly one piece, so duplicate rows are packed separately and a null ``doc_id`` is
    preserved. A null or empty text yields the single piece ``[eos_token_id]``. Other columns are
    ignored. The tokenizer file is only needed on the driver.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file or default_tokenizer_file()).read_text(encoding="utf-8")
    )

    def split_partition(chunks):
        # Each task gets one core, so the tokenizer must not start a thread per machine core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Encoder(tokenizer_broadcast.value)
        for chunk in chunks:
            encoded = encoder.encode(chunk["text"])
            token_ids = np.insert(encoded.values, encoded.offsets[1:], eos_token_id)
            token_counts = encoded.sizes + 1
            doc_indices, lengths = _decompose(token_counts, max_length)
            offsets = sizes_to_offsets(lengths)
            byte_offsets = (offsets * ID_TYPE.itemsize).astype(np.int32)
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
            yield (
                chunk["doc_id"].take(doc_indices),
                offsets[:-1] - sizes_to_offsets(token_counts)[doc_indices],
                lengths,
                token_counts[doc_indices],
                pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
            )

    return map_chunks(
        documents.select("doc_id", "text"),
        _PIECES_SCHEMA,
        split_partition,
        _CHUNK_BYTES,
    )


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32`` so a data loader can verify the ``token_ids`` it reads."""
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def assign_sequence_ids(pieces: DataFrame) -> DataFrame:
    """Make each piece its own sequence by adding a unique ``sequence_id`` and an ``offset`` of 0.

    Sorting by id lists the buckets from short to long, each in a deterministic pseudo-random order.
    An id encodes the bucket, one of its 16 million shards, and the rank within that shard, so no
    single task has to process a whole bucket. Ids are not consecutive.
    """
    shard = F.pmod(F.xxhash64("doc_id", "start", "doc_tokens"), F.lit(1 << _SHARD_BITS))
    bucket = F.bit_count(F.col("length") - 1).cast("long")
    base_id = F.shiftleft(F.shiftleft(bucket, _SHARD_BITS) + shard, _RANK_BITS)
    rank = (
        F.row_number().over(Window.partitionBy("sequence_id").orderBy(*pieces.columns))
        - 1
    )
    return pieces.withColumn("sequence_id", base_id).withColumns(
        {"sequence_id": F.col("sequence_id") + rank, "offset": F.lit(0).cast("long")}
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet to a new directory, with one ``length=<n>`` partition per bucket."""
    sequences.write.partitionBy("length").parquet(path)


def _decompose(
    token_counts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split token counts into powers of two, returning each piece's document index and length."""
    powers = max_length >> np.arange(max_length.bit_length())
    piece_counts = token_counts[:, None] // powers
    piece_counts[:, 1:] %= 2
    lengths = np.repeat(np.tile(powers, len(token_counts)), piece_counts.ravel())
    return np.repeat(np.arange(len(token_counts)), piece_counts.sum(axis=1)), lengths
