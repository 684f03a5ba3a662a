"""Vectorized word splitting and hashing on the UTF-8 bytes of a batch of texts.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Null texts are treated as empty. No Python strings are created for texts or words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from downrange.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

SPACE = ord(" ")
LINE_FEED = ord("\n")

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian uint64.
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def encode_utf8(texts: pa.Array, before: str = "", after: str = "\n") -> RaggedArray:
    """Return each text's UTF-8 bytes, wrapped in delimiters that separate adjacent texts."""
    delimited = pc.binary_join_element_wise(
        before, texts.cast(pa.string()).fill_null(""), after, ""
    )
    _, offsets, data = delimited.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(delimited) + 1).astype(np.int64)
    return RaggedArray(np.frombuffer(data, np.uint8, offsets[-1]), offsets)


def decode_utf8(texts: RaggedArray) -> pa.Array:
    """Convert lists of UTF-8 bytes to an Arrow string array."""
    buffers = map(pa.py_buffer, (texts.offsets.astype(np.int32), texts.values))
    return pa.StringArray.from_buffers(len(texts), *buffers)


def normalize_letters(texts: pa.Array) -> RaggedArray:
    """Lowercase each text, pad both ends with a space, and replace ASCII non-letters with spaces."""
    padded = encode_utf8(pc.utf8_lower(texts), " ", " ")
    data = padded.values
    is_letter = (data - np.uint8(ord("a")) < 26) | (data >= 128)
    return RaggedArray(
        (data - np.uint8(SPACE)) * is_letter + np.uint8(SPACE), padded.offsets
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == SPACE) | (data - np.uint8(ord("\t")) <= ord("\r") - ord("\t"))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, in 8-byte blocks."""
    blocks = uint64_windows(data)

    def hash_blocks(positions, bytes_left):
        content = blocks[positions] & LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        return mix64(content + bytes_left.view(np.uint64) * np.uint64(GOLDEN_RATIO_64))

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    positions = np.repeat(starts[long_spans], n_tail_blocks) + 8 * concat_ranges(
        np.ones_like(n_tail_blocks), n_tail_blocks
    )
    tail_hashes = hash_blocks(
        positions, np.repeat(ends[long_spans], n_tail_blocks) - positions
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(n_tail_blocks)[:-1]
    )
    return hashes


@dataclass(frozen=True)
class WordSpans:
    """The byte ``starts`` and ``ends`` of all words, and the ``offsets`` of each text's words."""

    texts: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray) -> WordSpans:
        """Find the word boundaries in ``texts``. Each text must end with whitespace."""
        boundaries = np.flatnonzero(np.diff(is_space(texts.values), prepend=True))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.texts.values, self.starts, self.ends)

    def windows(self, length: int) -> RaggedArray:
        """Return the start word index of every sliding window of ``length`` words, per text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return RaggedArray(
            concat_ranges(self.offsets[:-1], counts), sizes_to_offsets(counts)
        )


class RollingHash:
    """Rabin-Karp hashing: a window's hash is a polynomial in its word hashes, modulo 2**64.

    Prefix sums replace the rolling update, so a window of any length costs one
    subtraction and one multiplication. Different seeds give independent hashes.
    """

    def __init__(self, word_hashes: np.ndarray, seed: int = 0):
        base = int(mix64(np.array([seed]))[0]) // 8 * 8 + 5
        powers = np.cumprod(np.full(len(word_hashes), base, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(powers), pow(base, -1, 2**64), np.uint64)
        )
        self._sums = np.zeros(len(powers) + 1, np.uint64)
        np.cumsum(word_hashes * powers, out=self._sums[1:])

    def of(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Hash the window of ``length`` words at each start index."""
        shifted = self._sums[starts + length] - self._sums[starts]
        return mix64(shifted * self._inverse_powers[starts])
