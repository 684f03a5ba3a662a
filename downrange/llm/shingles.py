"""Shingling, candidate filtering and verification for one tile of the Jaccard similarity join."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from downrange.llm.arrays import (
    RaggedArray,
    run_start_mask,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from downrange.llm.words import RollingHash, WordSpans, encode_utf8

_COLUMNS_PER_BLOCK = 2048


@dataclass(frozen=True)
class SimilarityRule:
    """Matches texts whose word shingle sets have a Jaccard similarity of at least ``percent``.

    ASCII letters are lowercased first. A text with fewer than ``shingle_words`` words is a single
    shingle; a text without words has none and never matches. Candidates are prefix-filtered under
    the rarest-first ordering and ``hash_orders`` pseudo-random orderings, which only affects speed.
    """

    shingle_words: int = 5
    percent: int = 80
    hash_orders: int = 2

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive and percent between 1 and 100"
            )

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the distinct 64-bit shingle hashes of each text."""
        words = WordSpans.of(encode_utf8(pc.ascii_lower(texts)))
        lengths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        hashes = RollingHash(words.hashes()).of(starts, np.repeat(lengths, counts))
        return RaggedArray(hashes, sizes_to_offsets(counts)).distinct()[0]

    def in_prefix(self, position, size):
        """Check whether a set can still match with ``position`` of its shingles unshared.

        Under any global ordering, the first common shingle of two matching sets falls within this
        prefix in both. Accepts arrays or Spark columns.
        """
        return 100 * position <= (100 - self.percent) * size

    def in_short_prefix(self, position, size):
        """Check the tighter prefix bound that applies to the smaller set of a pair."""
        return (100 + self.percent) * position <= (100 - self.percent) * size

    def largest_partner(self, position, size):
        """Return the maximum size of a matching set, given the first common shingle's position."""
        return (100 * size - (100 + self.percent) * position) / self.percent


@dataclass(frozen=True)
class TileLinks:
    """Similarity edges within a tile. ``left`` and ``right`` are row indices into ``nodes``."""

    nodes: np.ndarray
    left: np.ndarray
    right: np.ndarray
    jaccard: np.ndarray

    def roots(self) -> np.ndarray:
        """Return the smallest row index in each row's connected component within the tile."""
        roots = np.arange(len(self.nodes))
        while (roots[self.left] != roots[self.right]).any():
            edge_roots = roots[self.left], roots[self.right]
            np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
            while (roots != roots[roots]).any():
                roots = roots[roots]
        return roots


def link_tile(tile: pa.Table, rule: SimilarityRule) -> TileLinks:
    """Find all matching pairs between a tile's two sides, or among the rows of a diagonal tile.

    A pair is a candidate if it passes the size filter and its prefixes overlap under every
    ordering. Only rows in a candidate pair are verified on their full shingle sets.
    """
    sets = rule.sets(tile["text"].combine_chunks())
    sizes = sets.sizes
    on_right = tile["on_right"].to_numpy()
    left = np.flatnonzero(~on_right)
    right = left if tile["diagonal"][0].as_py() else np.flatnonzero(on_right)

    max_sizes = np.maximum.outer(sizes[left], sizes[right])
    candidates = rule.in_prefix(
        abs(np.subtract.outer(sizes[left], sizes[right])), max_sizes
    )
    if right is left:
        candidates = np.triu(candidates, 1)
    for prefixes in _prefixes(tile, sets, rule):
        candidates &= _intersection_sizes(prefixes, left, right) > 0
        rows = candidates.any(axis=1)
        columns = candidates.any(axis=0)
        left = left[rows]
        right = right[columns]
        candidates = candidates[rows][:, columns]

    rows, columns = np.nonzero(candidates)
    overlap = _intersection_sizes(sets, left, right)[rows, columns]
    left, right = left[rows], right[columns]
    union = sizes[left] + sizes[right] - overlap
    is_match = 100 * overlap >= rule.percent * union
    return TileLinks(
        tile["node"].to_numpy(),
        left[is_match],
        right[is_match],
        (overlap / union)[is_match],
    )


def _prefixes(
    tile: pa.Table, sets: RaggedArray, rule: SimilarityRule
) -> Iterator[RaggedArray]:
    """Yield the set prefixes under the rarest-first ordering, then each pseudo-random ordering."""
    rarity_prefixes = tile["prefix"].combine_chunks()
    sizes = rarity_prefixes.value_lengths().to_numpy()
    yield RaggedArray(rarity_prefixes.flatten().to_numpy(), sizes_to_offsets(sizes))
    positions = concat_ranges(np.zeros(len(sets), np.int64), sets.sizes)
    prefix_mask = rule.in_prefix(positions, np.repeat(sets.sizes, sets.sizes))
    for seed in range(rule.hash_orders):
        yield RaggedArray(mix64(sets.values, seed), sets.offsets).sorted().where(
            prefix_mask
        )


def _intersection_sizes(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each left/right pair by multiplying indicator matrices."""
    rows, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    sets = sets.take(rows)
    order = np.argsort(sets.values)
    is_run_start = run_start_mask(sets.values[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    row_ids = sets.owners[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    counts = np.zeros((len(left), len(right)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    for start in range(0, n_columns, _COLUMNS_PER_BLOCK):
        entries = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_BLOCK]))
        block = np.zeros(
            (len(rows), min(_COLUMNS_PER_BLOCK, n_columns - start)), np.float32
        )
        block[row_ids[entries], columns[entries] - start] = 1
        counts += (block[inverse[: len(left)]] @ block[inverse[len(left) :]].T).astype(
            np.int64
        )
    return counts
