"""NumPy helpers for batch processing within a task: ragged arrays, hashing and key grouping."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self):
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return offsets_to_row_ids(self.offsets)

    def take(self, row_ids: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        starts = self.offsets[row_ids]
        sizes = self.offsets[row_ids + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values with a boolean mask, keeping every row."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def sorted(self) -> RaggedArray:
        """Return a copy with each row sorted in ascending order."""
        sorted_rows = RaggedArray(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        return sorted_rows

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's sorted unique values and their occurrence counts."""
        sorted_rows = self.sorted()
        is_first = run_start_mask(sorted_rows.values)
        is_first[self.offsets[:-1][self.sizes > 0]] = True
        return sorted_rows.where(is_first), np.diff(
            np.flatnonzero(is_first), append=len(is_first)
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Expand row offsets into the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. The last offset must equal ``len(values)``."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit values with bijective SplitMix64. Each seed gives an unrelated permutation."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(
        (seed + 1) * GOLDEN_RATIO_64 % 2**64
    )
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def duplicate_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicate keys, and all but the first occurrence."""
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    in_duplicate_run = ~(is_run_start & np.roll(is_run_start, -1))
    duplicate_indices = order[in_duplicate_run]
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[duplicate_indices] = True
    seen_before = is_duplicate.copy()
    seen_before[
        np.minimum.reduceat(
            duplicate_indices, np.flatnonzero(is_run_start[in_duplicate_run])
        )
    ] = False
    return is_duplicate, seen_before


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the sum of the values for each key."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(run_start_mask(keys))
    return keys[starts], np.add.reduceat(values[order], starts)


def find_sorted_indices(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(query_keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == query_keys, indices, -1)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
