"""Vectorized training and scoring for the context-mixing model, on arrays of grams.

A gram packs a byte and its context into a 64-bit integer: the byte in the highest bits, then the
four preceding bytes, or up to seven if they belong to the same word. The model has no other
input, so identical grams only need to be counted, trained on and scored once.

Each bit of the byte is predicted from the counts of zeros and ones under five hashed contexts.
A weight vector, selected by a gate, mixes their log odds, and an adaptive probability map refines
the result (Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression", 2005,
and "Data Compression Explained", 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from downrange.llm.arrays import (
    RaggedArray,
    run_start_mask,
    mix64,
    concat_ranges,
    sigmoid,
)
from downrange.llm.words import (
    LINE_FEED,
    LOW_BYTE_MASKS,
    SPACE,
    uint64_windows,
    is_space,
    encode_utf8,
)

ORDERS = (1, 2, 3, 4)
PREDICTORS = len(ORDERS) + 1

_MAX_CONTEXT_BYTES = 7
_COUNT_PRIOR = np.float32(0.25)
_CONFIDENCE_STEPS = (1, 2, 4, 10, 30, 150, 2000)
_LEVELS = len(_CONFIDENCE_STEPS) + 1
_GATES = 8 * _LEVELS * _LEVELS
_LOGIT_LIMIT = 12
_MAP_STEPS = 2 * _LOGIT_LIMIT + 1
_BIT_POSITIONS = np.arange(8, dtype=np.int32)
_LEARNING_RATE = 0.05
_TRAINING_BATCH_SIZE = 256
_SCORING_BATCH_SIZE = 4096


def byte_grams(texts: pa.Array) -> RaggedArray:
    """Extract each text's grams, with A-Z lowercased, one space after each word and an end marker."""
    encoded = encode_utf8(pc.ascii_lower(texts), after=" \n")
    space_mask = is_space(encoded.values)
    end_indices = encoded.offsets[1:] - 1
    normalized = np.where(space_mask, SPACE, encoded.values)
    keep_mask = ~(space_mask & np.roll(space_mask, 1))
    normalized[end_indices], keep_mask[end_indices] = LINE_FEED, True
    stream = RaggedArray(normalized, encoded.offsets).where(keep_mask)

    padded = np.concatenate([np.zeros(_MAX_CONTEXT_BYTES, np.uint8), stream.values])
    num_bytes = len(stream.values)
    in_word = np.ones(num_bytes, bool)
    context_lengths = np.full(num_bytes, ORDERS[-1], np.uint8)
    for lag in range(1, _MAX_CONTEXT_BYTES):
        in_word &= padded[_MAX_CONTEXT_BYTES - lag :][:num_bytes] != SPACE
        if lag >= ORDERS[-1]:
            context_lengths += in_word
    head_sizes = np.minimum(stream.sizes, _MAX_CONTEXT_BYTES)
    head_indices = concat_ranges(stream.offsets[:-1], head_sizes)
    context_lengths[head_indices] = np.minimum(
        context_lengths[head_indices],
        concat_ranges(np.zeros_like(head_sizes), head_sizes),
    )
    masks = ~LOW_BYTE_MASKS[_MAX_CONTEXT_BYTES::-1]
    return RaggedArray(
        uint64_windows(padded)[:num_bytes] & masks[context_lengths], stream.offsets
    )


def context_sort_keys(grams: np.ndarray) -> np.ndarray:
    """Return each gram's context as a sort key that keeps grams sharing any shorter context adjacent."""
    return grams << np.uint64(8)


def hash_outcomes(grams: np.ndarray) -> np.ndarray:
    """Return a 56-bit context hash followed by the byte, for each predictor and gram.

    The last predictor's context is the current word's prefix, including the preceding space.
    """
    history = context_sort_keys(grams)
    latest_first = history.view(np.uint8).reshape(-1, 8)[:, ::-1]
    word_bytes = ((latest_first == SPACE) | (latest_first == 0)).argmax(axis=1) + 1
    contexts = [
        history & ~LOW_BYTE_MASKS[8 - length] for length in (*ORDERS, word_bytes)
    ]
    hashes = np.array([mix64(context, seed) for seed, context in enumerate(contexts)])
    return hashes << np.uint64(8) | grams >> np.uint64(56)


def outcome_contexts(outcomes: np.ndarray) -> np.ndarray:
    """Return the context hash of each outcome."""
    return outcomes >> np.uint64(8)


@dataclass(frozen=True)
class BitCounts:
    """Training counts for each bit of the given ``grams``.

    ``counts[rows[predictor, gram], bit]`` holds how often that context and the byte's earlier
    bits were followed by the gram's actual bit, and how often by the opposite bit.
    """

    grams: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, grams: np.ndarray, outcomes: np.ndarray, frequencies: np.ndarray
    ) -> BitCounts:
        """Build counts from the ``outcomes`` seen in the grams' contexts and their ``frequencies``."""
        distinct, row_indices = np.unique(
            np.append(outcomes, hash_outcomes(grams)), return_inverse=True
        )
        totals = np.bincount(row_indices[: len(outcomes)], frequencies, len(distinct))

        def sum_by_prefix(leading_bits):
            is_run_start = run_start_mask(distinct >> np.uint64(8 - leading_bits))
            return np.add.reduceat(totals, np.flatnonzero(is_run_start))[
                np.cumsum(is_run_start) - 1
            ]

        prefix_counts = np.column_stack(
            [sum_by_prefix(leading_bits) for leading_bits in range(9)]
        )
        counts = np.stack(
            [prefix_counts[:, 1:], -np.diff(prefix_counts)], axis=2, dtype=np.float32
        )
        return cls(grams, row_indices[len(outcomes) :].reshape(PREDICTORS, -1), counts)


@dataclass(frozen=True)
class ContextMixer:
    """A model whose ``parameters`` hold the weights per predictor and gate, then the probability map.

    The map holds a log-odds correction for each partial byte and each bin of the mixed log odds.
    """

    parameters: np.ndarray

    @classmethod
    def untrained(cls) -> ContextMixer:
        """Create a mixer that averages its predictors and applies no correction."""
        weights = np.full(PREDICTORS * _GATES, 1 / PREDICTORS, np.float32)
        return cls(np.concatenate([weights, np.zeros(256 * _MAP_STEPS, np.float32)]))

    def bits(self, bit_counts: BitCounts) -> np.ndarray:
        """Return the information content of each gram's byte: -log2 of its probability."""
        costs = np.empty(len(bit_counts.grams), np.float32)
        for start in range(0, len(costs), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            logits, _, _ = self._predict(bit_counts, batch)
            costs[batch] = np.log1p(np.exp(-logits)).sum(
                axis=1, dtype=np.float64
            ) / np.log(2)
        return costs

    def learn(self, bit_counts: BitCounts, frequencies: np.ndarray) -> np.ndarray:
        """Run one epoch of mini-batch AdaGrad over the grams, shuffled by context.

        Each gram is weighted by its frequency and predicted from leave-one-out counts to simulate
        unseen text. Returns the number of bit predictions that used each parameter.
        """
        num_params = len(self.parameters)
        squared_grad_sums = np.ones(num_params)
        usage_counts = np.zeros(num_params)
        order = np.lexsort(
            (bit_counts.grams, mix64(context_sort_keys(bit_counts.grams)))
        )
        for start in range(0, len(order), _TRAINING_BATCH_SIZE):
            batch = order[start : start + _TRAINING_BATCH_SIZE]
            logits, param_indices, inputs = self._predict(bit_counts, batch, without=1)
            errors = sigmoid(-logits) * frequencies[batch, None]
            gradient = np.bincount(
                param_indices.ravel(), (inputs * errors).ravel(), num_params
            )
            squared_grad_sums += gradient**2
            self.parameters[:] += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums)
            usage_counts += np.bincount(param_indices.ravel(), minlength=num_params)
        return usage_counts

    def _predict(
        self, bit_counts: BitCounts, batch: slice | np.ndarray, without: int = 0
    ):
        """Return the log odds of each bit in a batch, with the parameter indices and inputs used."""
        with_sentinel = (bit_counts.grams[batch, None] >> np.uint64(56)).astype(
            np.int32
        ) | 256
        partial_bytes = with_sentinel >> 8 - _BIT_POSITIONS
        signs = 2 * (with_sentinel >> 7 - _BIT_POSITIONS & 1) - 1
        counts = bit_counts.counts.take(bit_counts.rows[:, batch], axis=0)
        same_counts = counts[..., 0] - without
        opposite_counts = counts[..., 1]
        totals = same_counts[-2:] + opposite_counts[-2:]
        order_confidence, word_confidence = sum(
            (totals >= threshold).view(np.uint8) for threshold in _CONFIDENCE_STEPS
        )
        gates = (
            _BIT_POSITIONS * _LEVELS + order_confidence
        ) * _LEVELS + word_confidence

        inputs = np.empty((PREDICTORS + 1, *partial_bytes.shape), np.float32)
        np.log(
            (same_counts + _COUNT_PRIOR) / (opposite_counts + _COUNT_PRIOR),
            out=inputs[:-1],
        )
        param_indices = np.add.outer(np.arange(PREDICTORS + 1) * _GATES, gates)
        mixed_logits = (self.parameters.take(param_indices[:-1]) * inputs[:-1]).sum(
            axis=0
        )
        mixed_logits = mixed_logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT)
        # Index the map by the log odds of a 1 bit to avoid leaking the actual bit.
        bins = signs * np.rint(mixed_logits).astype(np.int32) + _LOGIT_LIMIT
        param_indices[-1], inputs[-1] = (
            PREDICTORS * _GATES + partial_bytes * _MAP_STEPS + bins,
            signs,
        )
        return (
            mixed_logits + inputs[-1] * self.parameters.take(param_indices[-1]),
            param_indices,
            inputs,
        )
