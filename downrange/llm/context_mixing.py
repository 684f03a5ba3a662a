"""Score texts by their code length in bits under a context-mixing model of the corpus.

The model is a table of counts for every n-gram in the training texts. It grows with the corpus and
is never loaded onto a single machine. Sorting n-grams by their reversed bytes makes those with the
same context contiguous. The table is therefore range-partitioned into equal-sized shards, and only
the few contexts that span a shard boundary are aggregated across shards.

The mixer and its probability map are trained online in each shard, and the parameters are averaged
across shards. They are frozen for scoring, so a score never depends on the other texts in the same
task. See ``mixer.py`` for the arithmetic.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downrange.llm.arrays import find_sorted_indices, sum_by_key
from downrange.llm.blocks import (
    BLOCKS,
    bucket_count,
    combine_counts,
    count_keys,
    encode_buffered_blocks,
    reduce_buckets,
)
from downrange.llm.frames import (
    Columns,
    map_batches,
    total_text_bytes,
    unique_column_name,
)
from downrange.llm.lookups import Lookup, add_totals
from downrange.llm.mixer import (
    ContextMixer,
    BitCounts,
    context_sort_keys,
    byte_grams,
    outcome_contexts,
    hash_outcomes,
)
from downrange.workspace import materialize, materialize_and_clean_up

SHARD_GRAMS = 200_000

_BYTES_PER_BROADCAST_GRAM = 8
_SAMPLES_PER_SHARD = 16
_MAX_SHARDS = 200_000

# Each shard receives (key, count, role) records. The key is a training n-gram, an n-gram from
# unseen texts, or an outcome whose context spans a shard boundary.
_RECORD_DTYPES = (np.uint64, np.int64, np.int8)
_TRAINED, _NEW, _ACROSS = range(3)


@dataclass(frozen=True)
class LanguageModel:
    """The ``key`` and ``count`` of all training ``grams``, and the ``mixer`` trained on them."""

    grams: DataFrame
    mixer: ContextMixer
    shard_grams: int = SHARD_GRAMS


def train_context_mixer(
    documents: DataFrame, shard_grams: int = SHARD_GRAMS
) -> LanguageModel:
    """Train on the full ``text`` of every row, including duplicates and treating nulls as empty.

    Counts are exact and unpruned. They are materialized in the shared directory, and each task
    holds about ``shard_grams`` of them. Sharding depends only on the n-grams, so training is
    reproducible. A model trained on empty input assigns eight bits to every byte.
    """

    def train_shard(bit_counts, gram_counts):
        shard_mixer = ContextMixer.untrained()
        averaging_weights = shard_mixer.learn(bit_counts, gram_counts)
        updated = np.flatnonzero(averaging_weights)
        return updated, shard_mixer.parameters[updated], averaging_weights[updated]

    grams = _count_grams(documents)
    schema = "parameter long, value double, experience double"
    weighted_mean = F.sum(F.col("value") * F.col("experience")) / F.sum("experience")
    averaged_params = (
        _map_shards(grams, grams.limit(0), shard_grams, schema, train_shard)
        .groupBy("parameter")
        .agg(weighted_mean.alias("value"))
        .toArrow()
    )
    mixer = ContextMixer.untrained()
    mixer.parameters[averaged_params["parameter"].to_numpy()] = averaged_params[
        "value"
    ].to_numpy()
    return LanguageModel(grams, mixer, shard_grams)


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the ``n_bytes``, ``bits``, ``bits_per_byte`` and ``log10_probability`` of each ``text``.

    Each text is normalized to its ASCII-lowercased words, each followed by a space, plus an end
    marker. A null or empty text is just that one-byte marker. Every row is scored independently,
    including duplicates. Existing columns with the same names are replaced.
    """
    costs_col = unique_column_name(documents, "_costs")
    totals = add_totals(
        documents, {costs_col: build_byte_cost_lookup(model, documents)}
    )
    return totals.withColumns(code_length_columns(F.col(costs_col))).drop(costs_col)


def build_byte_cost_lookup(model: LanguageModel, unseen: DataFrame) -> Lookup:
    """Build a lookup of the cost in bits of each n-gram in the training and ``unseen`` documents."""
    mixer = model.mixer

    def score_shard(bit_counts, gram_counts):
        return bit_counts.grams.view(np.int64), gram_counts, mixer.bits(bit_counts)

    def build():
        schema = "key long, count long, weight float"
        return _map_shards(
            model.grams, _count_grams(unseen), model.shard_grams, schema, score_shard
        )

    return Lookup(byte_grams, materialize_and_clean_up(unseen.sparkSession, build))


def code_length_columns(totals: Column) -> dict[str, Column]:
    """Derive the :func:`score_texts` columns from per-text :func:`build_byte_cost_lookup` totals."""
    n_bytes, bits = totals["keys"], totals["total"]
    return {
        "n_bytes": n_bytes,
        "bits": bits,
        "bits_per_byte": bits / n_bytes,
        "log10_probability": -bits * math.log10(2),
    }


def _count_grams(documents: DataFrame) -> DataFrame:
    buckets = bucket_count(
        documents.agg(total_text_bytes()).first()[0] / _BYTES_PER_BROADCAST_GRAM
    )
    return materialize(
        count_keys(documents, lambda texts: byte_grams(texts).values, buckets)
    )


def _map_shards(
    training_grams: DataFrame,
    unseen_grams: DataFrame,
    shard_grams: int,
    schema: str,
    compute: Callable[[BitCounts, np.ndarray], Columns],
) -> DataFrame:
    """Call ``compute`` with each shard's bit counts and its n-gram counts summed over both tables."""
    grams = training_grams.withColumn("role", F.lit(_TRAINED)).union(
        unseen_grams.withColumn("role", F.lit(_NEW))
    )
    boundaries = training_grams.sparkSession.sparkContext.broadcast(
        _cuts(grams, shard_grams)
    )

    def encode_partition(batches):
        def assign_shards(batch):
            keys, counts, roles = (
                batch[name].to_numpy() for name in ("key", "count", "role")
            )
            keys = keys.view(np.uint64)
            shards = batch["shard"].fill_null(0).to_numpy()
            range_shards = np.searchsorted(
                boundary_keys, context_sort_keys(keys), "right"
            )
            return (
                np.where(roles == _ACROSS, shards, range_shards),
                keys,
                counts,
                roles.astype(np.int8),
            )

        boundary_keys = context_sort_keys(boundaries.value)
        return encode_buffered_blocks(
            map(assign_shards, batches), len(boundary_keys) + 1
        )

    def reduce_shard(_, keys, counts, roles):
        is_training = roles == _TRAINED
        is_boundary = roles == _ACROSS
        outcomes, outcome_counts = _count_outcomes(
            keys[is_training], counts[is_training]
        )
        is_local = ~np.isin(outcomes, keys[is_boundary])
        outcomes = np.append(outcomes[is_local], keys[is_boundary])
        outcome_counts = np.append(outcome_counts[is_local], counts[is_boundary])
        distinct_grams, gram_counts = sum_by_key(
            keys[~is_boundary], counts[~is_boundary]
        )
        return compute(
            BitCounts.of(distinct_grams, outcomes, outcome_counts), gram_counts
        )

    records = grams.unionByName(
        _count_boundary_outcomes(training_grams, boundaries), allowMissingColumns=True
    )
    return reduce_buckets(
        map_batches(records, BLOCKS, encode_partition),
        _RECORD_DTYPES,
        schema,
        reduce_shard,
    )


def _cuts(grams: DataFrame, shard_grams: int) -> np.ndarray:
    """Return the lower-bound n-gram of each shard after the first, using a hash-based sample."""
    n_grams = grams.count()
    n_shards = min(n_grams // shard_grams + 1, _MAX_SHARDS)
    is_sampled = (
        F.pmod(F.xxhash64("key"), F.lit(n_grams or 1)) < _SAMPLES_PER_SHARD * n_shards
    )
    sample = np.unique(grams.where(is_sampled).select("key").toArrow()["key"]).view(
        np.uint64
    )
    ordered = sample[np.argsort(context_sort_keys(sample), kind="stable")]
    return (
        ordered[np.arange(1, n_shards) * len(ordered) // n_shards]
        if len(ordered)
        else ordered
    )


def _count_boundary_outcomes(
    training_grams: DataFrame, boundaries: Broadcast
) -> DataFrame:
    """Return global outcome counts for cross-shard contexts, replicated to each ``shard`` spanned.

    Only contexts of the boundary n-grams can span shards, so a shard receives at most 2,560 rows.
    """

    def count_partition(batches):
        def select_boundary_outcomes(batch):
            keys, counts = (column.to_numpy() for column in batch.columns)
            outcomes = hash_outcomes(keys.view(np.uint64))
            is_boundary = (
                find_sorted_indices(
                    contexts, outcome_contexts(outcomes).ravel()
                ).reshape(outcomes.shape)
                >= 0
            )
            return (
                outcomes[is_boundary],
                np.broadcast_to(counts, outcomes.shape)[is_boundary],
            )

        boundary_contexts = outcome_contexts(hash_outcomes(boundaries.value))
        contexts, first_indices, spans = np.unique(
            boundary_contexts, return_index=True, return_counts=True
        )
        for outcomes, outcome_counts in combine_counts(
            map(select_boundary_outcomes, batches)
        ):
            context_indices = find_sorted_indices(contexts, outcome_contexts(outcomes))
            first_shard = first_indices[context_indices] % len(boundaries.value)
            yield outcomes.view(
                np.int64
            ), outcome_counts, first_shard, first_shard + spans[context_indices]

    shard = F.explode(F.sequence("first", "last")).alias("shard")
    return (
        map_batches(
            training_grams,
            "key long, count long, first long, last long",
            count_partition,
        )
        .groupBy("key", "first", "last")
        .agg(F.sum("count").alias("count"))
        .select("key", "count", F.lit(_ACROSS).alias("role"), shard)
    )


def _count_outcomes(
    grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    outcomes = hash_outcomes(grams)
    return sum_by_key(outcomes.ravel(), np.tile(counts, len(outcomes)))
