"""Toxicity scoring by k-nearest neighbours, with the labelled neighbours returned as evidence.

Toxicity depends on a few words, which would barely affect cosine similarity over a full
vocabulary. The vocabulary is therefore limited to terms associated with the toxic label, and texts
are TF-IDF vectors over it. Out-of-vocabulary terms only add slightly to the vector norm, so a
single incidental match is less similar to a toxic example than several matches are. A block-max
index finds the exact nearest neighbours, which cast a similarity-weighted vote. Platt scaling,
fitted on leave-one-out votes, converts the vote to a probability.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downrange.llm.arrays import (
    RaggedArray,
    find_sorted_indices,
    mix64,
    sizes_to_offsets,
    sigmoid,
    sum_by_key,
    segment_sums,
)
from downrange.llm.block_max import BlockMaxIndex
from downrange.llm.blocks import combine_counts
from downrange.llm.frames import Columns, add_columns, map_chunks, share
from downrange.llm.words import (
    LOW_BYTE_MASKS,
    WordSpans,
    uint64_windows,
    normalize_letters,
)
from downrange.workspace import materialize, temporary_steps

_STEM_BYTES = (5, 6, 7)
_MIN_G_STATISTIC = 15.0
_MIN_ODDS_RATIO = 20.0
_CLEAN_PRIOR_WEIGHT = 0.5
_OTHER_TERMS_WEIGHT = 20.0
_VOTE_DECIMALS = 3
_SCORES_SCHEMA = (
    "score double, evidence array<struct<doc_id: long, toxic: double, cosine: double>>"
)


@dataclass(frozen=True)
class Vocabulary:
    """Sorted term ``hashes`` and their inverse document frequencies."""

    hashes: np.ndarray
    idf: np.ndarray

    def counts(self, terms: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return the indices and frequencies of each text's in-vocabulary terms."""
        prefilter = np.zeros(1 << 16, bool)
        prefilter[self.hashes.astype(np.uint16)] = True
        terms = terms.where(prefilter[terms.values.astype(np.uint16)])
        indices = find_sorted_indices(self.hashes, terms.values)
        return RaggedArray(indices, terms.offsets).where(indices >= 0).distinct()

    def weights(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray, np.ndarray]:
        """Return each text's term indices, TF-IDF weights and squared out-of-vocabulary weight."""
        all_terms = _hash_terms(texts)
        terms, counts = self.counts(all_terms)
        oov_counts = all_terms.sizes - segment_sums(counts, terms.offsets)
        weights = RaggedArray(
            (1 + np.log(counts)) * self.idf[terms.values], terms.offsets
        )
        return terms, weights, _OTHER_TERMS_WEIGHT * np.log1p(oov_counts)

    def vectors(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        """Return the in-vocabulary term indices and weights of each text's unit vector."""
        terms, weights, oov_sq_norms = self.weights(texts)
        return terms, _normalize_weights(weights, oov_sq_norms)


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed examples with their ids and labels, plus the vote calibration parameters."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    neighbours: int
    intercept: float = 0.0
    slope: float = 0.0

    def search(
        self, terms: RaggedArray, weights: RaggedArray, excluded: np.ndarray
    ) -> tuple[RaggedArray, RaggedArray]:
        """Return each vector's nearest examples and their cosine similarities.

        ``excluded`` holds one example index to skip per vector, or -1 for none.
        """
        examples = [np.zeros(0, int)]
        cosines = [np.zeros(0)]
        sizes = np.zeros(len(terms), int)
        for row, query in enumerate(zip(terms, weights)):
            if len(query[0]):
                indices, scores = self.index.nearest(
                    *query, self.neighbours, excluded[row]
                )
                examples.append(indices)
                cosines.append(scores)
                sizes[row] = len(indices)
        offsets = sizes_to_offsets(sizes)
        return RaggedArray(np.concatenate(examples), offsets), RaggedArray(
            np.concatenate(cosines), offsets
        )

    def votes(self, examples: RaggedArray, cosines: RaggedArray) -> np.ndarray:
        """Return the toxic fraction of each text's neighbours, weighted by squared similarity."""
        weights = cosines.values**2
        toxic_weight = segment_sums(
            weights * self.example_labels[examples.values], examples.offsets
        )
        return toxic_weight / (
            segment_sums(weights, examples.offsets) + _CLEAN_PRIOR_WEIGHT
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    n_neighbours: int = 15,
    max_postings: int = 2_000_000,
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    At most ``max_examples`` labelled ids are sampled by hash. The sample is halved until its index
    has at most ``max_postings`` entries; terms associated with toxicity are never pruned. Document
    frequencies are computed over all documents. Labels with a null id or value are ignored.
    Examples are deduplicated by text, and conflicting labels are averaged. With no examples, every
    score is 0.5.
    """
    if max_postings < 0:
        raise ValueError("max_postings must not be negative")
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    with temporary_steps(documents.sparkSession):
        while True:
            examples = materialize(_sample_examples(documents, labels, max_examples))
            terms = materialize(_select_toxic_terms(examples))
            if terms.agg(F.zeroifnull(F.sum("postings"))).first()[0] <= max_postings:
                break
            max_examples = min(max_examples, examples.count()) // 2
        sorted_terms = terms.toArrow().sort_by("term")
        hashes = sorted_terms["term"].to_numpy()
        is_robust = sorted_terms["robust"].to_numpy()
        vocabulary = _build_idf_vocabulary(documents, hashes)
        model = _index_examples(examples, vocabulary, n_neighbours)
        intercept, slope = _fit_platt_scaling(
            _leave_one_out_votes(examples, model, is_robust)
        )
    return replace(model, intercept=intercept, slope=slope)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and its ``evidence``.

    The evidence lists the neighbours that voted, nearest first. A text with no in-vocabulary
    terms, such as a null or empty one, has no evidence and gets the lowest score. Rows are scored
    independently, including duplicates. Existing columns with these names are overwritten.
    """
    get_model = share(documents.sparkSession, model)

    def score_batch(texts) -> Columns:
        model = get_model()
        examples, cosines = model.search(
            *model.vocabulary.vectors(texts), np.full(len(texts), -1)
        )
        indices = examples.values
        evidence = pa.StructArray.from_arrays(
            [model.example_ids[indices], model.example_labels[indices], cosines.values],
            ["doc_id", "toxic", "cosine"],
        )
        scores = sigmoid(model.intercept + model.slope * model.votes(examples, cosines))
        return scores, pa.ListArray.from_arrays(examples.offsets, evidence)

    return add_columns(documents, _SCORES_SCHEMA, score_batch)


def _hash_terms(texts: pa.Array) -> RaggedArray:
    """Hash each text's words and their byte prefixes, which approximate stems."""
    words = WordSpans.of(normalize_letters(texts))
    prefixes = uint64_windows(words.texts.values)[words.starts]
    stem_hashes = (
        mix64(prefixes & LOW_BYTE_MASKS[length], seed=-length) for length in _STEM_BYTES
    )
    hashes = np.column_stack([words.hashes(), *stem_hashes]).view(np.int64)
    is_long_enough = np.greater_equal.outer(
        words.ends - words.starts, (0, *_STEM_BYTES)
    )
    return RaggedArray(hashes.ravel(), words.offsets * hashes.shape[1]).where(
        is_long_enough.ravel()
    )


def _normalize_weights(weights: RaggedArray, oov_sq_norms: np.ndarray) -> RaggedArray:
    norms = np.sqrt(segment_sums(weights.values**2, weights.offsets) + oov_sq_norms)
    return RaggedArray(weights.values / norms[weights.owners], weights.offsets)


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    labelled = materialize(
        labels.where(
            F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
        )
        .groupBy("doc_id")
        .agg(F.avg(F.col("toxic").cast("int")).alias("toxic"))
    )
    # Hash sampling keeps roughly max_examples ids; the limit enforces a strict upper bound.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(labelled.count() or 1))
    sampled = (
        labelled.where(sample_key < max_examples)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    return (
        documents.join(F.broadcast(sampled), "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.avg("toxic").alias("toxic"))
    )


def _select_toxic_terms(examples: DataFrame) -> DataFrame:
    """Select each ``term`` associated with the toxic label.

    A term is ``robust`` if it would still be selected with one fewer toxic example containing it.
    """
    n_toxic, n_examples = examples.agg(
        F.count_if(F.col("toxic") > 0.5), F.count("*")
    ).first()

    def count_documents_by_label(chunks):
        def count_chunk(chunk):
            # Pack both document counts into one sum: toxic in the high 32 bits, clean in the low 32.
            terms, _ = _hash_terms(chunk["text"]).distinct()
            is_toxic = chunk["toxic"].to_numpy() > 0.5
            return sum_by_key(
                terms.values, np.where(is_toxic, 1 << 32, 1)[terms.owners]
            )

        for hashes, packed_counts in combine_counts(map(count_chunk, chunks)):
            yield hashes, *np.divmod(packed_counts, 1 << 32)

    def score_term(toxic_with_term):
        return _g_statistic(
            toxic_with_term, F.col("clean"), n_toxic, n_examples - n_toxic
        )

    return (
        map_chunks(
            examples, "term long, toxic long, clean long", count_documents_by_label
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .select(
            "term",
            (F.col("toxic") + F.col("clean")).alias("postings"),
            score_term(F.col("toxic")).alias("strength"),
            (score_term(F.col("toxic") - 1) >= _MIN_G_STATISTIC).alias("robust"),
        )
        .where(F.col("strength") >= _MIN_G_STATISTIC)
    )


def _g_statistic(
    toxic_with_term: Column, clean_with_term: Column, n_toxic: int, n_clean: int
) -> Column:
    """Return the G statistic of a term's 2 x 2 contingency table, or 0 if its odds ratio is too low."""

    def entropy(count_a, count_b):
        terms = (
            F.when(count > 0, count * F.log(count))
            for count in (count_a + count_b, count_a, count_b)
        )
        xlogx_total, xlogx_a, xlogx_b = map(F.zeroifnull, terms)
        return xlogx_total - xlogx_a - xlogx_b

    toxic_without_term = n_toxic - toxic_with_term
    clean_without_term = n_clean - clean_with_term
    information_gain = (
        entropy(F.lit(n_toxic), F.lit(n_clean))
        - entropy(toxic_with_term, clean_with_term)
        - entropy(toxic_without_term, clean_without_term)
    )
    has_high_odds_ratio = (
        toxic_with_term * clean_without_term
        > _MIN_ODDS_RATIO * clean_with_term * toxic_without_term
    )
    return F.when(has_high_odds_ratio, 2 * information_gain).otherwise(0.0)


def _build_idf_vocabulary(documents: DataFrame, hashes: np.ndarray) -> Vocabulary:
    unweighted = Vocabulary(hashes, np.ones(len(hashes)))

    def count_documents(chunks):
        counts = np.zeros(len(hashes) + 1, np.int64)
        for chunk in chunks:
            terms, _ = unweighted.counts(_hash_terms(chunk["text"]))
            counts += np.bincount(terms.values, minlength=len(counts))
            counts[-1] += len(chunk)
        yield np.arange(len(counts)), counts

    partial_counts = map_chunks(
        documents.select("text"), "term long, holders long", count_documents
    )
    counts = np.zeros(len(hashes) + 1)
    for term, doc_frequency in partial_counts.groupBy("term").sum("holders").collect():
        counts[term] = doc_frequency
    return Vocabulary(hashes, 1 + np.log((1 + counts[-1]) / (1 + counts[:-1])))


def _index_examples(
    examples: DataFrame, vocabulary: Vocabulary, n_neighbours: int
) -> ToxicityModel:
    """Index the examples with non-empty vectors, sorted by top-weighted term and its weight."""

    def vectorize(texts):
        vectors = vocabulary.vectors(texts)
        return [pa.ListArray.from_arrays(part.offsets, part.values) for part in vectors]

    top_entry = F.array_max(F.arrays_zip("weights", "terms"))
    rows = (
        add_columns(examples, "terms array<long>, weights array<double>", vectorize)
        .where(F.size("terms") > 0)
        .withColumns(
            {"top_term": top_entry["terms"], "top_weight": top_entry["weights"]}
        )
        .drop("text")
        .toArrow()
        .sort_by([(name, "ascending") for name in ("top_term", "top_weight", "doc_id")])
    )
    terms, weights = (rows[name].combine_chunks() for name in ("terms", "weights"))
    index = BlockMaxIndex.build(
        terms.value_parent_indices().to_numpy(),
        terms.flatten().to_numpy(),
        weights.flatten().to_numpy(),
        len(vocabulary.hashes),
    )
    ids, labels = (rows[name].to_numpy() for name in ("doc_id", "toxic"))
    return ToxicityModel(vocabulary, index, ids, labels, n_neighbours)


def _leave_one_out_votes(
    examples: DataFrame, model: ToxicityModel, is_robust: np.ndarray
):
    """Return rows of (rounded leave-one-out vote, example count, toxic count).

    Each example is excluded from its own neighbours, and toxic examples drop the terms that would
    not be in the vocabulary without them. Otherwise label leakage would make the votes look more
    reliable than they are.
    """
    get_model = share(examples.sparkSession, model)

    def compute_votes(texts, ids, labels):
        model = get_model()
        terms, weights, oov_sq_norms = model.vocabulary.weights(texts)
        keep_mask = is_robust[terms.values] | (labels.to_numpy() <= 0.5)[terms.owners]
        id_order = np.argsort(model.example_ids)
        self_indices = np.append(id_order, -1)[
            find_sorted_indices(model.example_ids[id_order], ids.to_numpy())
        ]
        vectors = terms.where(keep_mask), _normalize_weights(
            weights.where(keep_mask), oov_sq_norms
        )
        return [model.votes(*model.search(*vectors, self_indices))]

    return (
        add_columns(
            examples, "vote double", compute_votes, F.col("doc_id"), F.col("toxic")
        )
        .groupBy(F.round("vote", _VOTE_DECIMALS))
        .agg(F.count("*"), F.sum("toxic"))
        .collect()
    )


def _fit_platt_scaling(vote_counts: list) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method. Pseudocounts of 0.5 at votes 0 and 1 keep it finite."""
    if not vote_counts:
        return 0.0, 0.0
    votes, n_examples, n_toxic = np.array(
        sorted([*vote_counts, (0, 0.5, 0.1), (1, 0.5, 0.49)])
    ).T
    features = np.column_stack([np.ones(len(votes)), votes])
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(features @ coefficients)
        hessian = (
            features.T * n_examples * probs * (1 - probs)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (n_toxic - n_examples * probs))
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)
