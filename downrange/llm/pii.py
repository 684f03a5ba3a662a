"""PII detection and redaction using weak supervision, without hand-labelled spans.

Labeling functions vote on candidate spans (``pii_labelers.py``). Expectation-maximisation (EM)
estimates each labeler's reliability from vote agreement across the corpus (Dawid and Skene, 1979).
The resulting probabilities are soft labels for a logistic span classifier, which also uses span
shape and preceding words as features (Ratner et al., "Data Programming", 2016).

Well-formed e-mail addresses, IPv4 addresses, card numbers and international phone numbers are
base spans: they are always reported, and the classifier can only add to them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downrange.llm.arrays import sigmoid
from downrange.llm.frames import add_columns, map_chunks, share
from downrange.llm.pii_labelers import (
    ABSTAIN,
    RECOGNIZERS,
    KINDS,
    LABELERS,
    NO,
    YES,
    Candidate,
    build_features,
    vote_feature,
)
from downrange.workspace import materialize, temporary_steps

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, base: boolean, probability: double>>"

# Prior confusion matrix per labeler: P(no, abstain, yes) for a non-PII span and for a PII span.
# The regex labeler is the least informative, since every candidate already matches a pattern.
_PRIOR_RELIABILITY = np.array(
    [
        [[0.40, 0.35, 0.25], [0.05, 0.30, 0.65]],
        [[0.45, 0.50, 0.05], [0.05, 0.45, 0.50]],
        [[0.40, 0.57, 0.03], [0.02, 0.48, 0.50]],
    ]
)
_PRIOR_WEIGHTS = {"bias": -1.0} | {
    vote_feature(labeler, vote): 2.0 * vote
    for labeler in LABELERS
    for vote in (NO, ABSTAIN, YES)
}
_PRIOR_SPANS = 20
_PRIOR_SHARE = 0.05
_EM_STEPS = 100
_GRADIENT_STEPS = 200
_MIN_FEATURE_COUNT = 3
_CHUNK_BYTES = 1 << 21


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model for one span kind: the PII rate and each labeler's confusion matrix.

    ``reliability[labeler, label, vote + 1]`` is the probability of that vote given the true label.
    """

    personal_share: float
    reliability: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model with EM on the distinct rows of ``votes`` and their ``counts``.

        The prior's weight scales with the data, at 5% of the candidate count. Otherwise, on a
        large corpus the two latent classes could converge to a split unrelated to PII.
        """
        prior_weight = _PRIOR_SPANS + _PRIOR_SHARE * counts.sum()
        one_hot = np.eye(3)[votes + 1]
        model = cls(0.5, _PRIOR_RELIABILITY)
        for _ in range(_EM_STEPS):
            pii_probs = model.probabilities(votes)
            expected = np.column_stack([1 - pii_probs, pii_probs]) * counts[:, None]
            totals = (
                np.einsum("rt,rlv->ltv", expected, one_hot)
                + prior_weight * _PRIOR_RELIABILITY
            )
            pii_rate = (expected[:, 1].sum() + prior_weight / 2) / (
                counts.sum() + prior_weight
            )
            model = cls(float(pii_rate), totals / totals.sum(axis=2, keepdims=True))
        return model

    def probabilities(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior PII probability for each row of votes, or 0 if none is ``YES``."""
        likelihoods = self.reliability[np.arange(votes.shape[1]), :, votes + 1].prod(
            axis=1
        )
        joint = likelihoods * [1 - self.personal_share, self.personal_share]
        return joint[:, 1] / joint.sum(axis=1) * (votes == YES).any(axis=1)


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression with a weight for each named feature."""

    weights: dict[str, float]

    def spans(self, candidates: list[Candidate], threshold: float) -> list[tuple]:
        """Return all base spans and any others scoring at least ``threshold``, sorted by start.

        A non-base span is dropped if base or higher-scoring spans already cover it fully.
        """
        features = (
            build_features(span.kind, span.votes, span.clues) for span in candidates
        )
        logits = [
            sum(self.weights.get(name, 0) for name in names) for names in features
        ]
        scored = zip(candidates, sigmoid(np.array(logits, float)).tolist())
        covered = bytearray(max(span.end for span in candidates))
        accepted = []
        for span, probability in sorted(
            scored, key=lambda pair: (not pair[0].base, -pair[1])
        ):
            if span.base or (
                probability >= threshold and 0 in covered[span.start : span.end]
            ):
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                accepted.append(
                    (span.kind, span.start, span.end, span.base, probability)
                )
        return sorted(accepted, key=lambda span: (span[1], KINDS.index(span[0])))


def train_span_classifier(
    documents: DataFrame, spans_per_kind: int = 5_000
) -> SpanClassifier:
    """Train a classifier on candidates from each row's full ``text``, deduplicated by text.

    Labeler reliabilities are estimated from all candidates. The classifier is fitted on a
    hash-based sample of about ``spans_per_kind`` candidates per kind. If there are no
    candidates, it falls back to a majority vote.
    """

    def extract_candidates(chunks):
        for chunk in chunks:
            for row, _, candidates in _iter_candidates(chunk["text"]):
                kinds, starts, _, _, votes, span_features = zip(*candidates)
                yield [chunk["text_hash"][row].as_py()] * len(
                    kinds
                ), starts, kinds, votes, span_features

    schema = (
        "text_hash long, start long, kind string, votes array<int>, clues array<string>"
    )
    texts_df = documents.select("text", F.xxhash64("text").alias("text_hash"))
    with temporary_steps(documents.sparkSession):
        candidates_df = materialize(
            map_chunks(texts_df, schema, extract_candidates, _CHUNK_BYTES).distinct()
        )
        vote_counts = _collect_by_kind(candidates_df.groupBy("kind", "votes").count())
        kind_counts_df = candidates_df.groupBy("kind").count()
        is_sampled = (
            F.pmod(F.xxhash64("text_hash", "start"), F.col("count")) < spans_per_kind
        )
        sampled_df = candidates_df.join(F.broadcast(kind_counts_df), "kind").where(
            is_sampled
        )
        sample = _collect_by_kind(sampled_df.select("kind", "votes", "clues"))

    features, targets = [], []
    for kind, (votes, span_features) in sample.items():
        label_model = LabelModel.fit(*map(np.array, vote_counts[kind]))
        features.extend(
            build_features(kind, *span) for span in zip(votes, span_features)
        )
        targets.extend(label_model.probabilities(np.array(votes)))
    return _fit_classifier(features, np.array(targets))


def detect_pii(
    documents: DataFrame, classifier: SpanClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add ``spans``: the PII in the full ``text``, as end-exclusive code point offsets.

    Spans are sorted by start, then by kind in ``KINDS`` order. Base spans of the same kind are the
    leftmost non-overlapping matches; any other two spans may overlap. Null or empty text has no
    spans. Rows are processed independently, and an existing ``spans`` column is overwritten.
    """
    get_classifier = share(documents.sparkSession, classifier)

    def detect_spans(texts):
        model, spans = get_classifier(), [[]] * len(texts)
        for row, _, candidates in _iter_candidates(texts):
            spans[row] = model.spans(candidates, threshold)
        return [spans]

    return add_columns(
        documents, f"spans {SPANS_SCHEMA}", detect_spans, chunk_bytes=_CHUNK_BYTES
    )


def redact_pii(
    documents: DataFrame, classifier: SpanClassifier, threshold: float = 0.5
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder. Null text stays null, and no rows are dropped.
    """
    get_classifier = share(documents.sparkSession, classifier)

    def redact(texts):
        model = get_classifier()
        has_candidates = np.zeros(len(texts), bool)
        redacted = []
        for row, text, candidates in _iter_candidates(texts):
            has_candidates[row] = True
            redacted.append(_redact_spans(text, model.spans(candidates, threshold)))
        return [
            pc.replace_with_mask(texts, has_candidates, pa.array(redacted, texts.type))
        ]

    return add_columns(documents, "text string", redact, chunk_bytes=_CHUNK_BYTES)


def _iter_candidates(texts: pa.Array) -> Iterator[tuple[int, str, list[Candidate]]]:
    """Yield ``(row index, text, candidates)`` for each text with at least one candidate.

    Texts that match no trigger are never converted to Python strings.
    """
    recognizers_by_row = defaultdict(list)
    for recognizer in RECOGNIZERS:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, recognizer.trigger)
        ).to_pylist():
            recognizers_by_row[row].append(recognizer)
    for row, recognizers in sorted(recognizers_by_row.items()):
        text = texts[row].as_py()
        if candidates := [
            span for recognizer in recognizers for span in recognizer.candidates(text)
        ]:
            yield row, text, candidates


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _collect_by_kind(df: DataFrame) -> dict[str, tuple]:
    """Collect a small DataFrame in deterministic order, grouping its other columns by the first."""
    rows = defaultdict(list)
    for kind, *values in sorted(df.collect()):
        rows[kind].append(values)
    return {kind: tuple(zip(*values)) for kind, values in rows.items()}


def _fit_classifier(features: list[list[str]], targets: np.ndarray) -> SpanClassifier:
    """Fit on soft labels using AdaGrad, with L2 regularisation towards the prior weights."""
    row_ids = np.repeat(np.arange(len(features)), [len(row) for row in features])
    encoded = pa.array(features, pa.list_(pa.string())).flatten().dictionary_encode()
    names = encoded.dictionary.to_pylist()
    columns = encoded.indices.to_numpy()
    is_trainable = np.bincount(columns, minlength=len(names)) >= _MIN_FEATURE_COUNT
    prior = np.array([_PRIOR_WEIGHTS.get(name, 0.0) for name in names])
    weights, squared_grad_sum = prior.copy(), np.ones(len(names))
    for _ in range(_GRADIENT_STEPS):
        errors = targets - sigmoid(np.bincount(row_ids, weights[columns], len(targets)))
        gradient = (
            np.bincount(columns, errors[row_ids], len(names)) * is_trainable
            + prior
            - weights
        )
        squared_grad_sum += gradient**2
        weights += 0.3 * gradient / np.sqrt(squared_grad_sum)
    learned_weights = {
        name: weight for name, weight in zip(names, weights.tolist()) if weight
    }
    return SpanClassifier(_PRIOR_WEIGHTS | learned_weights)
