"""Detect and redact PII using weak supervision, without labelled examples.

Regex, gazetteer and context labelers vote on candidate spans. Expectation-maximisation estimates
each labeler's accuracy from their agreements and conflicts, producing a soft label per candidate.
A logistic regression classifier trained on those labels makes the final prediction (Ratner et al.,
"Data Programming", 2016).

All text processing uses Spark SQL expressions. Fitting counts the corpus's candidates by their
pattern of votes and features. Each PII kind has at most ten labelers, so there are at most 2^15
patterns per kind regardless of corpus size, and both models are fitted to those counts on the
driver. Inference is a single projection.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.pii_labelers import (
    KINDS,
    LABELERS,
    SPAN_FEATURES,
    extract_candidate_spans,
    apply_labelers,
    traits,
)
from tickloom.llm.spans import sort_spans, replace_spans, with_covered_offsets

_VOTES = np.array([labeler.vote for labeler in LABELERS], float)
_PRIOR_ACCURACIES = np.array([labeler.belief for labeler in LABELERS])
_EM_PASSES, _NEWTON_PASSES = 100, 25
# Before training, a candidate's weighted votes must outweigh this bias for it to be accepted.
_INITIAL_BIAS = -0.5
_L2_PENALTY = 1e-3


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic regression classifier for PII spans, with estimated accuracies by labeler name.

    ``kind_weights`` has one row per PII kind: the bias, followed by one weight per span feature.
    """

    reliabilities: dict[str, float]
    vote_weights: np.ndarray
    kind_weights: np.ndarray

    def probability(self, span: Column) -> Column:
        """Return the probability that a candidate span is PII."""
        weights_by_kind = {
            kind: F.lit([*weights, *self.vote_weights.tolist()])
            for kind, weights in zip(KINDS, self.kind_weights.tolist())
        }
        weights = F.create_map(
            *(x for kind in KINDS for x in (F.lit(kind), weights_by_kind[kind]))
        )
        features = F.concat(F.array(F.lit(True)), traits(span), apply_labelers(span))
        terms = F.zip_with(
            weights[span.kind], features, lambda w, x: w * x.cast("double")
        )
        return 1 / (1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)))


def fit_span_classifier(
    docs: DataFrame, *, text: str = "text", belief_share: float = 0.5
) -> SpanClassifier:
    """Fit a classifier on the candidate spans of all texts.

    ``belief_share`` is the weight of a labeler's prior accuracy relative to its observed accuracy.
    It is a fraction rather than a pseudo-count, so replicating the corpus does not change the
    model. A labeler that never votes, for example on an empty table, keeps its prior accuracy.
    """
    candidates = F.transform(
        extract_candidate_spans(F.col(text)),
        lambda span: F.struct(
            span.kind.alias("kind"),
            apply_labelers(span).alias("fired"),
            traits(span).alias("traits"),
        ),
    )
    patterns_df = (
        docs.select(F.inline(candidates)).groupBy("kind", "fired", "traits").count()
    )
    rows = sorted(patterns_df.collect())
    fired = np.array([row.fired for row in rows], float).reshape(-1, len(LABELERS))
    counts = np.array([row["count"] for row in rows], float)
    accuracies, soft_labels = estimate_reliabilities(
        fired * _VOTES, counts, _PRIOR_ACCURACIES, belief_share
    )

    kind_indices = np.array([KINDS.index(row.kind) for row in rows], int)
    kind_features = np.zeros((len(rows), len(KINDS), 1 + len(SPAN_FEATURES)))
    for features, kind_index, row in zip(kind_features, kind_indices, rows):
        features[kind_index] = [1, *row.traits]
    initial_kind_weights = np.zeros(kind_features.shape[1:])
    initial_kind_weights[:, 0] = _INITIAL_BIAS
    weights = _fit_logistic_regression(
        np.hstack([fired, kind_features.reshape(len(rows), initial_kind_weights.size)]),
        soft_labels,
        counts / np.bincount(kind_indices, counts)[kind_indices],
        np.concatenate([_VOTES * _log_odds(accuracies), initial_kind_weights.ravel()]),
    )
    return SpanClassifier(
        {
            labeler.name: float(accuracy)
            for labeler, accuracy in zip(LABELERS, accuracies)
        },
        weights[: len(LABELERS)],
        weights[len(LABELERS) :].reshape(initial_kind_weights.shape),
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray, belief_share: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each pattern's probability of being PII using EM.

    ``votes`` has one row per pattern, with values -1, 0 (abstain) or 1. Patterns with no positive
    vote get probability 0.
    """
    vote_counts = counts @ np.abs(votes)
    accuracies = priors
    for _ in range(_EM_PASSES):
        soft_labels = _sigmoid(votes @ _log_odds(accuracies))
        correct = (counts * soft_labels) @ (votes > 0) + (
            counts * (1 - soft_labels)
        ) @ (votes < 0)
        observed = np.divide(
            correct, vote_counts, out=priors.copy(), where=vote_counts > 0
        )
        accuracies = (belief_share * priors + (1 - belief_share) * observed).clip(
            0.5, 0.999
        )
    return accuracies, soft_labels * (votes > 0).any(axis=1)


def detect_pii(
    docs: DataFrame, model: SpanClassifier, *, text: str = "text"
) -> DataFrame:
    """Add a ``spans`` array column with the PII detected in each text.

    Each span has ``kind``, ``start``, ``end``, ``certain`` and ``probability``. Offsets are in code
    points, ``end`` is exclusive, and spans are sorted by position. Spans matching a strict format
    are ``certain`` and always included, even if they overlap. Other spans are included if their
    probability exceeds 0.5 and they are not contained in another span. A null or empty text has no
    spans.
    """
    return docs.withColumn("spans", _detect_pii_spans(F.col(text), model))


def redact(docs: DataFrame, model: SpanClassifier, *, text: str = "text") -> DataFrame:
    """Replace each span found by :func:`detect_pii` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged into one replacement. All other text and nulls are preserved.
    """
    spans = _detect_pii_spans(F.col(text), model)
    return docs.withColumn(text, replace_spans(F.col(text), spans, _placeholder))


def _placeholder(span: Column) -> Column:
    return F.concat(F.lit("<"), F.upper(span.kind), F.lit(">"))


def _detect_pii_spans(text: Column, model: SpanClassifier) -> Column:
    scored_spans = F.transform(
        extract_candidate_spans(text),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "certain")),
            model.probability(span).alias("probability"),
        ),
    )
    accepted_spans = F.filter(
        scored_spans, lambda span: span.certain | (span.probability > 0.5)
    )
    return with_covered_offsets(
        sort_spans(accepted_spans),
        lambda spans, covered_offset: F.filter(
            spans, lambda span, i: span.certain | (span.end > covered_offset(i))
        ),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression on soft labels using damped Newton steps.

    The L2 penalty shrinks the weights towards ``initial_weights``.
    """
    weights = initial_weights
    for _ in range(_NEWTON_PASSES):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (
            sample_weights * (predicted - labels)
        ) + _L2_PENALTY * (weights - initial_weights)
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features
        step = np.linalg.solve(
            hessian + _L2_PENALTY * np.eye(len(initial_weights)), gradient
        )
        weights = weights - step / max(1, np.abs(step).max())
    return weights
