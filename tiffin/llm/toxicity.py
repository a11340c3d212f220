"""Toxicity grading by cumulative-link ordinal regression on sparse word features.

A single weight vector maps each document to a latent score, and ordered thresholds divide that scale into grades:
``P(grade >= k) = sigmoid(weights . x - threshold[k])``. Weights are sparse and non-negative, so benign text cannot
offset toxic content, and a long clean document scores like a short one.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tiffin.llm.batches import Ragged, map_texts
from tiffin.llm.features import (
    FEATURES,
    document_frequencies,
    build_binary_features,
    sample_labelled_docs,
    sigmoid,
    words_and_stems,
)

MAX_TRAINING_ROWS = 20_000
# A feature is selected if it is at least this many times more frequent above some threshold than below it.
_MIN_LIFT = 8
_MARKER_LIFT = 50
_MIN_DOC_FREQUENCY = 3
_NUM_STEPS = 400
_LEARNING_RATE = 0.3
_MIN_THRESHOLD_GAP = 1e-3
_L2_PENALTY = 0.01


@dataclass(frozen=True)
class SeverityModel:
    """Ascending ``grades``, the ``thresholds`` between consecutive grades, and shared feature ``weights`` (8 MB)."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    split_flags: int = 1,
    l1_penalty: float = 0.1,
    max_rows: int = MAX_TRAINING_ROWS,
) -> SeverityModel:
    """Train on the integer grades in ``label_col`` (0 is clean), using at most ``max_rows`` labelled documents.

    For binary labels, ``split_flags`` bins the flagged documents into that many equal-frequency grades, by their
    number of distinct words that rarely occur in clean documents. ``l1_penalty`` is the L1 regularisation strength.
    Null labels and ids are ignored, and duplicates count once. With a single grade, every document is assigned that
    grade; with no labels, every document is clean.
    """
    features, targets = sample_labelled_docs(
        docs, labels, label_col, words_and_stems, max_rows
    )
    if split_flags > 1 and targets.any():
        targets = _flags_to_grades(features, targets > 0, split_flags)
    grades, ranks = np.unique(targets, return_inverse=True)
    weights = np.zeros(FEATURES, np.float32)
    if len(grades) < 2:
        return SeverityModel(
            grades if len(grades) else np.zeros(1, int), np.empty(0), weights
        )
    is_selected = np.any(
        [
            _high_lift_mask(features, ranks >= rank, _MIN_LIFT)
            for rank in range(1, len(grades))
        ],
        axis=0,
    )
    feature_ids, offsets = features.where(is_selected[features.values])
    selected_ids = np.flatnonzero(is_selected)
    weights[selected_ids], thresholds = fit_cumulative_link(
        Ragged(np.searchsorted(selected_ids, feature_ids), offsets),
        len(selected_ids),
        ranks,
        l1_penalty,
    )
    return SeverityModel(grades, thresholds, weights)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity`` (expected grade), ``grade`` (median grade) and ``toxicity`` (probability of a grade above 0).

    Scores depend only on the text, which is never truncated. Null and empty texts get the model's minimum severity.
    Ties for ``grade`` resolve to the higher one. Duplicate rows get the same scores. Existing columns with these
    names are overwritten, other columns are preserved, and empty input returns an empty result.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    grades = model.grades
    thresholds = model.thresholds

    def score_batch(texts: pa.Array) -> pa.Array:
        latent = build_binary_features(
            words_and_stems(texts), broadcast_weights.value > 0
        ).totals(broadcast_weights.value)
        prob_at_least = sigmoid(
            latent[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]])
        )
        grade_probs = prob_at_least[:, :-1] - prob_at_least[:, 1:]
        median = grades[(prob_at_least >= 0.5).sum(axis=1) - 1].astype(np.int32)
        fields = [
            grade_probs @ grades,
            median,
            np.minimum(1, grade_probs @ (grades > 0)),
        ]
        return pa.StructArray.from_arrays(fields, ["severity", "grade", "toxicity"])

    scored = docs.withColumn(
        "severity",
        map_texts("text", score_batch, "severity double, grade int, toxicity double"),
    )
    return scored.withColumns(
        {name: col("severity")[name] for name in ("severity", "grade", "toxicity")}
    )


def fit_cumulative_link(
    features: Ragged, num_features: int, ranks: np.ndarray, l1_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximise the penalised likelihood of ``ranks`` (0, 1, ...).

    Runs full-batch Adam, projecting onto non-negative weights and increasing thresholds after each step.
    """
    row_indices = features.owners
    num_levels = ranks.max() + 1
    cumulative_probs = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    parameters = np.concatenate(
        [np.zeros(num_features), np.log(cumulative_probs / (1 - cumulative_probs))]
    )
    weights = parameters[:num_features]
    thresholds = parameters[num_features:]
    momentum = np.zeros_like(parameters)
    variance = np.zeros_like(parameters)
    spacing = _MIN_THRESHOLD_GAP * np.arange(num_levels - 1)
    for step in range(1, _NUM_STEPS + 1):
        latent = np.bincount(row_indices, weights[features.values], len(ranks))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        gap_term = (1 / np.expm1(np.diff(edges)))[ranks]
        grad_lower = sigmoid(edges[ranks] - latent) + gap_term
        grad_upper = -sigmoid(latent - edges[ranks + 1]) - gap_term
        gradient = np.concatenate(
            [
                l1_penalty
                + _L2_PENALTY * weights
                - np.bincount(
                    features.values,
                    (grad_lower + grad_upper)[row_indices],
                    num_features,
                ),
                np.bincount(ranks, grad_lower, num_levels)[1:]
                + np.bincount(ranks, grad_upper, num_levels)[:-1],
            ]
        )
        momentum += 0.1 * (gradient - momentum)
        variance += 0.05 * (gradient**2 - variance)
        direction = (
            momentum / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.95**step)) + 1e-8)
        )
        parameters -= _LEARNING_RATE * (1 - step / _NUM_STEPS) * direction
        weights[:] = np.maximum(weights, 0)
        thresholds[:] = np.maximum.accumulate(thresholds - spacing) + spacing
    return weights, thresholds


def _high_lift_mask(
    features: Ragged, is_positive: np.ndarray, min_lift: float
) -> np.ndarray:
    """Return a mask of the features at least ``min_lift`` times more frequent in positive rows than in the rest."""
    pos_counts = document_frequencies(features, is_positive)
    neg_counts = document_frequencies(features, ~is_positive)
    return (pos_counts >= _MIN_DOC_FREQUENCY) & (
        pos_counts * float((~is_positive).sum())
        >= neg_counts * float(min_lift * is_positive.sum())
    )


def _flags_to_grades(
    features: Ragged, is_flagged: np.ndarray, num_grades: int
) -> np.ndarray:
    """Bin flagged documents into ``num_grades`` quantiles by their count of high-lift marker words.

    A marker must occur in many flagged documents, which excludes words specific to one cluster of near-duplicates.
    """
    is_frequent = document_frequencies(features, is_flagged) >= np.sqrt(
        is_flagged.sum()
    )
    marker_counts = features.where(
        (_high_lift_mask(features, is_flagged, _MARKER_LIFT) & is_frequent)[
            features.values
        ]
    ).lengths
    bin_edges = np.quantile(
        marker_counts[is_flagged], np.arange(1, num_grades) / num_grades
    )
    return np.where(is_flagged, 1 + np.searchsorted(bin_edges, marker_counts), 0)
