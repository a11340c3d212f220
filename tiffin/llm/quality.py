"""A document quality classifier: a support vector machine over naive Bayes features (NBSVM).

Each n-gram indicator is scaled by its log-count ratio between good and bad documents. Word features and word-shape
features are L2-normalised separately, so the word features of a long text cannot dominate its style features. A
linear hinge-loss model is fitted to these vectors by dual coordinate descent.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from tiffin.llm.batches import Ragged, map_texts
from tiffin.llm.features import (
    FEATURES,
    document_frequencies,
    build_binary_features,
    sample_labelled_docs,
    sigmoid,
    style_ngrams,
)

MAX_TRAINING_ROWS = 12_000
_MIN_DOC_FREQUENCY = 3
_MAX_EPOCHS = 40
_TOLERANCE = 0.05
# A document on the margin gets a score of 0.95 or 0.05.
_SCORE_SLOPE = 3.0
_EPSILON = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios and SVM weights of the hashed features. Takes 16 MB regardless of the training data."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession) -> Column:
        """Return a column that scores the full ``text`` from 0 to 1; 0.5 is the decision boundary."""
        broadcast_params = spark.sparkContext.broadcast(
            (self.ratios**2, self.ratios * self.weights)
        )
        bias = self.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            squared_ratios, scaled_weights = broadcast_params.value
            features = build_binary_features(style_ngrams(texts), squared_ratios > 0)
            margins = bias
            is_word = features.values < len(squared_ratios) // 2
            for group in (features.where(is_word), features.where(~is_word)):
                margins += group.totals(scaled_weights) / np.maximum(
                    np.sqrt(group.totals(squared_ratios)), _EPSILON
                )
            return pa.array(sigmoid(_SCORE_SLOPE * margins))

        return map_texts("text", score_batch, "double")


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    cost: float = 1.0,
    max_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Train a quality model on at most ``max_rows`` labelled documents; ``label_col`` is 1 for good and 0 for bad.

    ``cost`` is the SVM's C parameter, which trades hinge loss against regularisation. Null labels and ids are
    ignored, and duplicates count once. With a single class, every document is assigned that class; with no labels,
    every score is 0.5.
    """
    features, targets = sample_labelled_docs(
        docs, labels, label_col, style_ngrams, max_rows
    )
    ratios = log_count_ratios(features, targets > 0)
    weights, bias = dual_coordinate_descent(
        features, ratios, np.where(targets > 0, 1.0, -1.0), cost
    )
    return QualityModel(ratios, weights, bias)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column that depends only on the text. Null and empty texts are scored by the model's bias.

    Texts are never truncated, and duplicate rows get the same score. An existing ``score`` is overwritten, other
    columns are preserved, and empty input returns an empty result.
    """
    return docs.withColumn("score", model.score(docs.sparkSession))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` whose ``score_quality`` score is greater than or equal to ``min_score``."""
    return docs.where(model.score(docs.sparkSession) >= min_score)


def log_count_ratios(features: Ragged, is_good: np.ndarray) -> np.ndarray:
    """Return each feature's log-likelihood ratio between good and bad documents, or 0 for rare features.

    Smoothing pseudo-counts are proportional to class size. Equal pseudo-counts would bias every rare feature
    towards the minority class.
    """
    ratios = np.zeros(FEATURES, np.float32)
    good_counts = document_frequencies(features, is_good)
    bad_counts = document_frequencies(features, ~is_good)
    frequent = np.flatnonzero(good_counts + bad_counts >= _MIN_DOC_FREQUENCY)
    if minority_size := min(is_good.sum(), (~is_good).sum()):
        ratios[frequent] = np.log(
            (good_counts[frequent] / is_good.sum() + 1 / minority_size)
            / (bad_counts[frequent] / (~is_good).sum() + 1 / minority_size)
        )
    return ratios


def dual_coordinate_descent(
    features: Ragged, scales: np.ndarray, signs: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise ``|w|^2 / 2 + cost * hinge loss`` over the scaled, normalised rows.

    Each step solves the dual problem exactly for one row's Lagrange multiplier. The bias is the weight of a
    constant feature equal to 1.
    """
    rows = list(features.rows())
    split_points = [int(np.searchsorted(row, len(scales) // 2)) for row in rows]
    weights = np.zeros(len(scales), np.float32)
    bias = 0.0
    alphas = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    all_indices = range(len(rows))
    active_set = all_indices
    for _ in range(_MAX_EPOCHS):
        max_violation, near_margin = 0.0, []
        for i in rng.permutation(active_set).tolist():
            row, sign = rows[i].astype(np.intp), float(signs[i])
            values = scales[row]
            for group in (values[: split_points[i]], values[split_points[i] :]):
                group /= max(float(group @ group) ** 0.5, _EPSILON)
            gradient = sign * (float(weights[row] @ values) + bias) - 1
            new_alpha = min(
                max(alphas[i] - gradient / (float(values @ values) + 1), 0), cost
            )
            if step := (new_alpha - alphas[i]) * sign:
                weights[row] += step * values
                bias, alphas[i], max_violation = (
                    bias + step,
                    new_alpha,
                    max(max_violation, abs(gradient)),
                )
            if new_alpha or gradient < 4 * _TOLERANCE:
                near_margin.append(i)
        if max_violation < _TOLERANCE and active_set is all_indices:
            break
        # Shrinking heuristic: skip rows well outside the margin until the active set converges, then recheck them.
        active_set = all_indices if max_violation < _TOLERANCE else near_margin
    return weights, bias
