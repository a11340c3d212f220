"""Gradient-boosted trees that are fitted to counts of feature patterns and applied as a Spark expression.

Spark aggregates any number of examples into one row per distinct pattern, with its positive and negative counts.
Fitting to those rows gives the same trees as fitting to the examples. As ``CASE`` expressions, the trees can
score array elements in place, unlike a model that needs one row per example.

Each training step needs only sums over the patterns, so the patterns can be partitioned into blocks that stay on
the executors. Only their histograms by tree node and feature value are collected on the driver.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark import RDD
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from tiffin.llm.features import sigmoid

NUM_TREES = 24
MAX_DEPTH = 4
LEARNING_RATE = 0.4

_L2_PENALTY = 0.1
_MIN_GAIN = 1e-3
_MAX_LEAF_VALUE = 4.0
_MIN_STEP = 1e-12

# Tuples of arrays with one entry per pattern, either local or distributed across the executors.
Blocks = list[tuple] | RDD


@dataclass(frozen=True)
class Split:
    """An internal tree node: ``low`` applies where the feature is at most ``limit``. Leaves are plain floats."""

    feature: str
    limit: float
    low: "Split | float"
    high: "Split | float"


def fit_trees(
    features: dict[str, np.ndarray],
    positives: np.ndarray,
    negatives: np.ndarray,
    trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    learning_rate: float = LEARNING_RATE,
) -> list[Split | float]:
    """Fit trees by Newton boosting on the logistic loss; their sum is the log-odds of the positive class."""
    return fit_trees_on_blocks(
        [(features, positives, negatives)], trees, max_depth, learning_rate
    )


def fit_trees_on_blocks(
    blocks: Blocks,
    trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    learning_rate: float = LEARNING_RATE,
) -> list[Split | float]:
    """Like ``fit_trees``, for blocks of (features, positives, negatives). Takes one pass per level of each tree."""
    fitted = []
    for _ in range(trees):
        fitted += _grow_tree(blocks, fitted, [()], max_depth, learning_rate)
    return fitted


def predict(trees: list[Split | float], features: dict[str, np.ndarray]) -> np.ndarray:
    """Return the sum of the tree outputs for arrays of features."""

    def evaluate(node: Split | float):
        if isinstance(node, float):
            return node
        return np.where(
            features[node.feature] <= node.limit,
            evaluate(node.low),
            evaluate(node.high),
        )

    return sum(map(evaluate, trees), np.zeros(len(next(iter(features.values())))))


def trees_to_column(trees: list[Split | float], features: Column) -> Column:
    """Build a column expression that sums the tree outputs for a struct of features."""

    def to_column(node: Split | float) -> Column:
        if isinstance(node, float):
            return lit(node)
        return when(
            features[node.feature] <= node.limit, to_column(node.low)
        ).otherwise(to_column(node.high))

    return sum(map(to_column, trees), lit(0.0))


def calibrate(
    margins: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling and return the slope and intercept that map held-out margins to log-odds.

    A weak prior regularizes them towards 1 and 0, which keeps the fit stable on few or perfectly separated examples.
    """
    return calibrate_on_blocks([(margins, positives, negatives)])


def calibrate_on_blocks(blocks: Blocks) -> tuple[float, float]:
    """Like ``calibrate``, for blocks of (margins, positives, negatives). Takes one pass per Newton step."""
    extremes = _aggregate_blocks(
        blocks,
        lambda margins, *_: [margins.min(), margins.max()] if len(margins) else [],
    )
    params = prior = np.array([1.0, 0.0])
    for _ in range(100):
        derivatives = _aggregate_blocks(
            blocks, partial(_calibration_derivatives, params)
        )
        step = np.linalg.solve(
            derivatives[1:] + np.eye(2), derivatives[0] + params - prior
        )
        params = params - step / np.abs(step[0] * np.array(extremes) + step[1]).max(
            initial=1.0
        )
        if np.abs(step).max() < _MIN_STEP:
            break
    return float(params[0]), float(params[1])


def _aggregate_blocks(
    blocks: Blocks, map_fn: Callable, reduce_fn: Callable = operator.add
):
    if isinstance(blocks, RDD):
        return blocks.map(lambda block: map_fn(*block)).reduce(reduce_fn)
    return reduce(reduce_fn, (map_fn(*block) for block in blocks))


def _calibration_derivatives(
    line: np.ndarray, margins: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> np.ndarray:
    """Return the logistic loss gradient with respect to slope and intercept, stacked on the 2x2 Hessian."""
    design = np.column_stack([margins, np.ones_like(margins)])
    totals = positives + negatives
    probs = sigmoid(design @ line)
    gradient = design.T @ (totals * probs - positives)
    return np.vstack([gradient, (design.T * (totals * probs * (1 - probs))) @ design])


def _grow_tree(
    blocks: Blocks,
    fitted: list,
    paths: list[tuple],
    max_depth: int,
    learning_rate: float,
) -> list[Split | float]:
    """Grow the next tree's nodes at the ends of ``paths``, each a sequence of (feature, threshold, is_low) steps."""
    if not paths:
        return []
    compute_stats = partial(_compute_node_stats, fitted, paths, max_depth > 0)
    node_stats = _aggregate_blocks(
        blocks,
        compute_stats,
        lambda left, right: list(map(_merge_node_stats, left, right)),
    )
    splits = [_find_best_split(*stats) for stats in node_stats]
    child_paths = [
        (*path, (*split, is_low))
        for path, split in zip(paths, splits)
        if split
        for is_low in (True, False)
    ]
    children = iter(
        _grow_tree(blocks, fitted, child_paths, max_depth - 1, learning_rate)
    )
    leaves = (
        float(
            learning_rate
            * np.clip(
                residual / (hessian + _L2_PENALTY), -_MAX_LEAF_VALUE, _MAX_LEAF_VALUE
            )
        )
        for residual, hessian, _ in node_stats
    )
    return [
        Split(*split, next(children), next(children)) if split else leaf
        for split, leaf in zip(splits, leaves)
    ]


def _compute_node_stats(
    fitted: list,
    paths: list[tuple],
    may_split: bool,
    features: dict,
    positives: np.ndarray,
    negatives: np.ndarray,
) -> list[tuple]:
    """Sum a block's residuals (negative gradients) and Hessians per node, in total and as per-feature histograms."""
    probs = sigmoid(predict(fitted, features))
    totals = positives + negatives
    residuals = positives - totals * probs
    hessians = totals * probs * (1 - probs)
    node_stats = []
    for path in paths:
        rows = np.arange(len(positives))
        for name, threshold, is_low in path:
            rows = rows[(features[name][rows] <= threshold) == is_low]
        row_stats = residuals[rows], hessians[rows]
        histograms = {
            name: _build_histogram(column[rows], *row_stats)
            for name, column in features.items()
            if may_split
        }
        node_stats.append((*map(np.sum, row_stats), histograms))
    return node_stats


def _merge_node_stats(one: tuple, other: tuple) -> tuple:
    histograms = {
        name: _build_histogram(*map(np.concatenate, zip(hist, other[2][name])))
        for name, hist in one[2].items()
    }
    return one[0] + other[0], one[1] + other[1], histograms


def _build_histogram(
    values: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, ...]:
    bin_values, bin_indices = np.unique(values, return_inverse=True)
    return (
        bin_values,
        np.bincount(bin_indices, residuals),
        np.bincount(bin_indices, hessians),
    )


def _find_best_split(
    residual: float, hessian: float, histograms: dict
) -> tuple[str, float] | None:
    best_gain = residual**2 / (hessian + _L2_PENALTY) + _MIN_GAIN
    best_split = None
    for name, (bin_values, *bin_sums) in histograms.items():
        low_residual, low_hessian = (np.cumsum(sums)[:-1] for sums in bin_sums)
        gains = low_residual**2 / (low_hessian + _L2_PENALTY) + (
            residual - low_residual
        ) ** 2 / (hessian - low_hessian + _L2_PENALTY)
        if gains.max(initial=0) > best_gain:
            best_gain = gains.max()
            best_split = (name, float(bin_values[gains.argmax() :][:2].mean()))
    return best_split
