"""Shallow regression trees over binned features, used as base learners for gradient boosting with logistic loss."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# L2 regularisation added to each leaf's Hessian sum, shrinking leaves with few samples towards zero.
_RIDGE = 5.0


class Split(NamedTuple):
    """Internal tree node. Samples whose ``feature`` bin is at most ``last_left`` go left. Leaves are plain floats."""

    feature: int
    last_left: int
    left: Split | float
    right: Split | float


def bin_edges(features: np.ndarray, n_bins: int) -> list[np.ndarray]:
    """Return up to ``n_bins - 1`` edges per row of ``features``, midway between each quantile and the next value."""
    edges = []
    for values in np.sort(features, axis=1):
        distinct = np.unique(values)
        quantiles = (
            values[np.arange(1, n_bins) * len(values) // n_bins]
            if len(values)
            else values
        )
        lower_idx = np.flatnonzero(np.isin(distinct[:-1], quantiles))
        edges.append((distinct[lower_idx] + distinct[lower_idx + 1]) / 2)
    return edges


def assign_bins(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Return each value's bin index, which is the number of its feature's bin edges below it."""
    return np.array(
        [
            np.searchsorted(feature_edges, values)
            for values, feature_edges in zip(features, edges)
        ]
    )


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1, smoothed to be finite for single-class input and zero for empty input."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def residuals(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the Hessian of the logistic loss."""
    predicted = probability(log_odds)
    return labels - predicted, predicted * (1 - predicted)


def grow_tree(
    bins: np.ndarray,
    residual: np.ndarray,
    hessian: np.ndarray,
    depth: int,
    min_gain: float,
) -> Split | float:
    """Greedily fit a tree with Newton-step leaves. ``bins`` has one row per feature; split gain must exceed ``min_gain``."""
    residual_sum = residual.sum()
    hessian_sum = hessian.sum()
    best_split = None
    best_gain = residual_sum**2 / (hessian_sum + _RIDGE) + min_gain
    for feature, values in enumerate(bins if depth and len(residual) else ()):
        left_residual = np.bincount(values, residual).cumsum()
        left_hessian = np.bincount(values, hessian).cumsum()
        gains = left_residual**2 / (left_hessian + _RIDGE) + (
            residual_sum - left_residual
        ) ** 2 / (hessian_sum - left_hessian + _RIDGE)
        if gains.max() > best_gain:
            best_split = (feature, int(gains.argmax()))
            best_gain = gains.max()
    if best_split is None:
        return float(residual_sum / (hessian_sum + _RIDGE))
    left_mask = bins[best_split[0]] <= best_split[1]
    masks = (left_mask, ~left_mask)
    return Split(
        *best_split,
        *(
            grow_tree(bins[:, mask], residual[mask], hessian[mask], depth - 1, min_gain)
            for mask in masks
        ),
    )


def grow_interaction_tree(
    residual: np.ndarray, hessian: np.ndarray, min_gain: float
) -> Split | float:
    """Fit the best tree with one threshold for each of two features, given 2D residual and Hessian histograms.

    The thresholds are chosen jointly because, for a pure interaction, neither split has any gain on its own.
    """

    def sum_quadrants(histogram: np.ndarray) -> np.ndarray:
        top_left = histogram.cumsum(axis=0).cumsum(axis=1)
        top, left = top_left[:, -1:], top_left[-1:]
        return np.array(
            [
                top_left,
                top - top_left,
                left - top_left,
                top_left[-1, -1] - top - left + top_left,
            ]
        )

    residual_sums = sum_quadrants(residual)
    leaf_values = residual_sums / (sum_quadrants(hessian) + _RIDGE)
    gains = (residual_sums * leaf_values).sum(axis=0)
    row, column = divmod(int(gains.argmax()), gains.shape[1])
    if gains[row, column] <= gains[-1, -1] + 3 * min_gain:
        return float(leaf_values[0, -1, -1])
    leaves = leaf_values[:, row, column].tolist()
    return Split(0, row, Split(1, column, *leaves[:2]), Split(1, column, *leaves[2:]))


def predict(tree: Split | float, bins: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(bins.shape[1], tree)
    return np.where(
        bins[tree.feature] <= tree.last_left,
        predict(tree.left, bins),
        predict(tree.right, bins),
    )
