"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, KDD 2013).

The log odds are a sum of lookup-table terms: one per feature and one per selected feature pair. Cyclic boosting fits
a shallow tree to each term in turn, using only that term's bins, so each term is interpretable on its own.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np

from tillstream.llm import trees

_FEATURE_BINS, _PAIR_BINS = 256, 32
_TREE_DEPTH = 2
_LEARNING_RATE = 0.1
_MIN_GAIN = 1.0


class Term(NamedTuple):
    """A lookup table of log odds, with one axis for each of its one or two features."""

    features: tuple[int, ...]
    edges: list[np.ndarray]
    table: np.ndarray

    def cells(self, features: np.ndarray) -> np.ndarray:
        return np.ravel_multi_index(
            trees.assign_bins(features[list(self.features)], self.edges),
            self.table.shape,
        )


class AdditiveModel(NamedTuple):
    intercept: float
    terms: list[Term]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict log odds from ``features`` of shape (n_features, n_samples)."""
        contributions = (
            term.table.ravel()[term.cells(features)] for term in self.terms
        )
        return sum(contributions, np.full(features.shape[1], self.intercept))


def fit(
    features: np.ndarray, labels: np.ndarray, num_rounds: int, num_pairs: int
) -> AdditiveModel:
    """Boost the main effects, then the ``num_pairs`` interactions for which a single tree best fits the residuals."""
    model = AdditiveModel(trees.prior_log_odds(labels), [])
    main_edges = trees.bin_edges(features, _FEATURE_BINS)
    pair_edges = trees.bin_edges(features, _PAIR_BINS)
    model = _boost(
        model,
        [_init_term((index,), main_edges) for index in range(len(features))],
        features,
        labels,
        num_rounds,
    )

    residual, hessian = trees.residuals(labels, model.log_odds(features))

    def score_interaction(term: Term) -> float:
        cell_indices = term.cells(features)
        return (
            _fit_term_tree(term, cell_indices, residual, hessian, min_gain=0.0)[
                cell_indices
            ]
            * residual
        ).sum()

    candidates = [
        _init_term(pair, pair_edges) for pair in combinations(range(len(features)), 2)
    ]
    return _boost(
        model,
        sorted(candidates, key=score_interaction, reverse=True)[:num_pairs],
        features,
        labels,
        num_rounds,
    )


def _init_term(feature_indices: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = [edges[index] for index in feature_indices]
    return Term(
        feature_indices,
        term_edges,
        np.zeros([len(feature_edges) + 1 for feature_edges in term_edges]),
    )


def _fit_term_tree(
    term: Term,
    cell_indices: np.ndarray,
    residual: np.ndarray,
    hessian: np.ndarray,
    min_gain: float,
):
    """Fit one tree and return its prediction for each cell of the term's lookup table."""
    grid = np.indices(term.table.shape).reshape(term.table.ndim, -1)
    histograms = (
        np.bincount(cell_indices, values, term.table.size).reshape(term.table.shape)
        for values in (residual, hessian)
    )
    if len(term.features) == 2:
        return trees.predict(trees.grow_interaction_tree(*histograms, min_gain), grid)
    return trees.predict(
        trees.grow_tree(grid, *histograms, _TREE_DEPTH, min_gain), grid
    )


def _boost(
    model: AdditiveModel,
    terms: list[Term],
    features: np.ndarray,
    labels: np.ndarray,
    num_rounds: int,
):
    log_odds = model.log_odds(features)
    terms_with_cells = [(term, term.cells(features)) for term in terms]
    for _ in range(num_rounds):
        for term, cell_indices in terms_with_cells:
            update = _LEARNING_RATE * _fit_term_tree(
                term, cell_indices, *trees.residuals(labels, log_odds), _MIN_GAIN
            )
            term.table[...] += update.reshape(term.table.shape)
            log_odds += update[cell_indices]
    return AdditiveModel(model.intercept, model.terms + terms)
