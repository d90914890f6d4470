"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, ICML 2001).

Items have named binary features. Computation is vectorized across chains: each step of a recurrence processes the
same position in all of them.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillstream.llm.arrays import lengths_to_offsets, segment_positions

Chain = Sequence[Sequence[str]]

_STEP_SIZE = 0.2
_MOMENTUM = 0.9
_SCALE_MEMORY = 0.95


class ChainModel(NamedTuple):
    """CRF parameters. ``weights[numbers[name]]`` scores label 1; ``transitions[a, b]`` scores ``b`` after ``a``."""

    numbers: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray


class _ChainBatch:
    """A batch of chains flattened into one sequence. Features missing from ``feature_ids`` are ignored."""

    def __init__(self, chains: Sequence[Chain], feature_ids: dict[str, int]):
        items = [
            [feature_ids[name] for name in item if name in feature_ids]
            for chain in chains
            for item in chain
        ]
        self.size = len(items)
        self.feature = np.array(
            [feature_id for item in items for feature_id in item], np.int64
        )
        self.item = np.repeat(
            np.arange(self.size), np.array([len(item) for item in items], np.int64)
        )
        _, position = segment_positions(
            np.array([len(chain) for chain in chains], np.int64)
        )
        self.following = np.flatnonzero(position)
        self.steps = np.split(
            np.argsort(position, kind="stable"),
            lengths_to_offsets(np.bincount(position))[1:-1],
        )[1:]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.zeros(self.size),
                np.bincount(self.item, weights[self.feature], self.size),
            ]
        )

    def marginals(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's probability of label 1 and the expected transition counts, using forward-backward."""
        scores = self.scores(weights)
        forward, backward = scores.copy(), scores.copy()
        for indices in self.steps:
            forward[indices] += np.logaddexp.reduce(
                forward[indices - 1, :, None] + transitions, axis=1
            )
        for indices in reversed(self.steps):
            backward[indices - 1] += np.logaddexp.reduce(
                backward[indices, None, :] + transitions, axis=2
            )
        pair_scores = (
            forward[self.following - 1, :, None]
            + transitions
            + backward[self.following, None, :]
        )
        return _softmax(forward + backward - scores)[:, 1], _softmax(
            pair_scores.reshape(-1, 4)
        ).sum(axis=0)


def fit(
    chains: Sequence[Chain], labels: Sequence[Sequence[bool]], steps: int, ridge: float
) -> ChainModel:
    """Maximize the L2-regularized conditional log-likelihood by gradient ascent with momentum and RMS scaling."""
    names = sorted({name for chain in chains for item in chain for name in item})
    feature_ids = {name: feature_id for feature_id, name in enumerate(names)}
    batch = _ChainBatch(chains, feature_ids)
    targets = np.array([label for chain in labels for label in chain], np.int64)
    observed_transitions = np.bincount(
        2 * targets[batch.following - 1] + targets[batch.following], minlength=4
    )

    parameters, velocity, second_moment = np.zeros((3, len(names) + 4))
    weights = parameters[:-4]
    transitions = parameters[-4:].reshape(2, 2)
    for step in range(steps):
        probabilities, expected_transitions = batch.marginals(weights, transitions)
        feature_gradient = np.bincount(
            batch.feature, (targets - probabilities)[batch.item], len(names)
        )
        gradient = (
            np.concatenate(
                [feature_gradient, observed_transitions - expected_transitions]
            )
            - ridge * parameters
        )
        velocity += (1 - _MOMENTUM) * (gradient - velocity)
        second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
        parameters += (
            _STEP_SIZE
            * (1 - step / steps) ** 0.5
            * velocity
            / (np.sqrt(second_moment) + 1e-9)
        )
    return ChainModel(feature_ids, weights.copy(), transitions.copy())


def viterbi(model: ChainModel, chains: Sequence[Chain]) -> list[np.ndarray]:
    """Return the most probable label sequence for each chain. Ties resolve to label 0."""
    batch = _ChainBatch(chains, model.numbers)
    best_scores = batch.scores(model.weights)
    backpointers = np.zeros((batch.size, 2), np.int64)
    for indices in batch.steps:
        path_scores = best_scores[indices - 1, :, None] + model.transitions
        backpointers[indices] = path_scores.argmax(axis=1)
        best_scores[indices] += path_scores.max(axis=1)
    labels = best_scores.argmax(axis=1)
    for indices in reversed(batch.steps):
        labels[indices - 1] = backpointers[indices, labels[indices]]
    return np.split(
        labels.astype(bool), lengths_to_offsets([len(chain) for chain in chains])[1:]
    )[:-1]


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
