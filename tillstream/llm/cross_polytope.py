"""Cross-polytope LSH for angular distance (Andoni, Indyk, Laarhoven, Razenshteyn, Schmidt, NIPS 2015).

Each hash rotates a vector with three rounds of random sign flips and a fast Hadamard transform, then returns the
nearest signed axis. A bucket id combines ``depth + 1`` such hashes. The first ``depth`` form its *cell*, the unit of
shuffling. The last is multiprobed: a vector also probes the buckets of its next nearest axes. Those buckets are in the
same cell, so probing improves recall without replicating the vector again.
"""

import math
from typing import NamedTuple

import numpy as np

NUM_AXES = 64
NUM_VERTICES = 2 * NUM_AXES

_TRIAL_PAIRS = 20_000


class CrossPolytopeIndex(NamedTuple):
    tables: int
    depth: int
    probes: int
    seed: int = 0

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return a row of probed buckets per vector, primary bucket first. ``bucket // NUM_VERTICES`` is the cell."""
        cell = np.zeros((len(vectors), 1), np.int64)
        for level in range(self.depth):
            cell = cell * NUM_VERTICES + _nearest_vertices(
                rotate(vectors, (self.seed, table, level)), 1
            )
        return cell * NUM_VERTICES + _nearest_vertices(
            rotate(vectors, (self.seed, table, self.depth)), self.probes
        )


def plan_index(
    num_rows: int, threshold: float, recall: float, cell_rows: int, probes: int
) -> CrossPolytopeIndex:
    """Choose a hash depth for cells of ``cell_rows`` rows and enough tables to reach ``recall`` at ``threshold``.

    A pair's collision probability depends only on its angle, so it is estimated from random pairs.
    """
    depth = max(math.ceil(math.log(max(num_rows, 1) / cell_rows, NUM_VERTICES)), 1)
    vectors, noise = np.random.default_rng(0).normal(size=(2, _TRIAL_PAIRS, NUM_AXES))
    perturbed = threshold * vectors + math.sqrt(1 - threshold**2) * noise
    left = _nearest_vertices(vectors, probes)
    right = _nearest_vertices(perturbed, probes)
    collision_prob = (left[:, 0] == right[:, 0]).mean() ** depth * (
        probes_bucket(left, right) | probes_bucket(right, left)
    ).mean()
    num_tables = (
        math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
        if collision_prob < 1
        else 1
    )
    return CrossPolytopeIndex(num_tables, depth, probes)


def probes_bucket(
    query_buckets: np.ndarray, candidate_buckets: np.ndarray
) -> np.ndarray:
    """Return, for each pair of rows, whether the query probes the candidate's primary bucket."""
    return (query_buckets == candidate_buckets[:, :1]).any(axis=1)


def rotate(vectors: np.ndarray, seed: tuple[int, ...]) -> np.ndarray:
    """Zero-pad the vectors to a power-of-two dimension and apply a pseudo-random rotation."""
    padded_dim = max(1 << (vectors.shape[1] - 1).bit_length(), NUM_AXES)
    rotated = np.zeros((padded_dim, len(vectors)), np.float32)
    rotated[: vectors.shape[1]] = vectors.T
    for signs in np.random.default_rng(seed).choice(
        np.float32([-1, 1]) / math.sqrt(padded_dim), (3, padded_dim, 1)
    ):
        rotated *= signs
        for stage in range(padded_dim.bit_length() - 1):
            halves = rotated.reshape(1 << stage, 2, -1)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return rotated.T


def _nearest_vertices(rotated: np.ndarray, count: int) -> np.ndarray:
    """Return the ``count`` nearest signed axes among the first ``NUM_AXES`` axes, nearest first."""
    magnitudes = np.abs(rotated[:, :NUM_AXES], order="C")
    rows = np.arange(len(rotated))
    vertices = np.empty((len(rotated), count), np.int64)
    for rank in range(count):
        axis = magnitudes.argmax(axis=1)
        vertices[:, rank] = 2 * axis + (rotated[rows, axis] < 0)
        magnitudes[rows, axis] = -1
    return vertices
