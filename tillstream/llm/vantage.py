"""Exact search for all pairs of 64-bit fingerprints within a Hamming distance, using vantage-point trees.

Each tree node partitions fingerprints by their distance to a vantage point. By the triangle inequality, two
fingerprints within ``radius`` of each other differ by at most ``radius`` in that distance. Extending the inner branch
``radius`` past the boundary (``_VantageSplit.reach``) therefore keeps every close pair within one branch, so branches
are never compared with each other. The top levels of a tree partition the fingerprints into overlapping shards, and
each shard's subtree is built within a task.

The overlap replicates rows. A single tree over all bits at distance 3 replicates 29% of the rows at every level. But a
pair within 3 bits is within 1 bit in one half of the fingerprint, so each half gets its own tree, which replicates only
14%. With 10,000 shards, that is 17 copies of each fingerprint instead of 200.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least

from tillstream.llm.components import find_local_roots
from tillstream.llm.frames import hash_sample, checkpoint_to_scratch
from tillstream.llm.tiles import group_into_tiles
from tillstream.session import get_shuffle_partitions

MAX_SHARD_ROWS = 1 << 17

_HALF_MASKS = (0x00000000FFFFFFFF, 0xFFFFFFFF00000000)
_LEAF_ROWS = 256
_VANTAGE_TRIALS = 4
# If both branches exceeded this fraction of the rows, they would contain more pairs than their parent.
_MAX_BRANCH_SHARE = 0.7
# The partition trees are fitted on a sample, which affects only shard balance.
_SAMPLE_ROWS_PER_SHARD = 16
_MAX_SAMPLE_ROWS = 1 << 18

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


class _VantageSplit(NamedTuple):
    vantage: np.uint64
    mask: np.uint64
    boundary: int
    reach: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distance = np.bitwise_count((points ^ self.vantage) & self.mask)
        return distance <= self.boundary + self.reach, distance > self.boundary


class _Node(NamedTuple):
    """Internal node of a partition tree. Leaves are shard ids."""

    cut: _VantageSplit
    children: list[_Node | int]


def find_close_pairs(
    nodes: DataFrame, max_distance: int, max_shard_rows: int = MAX_SHARD_ROWS
) -> DataFrame:
    """Given distinct fingerprints in ``node``, return each pair within ``max_distance`` once, as ``node`` < ``other``."""

    def concat_pairs(_: int, pairs: PairBatches) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.concatenate(side) for side in zip(*pairs))

    pairs_df = _search(nodes, max_distance, max_shard_rows, concat_pairs)
    return pairs_df.select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    ).distinct()


def find_spanning_links(
    nodes: DataFrame, max_distance: int, max_shard_rows: int = MAX_SHARD_ROWS
) -> DataFrame:
    """Return edges that form the same connected components as ``find_close_pairs``, at most one per shard row."""

    def link_to_roots(
        n_nodes: int, pairs: PairBatches
    ) -> tuple[np.ndarray, np.ndarray]:
        roots = find_local_roots(n_nodes, pairs)
        non_root_idx = np.flatnonzero(roots != np.arange(n_nodes))
        return non_root_idx, roots[non_root_idx]

    return _search(nodes, max_distance, max_shard_rows, link_to_roots)


def _search(
    nodes: DataFrame, max_distance: int, max_shard_rows: int, reduce_pairs: Callable
) -> DataFrame:
    radius = max_distance // len(_HALF_MASKS)

    def search_shard(shard: pa.Table) -> pa.Table:
        fingerprints = np.sort(shard["node"].to_numpy())
        mask = np.uint64(_HALF_MASKS[shard["bucket"][0].as_py() % len(_HALF_MASKS)])
        pairs = _find_subtree_pairs(
            fingerprints.view(np.uint64),
            np.arange(len(fingerprints)),
            mask,
            radius,
            max_distance,
        )
        left, right = reduce_pairs(len(fingerprints), pairs)
        return pa.table({"node": fingerprints[left], "other": fingerprints[right]})

    shards_df = checkpoint_to_scratch(
        _assign_shards(nodes.select("node"), radius, max_shard_rows)
    )
    return group_into_tiles(shards_df, max_shard_rows).applyInArrow(
        search_shard, "node long, other long"
    )


def _assign_shards(nodes: DataFrame, radius: int, max_shard_rows: int) -> DataFrame:
    """Replicate each fingerprint to all its shards. A shard id modulo the number of trees identifies its tree."""
    total_rows = nodes.count()
    shard_rows = min(
        max(total_rows // get_shuffle_partitions(nodes.sparkSession), _LEAF_ROWS),
        max_shard_rows,
    )
    sample_rows = min(
        total_rows * _SAMPLE_ROWS_PER_SHARD // shard_rows, _MAX_SAMPLE_ROWS
    )
    sample = (
        hash_sample(nodes, sample_rows, "node")
        .toArrow()["node"]
        .to_numpy()
        .view(np.uint64)
    )
    trees = [
        _build_partition_tree(
            sample, np.uint64(mask), radius, count(tree_idx, len(_HALF_MASKS))
        )
        for tree_idx, mask in enumerate(_HALF_MASKS)
    ]

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["node"].to_numpy().view(np.uint64)
            shard_ids, shard_points = zip(
                *(
                    assignment
                    for tree in trees
                    for assignment in _route_to_shards(tree, points)
                )
            )
            bucket = np.repeat(shard_ids, [len(chunk) for chunk in shard_points])
            yield pa.record_batch(
                {"bucket": bucket, "node": np.concatenate(shard_points).view(np.int64)}
            )

    return nodes.mapInArrow(route_batches, "bucket long, node long")


def _choose_split(
    points: np.ndarray, mask: np.uint64, radius: int
) -> _VantageSplit | None:
    """Return a balanced split around one of the points, or None if they are too tightly clustered."""
    for vantage in points[:: len(points) // _VANTAGE_TRIALS + 1]:
        cumulative_counts = np.bincount(
            np.bitwise_count((points ^ vantage) & mask), minlength=65 + radius
        ).cumsum()
        larger_branch_size = np.maximum(
            cumulative_counts[radius:], len(points) - cumulative_counts[:65]
        )
        if larger_branch_size.min() <= _MAX_BRANCH_SHARE * len(points):
            return _VantageSplit(
                vantage, mask, int(larger_branch_size.argmin()), radius
            )
    return None


def _build_partition_tree(
    sample: np.ndarray, mask: np.uint64, radius: int, shard_ids: Iterator[int]
) -> _Node | int:
    split = (
        _choose_split(sample, mask, radius)
        if len(sample) > _SAMPLE_ROWS_PER_SHARD
        else None
    )
    if split is None:
        return next(shard_ids)
    return _Node(
        split,
        [
            _build_partition_tree(sample[branch], mask, radius, shard_ids)
            for branch in split.branches(sample)
        ],
    )


def _route_to_shards(
    node: _Node | int, points: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    if isinstance(node, int):
        yield node, points
    elif len(points):
        for child, branch in zip(node.children, node.cut.branches(points)):
            yield from _route_to_shards(child, points[branch])


def _find_subtree_pairs(
    points: np.ndarray,
    row_idx: np.ndarray,
    mask: np.uint64,
    radius: int,
    max_distance: int,
) -> PairBatches:
    """Split ``points`` recursively and yield row indices of close pairs, comparing full fingerprints at the leaves."""
    split = _choose_split(points, mask, radius) if len(points) > _LEAF_ROWS else None
    if split is not None:
        for branch in split.branches(points):
            yield from _find_subtree_pairs(
                points[branch], row_idx[branch], mask, radius, max_distance
            )
        return
    chunk_size = max(_LEAF_ROWS**2 // len(points), 1)
    for start in range(0, len(points), chunk_size):
        left, right = np.nonzero(
            np.bitwise_count(points[start : start + chunk_size, None] ^ points[start:])
            <= max_distance
        )
        yield row_idx[start + left[left < right]], row_idx[start + right[left < right]]
