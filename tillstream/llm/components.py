"""Connected components, computed locally within each task and then merged across tasks."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tillstream.llm.frames import checkpoint_to_scratch


def find_local_roots(
    num_rows: int, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest row index in each row's connected component, using union-find over ``edge_batches``.

    This lets a task emit one edge per row, to its root, regardless of how many pairs it finds.
    """
    roots = np.arange(num_rows)
    for left, right in edge_batches:
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    return roots


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in the component, to ``nodes`` (``node``, ``first_id``).

    ``edges`` has the columns ``node`` and ``other``. Ids may be null or duplicated, so the component's smallest node
    is also added, as ``root``.
    """
    nodes_with_roots = checkpoint_to_scratch(
        nodes.join(_find_component_roots(edges), "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    component_ids = checkpoint_to_scratch(
        nodes_with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return nodes_with_roots.join(component_ids, "root")


def _find_component_roots(raw_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the edge list to its ``root``, the smallest node in its component.

    In each iteration, a node picks its smallest neighbour as its parent and jumps to its grandparent, while its other
    edges are rewired to the parents. The edge count never grows and path lengths halve until only star graphs remain.
    No step collects a node's neighbours, and both sides of each join are materialized, so adaptive query execution
    can split the skewed partition of a large star.
    """
    edges = checkpoint_to_scratch(
        _canonicalize_edges(raw_edges, col("node"), col("other"))
    )
    while True:
        parents = checkpoint_to_scratch(
            edges.groupBy("node").agg(F.min("lower").alias("parent"))
        )
        edges_with_parents = checkpoint_to_scratch(
            edges.join(parents, "node").join(
                parents.toDF("lower", "beyond"), "lower", "left"
            )
        )
        is_parent_edge = col("lower") == col("parent")
        if not edges_with_parents.filter(
            ~is_parent_edge | col("beyond").isNotNull()
        ).count():
            return parents.toDF("node", "root")
        src = when(is_parent_edge, col("node")).otherwise(col("parent"))
        edges = checkpoint_to_scratch(
            _canonicalize_edges(edges_with_parents, src, coalesce("beyond", "lower"))
        )


def _canonicalize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("lower")
    return df.filter(src != dst).select(*endpoints).distinct()
