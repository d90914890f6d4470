import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    assert_columns_unchanged,
    create_documents_df,
    expected_component_ids,
    with_conflicting_columns,
)
from tests.support import to_row_multiset
from tillstream.llm import cross_polytope
from tillstream.llm.embeddings import find_near_duplicate_vectors

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, seed: int
) -> np.ndarray:
    noise = np.random.default_rng(seed).normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def collect_near_duplicates(spark, vectors: np.ndarray, **settings) -> list:
    result = find_near_duplicate_vectors(
        create_documents_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA),
        **settings
    )
    return sorted(result.select("vec_id", "n_links", "component_id").collect())


def test_rotation_preserves_inner_products():
    vectors = np.random.default_rng(0).normal(size=(20, 100))
    rotated = cross_polytope.rotate(vectors, (1, 2))
    assert rotated.shape == (20, 128) and np.allclose(
        rotated @ rotated.T, vectors @ vectors.T, atol=1e-3
    )


@pytest.mark.parametrize("rows, length", [(10**3, 64), (10**7, 300), (10**9, 24)])
def test_index_meets_target_recall_across_sizes(rows, length):
    index = cross_polytope.plan_index(rows, 0.9, recall=0.99, cell_rows=4096, probes=4)
    vectors = l2_normalize(np.random.default_rng(1).normal(size=(2000, length)))
    neighbours = generate_vectors_at_cosine(vectors, 0.9, 2)
    collided = np.zeros(2000, bool)
    for table in range(index.tables):
        vector_buckets = index.buckets(vectors, table)
        neighbour_buckets = index.buckets(neighbours, table)
        collided |= cross_polytope.probes_bucket(
            vector_buckets, neighbour_buckets
        ) | cross_polytope.probes_bucket(neighbour_buckets, vector_buckets)
    assert collided.mean() > 0.975


def test_links_pairs_just_above_threshold_but_not_below(spark):
    vectors = l2_normalize(np.random.default_rng(3).normal(size=(1000, 64)))
    neighbours = np.vstack(
        [
            generate_vectors_at_cosine(vectors[:500], 0.900001, 4),
            generate_vectors_at_cosine(vectors[500:], 0.899999, 5),
        ]
    )
    link_counts = np.array(
        [
            row.n_links
            for row in collect_near_duplicates(
                spark, np.vstack([vectors, 7 * neighbours])
            )
        ]
    ).reshape(2, 2, 500)
    assert (
        link_counts.max() == 1
        and link_counts[:, 0].mean() >= 0.98
        and not link_counts[:, 1].any()
    )


@pytest.mark.parametrize(
    "settings", [{}, {"block_rows": 40}, {"block_rows": 40, "sample_rows": 0}]
)
def test_dense_clusters_match_brute_force(spark, settings):
    centres = l2_normalize(np.random.default_rng(6).normal(size=(100, 32)))
    dense_cluster = np.vstack(
        [
            generate_vectors_at_cosine(centres[[0] * size], cosine, size)
            for size, cosine in [(150, 0.999), (60, 0.95)]
        ]
    )
    vectors = np.vstack(
        [
            centres,
            dense_cluster,
            dense_cluster[140:160],
            generate_vectors_at_cosine(centres[:30], 0.93, 7),
        ]
    )
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    ids = list(range(len(vectors)))
    expected = list(
        zip(ids, adjacency.sum(axis=1) - 1, expected_component_ids(ids, adjacency))
    )
    assert (
        collect_near_duplicates(spark, vectors, recall=0.9999999, **settings)
        == expected
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1e300, 1.0]),
        (21, [1e-300, -0.0]),
    ]
    df = with_conflicting_columns(
        create_documents_df(spark, [*rows, (19, [1.0, 0.0, 0.0])], EMBEDDINGS_SCHEMA),
        "node",
        "key",
        "kept",
    )
    result = find_near_duplicate_vectors(df)
    assert to_row_multiset(
        result, "vec_id", "n_links", "component_id", "kept"
    ) == Counter(
        [
            *((n, 0, n, True) for n in [*range(12), 19]),
            *[(20, 3, 20, True)] * 2,
            (None, 3, 20, False),
            (21, 3, 20, False),
        ]
    )
    assert_columns_unchanged(result, "node", "key")


def test_handles_empty_input(spark):
    assert collect_near_duplicates(spark, np.empty((0, 4))) == []
