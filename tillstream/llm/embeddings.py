"""Find near-duplicate vectors with cross-polytope LSH, verifying candidates by exact cosine similarity.

Pairs are never shuffled. Each pair is counted in the first hash table where it collides, and a task emits one row per
vector with its link count and local component root.

Cost is linear in the size of large duplicate groups. Identical vectors are counted and hashed once. Vectors within
half the threshold angle of a common centre are all linked to each other by the triangle inequality, so links within
such a *clique* are derived from its size and its members are only compared with vectors outside it.
"""

import functools
import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
)

from tillstream.llm.arrays import run_offsets
from tillstream.llm.components import find_local_roots, with_component_ids
from tillstream.llm.cross_polytope import (
    NUM_VERTICES,
    CrossPolytopeIndex,
    plan_index,
    probes_bucket,
)
from tillstream.llm.frames import (
    left_join_results,
    hash_sample,
    checkpoint_to_scratch,
    with_struct_fields,
)
from tillstream.llm.tiles import group_into_tiles

# Minimum fraction of the sample needed to form a clique, which limits the number of centres to 200.
_MIN_CLIQUE_SHARE = 0.005
_MIN_CLIQUE_SAMPLES = 5
_COSINE_BATCH_SIZE = 1 << 19


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    probes: int = 4,
    block_rows: int = 8192,
    sample_rows: int = 1024,
) -> DataFrame:
    """Link rows of ``embeddings`` (``vec_id``, ``embedding``) whose cosine similarity is at least ``threshold``.

    Adds ``n_links`` (number of directly linked rows), ``component_id`` (smallest id in the connected component) and
    ``kept`` (whether that is the row's own id). Pairs below the threshold are never linked. A pair exactly at the
    threshold is found with probability ``recall`` regardless of input size, and closer pairs with higher probability.
    Each task holds about two blocks of ``block_rows`` vectors. Clique centres are estimated from a sample of
    ``sample_rows`` rows; sampling does not affect which rows are indexed.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, are never linked, nor are vectors
    of different dimensions. Duplicate rows link to each other. A row with a null id can be linked but is never kept.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    valid_vectors = embeddings.filter(_is_finite_nonzero(col("embedding"))).select(
        "vec_id", "embedding"
    )
    index = plan_index(
        embeddings.count(), threshold, recall, max(block_rows // 2, 1), probes
    )
    clique_threshold = math.cos(math.acos(threshold) / 2) + 1e-9
    sample = (
        hash_sample(valid_vectors, sample_rows, "vec_id", "embedding")
        .toArrow()["embedding"]
        .combine_chunks()
    )
    centres = _find_clique_centres(sample, clique_threshold)

    @arrow_udf("cells array<long>, clique int")
    def assign_cells_udf(vectors: pa.Array) -> pa.Array:
        return _assign_cells_and_cliques(vectors, index, centres, clique_threshold)

    def compute_links(tile: pa.Table) -> pa.Table:
        return _compute_tile_links(tile, index, threshold)

    distinct_vectors = valid_vectors.groupBy("embedding").agg(
        count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes = checkpoint_to_scratch(
        with_struct_fields(distinct_vectors, assign_cells_udf("embedding")).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    members = nodes.select(
        "node",
        "embedding",
        "copies",
        "clique",
        posexplode("cells").alias("table", "bucket"),
    )
    members = members.withColumn(
        "bucket", struct("table", size("embedding").alias("length"), "bucket")
    )
    tile_links = group_into_tiles(members, block_rows, col("clique")).applyInArrow(
        compute_links, "node long, other long, links long"
    )
    links = checkpoint_to_scratch(tile_links.unionByName(_clique_links(nodes)))

    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = with_component_ids(nodes.select("node", "first_id"), links).join(
        degrees, "node", "left"
    )
    n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
    results = nodes.join(components, "node").select(
        col("embedding").alias("key"), n_links, "component_id"
    )
    defaults = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": coalesce("component_id", "vec_id"),
    }
    with_components = left_join_results(
        embeddings, col("embedding"), results
    ).withColumns(defaults)
    return with_components.withColumn(
        "kept", coalesce(col("vec_id") == col("component_id"), lit(False))
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _clique_links(nodes: DataFrame) -> DataFrame:
    """Return one row per clique member, with the clique's smallest node and the member's link count within it."""
    members = nodes.filter(col("clique").isNotNull())
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("other"), F.sum("copies").alias("rows")
    )
    link_count = col("rows") - col("copies")
    return members.join(broadcast(cliques), "clique").select(
        "node", "other", link_count.alias("links")
    )


def _iter_scaled_matrices(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and a float64 matrix per vector length, scaled losslessly so that squares cannot overflow."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        row_indices = np.flatnonzero(lengths == length)
        matrix = (
            vectors.take(row_indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, length)
        )
        yield row_indices, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _find_clique_centres(sample: pa.Array, clique_threshold: float) -> list[np.ndarray]:
    centres = []
    for _, matrix in _iter_scaled_matrices(sample):
        unit_vectors = _l2_normalize(matrix)
        adjacency = unit_vectors @ unit_vectors.T >= clique_threshold
        while (degrees := adjacency.sum(axis=1)).max() >= max(
            _MIN_CLIQUE_SHARE * len(sample), _MIN_CLIQUE_SAMPLES
        ):
            member_mask = adjacency[degrees.argmax()].copy()
            centres.append(_l2_normalize(unit_vectors[member_mask].mean(axis=0)))
            adjacency[:, member_mask] = False
    return centres


def _assign_cells_and_cliques(
    vectors: pa.Array,
    index: CrossPolytopeIndex,
    centres: list[np.ndarray],
    clique_threshold: float,
) -> pa.Array:
    """Return each vector's cell in every hash table and its clique id (null if it has none)."""
    cells = np.empty((len(vectors), index.tables), np.int64)
    clique_ids = np.full(len(vectors), -1, np.int32)
    for row_indices, matrix in _iter_scaled_matrices(vectors):
        for table in range(index.tables):
            cells[row_indices, table] = (
                index.buckets(matrix, table)[:, 0] // NUM_VERTICES
            )
        unit_vectors = _l2_normalize(matrix)
        for clique_id, centre in reversed(list(enumerate(centres))):
            if len(centre) == matrix.shape[1]:
                clique_ids[row_indices[unit_vectors @ centre >= clique_threshold]] = (
                    clique_id
                )
    columns = pa.array(list(cells), pa.list_(pa.int64())), pa.array(
        clique_ids, mask=clique_ids < 0
    )
    return pa.StructArray.from_arrays(columns, ["cells", "clique"])


def _verified_pairs(
    vectors: np.ndarray, buckets: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (query, candidate) indices whose cosine similarity is at least ``threshold``.

    A pair is only compared if the query probes the candidate's primary bucket.
    """
    norms = np.linalg.norm(vectors, axis=1)
    order = np.argsort(buckets, axis=None)
    row_indices, probe_ranks = np.divmod(order, buckets.shape[1])
    for start, end in pairwise(run_offsets(buckets.ravel()[order]).tolist()):
        candidates = row_indices[start:end][probe_ranks[start:end] == 0]
        if end - start < 2 or not len(candidates):
            continue
        batch_size = max(_COSINE_BATCH_SIZE // len(candidates), 1)
        for batch_start in range(start, end, batch_size):
            queries = row_indices[batch_start : min(batch_start + batch_size, end)]
            similarities = (
                vectors[queries]
                @ vectors[candidates].T
                / (norms[queries, None] * norms[candidates])
            )
            left, right = np.nonzero(
                (similarities >= threshold) & (queries[:, None] != candidates)
            )
            if len(left):
                yield queries[left], candidates[right]


def _compute_tile_links(
    tile: pa.Table, index: CrossPolytopeIndex, threshold: float
) -> pa.Table:
    """Return each linked vector's local root and link count, counting only the pairs assigned to this tile."""
    ((_, vectors),) = _iter_scaled_matrices(tile["embedding"].combine_chunks())
    node_ids, copies, block_ids = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    clique_ids = tile["clique"].fill_null(-1).to_numpy()
    table = tile["table"][0].as_py()
    is_diagonal_tile = tile["low_block"][0] == tile["high_block"][0]
    get_buckets = functools.cache(lambda table_id: index.buckets(vectors, table_id))
    link_counts = np.zeros(len(tile), np.int64)

    def count_and_yield_pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        buckets = get_buckets(table)
        for left, right in _verified_pairs(vectors, buckets, threshold):
            belongs_to_tile = (
                is_diagonal_tile | (block_ids[left] != block_ids[right])
            ) & ((clique_ids[left] < 0) | (clique_ids[left] != clique_ids[right]))
            left = left[belongs_to_tile]
            right = right[belongs_to_tile]
            is_canonical = (left < right) | ~probes_bucket(
                buckets[right], buckets[left]
            )
            left = left[is_canonical]
            right = right[is_canonical]
            for earlier_table in range(table):
                if len(left):
                    left_buckets = get_buckets(earlier_table)[left]
                    right_buckets = get_buckets(earlier_table)[right]
                    is_new = ~(
                        probes_bucket(left_buckets, right_buckets)
                        | probes_bucket(right_buckets, left_buckets)
                    )
                    left, right = left[is_new], right[is_new]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            yield left, right

    roots = find_local_roots(len(tile), count_and_yield_pairs())
    return pa.table(
        {"node": node_ids, "other": node_ids[roots], "links": link_counts}
    ).filter(link_counts > 0)
