import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_columns_unchanged,
    create_documents_df,
    generate_text,
    expected_component_ids,
    with_conflicting_columns,
    words_of,
)
from tests.support import create_df, to_row_multiset
from tillstream.llm import simhash, vantage
from tillstream.llm.components import with_component_ids


def reference_simhash(text: str | None) -> int:
    words = words_of(ascii_lower(text))
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def within_hamming_distance(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def test_groups_match_brute_force(spark):
    texts = (
        [
            f"{generate_text(n % 20, 200)} {generate_text(100 + n, n % 7)}"
            for n in range(200)
        ]
        + EDGE_CASE_TEXTS
        + [generate_text(1, 70_000)]
    )
    rows = [
        *enumerate(texts),
        (None, texts[3]),
        (None, "all alone"),
        (5, "another text"),
        (6, texts[6]),
    ]
    fingerprints = np.array([reference_simhash(text) for _, text in rows], np.uint64)
    ids = [doc_id for doc_id, _ in rows]
    expected = Counter(
        zip(
            ids,
            fingerprints.view(np.int64).tolist(),
            expected_component_ids(ids, within_hamming_distance(fingerprints, 3)),
        )
    )
    groups = simhash.find_near_duplicate_groups(create_documents_df(spark, rows))
    assert to_row_multiset(groups, "doc_id", "fingerprint", "component_id") == expected
    assert len(set(fingerprints)) > 2 * len({component for _, _, component in expected})


@pytest.mark.parametrize(
    "max_distance, max_shard_rows", [(3, 1 << 17), (3, 150), (1, 1000), (6, 1000)]
)
def test_vantage_point_tree_pairs_match_brute_force(
    spark, max_distance, max_shard_rows
):
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) for _ in range(2000)]
    neighbours = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        for centre in centres
    ]
    dense_cluster = [centres[0] ^ rng.getrandbits(11) for _ in range(500)]
    points = np.unique(
        np.array(centres + neighbours + dense_cluster, np.uint64).view(np.int64)
    )
    left, right = np.nonzero(
        np.triu(within_hamming_distance(points.view(np.uint64), max_distance), 1)
    )
    pairs = vantage.find_close_pairs(
        create_df(spark, zip(points.tolist()), "node long"),
        max_distance,
        max_shard_rows,
    )
    assert to_row_multiset(pairs) == Counter(
        zip(points[left].tolist(), points[right].tolist())
    )


def test_connected_components_of_long_paths_and_large_star(spark):
    path = random.Random(0).sample(range(100, 400), 300)
    edges = [
        *zip(path, path[1:]),
        *((n, n + 1) for n in range(400, 460)),
        *((999, n) for n in range(500, 1000)),
    ]
    nodes = create_df(
        spark, [(n, 5000 - n) for n in range(99, 1000)], "node long, first_id long"
    )
    result = with_component_ids(nodes, create_df(spark, edges, "node long, other long"))
    sizes = to_row_multiset(result, "component_id")
    assert (sizes[4601,], sizes[4540,], sizes[4001,], sizes[4901,], len(sizes)) == (
        300,
        61,
        500,
        1,
        43,
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 2000)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (2, "same id"),
        (None, text),
        (7, None),
        (8, ""),
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows + [(None, "no id")] * 2),
        "key",
        "fingerprint",
        "component_id",
    )
    result = simhash.drop_near_duplicates(documents_df)
    assert to_row_multiset(result, "doc_id", "text") == Counter(
        [rows[1], (2, "same id"), (7, None), (None, "no id")]
    )
    assert result.columns == documents_df.columns
    assert_columns_unchanged(result, "key", "fingerprint", "component_id")


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(create_documents_df(spark, [])).count() == 0
