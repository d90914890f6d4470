import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    create_documents_df,
    uses_python_udf,
    with_conflicting_columns,
    words_of,
)
from tests.support import create_df, to_row_multiset
from tillstream.llm import mixing

SOURCED = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    targets = {
        source: budget * weights[source] / sum(weights[name] for name in sizes)
        for source in sizes
    }
    capped_targets = {
        source: max_epochs * size
        for source, size in sizes.items()
        if targets[source] > max_epochs * size
    }
    uncapped_sizes = {
        source: size for source, size in sizes.items() if source not in capped_targets
    }
    return (
        capped_targets
        | reference_targets(
            uncapped_sizes, weights, budget - sum(capped_targets.values()), max_epochs
        )
        if capped_targets
        else targets
    )


def test_source_totals_are_within_half_a_document_of_redistributed_targets(spark):
    rng = random.Random(0)
    sources = ["", "Z", "a", "src10", "src2", "é", "😀", None]
    rows = [
        (n, "w " * rng.randrange(40), *rng.choices(sources, [1, 9, 2, 30, 5, 3, 8, 4]))
        for n in range(3000)
    ]
    rows += [(None, text, "a") for text in EDGE_CASE_TEXTS] + [
        rows[0],
        (1, None, "wordless"),
    ]
    sized_df = mixing.with_size_and_draw(create_documents_df(spark, rows, SOURCED))
    result = mixing.allocate_copies(
        sized_df,
        mixing.plan_mix(sized_df, mixing.cyclic_weights(sized_df, (3, 1, 2)), 1.5, 2),
    )
    assert not uses_python_udf(result)

    allocations = result.collect()
    sizes = Counter()
    sampled_sizes = Counter()
    for row in allocations:
        sizes[row.source] += len(words_of(row.text))
        sampled_sizes[row.source] += row.taken
    weights = dict(zip([*sources[:5], "wordless", *sources[5:]], [3, 1, 2] * 3))
    targets = reference_targets(sizes, weights, 1.5 * sizes.total(), 2)
    assert Counter(row[:3] for row in allocations) == Counter(rows)
    assert all(
        (row.source_size, row.target)
        == pytest.approx((sizes[row.source], targets[row.source]))
        for row in allocations
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in allocations)
    assert all(
        abs(sampled_sizes[source] - target) <= 20 for source, target in targets.items()
    )


def test_large_source_samples_are_exact_and_nested(spark):
    df = spark.range(200_000).select(
        col("id").alias("doc_id"), lit("word").alias("text"), lit("a").alias("source")
    )
    weights = create_df(spark, [("a", 1.0)], WEIGHTS)
    small_sample, large_sample = (
        set(mixing.mix_corpus(df, weights, fraction, 1).toArrow()["doc_id"].to_pylist())
        for fraction in (0.123, 0.5)
    )
    assert (len(small_sample), len(large_sample)) == (
        24_600,
        100_000,
    ) and small_sample < large_sample


def test_mix_upsamples_documents_and_excludes_unweighted_sources(spark):
    rows = [
        (1, "w " * 300_000, "a"),
        (2, "x y", None),
        (3, "x y", "unlisted"),
        (4, "x y", "zero"),
    ]
    df = with_conflicting_columns(
        create_documents_df(spark, rows, SOURCED),
        "size",
        "draw",
        "key",
        "row",
        "target",
        "epoch",
    )
    result = mixing.mix_corpus(
        df, create_df(spark, [("a", 1.0), (None, 1.0), ("zero", 0.0)], WEIGHTS), 5, 2
    )
    assert sorted(to_row_multiset(result, "doc_id", "size", "epoch")) == [
        (1, 300_000, 1),
        (1, 300_000, 2),
        (2, 2, 1),
        (2, 2, 2),
    ]
    assert_columns_unchanged(result, "draw", "key", "row", "target")


def test_handles_empty_input(spark):
    df = create_documents_df(spark, [], SOURCED)
    assert mixing.mix_corpus(df, mixing.cyclic_weights(df, (1,)), 1, 1).count() == 0
