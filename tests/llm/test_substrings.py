import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tillstream.llm import substrings, superkmers
from tillstream.session import overridden


def brute_force_dedup(rows: list[tuple], width: int) -> Counter:
    tokenized_docs = [words_of(text) for _, text in rows]
    ngrams_per_doc = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in tokenized_docs
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    results = Counter()
    for (doc_id, _), words, ngrams in zip(rows, tokenized_docs, ngrams_per_doc):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(width)
        }
        results[
            doc_id,
            len(words),
            len(removed),
            tuple(w for i, w in enumerate(words) if i not in removed),
        ] += 1
    return results


def collect_dedup_results(spark, rows: list[tuple], *args, **kwargs) -> Counter:
    result = substrings.remove_duplicate_substrings(
        create_documents_df(spark, rows), *args, **kwargs
    ).collect()
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(words_of(row.text)))
        for row in result
    )


def generate_edge_case_corpus() -> list[tuple]:
    passage = generate_text(1, 60)
    line = generate_text(2, 12)
    texts = [
        f"{generate_text(n, n % 90)} {passage if n % 3 else line}\n{generate_text(500 + n, n % 70)}"
        for n in range(10, 130)
    ]
    texts += [
        f"{generate_text(1000 + length, length)} {suffix}"
        for length in (34, 35, 36)
        for suffix in "xy"
    ]
    texts += [
        "a " * 35,
        "b " * 36,
        "c d e " * 400,
        f"{generate_text(7, 40)} x {generate_text(7, 40)}",
        generate_text(8, 50),
        generate_text(8, 50).upper(),
    ]
    texts += [f"{generate_text(9, 120_000)} {passage}", *EDGE_CASE_TEXTS]
    return [
        *enumerate(texts),
        (0, generate_text(3, 80)),
        (None, generate_text(4, 80)),
        (None, generate_text(4, 40)),
        *[(1, generate_text(5, 50))] * 2,
    ]


@pytest.mark.parametrize("sample_documents", [0, 2048])
def test_matches_brute_force_regardless_of_sample_size(spark, sample_documents):
    rows = generate_edge_case_corpus()
    assert collect_dedup_results(
        spark, rows, sample_documents=sample_documents
    ) == brute_force_dedup(rows, 35)


@pytest.mark.parametrize("width", [1, 4, 12])
def test_matches_brute_force_when_buckets_are_split(spark, width):
    rng = random.Random(width)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(150)]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_dedup_results(
            spark, rows, width, sample_documents=0, max_bucket_pieces=3
        ) == brute_force_dedup(rows, width)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "keep\n\nthis x  y z and\tthis\n"),
        (2, "x y\nz"),
        (3, " left  alone\n"),
        (4, None),
    ]
    result = substrings.remove_duplicate_substrings(
        with_conflicting_columns(
            create_documents_df(spark, rows), "key", "found", "removed", "start"
        ),
        3,
    )
    assert {
        row.doc_id: (row.text, [tuple(span) for span in row.removed])
        for row in result.collect()
    } == {
        1: ("keep\n\nthis and\tthis", [(2, 5)]),
        2: ("", [(0, 3)]),
        3: (" left  alone\n", []),
        4: (None, []),
    }
    assert_columns_unchanged(result, "key", "found", "start")


def test_frequent_line_or_passage_does_not_skew_buckets(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 60)} {generate_text(0, 20 if n % 2 else 80)} {generate_text(900 + n, 60)}",
        )
        for n in range(1, 600)
    ]
    documents_df = create_documents_df(spark, rows)
    superkmers_df = superkmers.build_superkmers(
        documents_df, superkmers.plan_packing(documents_df, 35, 2048)
    )
    assert (
        superkmers_df.groupBy("minimiser").count().agg(F.max("count")).first()[0] < 30
    )


def test_empty_input(spark):
    assert not collect_dedup_results(spark, [])
