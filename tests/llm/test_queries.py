"""Tests for the report queries over the stored tables."""

import zlib
from collections import Counter

import duckdb
import pytest

from tests.support import to_row_multiset
from tillstream.llm import queries


@pytest.fixture(scope="module")
def database(stored_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages", "labels", "embeddings"):
        connection.read_parquet(f"{stored_dir}/{name}.parquet").create_view(name)
    return connection


@pytest.mark.parametrize(
    "report",
    [queries.repeated_passages, queries.archive_read_back, queries.benchmark_overlap],
)
def test_report_matches_reference_sql(spark, stored_dir, database, report):
    result = report(spark, stored_dir)
    expected = database.sql(queries.get_reference_sql(report.__name__))
    assert result.columns == expected.columns
    assert to_row_multiset(result) == Counter(expected.fetchall())


def test_predicts_quality_for_held_out_documents(spark, stored_dir, database):
    labels = dict(database.sql("SELECT doc_id, quality FROM labels").fetchall())
    rows = queries.quality_scores(spark, stored_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    held_out = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in labels
    }
    assert sum(
        predicted == labels[doc_id] for doc_id, predicted in held_out.items()
    ) >= 0.95 * len(held_out)
    assert held_out.keys().isdisjoint(
        row.doc_id for row in queries.training_labels(spark, stored_dir).collect()
    )


def test_language_model_is_fit_on_training_split_only(spark, stored_dir):
    rows = queries.language_model_scores(spark, stored_dir).collect()
    training, held_out = (
        [row for row in rows if row.held_out == is_held_out]
        for is_held_out in (False, True)
    )
    assert {row.train_tokens for row in rows} == {sum(row.n_tokens for row in training)}
    assert all(row.n_known == row.n_tokens for row in training) and any(
        row.n_known < row.n_tokens for row in held_out
    )
    assert (
        sum(row.base_score for row in held_out) < sum(row.score for row in held_out) < 0
    )


def test_source_mix_samples_150_percent_of_word_count(spark, stored_dir):
    rows = queries.source_mix(spark, stored_dir).collect()
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * sum(row.size for row in rows), rel=0.01
    )


def test_identical_texts_share_fingerprint_and_group(spark, stored_dir, database):
    groups = {
        row.doc_id: row[1:]
        for row in queries.simhash_groups(spark, stored_dir).collect()
    }
    assert all(
        fingerprint == f"{int(fingerprint, 16):016x}"
        for fingerprint, _ in groups.values()
    )
    for (ids,) in database.sql(
        "SELECT list(doc_id) FROM documents GROUP BY text"
    ).fetchall():
        assert len({groups[doc_id] for doc_id in ids}) == 1


def test_embedding_link_counts_match_brute_force(spark, stored_dir, database):
    link_counts_sql = """SELECT a.vec_id, count(*) - 1 FROM embeddings a JOIN embeddings b
        ON list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) >= 0.9 GROUP BY a.vec_id"""
    actual = to_row_multiset(
        queries.embedding_duplicates(spark, stored_dir), "vec_id", "n_links"
    )
    assert actual == Counter(database.sql(link_counts_sql).fetchall())
