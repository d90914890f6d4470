import re
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_columns_unchanged,
    create_documents_df,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import create_df, to_row_multiset
from tillstream.llm.decontamination import flag_contamination, drop_contaminated
from tillstream.operators import joins
from tillstream.session import overridden

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    def tokenize(value: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(value))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in ((item_id, tokenize(item)) for item_id, item in items):
        width = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        }
        for i in range(len(words) if width else 0):
            if tuple(words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(matched_ids - {None})),
        bool(hit_positions),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_matches_brute_force_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    long_items = [generate_text(n, 8 + n, 30) for n in range(12)]
    short_items = [
        "ONE",
        "two, words!",
        "ÄÖ",
        "äö é",
        "x " * 12,
        "?!",
        None,
        "w1 w2 w1",
    ]
    items = [
        *enumerate(long_items + short_items),
        (50, long_items[5]),
        (5, long_items[5]),
        (None, "no id"),
    ]
    excerpts = [
        " ".join(item.split()[start : start + n])
        for item in long_items
        for start, n in [(0, 9), (1, 10), (0, 30)]
    ]
    texts = [
        f"{generate_text(100 + n, n % 3 * 9, 30)} {text} {generate_text(200 + n, n % 2 * 9, 30)}"
        for n, text in enumerate(excerpts)
    ]
    texts += [
        long_items[7].upper().replace(" ", "_\n"),
        "x " * 9,
        "x " * 40,
        "has no id",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (2, texts[2]),
        (2, "clean"),
        (None, texts[5]),
        (99, f"{generate_text(0, 30_000)} {long_items[9]}"),
    ]
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = flag_contamination(
            create_documents_df(spark, rows), create_df(spark, items, BENCHMARK_SCHEMA)
        )
        actual = Counter(
            (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated)
            for r in result.collect()
        )
    assert actual == Counter(
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    )
    assert not uses_python_udf(result)


def test_reports_hit_spans_and_keeps_uncontaminated_rows(spark):
    df = with_conflicting_columns(
        create_documents_df(spark, [(1, "a B c d b c"), (1, "b d c"), (2, None)]),
        "key",
        "words",
        "hits",
    )
    benchmark_df = with_conflicting_columns(
        create_df(spark, [(7, "b c d")], BENCHMARK_SCHEMA), "words", "start"
    )
    flagged_df = flag_contamination(df, benchmark_df, window_words=2)
    assert [tuple(hit) for hit in flagged_df.filter("contaminated").first().hits] == [
        (1, 3),
        (2, 4),
        (4, 6),
    ]
    assert_columns_unchanged(flagged_df, "key", "words")
    clean_df = drop_contaminated(df, benchmark_df, window_words=2)
    assert clean_df.columns == df.columns and set(
        to_row_multiset(clean_df, "doc_id", "text")
    ) == {(1, "b d c"), (2, None)}


def test_handles_empty_input(spark):
    assert (
        flag_contamination(
            create_documents_df(spark, []),
            create_df(spark, [(1, "a b")], BENCHMARK_SCHEMA),
        ).count()
        == 0
    )
    assert to_row_multiset(
        flag_contamination(
            create_documents_df(spark, [(1, "a b")]),
            create_df(spark, [], BENCHMARK_SCHEMA),
        ),
        "n_words",
        "n_hit",
    ) == {(2, 0): 1}
