"""Test plans on small boundary-case datasets against hand-computed results."""

from collections import Counter

import pytest

from tests.support import Message, Record, make_message, to_row_multiset, write_tables
from tillstream.plans.catalog import PLANS


def _make_records_table(*rows: tuple[int, int]) -> dict[str, list[Record]]:
    """Build records 1..n from (arrival, event time) pairs. Amounts are powers of two, so a sum identifies its rows."""
    records = [
        Record(n, arrival_ms, amount=2.0 ** (n - 1), event_time=event_time)
        for n, (arrival_ms, event_time) in enumerate(rows, 1)
    ]
    return {"txn_records": records[::-1]}


# Records 3, 5, 7 and 9 belong to the first window and arrive at watermarks 9,999, 10,000, 14,999 and 15,000.
LATE_RECORDS = _make_records_table(
    *[(1_000, 9_999), (2_000, 14_999), (3_000, 0)],
    *[
        (9_999, 15_000),
        (9_999, 5),
        (10_000, 19_999),
        (11_000, 6),
        (19_999, 20_000),
        (20_000, 7),
    ],
)
# Three periods: the first has no watermark, and the others have watermarks 10,000 and 15,000.
MULTI_PERIOD_RECORDS = _make_records_table(
    *[(0, 0), (1, 15_000), (599_999, 1)],
    *[(600_000, 2), (600_001, 20_000), (600_002, 3)],
    *[(1_200_000, 25_000), (1_200_001, 4), (1_200_002, 10_000)],
)
# Ann's first gap equals the timeout and her second exceeds it by 1 ms. A null-user row advances the clock to 90,001.
SESSION_GAP_RECORDS = {
    "txn_records": [
        Record(1, 0),
        Record(2, 30_000),
        Record(3, 30_001, user_id="bob"),
        Record(5, 60_001, category=None, event_time=30_000),
        Record(4, 60_001, event_time=60_000),
        Record(6, 90_001, user_id=None),
    ]
}
EXPECTED_SESSIONS = [
    ("ann", 0, 30_000, 60_000, 2, 2.0),
    ("ann", 60_001, 60_001, 90_001, 2, 2.0),
    ("bob", 30_001, 30_001, 60_001, 1, 1.0),
]
ORIGINAL_RECORDS = [
    Record(2, 10, "a", amount=0.004),
    *(Record(n, 0, txn_id) for n, txn_id in enumerate(["A", "", "", None, None], 4)),
]
DUPLICATE_RECORDS = {
    "txn_records": [Record(3, 10, "a"), Record(1, 7_200_010, "a"), *ORIGINAL_RECORDS]
}
TOPIC_MESSAGES = {
    "txn_messages": [
        Message(
            1,
            0,
            0,
            "ann",
            '{"txnId":"","userId":"ann","category":"a","amount":0,"eventTime":7000}',
        ),
        Message(2, 0, 3_599_999, "bob", '{"Amount":1,"x":{"y":1},"x":null}'),
        Message(3, 0, 3_600_000, None, '{"x":1,"amount":null,"eventTime":9000}'),
        Message(4, 1, 9_999, None, '{"eventTime":7000}'),
        Message(5, 1, 10_000, None, None),
        Message(6, 1, 10_000, None, "é"),
    ],
    "saved_offsets": [(1, 0, 3, 3_600_000), (2, 0, 4, 9_999), (2, 1, 5, 0)],
}
SAVEPOINT_TOTALS = {
    "saved_totals": [
        *((1, user, 2, 1.0) for user in ("same", "gone", "more", "less", "odd")),
        *[
            (7, "same", 2, 1.0),
            (7, "new", 1, 0.004),
            (7, "more", 3, 1.5),
            (7, "less", 1, 1.0),
            (7, "odd", 2, 1.001),
        ],
    ]
}
# The first half ends with message 3, at watermark 10,000 and exactly at the deadline set by Ann's first message.
SPLIT_MESSAGES = {
    "txn_messages": [
        make_message(1, 0),
        make_message(2, -1, "bob", eventTime=1),
        make_message(3, 30_000, None, eventTime=15_000),
        make_message(4, 30_001, eventTime=2),
        make_message(5, 60_001, None, eventTime=20_000),
        make_message(6, 60_001, None, eventTime=3),
    ]
}
FIRST_WINDOW = "window[0 - 10000] category=books"
LATE_LINE = "LATE user=null category=books amount=1.0 eventTime=3"
# The savepoint is taken at 30,000: after Bob's deadline, at Ann's, and during Cy's gap, which equals the timeout.
SAVED_DEADLINES = {
    "txn_records": [
        Record(n, arrival_ms, user_id=user)
        for n, (arrival_ms, user) in enumerate(
            [
                (-1, "bob"),
                (0, "ann"),
                (1, "cy"),
                (30_000, None),
                (30_001, "ann"),
                (30_001, "cy"),
                (60_001, None),
            ]
        )
    ]
}
# Partition 1 lags, so the read order is 1, 3, 4, 2, 5. Message 4 is invalid but advances the clock to 95,000.
LAGGING_MESSAGES = {
    "txn_messages": [
        make_message(1, 0),
        make_message(2, 10_000, partition_id=1),
        make_message(3, 70_001, "bob"),
        Message(4, 0, 95_000, None, "{"),
        make_message(5, 100_001, "bob"),
    ]
}


def _normalize_rows(rows: list) -> Counter:
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def test_strict_ingestion_stops_partition_at_first_invalid_message(spark, tmp_path):
    messages = [
        make_message(9, 1),
        Message(2, 0, 5, "ann", "{"),
        make_message(1, 5),
        make_message(3, 5),
        make_message(4, 9, partition_id=1),
    ]
    PLANS["ingest_strict_job"](
        spark, write_tables(tmp_path, txn_messages=messages), str(tmp_path)
    )
    assert sorted(
        to_row_multiset(
            spark.read.parquet(str(tmp_path / "accepted")), "record_id"
        ).elements()
    ) == [(1,), (4,), (9,)]


def test_backfill_quarantines_invalid_messages_with_payload(spark, tmp_path):
    PLANS["window_totals_backfill"](
        spark, write_tables(tmp_path, **TOPIC_MESSAGES), str(tmp_path)
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert to_row_multiset(quarantine_df, "msg_id", "payload", "reason") == {
        (5, None, "empty"): 1,
        (6, "é", "malformed"): 1,
    }


def test_parsing_quarantines_each_malformed_committed_line_once(spark, tmp_path):
    log_entries = [
        ("a", 1, "activity user=ann amount=1.0"),
        *[("a", 2, "activity us")] * 2,
        (".b", 1, "activi"),
    ]
    lines = [
        (1, "activity", "1970-01-01--00", file, 0, line_no, line)
        for file, line_no, line in log_entries
    ]
    PLANS["sink_lines_parse"](
        spark, write_tables(tmp_path, sink_lines=lines), str(tmp_path)
    )
    assert to_row_multiset(
        spark.read.parquet(str(tmp_path / "quarantine")), "file_name", "line_no", "line"
    ) == {log_entries[1]: 1}
