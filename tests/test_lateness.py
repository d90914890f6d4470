"""Boundary tests for window closing, window expiry and inactivity alerts."""

import random

import pytest

from tests.awkward_data import generate_edge_case_records
from tests.support import Record, create_df, to_row_multiset
from tillstream.operators import (
    inactivity,
    joins,
    watermark_reports,
    watermarks,
    windows,
)
from tillstream.operators.watermarks import (
    ALLOWED,
    ON_TIME,
    TOO_LATE,
    with_lateness,
    with_watermark,
)
from tillstream.rules import WindowRule

# Records in window [0, 10000) alternate with records that advance the watermark to 9999, 10000, 14999 and 15000.
EVENT_TIMES = [0, 14_999, 9_999, 15_000, 9_999, 19_999, 0, 20_000, 9_999]
EXPECTED_CLASSES = [
    ON_TIME,
    ON_TIME,
    ON_TIME,
    ON_TIME,
    ALLOWED,
    ON_TIME,
    ALLOWED,
    ON_TIME,
    TOO_LATE,
]


@pytest.fixture
def on_the_edges(spark):
    return create_df(
        spark,
        [Record(n, 0, event_time=event_ms) for n, event_ms in enumerate(EVENT_TIMES)],
    )


def _reference_lateness_classes(
    records: list[Record], rule: WindowRule
) -> dict[int, str]:
    classes, watermark = {}, float("-inf")
    for record in sorted(
        records, key=lambda record: (record.arrival_ms, record.record_id)
    ):
        lateness_ms = watermark - (record.event_time // rule.size_ms + 1) * rule.size_ms
        classes[record.record_id] = (
            ON_TIME
            if lateness_ms < 0
            else ALLOWED if lateness_ms < rule.allowed_ms else TOO_LATE
        )
        watermark = max(watermark, record.event_time - rule.delay_ms)
    return classes


@pytest.mark.parametrize("classify", [with_lateness, with_watermark])
def test_lateness_classification_at_boundaries(on_the_edges, classify):
    assert [
        row.lateness for row in classify(on_the_edges).orderBy("record_id").collect()
    ] == EXPECTED_CLASSES


def test_window_fires_on_close_and_for_each_allowed_late_record(on_the_edges):
    firings = to_row_multiset(
        windows.compute_firings(on_the_edges),
        "window_start",
        "firing",
        "txn_count",
        "record_id",
    )
    assert set(firings) == {(0, 1, 2, None), (0, 2, 3, 4), (0, 3, 4, 6)}


def test_summary_excludes_late_records_and_open_windows(on_the_edges):
    assert to_row_multiset(windows.summarize_closed_windows(on_the_edges)) == {
        (0, 10_000, "books", 2, 2.0): 1
    }


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("broadcast_limit", [0, watermarks.MAX_BROADCAST_DEADLINES])
@pytest.mark.parametrize(
    "rule",
    [WindowRule(), WindowRule(7_000, 0, 0), WindowRule(1_000, 12_345, 30_000)],
    ids=str,
)
def test_lateness_matches_reference_with_and_without_broadcast(
    spark, monkeypatch, rule, broadcast_limit
):
    monkeypatch.setattr(watermarks, "MAX_BROADCAST_DEADLINES", broadcast_limit)
    records = generate_edge_case_records(random.Random(6), 400)
    classified_df = with_lateness(create_df(spark, records), rule).select(
        "record_id", "lateness"
    )
    assert dict(map(tuple, classified_df.collect())) == _reference_lateness_classes(
        records, rule
    )


def test_join_result_is_unchanged_when_lookup_exceeds_broadcast_limit(
    on_the_edges, monkeypatch
):
    expected = to_row_multiset(watermark_reports.compute_close_latency(on_the_edges))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert (
        to_row_multiset(watermark_reports.compute_close_latency(on_the_edges))
        == expected
    )


def test_alert_fires_only_when_gap_exceeds_timeout(spark):
    records_df = create_df(
        spark,
        [
            Record(n, arrival_ms)
            for n, arrival_ms in enumerate([0, 29_999, 59_999, 59_999, 90_000])
        ],
    )
    expected = {("ann", 59_999, 89_999, 90_000): 1, ("ann", 90_000, 120_000, None): 1}
    assert to_row_multiset(inactivity.detect_alerts(records_df)) == expected


@pytest.mark.parametrize(
    "setting", [{"size_ms": 0}, {"delay_ms": -1}, {"allowed_ms": -1}]
)
def test_rejects_invalid_window_rule(setting):
    with pytest.raises(ValueError, match="must be positive"):
        WindowRule(**setting)
