"""Tests that sketch estimates stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import connect_duckdb, read_records
from tillstream.functions.clock import HOUR_MS, MINUTE_MS
from tillstream.operators import estimates
from tillstream.plans import lateness, messages, totals, windows
from tillstream.session import overridden
from tillstream.sources.topics import BATCH_ROWS_SETTING


@pytest.fixture(autouse=True)
def small_merges(monkeypatch):
    """Lower the merge fan-in so the second-level merge receives multiple sketches even with few tasks."""
    monkeypatch.setattr(estimates, "TASKS_PER_MERGE", 2)


def _group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def test_delay_quantiles(spark, data_dir):
    records_by_category = _group_by(
        read_records(data_dir), lambda record: record.category
    )
    result = (
        lateness.approx_delay_quantiles(spark, data_dir).orderBy("permille").collect()
    )
    quantiles_by_category = _group_by(result, lambda row: row.category)
    assert quantiles_by_category.keys() == records_by_category.keys()
    for category, rows in quantiles_by_category.items():
        delays = sorted(
            record.arrival_ms - record.event_time
            for record in records_by_category[category]
        )
        assert tuple(row.permille for row in rows) == estimates.DELAY_PERMILLES
        assert [row.delay_ms for row in rows] == sorted(row.delay_ms for row in rows)
        for row in rows:
            min_rank = bisect_left(delays, row.delay_ms) + 1
            max_rank = bisect_right(delays, row.delay_ms)
            target_rank = len(delays) * row.permille / 1000
            tolerance = len(delays) / 1000 + 1
            assert row.txn_count == len(delays)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= target_rank <= max_rank + tolerance
            )


def test_delay_quantiles_when_records_exceed_sketch_capacity(spark):
    records = spark.range(3_000_000, numPartitions=24).selectExpr(
        "'a' category", "id arrival_ms", "0L event_time"
    )
    expected = {permille: 3_000 * permille for permille in estimates.DELAY_PERMILLES}
    actual = {
        row.permille: row.delay_ms
        for row in estimates.estimate_delay_quantiles(records).collect()
    }
    assert actual == pytest.approx(expected, abs=3_000)


def test_hot_keys(spark, data_dir):
    keyed_messages = (
        connect_duckdb(data_dir)
        .sql("SELECT arrival_ms, msg_key FROM txn_messages WHERE msg_key IS NOT NULL")
        .fetchall()
    )
    counts = Counter(
        (arrival_ms // HOUR_MS * HOUR_MS, key) for arrival_ms, key in keyed_messages
    )
    hourly_totals = Counter(hour for hour, _ in counts.elements())
    hot_keys = {
        (row.hour_start, row.msg_key): row
        for row in messages.approx_hot_keys(spark, data_dir).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * hourly_totals[key[0]]
    } <= hot_keys.keys()
    for key, row in hot_keys.items():
        assert row.hour_messages == hourly_totals[row.hour_start]
        assert (
            abs(row.message_estimate - counts[key])
            <= 0.005 * row.hour_messages
            <= counts[key]
        )


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1_000
    key = (
        when(bucket < 10, "just hot")
        .when(bucket < 14, "not quite")
        .otherwise(col("id").cast("string"))
    )
    messages_df = spark.range(1_000_000).select(
        lit(0).alias("arrival_ms"), key.alias("msg_key")
    )
    (row,) = estimates.find_hot_keys(messages_df).collect()
    assert (row.msg_key, row.message_estimate) == (
        "just hot",
        pytest.approx(10_000, abs=2_500),
    )


@pytest.mark.usefixtures("tiny_slices")
def test_state_growth(spark, data_dir):
    records_with_user = [
        record for record in read_records(data_dir) if record.user_id is not None
    ]
    records_by_minute = _group_by(
        records_with_user, lambda record: record.arrival_ms // MINUTE_MS * MINUTE_MS
    )
    seen_users = set()
    rows = totals.approx_state_growth(spark, data_dir).orderBy("minute_start").collect()
    assert [(row.minute_start, row.txn_count) for row in rows] == [
        (start, len(group)) for start, group in records_by_minute.items()
    ]
    for row in rows:
        users = {record.user_id for record in records_by_minute[row.minute_start]}
        seen_users |= users
        assert row.users_in_minute == pytest.approx(len(users), rel=0.05, abs=2)
        assert row.users_so_far == pytest.approx(len(seen_users), rel=0.05, abs=2)


def test_state_growth_when_cardinality_exceeds_sketch_buckets(spark):
    records = spark.range(600_000).selectExpr(
        "id div 5 AS arrival_ms", "string(id % 400000) AS user_id"
    )
    rows = estimates.estimate_state_growth(records).orderBy("minute_start").collect()
    assert [row.users_in_minute for row in rows] == pytest.approx(
        [300_000, 300_000], rel=0.03
    )
    assert [row.users_so_far for row in rows] == pytest.approx(
        [300_000, 400_000], rel=0.03
    )


def test_window_users_across_multiple_batches(spark, data_dir):
    records = read_records(data_dir)
    groups = _group_by(
        records, lambda record: (record.event_time // 10_000 * 10_000, record.category)
    )
    with overridden(spark, {BATCH_ROWS_SETTING: str(len(records) // 3 + 1)}):
        rows = windows.approx_window_users_stream(spark, data_dir).collect()
    assert Counter((row.window_start, row.category) for row in rows) == Counter(
        groups.keys()
    )
    for row in rows:
        group = groups[row.window_start, row.category]
        user_count = len({record.user_id for record in group} - {None})
        assert row.txn_count == len(group)
        assert row.user_estimate == pytest.approx(
            user_count, rel=0.05, abs=min(user_count, 1)
        )
