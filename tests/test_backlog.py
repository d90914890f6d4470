"""Tests for jobs that start with a backlog. The malformed payload is synthetic."""

import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import Message, make_message, to_row_multiset
from tillstream.session import overridden
from tillstream.sources.topics import (
    BATCH_ROWS_SETTING,
    EARLIEST,
    ReadPosition,
    build_range_glob,
)
from tillstream.streaming.ingest import IngestJob
from tillstream.streaming.totals import RunningTotalsJob


@pytest.fixture
def backlog(send):
    """Send nine messages in deliveries of 1, 2, 4, 1 and 1."""
    for ids in ([1], [2, 3], [4, 5, 6, 7], [8], [9]):
        send(*(make_message(n, n) for n in ids))


@pytest.mark.usefixtures("backlog")
def test_backlog_splits_at_delivery_boundaries(config):
    assert config.topic.backlog_cuts(EARLIEST, 3) == [2, 3]
    assert config.topic.backlog_cuts(EARLIEST, 9) == []
    assert config.topic.backlog_cuts(ReadPosition(next_delivery=2), 5) == [4]


@pytest.mark.usefixtures("backlog")
def test_backlog_is_committed_in_bounded_batches_in_arrival_order(spark, config):
    with overridden(spark, {BATCH_ROWS_SETTING: "3"}), RunningTotalsJob(config) as job:
        job.catch_up()
    expected = {
        (n, n, batch_id): 1 for n, batch_id in enumerate([0, 0, 0, 1, 1, 1, 1, 2, 2], 1)
    }
    assert (
        to_row_multiset(job.totals.read(), "record_id", "running_count", "batch_id")
        == expected
    )


@pytest.mark.usefixtures("backlog")
def test_job_resumes_after_stopping_mid_backlog(config):
    config = replace(config, backlog_rows=1)
    with IngestJob(config) as job:
        while job.is_running and not job.checkpoint.batch_ids():
            time.sleep(0.02)
    assert not job.is_running and 0 < job.transactions.read().count() < 9
    with IngestJob(config) as job:
        job.catch_up()
    assert to_row_multiset(job.transactions.read(), "record_id") == {
        (n,): 1 for n in range(1, 10)
    }


def test_failed_backlog_batch_is_replayed_even_if_row_limit_changes(config, send):
    for message in (
        make_message(1, 1),
        Message(2, 0, 2, "ann", "{"),
        make_message(3, 3),
        make_message(4, 4),
    ):
        send(message)
    with IngestJob(replace(config, backlog_rows=2, strict=True)) as job, pytest.raises(
        StreamingQueryException
    ):
        job.catch_up()
    with IngestJob(replace(config, backlog_rows=1)) as job:
        job.catch_up()
    assert to_row_multiset(job.transactions.read(), "record_id", "batch_id") == {
        (1, 0): 1,
        (3, 1): 1,
        (4, 2): 1,
    }


def test_range_glob_matches_only_numbers_in_range(spark, tmp_path):
    numbers = [0, 1, 9, 10, 18, 19, 20, 99, 100, 109, 110, 200, 1000]
    for number in numbers:
        (tmp_path / str(number)).write_text(str(number))
    for start, end in [(0, None), (9, None), (19, None), (109, None), (9, 20)]:
        input_files = spark.read.text(
            f"{tmp_path}/{build_range_glob(start, end)}"
        ).inputFiles()
        expected = [
            number
            for number in numbers
            if start <= number and (end is None or number < end)
        ]
        assert sorted(int(path.rpartition("/")[2]) for path in input_files) == expected
