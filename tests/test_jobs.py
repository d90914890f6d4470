"""Tests for streaming job output, console echo, quarantine and state eviction. Malformed payloads are synthetic."""

import json
import time
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    Message,
    make_message,
    to_row_multiset,
    read_text_lines,
    write_tables,
)
from tillstream.functions.clock import HOUR_MS
from tillstream.plans.catalog import PLANS
from tillstream.streaming.config import JobConfig
from tillstream.streaming.ingest import IngestJob
from tillstream.streaming.late_data import CORRECTIONS_PER_RUN, LateDataJob
from tillstream.streaming.manager import JOB_TYPES
from tillstream.streaming.totals import RunningTotalsJob
from tillstream.streaming.windows import (
    WINDOW_STATE,
    SEEN_IDS,
    DedupSummaryJob,
    WindowSummaryJob,
)

TRUNCATED_MESSAGE = Message(99, 0, 1, "ann", '{"userId":"ann","eventTime":900000')


@pytest.fixture
def logs(tmp_path):
    return tmp_path / "output" / "logs"


def test_ingest_partitions_logs_by_arrival_hour_echoes_and_quarantines(
    config, send, logs, console
):
    send(
        make_message(1, HOUR_MS - 1, "zoë"),
        TRUNCATED_MESSAGE,
        make_message(2, HOUR_MS, None, amount=1.25e7, eventTime=5),
    )
    with IngestJob(config) as job:
        job.catch_up()
    first_line = "user=zoë category=books amount=1.0 eventTime=3599999"
    second_line = "user=null category=books amount=1.25E7 eventTime=5"
    assert read_text_lines(logs / "ingest" / "hour_folder=1970-01-01--00") == [
        first_line
    ]
    assert read_text_lines(logs / "ingest" / "hour_folder=1970-01-01--01") == [
        second_line
    ]
    assert sorted(console()) == [second_line, first_line]
    assert to_row_multiset(job.quarantine.read(), "payload", "reason") == {
        (TRUNCATED_MESSAGE.payload, "malformed"): 1
    }


@pytest.mark.parametrize("echo", [True, False])
def test_console_prints_each_line_once_only_when_echo_is_enabled(
    config, send, logs, console, echo
):
    send(*(make_message(n, n) for n in range(5_000)))
    with IngestJob(replace(config, echo=echo, max_file_bytes=20_000)) as job:
        job.catch_up()
    assert len(set(read_text_lines(logs))) == 5_000
    assert sorted(console()) == (sorted(read_text_lines(logs)) if echo else [])


def test_default_trigger_interval_is_ten_seconds(config, send):
    send(make_message(1, 0))
    with IngestJob(JobConfig(config.topic, config.output, config.checkpoint)) as job:
        assert job.query._jsq.streamingQuery().trigger().intervalMs() == 10_000
        while job.is_running and not job.checkpoint.batch_ids():
            time.sleep(0.1)
    assert job.transactions.read().count() == 1


def test_graceful_stop_commits_only_the_in_flight_batch(config, send, monkeypatch):
    started_batch_ids = []
    original_process = IngestJob.process

    def slow_process(job: IngestJob, batch) -> None:
        started_batch_ids.append(batch.id)
        send(make_message(2, 2))
        time.sleep(1)
        original_process(job, batch)

    monkeypatch.setattr(IngestJob, "process", slow_process)
    monkeypatch.setattr("tillstream.streaming.job._POLL_SECONDS", 4)
    send(make_message(1, 1))
    with IngestJob(config) as job:
        while job.is_running and not started_batch_ids:
            time.sleep(0.05)
    assert job.query.exception() is None
    assert (
        started_batch_ids == job.checkpoint.batch_ids() == [0]
        and job.transactions.read().count() == 1
    )


def test_strict_job_fails_on_malformed_payload_and_resumes_in_lenient_mode(
    config, send, logs
):
    send(make_message(1, 0), TRUNCATED_MESSAGE)
    with IngestJob(replace(config, strict=True)) as job, pytest.raises(
        StreamingQueryException
    ) as exc_info:
        job.catch_up()
    assert f"Failed to parse Transaction from: {TRUNCATED_MESSAGE.payload}" in str(
        exc_info.value
    )
    assert read_text_lines(logs) == []
    with IngestJob(config) as job:
        job.catch_up()
    assert len(read_text_lines(logs)) == job.quarantine.read().count() == 1


def test_window_is_emitted_and_evicted_when_watermark_reaches_window_end(
    config, send, logs
):
    with WindowSummaryJob(config) as job:
        send(
            make_message(1, 0, amount=0.1),
            make_message(2, 14_999),
            make_message(3, 14_999, amount=0.2, eventTime=9_999),
        )
        job.catch_up()
        assert read_text_lines(logs) == []
        send(make_message(4, 15_000), make_message(5, 15_000, eventTime=9_999))
        job.catch_up()
    assert read_text_lines(logs) == [
        "window[0 - 10000] category=books count=2 total=0.3"
    ]
    assert to_row_multiset(
        job.snapshot().state[WINDOW_STATE], "window_start", "txn_count"
    ) == {(10_000, 2): 1}


def test_dedup_state_is_evicted_when_window_closes(config, send, logs):
    with DedupSummaryJob(config) as job:
        send(make_message(1, 0))
        job.catch_up()
        send(make_message(2, 5, txnId="t1", eventTime=0), make_message(3, 15_000))
        job.catch_up()
    assert read_text_lines(logs) == [
        "window[0 - 10000] category=books count=1 total=1.0"
    ]
    assert to_row_multiset(job.snapshot().state[SEEN_IDS]) == {("t3", 15_000): 1}


def test_late_data_job_writes_two_logs_and_echoes_only_late_records(
    config, send, logs, console
):
    send(
        *(
            make_message(n, n, eventTime=event_ms)
            for n, event_ms in enumerate([0, 15_000, 1, 20_000, 2])
        )
    )
    with LateDataJob(config) as job:
        job.catch_up()
    late_line = "LATE user=ann category=books amount=1.0 eventTime=2"
    assert read_text_lines(logs / "ontime") == [
        f"window[0 - 10000] category=books count={count}" for count in (1, 2)
    ]
    assert read_text_lines(logs / "late") == [late_line]
    assert console() == [late_line]


def test_window_with_many_corrections_emits_each_count_once(spark, config):
    num_corrections = 2 * CORRECTIONS_PER_RUN + 1
    payload_expr = (
        f"if(id = 1, '{json.dumps({'eventTime': 15_000})}', '{{}}') AS payload"
    )
    columns = (
        "id AS msg_id",
        "0 AS partition_id",
        "0 AS arrival_ms",
        "'ann' AS msg_key",
        payload_expr,
    )
    config.topic.append(spark.range(2 + num_corrections).selectExpr(*columns))
    with LateDataJob(config) as job:
        job.catch_up()
    assert sorted(row.txn_count for row in job.counts.table.read().collect()) == list(
        range(1, num_corrections + 2)
    )


def test_running_totals_keep_unrounded_sum_across_batches(config, send, logs):
    with RunningTotalsJob(config) as job:
        send(
            make_message(1, 0, amount=0.004),
            make_message(2, 0, None),
            TRUNCATED_MESSAGE,
        )
        job.catch_up()
        send(make_message(3, 2, amount=0.004))
        job.catch_up()
    assert read_text_lines(logs) == [
        "user=ann runningCount=1 runningTotal=0.0",
        "user=ann runningCount=2 runningTotal=0.01",
    ]
    assert set(to_row_multiset(job.quarantine.read(), "msg_id", "reason")) == {
        (2, "no_user"),
        (99, "malformed"),
    }


@pytest.mark.parametrize("job_type", JOB_TYPES.values())
def test_job_reads_raw_topic_once_and_quarantines_malformed_messages(
    config, send, job_type
):
    send(make_message(1, 0), TRUNCATED_MESSAGE)
    with job_type(config) as job:
        job.catch_up()
    assert to_row_multiset(job.quarantine.read(), "msg_id") == {(99,): 1}
    sources = [
        source for progress in job.query.recentProgress for source in progress.sources
    ]
    assert (
        sum(
            source.numInputRows
            for source in sources
            if config.topic.folder.path in source.description
        )
        == 2
    )


@pytest.mark.parametrize("job_type", JOB_TYPES.values())
def test_job_handles_out_of_range_amount_and_event_time(config, send, job_type):
    out_of_range = {
        "amount": make_message(2, 0, amount=-1e300),
        "event_time": make_message(3, 0, eventTime=2**63 - 1),
    }
    send(make_message(1, 0), *out_of_range.values())
    with job_type(config) as job:
        job.catch_up()
    expected = {
        (out_of_range[column].msg_id, "out_of_range"): 1 for column in job.computes_with
    }
    assert to_row_multiset(job.quarantine.read(), "msg_id", "reason") == expected


def test_stream_and_backfill_handle_large_amounts_consistently(spark, tmp_path):
    amounts = [1, 2e15, 1, 5e17, 1e22]
    data_dir = write_tables(
        tmp_path,
        txn_messages=[
            make_message(n, n, amount=amount) for n, amount in enumerate(amounts)
        ],
    )
    stream_df = PLANS["running_totals_job"](spark, data_dir, str(tmp_path / "stream"))
    backfill_df = PLANS["window_totals_backfill"](
        spark, data_dir, str(tmp_path / "batch")
    )
    assert max(to_row_multiset(stream_df, "running_count", "running_total")) == (
        4,
        5.02e17,
    )
    assert to_row_multiset(backfill_df, "txn_count", "total") == {(4, 5.02e17): 1}
    for quarantine_dir in ("stream/output/tables/quarantine", "batch/quarantine"):
        assert to_row_multiset(
            spark.read.parquet(str(tmp_path / quarantine_dir)), "msg_id", "reason"
        ) == {(4, "out_of_range"): 1}


def test_job_leaves_session_config_unchanged(spark, config, send):
    original_conf = spark.conf.getAll
    send(make_message(1, 0))
    with RunningTotalsJob(replace(config, state_partitions=2)) as job:
        job.catch_up()
    assert spark.conf.getAll == original_conf
