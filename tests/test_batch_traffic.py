"""Tests that streaming jobs keep traffic to the driver low as their input and state grow."""

from dataclasses import replace

import pytest

from tests.support import Record, make_message, to_row_multiset, write_tables
from tillstream.session import overridden, get_shuffle_partitions
from tillstream.sources.replay import Replay
from tillstream.sources.tables import get_records_topic
from tillstream.storage import Folder
from tillstream.streaming.job import StreamJob
from tillstream.streaming.manager import JobManager
from tillstream.streaming.resends import ResendFilterJob
from tillstream.streaming.savepoints import Savepoint
from tillstream.streaming.totals import RunningTotalsJob
from tillstream.streaming.windows import PeriodicSummaryJob


@pytest.fixture
def observed(monkeypatch):
    """Provide a function that registers a per-batch callback and returns the list its results are appended to."""

    def observe(callback) -> list:
        results = []
        original_method = StreamJob._keep_books

        def spy(job, batch, before) -> None:
            results.append(callback(batch))
            original_method(job, batch, before)

        monkeypatch.setattr(StreamJob, "_keep_books", spy)
        return results

    return observe


def _reports_state_metrics(batch) -> bool:
    """Check the lineage for a state store. Tasks report metrics for their full lineage, even when reading a cache."""
    return b"StateStore" in batch.emitted.rdd.toDebugString()


def test_backlog_batches_report_no_state_metrics(config, send, observed):
    send(make_message(1, 1))
    send(make_message(2, 2))
    has_state_metrics = observed(_reports_state_metrics)
    with RunningTotalsJob(replace(config, backlog_rows=1, state_partitions=2)) as job:
        job.catch_up()
    assert has_state_metrics == [False, False]
    assert to_row_multiset(job.totals.read(), "running_count", "batch_id") == {
        (1, 0): 1,
        (2, 1): 1,
    }


def test_large_batch_scales_beyond_state_partitions_and_removes_temp_files(
    spark, config, send, observed, monkeypatch
):
    monkeypatch.setattr("tillstream.streaming.job._ROWS_PER_SHUFFLE_PARTITION", 1)
    send(*(make_message(n, n) for n in range(20)))
    observations = observed(
        lambda batch: (
            get_shuffle_partitions(batch.records.sparkSession),
            batch.records.inputFiles(),
        )
    )
    with RunningTotalsJob(replace(config, state_partitions=2)) as job:
        job.catch_up()
    [(partitions, files)] = observations
    assert partitions == get_shuffle_partitions(spark)
    assert job.query.lastProgress.stateOperators[0].numShufflePartitions == 2
    assert files and not any(Folder(spark, file).exists() for file in files)


def test_state_partitions_grow_no_faster_than_sqrt_of_row_count(spark, tmp_path):
    topic = get_records_topic(spark, write_tables(tmp_path, txn_records=[Record(1, 0)]))
    with overridden(spark, {"spark.sql.shuffle.partitions": "100000"}), Replay(
        topic
    ) as replay:
        replay.span = replace(replay.span, rows=10**8)
        baseline = replay.state_partitions
        replay.span = replace(replay.span, rows=10**12)
        assert (
            spark.sparkContext.defaultParallelism
            <= baseline
            < replay.state_partitions
            <= 100 * (baseline + 1)
        )
        assert replay.state_partitions < get_shuffle_partitions(spark)


def test_resend_filter_does_not_broadcast_ids(config, send, monkeypatch, capsys):
    send(make_message(1, 1), make_message(2, 2, txnId="t1"), make_message(3, 3))
    job = ResendFilterJob(replace(config, state_partitions=2))
    original_write = job.clean.write
    monkeypatch.setattr(
        job.clean,
        "write",
        lambda df, batch_id: (df.explain(), original_write(df, batch_id)),
    )
    with job:
        job.catch_up()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
    assert to_row_multiset(job.clean.read(), "record_id") == {(1,): 1, (3,): 1}


def test_job_restored_from_savepoint_reports_no_state_metrics(
    config, send, folder, observed
):
    config = replace(config, state_partitions=2)
    send(make_message(1, 1))
    with RunningTotalsJob(config) as original_job:
        original_job.catch_up()
        savepoint_dir = original_job.snapshot().save(folder / "savepoints", "midway")
    send(make_message(2, 2))
    has_state_metrics = observed(_reports_state_metrics)
    with RunningTotalsJob(replace(config, checkpoint=folder / "resumed")).restore(
        Savepoint.read(savepoint_dir)
    ) as restored_job:
        restored_job.catch_up()
    assert has_state_metrics == [False]
    assert to_row_multiset(
        restored_job.totals.read(), "record_id", "running_count"
    ) == {(1, 1): 1, (2, 2): 1}


def test_job_restarted_by_name_reports_no_state_metrics(config, send, observed):
    has_state_metrics = observed(_reports_state_metrics)
    with JobManager(replace(config, state_partitions=2)) as manager:
        for n in (1, 2):
            send(make_message(n, n))
            manager.start(RunningTotalsJob.name).catch_up()
            manager.stop(RunningTotalsJob.name)
    assert has_state_metrics == [False, False]
    assert to_row_multiset(manager.sink_report(), "sink", "line_count") == {
        ("totals", 2): 1
    }


def test_periodic_summary_batches_report_no_state_metrics(config, send, observed):
    has_state_metrics = observed(_reports_state_metrics)
    with PeriodicSummaryJob(
        replace(config, idle_batches=False, state_partitions=2)
    ) as job:
        for n in range(3):
            send(make_message(n, n * 20_000))
            job.catch_up()
    assert has_state_metrics == [False, False, False]
    assert to_row_multiset(job.summaries.read(), "window_start", "txn_count") == {
        (0, 1): 1
    }
