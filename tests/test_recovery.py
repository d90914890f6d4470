"""Tests for crash recovery, checkpoints and savepoints."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from tests.support import (
    assert_matches_sql,
    create_df,
    make_message,
    to_row_multiset,
    read_text_lines,
)
from tillstream.plans import sql
from tillstream.plans.catalog import PLANS
from tillstream.plans.replaying import restarted, resumed
from tillstream.rules import WindowRule
from tillstream.schemas import MESSAGES, SAVED_OFFSETS, SAVED_TOTALS
from tillstream.session import overridden
from tillstream.sources.replay import Replay
from tillstream.sources.tables import get_records_topic
from tillstream.sources.topics import BATCH_ROWS_SETTING
from tillstream.streaming.ingest import CrashDrillJob, IngestJob
from tillstream.streaming.job import StreamJob
from tillstream.streaming.resends import ResendFilterJob
from tillstream.streaming.saved_totals import TotalsTable, get_latest_exported_savepoint
from tillstream.streaming.savepoints import Savepoint
from tillstream.streaming.totals import TOTALS, RunningTotalsJob
from tillstream.streaming.windows import (
    PeriodicSummaryJob,
    WindowSummaryJob,
    WindowUsersJob,
)


def _crash_after_pause(
    job: StreamJob,
    replay: Replay,
    sink_class: type,
    method_name: str,
    fail_after_call: bool,
) -> None:
    """Run the job and inject a failure before or after a sink method call in the first batch after the replay pause."""
    original_method = getattr(sink_class, method_name)

    def inject_failure(*args) -> None:
        if fail_after_call:
            original_method(*args)
        raise OSError("made-up outage")

    with job, pytest.MonkeyPatch.context() as patch:
        replay.play_to_pause(job)
        patch.setattr(sink_class, method_name, inject_failure)
        with pytest.raises(StreamingQueryException, match="made-up outage"):
            replay.play(job)


def _simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss by removing all cached blocks and unregistering all shuffle outputs."""
    spark_env = spark._jsc.sc().env()
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def _read_file_contents(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize(
    "name", ["running_totals_job", "late_data_job", "resend_dedup_stream"]
)
def test_batch_recovers_from_executor_loss(spark, awkward_dir, monkeypatch, name):
    """Stateful stages are recomputed after executor loss and must emit the same rows without double counting."""

    def run_with_executor_loss(session: SparkSession, *actions) -> None:
        for action in actions:
            _simulate_executor_loss(session)
            action()

    monkeypatch.setattr("tillstream.streaming.job.run_together", run_with_executor_loss)
    monkeypatch.setattr(
        "tillstream.streaming.windows.run_together", run_with_executor_loss
    )
    with overridden(spark, {BATCH_ROWS_SETTING: "350"}):
        assert_matches_sql(PLANS[name](spark, awkward_dir), name, awkward_dir)


def test_crash_drill_writes_batch_only_to_transactions_table(config, send, tmp_path):
    send(make_message(1, 0), make_message(2, 0, amount="made-up nonsense"))
    job = CrashDrillJob(config)
    job.armed = True
    with job, pytest.raises(StreamingQueryException, match="recovery drill"):
        job.catch_up()
    assert job.transactions.table.read().count() == 1
    assert job.quarantine.read().count() == 0
    assert read_text_lines(tmp_path / "output" / "logs") == []


def test_savepoint_is_immutable_and_restores_with_any_partition_count(
    config, send, folder
):
    send(make_message(1, 0, amount=0.004), make_message(2, 0, "silent"))
    with RunningTotalsJob(config) as original_job:
        original_job.catch_up()
        savepoint_dir = original_job.snapshot().save(folder / "savepoints", "evening")
        with pytest.raises(FileExistsError):
            original_job.snapshot().save(folder / "savepoints", "evening")
    original_contents = _read_file_contents(Path(savepoint_dir.path))

    send(make_message(3, 1, amount=0.004))
    for partitions in (1, 3):
        run_dir = folder / f"resumed-{partitions}"
        rescaled_config = replace(
            config,
            output=run_dir / "output",
            checkpoint=run_dir / "checkpoint",
            state_partitions=partitions,
        )
        with RunningTotalsJob(rescaled_config).restore(
            Savepoint.read(savepoint_dir)
        ) as job:
            job.catch_up()
        assert to_row_multiset(job.totals.read(), "line") == {
            ("user=ann runningCount=2 runningTotal=0.01",): 1
        }
        assert to_row_multiset(
            job.snapshot().state[TOTALS], "user_id", "txn_count"
        ) == {("ann", 2): 1, ("silent", 1): 1}
        assert (
            job.query.lastProgress.stateOperators[0].numShufflePartitions == partitions
        )
    assert _read_file_contents(Path(savepoint_dir.path)) == original_contents


@pytest.mark.parametrize(
    ("job_type", "result"),
    [
        (ResendFilterJob, lambda job: job.clean.read()),
        (PeriodicSummaryJob, lambda job: job.summaries.read()),
        (WindowUsersJob, lambda job: job.estimates.read()),
    ],
)
def test_savepoint_restore_matches_checkpoint_restart(
    spark, awkward_dir, job_type, result
):
    jobs = (
        run(job_type, get_records_topic(spark, awkward_dir), None)[0]
        for run in (restarted, resumed)
    )
    from_checkpoint, from_savepoint = (
        to_row_multiset(result(job).drop("batch_id")) for job in jobs
    )
    assert from_checkpoint and from_savepoint == from_checkpoint


def test_retained_checkpoints_are_readable_across_restarts(config, send):
    job = RunningTotalsJob(config)
    for msg_id in (1, 2):
        send(make_message(msg_id, msg_id, amount=2.5))
        with job:
            job.catch_up()
        states = [
            to_row_multiset(job.snapshot(batch_id).state[TOTALS])
            for batch_id in job.checkpoint.batch_ids()
        ]
        assert states == [
            {("ann", count, 2.5 * count): 1} for count in range(1, msg_id + 1)
        ]
    with pytest.raises(ValueError, match="keeps no checkpoint"):
        job.snapshot(7)


def test_stream_resumes_from_batch_merged_totals(spark, config, send, folder):
    messages = [
        make_message(1, 1),
        make_message(2, 2),
        make_message(3, 3, None, partition_id=5),
        make_message(4, 4),
    ]
    totals_df = create_df(spark, [(1, "ann", 10, 0.5)], SAVED_TOTALS)
    offsets_df = create_df(spark, [(1, 0, 2, 0)], SAVED_OFFSETS)
    table = TotalsTable(
        folder / "totals", get_latest_exported_savepoint(totals_df, offsets_df)
    )
    table.merge_unread(create_df(spark, messages[:3], MESSAGES))
    assert table.current().progress.position.next_msg_ids == {0: 3, 5: 4}
    assert to_row_multiset(table.quarantine(), "msg_id", "reason") == {
        (3, "no_user"): 1
    }

    send(*messages)
    with RunningTotalsJob(config).restore(table.current()) as job:
        job.catch_up()
    assert to_row_multiset(
        job.totals.read(), "record_id", "running_count", "running_total"
    ) == {(4, 12, 2.5): 1}


def test_rejects_start_or_restore_that_would_corrupt_output(config, send, folder):
    send(make_message(1, 0))
    with IngestJob(config) as job:
        job.catch_up()
    new_checkpoint_config = replace(config, checkpoint=folder / "another-checkpoint")
    with pytest.raises(FileExistsError, match="another checkpoint"):
        IngestJob(new_checkpoint_config).start()
    with pytest.raises(FileExistsError, match="needs a new checkpoint"):
        IngestJob(config).restore(job.snapshot())
    with pytest.raises(ValueError, match="cannot start from"):
        WindowSummaryJob(new_checkpoint_config).restore(job.snapshot())


def test_rejects_resuming_window_state_with_different_rule(config, send, folder):
    send(make_message(1, 0))
    with WindowSummaryJob(config) as job:
        job.catch_up()
    wider_window_config = replace(config, windows=WindowRule(size_ms=60_000))
    with pytest.raises(ValueError, match="cannot continue under"):
        WindowSummaryJob(wider_window_config).start()
    with pytest.raises(ValueError, match="cannot continue under"):
        WindowSummaryJob(
            replace(wider_window_config, checkpoint=folder / "resumed")
        ).restore(job.snapshot())
