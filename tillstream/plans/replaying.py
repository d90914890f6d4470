"""Helpers for replaying a stored table through streaming jobs."""

from dataclasses import replace
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from tillstream.sinks.batches import BATCH_ID
from tillstream.sources.replay import Replay
from tillstream.sources.topics import TableTopic
from tillstream.storage import resolve_work_folder
from tillstream.streaming.config import JobConfig
from tillstream.streaming.job import StreamJob
from tillstream.streaming.savepoints import Savepoint

Job = TypeVar("Job", bound=StreamJob)


def build_replay_config(replay: Replay, output: str | None, **options) -> JobConfig:
    """Build a config with results and checkpoint under ``output``, a zero trigger interval, and extra ``options``."""
    folder = resolve_work_folder(replay.topic.spark, output)
    locations = replay.topic, folder / "output", folder / "checkpoint"
    return JobConfig(
        *locations, trigger_ms=0, state_partitions=replay.state_partitions, **options
    )


def _finish_replay(job: Job, replay: Replay, drain: bool) -> Job:
    with job:
        replay.play(job)
        if drain:
            job.drain(replay.span.last_ms)
    return job


def run_replay(
    job_type: type[Job],
    table: TableTopic,
    output: str | None,
    period_ms: int | None = None,
    drain: bool = False,
    **options,
) -> Job:
    """Replay the entire table and return the stopped job. With ``drain``, advance its clock past the last row."""
    with Replay(table, period_ms) as replay:
        config = build_replay_config(
            replay, output, total_rows=replay.span.rows if drain else None, **options
        )
        return _finish_replay(job_type(config), replay, drain)


def _run_number(first_job: StreamJob) -> Column:
    """Return a ``run_no`` column identifying which of two consecutive runs wrote each row of their shared output."""
    is_first_run = col(BATCH_ID) <= first_job.checkpoint.last_batch_id()
    return when(is_first_run, 1).otherwise(2).cast("bigint").alias("run_no")


def restarted(
    job_type: type[Job],
    table: TableTopic,
    output: str | None,
    drain: bool = False,
    **options,
) -> tuple[Job, Column]:
    """Like ``run_replay``, but restart the job from its checkpoint halfway through the arrival time range.

    Returns the restarted job and a ``run_no`` column for its output rows.
    """
    with Replay(table, pause=True) as replay:
        config = build_replay_config(replay, output, **options)
        with job_type(config) as first_job:
            replay.play_to_pause(first_job)
        run_no = _run_number(first_job)
        return _finish_replay(job_type(config), replay, drain), run_no


def resumed(
    job_type: type[Job],
    table: TableTopic,
    output: str | None,
    drain: bool = False,
    **options,
) -> tuple[Job, Column]:
    """Like ``restarted``, but restore the new job from the ``midway`` savepoint with a separate checkpoint."""
    folder = resolve_work_folder(table.spark, output)
    with Replay(table, pause=True) as replay:
        config = build_replay_config(replay, folder.path, **options)
        with job_type(config) as first_job:
            replay.play_to_pause(first_job)
            savepoint_dir = first_job.snapshot().save(folder / "savepoints", "midway")
        resumed_job = job_type(
            replace(config, checkpoint=folder / "checkpoint-resumed")
        ).restore(Savepoint.read(savepoint_dir))
        return _finish_replay(resumed_job, replay, drain), _run_number(first_job)
