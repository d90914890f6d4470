"""Job lifecycle management: start, list, stop, save and restore jobs by name."""

from dataclasses import replace
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillstream.storage import Folder
from tillstream.streaming.config import JobConfig
from tillstream.streaming.inactivity import (
    InactivityJob,
    SessionsJob,
    UserStatusJob,
    WallClockInactivityJob,
)
from tillstream.streaming.ingest import IngestJob
from tillstream.streaming.job import StreamJob
from tillstream.streaming.late_data import (
    LateDataJob,
    PeriodicLateDataJob,
    WindowCountsJob,
)
from tillstream.streaming.resends import ResendFilterJob
from tillstream.streaming.savepoints import Savepoint
from tillstream.streaming.totals import RunningTotalsJob
from tillstream.streaming.windows import (
    DedupSummaryJob,
    PeriodicSummaryJob,
    WindowSummaryJob,
    WindowUsersJob,
)

CORE_JOBS = (IngestJob, WindowSummaryJob, RunningTotalsJob, LateDataJob, InactivityJob)
_OTHER_JOBS = (
    WallClockInactivityJob,
    SessionsJob,
    UserStatusJob,
    ResendFilterJob,
    DedupSummaryJob,
    WindowCountsJob,
    WindowUsersJob,
    PeriodicSummaryJob,
    PeriodicLateDataJob,
)
JOB_TYPES: dict[str, type[StreamJob]] = {
    job.name: job for job in (*CORE_JOBS, *_OTHER_JOBS)
}


class JobManager:
    """Runs jobs on one topic. Each job gets its own output and checkpoint subfolders, named after the job.

    When used as a context manager, it stops all of its jobs on exit.
    """

    def __init__(self, config: JobConfig):
        self.config = config
        self._jobs: dict[str, StreamJob] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error) -> None:
        for job in self._jobs.values():
            job.stop()

    def job(self, name: str) -> StreamJob:
        """Get or create the named job without starting it."""
        if name not in JOB_TYPES:
            raise ValueError(
                f"unknown job {name!r}; choose from {', '.join(JOB_TYPES)}"
            )
        if name not in self._jobs:
            job_config = replace(
                self.config,
                output=self.config.output / name,
                checkpoint=self.config.checkpoint / name,
            )
            self._jobs[name] = JOB_TYPES[name](job_config)
        return self._jobs[name]

    def start(self, name: str) -> StreamJob:
        """Start a job, or resume it from its checkpoint."""
        job = self.job(name)
        if job.is_running:
            raise ValueError(f"job {name!r} is already running")
        return job.start()

    def stop(self, name: str) -> None:
        self.job(name).stop()

    def save(self, name: str, savepoints_dir: Folder, savepoint_name: str) -> Folder:
        """Write the state and read position of a running or stopped job to a named savepoint."""
        return self.job(name).snapshot().save(savepoints_dir, savepoint_name)

    def restore(self, name: str, savepoint_dir: Folder) -> StreamJob:
        """Initialize a job from a savepoint without starting it. The job must not have a checkpoint yet."""
        return self.job(name).restore(Savepoint.read(savepoint_dir))

    def running(self) -> list[StreamJob]:
        """Return the jobs started by this manager that are still running."""
        return [job for job in self._jobs.values() if job.is_running]

    def known(self) -> list[StreamJob]:
        """Return the jobs that have a checkpoint, including those run by other processes."""
        return [
            self.job(name)
            for name in self.config.checkpoint.names()
            if name in JOB_TYPES
        ]

    def sink_report(self) -> DataFrame:
        """Return the job name and committed line count for each text sink of the checkpointed jobs."""
        count_dfs = [
            sink.table.read().agg(lit(sink.name), lit(job.name), count("*"))
            for job in self.known()
            for sink in job.sinks.values()
        ]
        empty_df = self.config.topic.spark.createDataFrame(
            [], "sink string, job string, line_count bigint"
        ).limit(0)
        return reduce(DataFrame.union, count_dfs, empty_df)
