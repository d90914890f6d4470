"""A heartbeat-based registry for monitoring and stopping jobs across processes."""

import time
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from tillstream.storage import Folder
from tillstream.streaming.job import StreamJob

_POLL_SECONDS = 1.0

# A process is considered dead after this long without a heartbeat.
_ENTRY_TTL = timedelta(seconds=30)

_STOP_REQUEST = "stop"


class JobBoard:
    """Tracks running jobs as ``<job>/<run>`` entries in a shared directory."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def _live_runs(self, name: str) -> dict[str, datetime]:
        """Return the last heartbeat time of each unexpired run of a job."""
        heartbeats = {
            run_id: (self.folder / name / run_id).modified_at()
            for run_id in (self.folder / name).names()
        }
        return {
            run_id: ts
            for run_id, ts in heartbeats.items()
            if datetime.now(UTC) - ts < _ENTRY_TTL
        }

    def is_running(self, name: str) -> bool:
        return bool(self._live_runs(name))

    def await_vacancy(self, name: str) -> None:
        """Wait for entries left by dead processes to expire. Raises if a new heartbeat arrives."""
        initial_runs = self._live_runs(name)
        while runs := self._live_runs(name):
            if runs.items() - initial_runs.items():
                raise ValueError(f"job {name!r} is already running in another process")
            time.sleep(_POLL_SECONDS)

    def request_stop(self, name: str) -> None:
        """Signal a job's active runs to stop. Future runs are not affected."""
        runs = self._live_runs(name)
        if not runs:
            raise ValueError(f"job {name!r} is not running")
        for run_id in runs:
            (self.folder / name / run_id / _STOP_REQUEST).create()

    def supervise(self, jobs: Sequence[StreamJob]) -> None:
        """Register started jobs and send heartbeats until all terminate. Re-raises the first job failure."""
        entries = {
            job: (self.folder / job.name / uuid.uuid4().hex).create() for job in jobs
        }
        try:
            while entries:
                time.sleep(_POLL_SECONDS)
                for job, entry in list(entries.items()):
                    if (entry / _STOP_REQUEST).exists():
                        job.stop()
                    if job.is_running:
                        entry.touch()
                    else:
                        entries.pop(job).discard()
                        job.live_query().awaitTermination()
        finally:
            for entry in entries.values():
                entry.discard()
