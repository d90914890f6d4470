"""Savepoints: snapshots of a job's state and read position.

A savepoint consists of plain Parquet tables and a JSON metadata file, independent of any checkpoint. It is immutable,
is written and read by the executors, and can be restored with any number of state partitions.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, from_json, inline, lit

from tillstream.sources.topics import EARLIEST, ReadPosition
from tillstream.storage import Folder

STATE_FOLDER = "state"
_PROGRESS_FILE = "progress.json"

# Exports store the progress metadata as a single-row table.
_PROGRESS_TABLE = "progress"
_PROGRESS_SCHEMA = """position struct<next_msg_ids: map<string, bigint>, next_delivery: bigint>,
    max_event_time bigint, rules map<string, bigint>, clock_ms bigint, rows_read bigint"""


@dataclass(frozen=True)
class Progress:
    """A job's read position, maximum event time, applied rules, clock and cumulative input row count."""

    position: ReadPosition = EARLIEST
    max_event_time: int | None = None
    rules: dict[str, int] = field(default_factory=dict)
    clock_ms: int | None = None
    rows_read: int = 0

    def write(self, folder: Folder) -> None:
        folder.write_note(_PROGRESS_FILE, asdict(self))

    @classmethod
    def read(cls, folder: Folder) -> Progress:
        return cls.from_fields(**folder.read_note(_PROGRESS_FILE))

    @classmethod
    def from_fields(cls, position: dict, **kwargs) -> Progress:
        next_msg_ids = {
            int(partition): msg_id
            for partition, msg_id in position["next_msg_ids"].items()
        }
        return cls(ReadPosition(next_msg_ids, position["next_delivery"]), **kwargs)


@dataclass(frozen=True)
class Savepoint:
    """A job's state tables, keyed by name, and its progress."""

    state: dict[str, DataFrame]
    progress: Progress

    @classmethod
    def read(cls, folder: Folder) -> Savepoint:
        state_dir = folder / STATE_FOLDER
        state = {
            name: folder.spark.read.parquet((state_dir / name).path)
            for name in state_dir.names()
        }
        return cls(state, Progress.read(folder))

    def write(self, staging_dir: Folder) -> None:
        """Write the savepoint's files to a staging directory, which the caller must commit."""
        for name, df in self.state.items():
            df.write.parquet((staging_dir / STATE_FOLDER / name).path)
        self.progress.write(staging_dir)

    def save(self, savepoints_dir: Folder, name: str) -> Folder:
        """Atomically write the savepoint under ``name``, which must not already exist."""
        with savepoints_dir.draft() as staging_dir:
            self.write(staging_dir)
            staging_dir.move_to(savepoints_dir / name)
        return savepoints_dir / name

    def export(self, exports_dir: Folder, name: str) -> Folder:
        """Like ``save``, but write both state and progress as Parquet so other tools can read or produce the format."""
        progress_struct = from_json(
            lit(json.dumps(asdict(self.progress))), _PROGRESS_SCHEMA
        )
        progress_df = exports_dir.spark.range(1, numPartitions=1).select(
            inline(array(progress_struct))
        )
        with exports_dir.draft() as staging_dir:
            for table_name, df in (self.state | {_PROGRESS_TABLE: progress_df}).items():
                df.write.parquet((staging_dir / table_name).path)
            staging_dir.move_to(exports_dir / name)
        return exports_dir / name

    @classmethod
    def from_export(cls, folder: Folder) -> Savepoint:
        state = {
            name: folder.spark.read.parquet((folder / name).path)
            for name in folder.names()
        }
        progress_row = state.pop(_PROGRESS_TABLE).first()
        return cls(state, Progress.from_fields(**progress_row.asDict(recursive=True)))
