"""A job's checkpoint directory, which holds everything needed to resume it.

``query``
    The streaming query checkpoint: Spark's offsets, commits and state store.
``carried``
    State tables passed from one micro-batch to the next.
``progress``
    The read position, maximum event time and arrival clock after each batch.
``origin``
    A copy of the savepoint that the job was restored from, if any.
"""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillstream.sinks.batches import BATCH_ID, BatchFolders, BatchTable
from tillstream.storage import Folder
from tillstream.streaming.savepoints import STATE_FOLDER, Progress, Savepoint

RETAINED_BATCHES_SETTING = "spark.sql.streaming.minBatchesToRetain"

_ORIGIN_FILE = "origin.json"


class Checkpoint:
    """A job's checkpoint, keyed by output batch id. Ids start above 0 when appending to another job's output."""

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self.folder = folder
        self.query = folder / "query"
        self._origin = folder / "origin"
        self._progress = BatchFolders(folder / "progress")
        self._carried: dict[str, BatchTable] = {}
        self._kept_batches = int(self.spark.conf.get(RETAINED_BATCHES_SETTING))

    def begin_at(self, savepoint: Savepoint, first_batch_id: int) -> None:
        """Copy a savepoint into an unused checkpoint, so that later restarts do not need the original."""
        if self.folder.names():
            raise FileExistsError(
                f"{self.folder.path} is in use; a restore needs a new checkpoint folder"
            )
        with self.folder.draft() as staging_dir:
            savepoint.write(staging_dir)
            staging_dir.write_note(_ORIGIN_FILE, {"first_batch_id": first_batch_id})
            staging_dir.move_to(self._origin)
        self.first_batch_id = first_batch_id

    @cached_property
    def first_batch_id(self) -> int:
        return (
            self._origin.read_note(_ORIGIN_FILE)["first_batch_id"]
            if self._origin.exists()
            else 0
        )

    def batch_ids(self) -> list[int]:
        """Return the ids of committed batches whose state is still retained, in ascending order."""
        commits = (self.query / "commits").names()
        return sorted(
            self.first_batch_id + int(name) for name in commits if name.isdigit()
        )

    def last_batch_id(self) -> int:
        """Return the latest committed batch id, or ``first_batch_id - 1`` (the initial state) if there is none."""
        return max(self.batch_ids(), default=self.first_batch_id - 1)

    def committed_at(self, batch_id: int) -> datetime:
        return (
            self.query / "commits" / str(batch_id - self.first_batch_id)
        ).modified_at()

    def progress_after(self, batch_id: int) -> Progress:
        if batch_id >= self.first_batch_id:
            return Progress.read(self._progress.folder_of(batch_id))
        return self.origin_progress()

    def last_progress(self) -> Progress:
        return self.progress_after(self.last_batch_id())

    def origin_progress(self) -> Progress:
        return Progress.read(self._origin) if self._origin.exists() else Progress()

    def save_progress(self, progress: Progress, batch_id: int) -> None:
        self._progress.commit(batch_id, progress.write)
        self._progress.expire(before=batch_id - self._kept_batches)

    def carried_after(self, name: str, schema: StructType, batch_id: int) -> DataFrame:
        """Read a state table as of the end of the given batch."""
        if batch_id < self.first_batch_id:
            return self.origin_table(name, schema)
        return self._carried_table(name, schema).read([batch_id]).drop(BATCH_ID)

    def carry(
        self, name: str, schema: StructType, state_df: DataFrame, batch_id: int
    ) -> None:
        """Write a state table for the next batch and expire old versions."""
        table = self._carried_table(name, schema)
        table.write(state_df, batch_id)
        table.expire(before=batch_id - self._kept_batches)

    def _carried_table(self, name: str, schema: StructType) -> BatchTable:
        return self._carried.setdefault(
            name, BatchTable(self.folder / "carried" / name, schema)
        )

    def aggregation_after(self, batch_id: int) -> DataFrame:
        """Read the state store after a batch, with grouping columns in ``key`` and aggregation buffers in ``value``.

        Spark names each buffer after its aggregate function, such as ``value.max``, so duplicate names are
        ambiguous. An aggregation whose state is read must therefore use each function only once.
        """
        # The reader needs the state store coordinator, which is initialized with the session's query manager.
        _ = self.spark.streams
        reader = self.spark.read.format("statestore").option(
            "batchId", batch_id - self.first_batch_id
        )
        return reader.load(self.query.path)

    def origin_table(self, name: str, schema: StructType) -> DataFrame:
        """Read a state table from the initial savepoint, or return an empty DataFrame if there is no savepoint."""
        paths = (
            [(self._origin / STATE_FOLDER / name).path] if self._origin.exists() else []
        )
        return self.spark.read.schema(schema).parquet(*paths)

    def origin_stream(self, name: str, schema: StructType) -> DataFrame | None:
        """Stream a state table from the initial savepoint, if any. It is read exactly once, in the first batch."""
        if not self._origin.exists():
            return None
        return self.spark.readStream.schema(schema).parquet(
            (self._origin / STATE_FOLDER / name).path
        )
