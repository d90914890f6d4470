"""Append-only output organized by batch ID.

Each batch is written to a hidden staging folder and renamed into place, so commits are atomic for readers. Batches
that are already committed are skipped, which makes replaying a micro-batch after a crash idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from tillstream.storage import Folder

BATCH_ID = "batch_id"


class BatchFolders:
    """Manages one ``batch_id=<n>`` subfolder per committed batch."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._made_here: list[int] = []

    def batch_ids(self) -> list[int]:
        return self.folder.numbers(BATCH_ID)

    def folder_of(self, batch_id: int) -> Folder:
        return self.folder / f"{BATCH_ID}={batch_id}"

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest batch ID (less than ``before``, if given), or None if there is none."""
        return max(
            (n for n in self.batch_ids() if before is None or n < before), default=None
        )

    def next_batch_id(self) -> int:
        return max(self.batch_ids(), default=-1) + 1

    def commit(self, batch_id: int, write_batch: Callable[[Folder], None]) -> None:
        """Stage the batch with ``write_batch`` and commit it, unless it is already committed."""
        target = self.folder_of(batch_id)
        if target.exists():
            return
        with self.folder.draft() as staging:
            write_batch(staging)
            staging.move_to(target)
        self._made_here.append(batch_id)

    def expire(self, before: int) -> None:
        """Delete batches written by this instance with IDs below ``before``. Batches from previous runs are kept."""
        while self._made_here and self._made_here[0] < before:
            self.folder_of(self._made_here.pop(0)).discard()


class BatchTable(BatchFolders):
    """A Parquet table partitioned by batch ID."""

    def __init__(self, folder: Folder, schema: StructType):
        super().__init__(folder)
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Commit a batch, dropping columns not in the table schema and filling missing ones with nulls."""
        self.commit(
            batch_id, lambda staging: df.to(self.schema).write.parquet(staging.path)
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch_id`` column."""
        schema = StructType([*self.schema, StructField(BATCH_ID, LongType())])
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.create().path
        )
        if batch_ids is None:
            return reader.parquet(self.folder.path)
        return reader.parquet(
            *(self.folder_of(batch_id).path for batch_id in batch_ids)
        )
