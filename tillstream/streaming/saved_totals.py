"""Load running totals savepoints from exports and update them in batch, outside the streaming job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from tillstream.functions.money import to_decimal, exact_sum
from tillstream.operators import codec
from tillstream.operators.intake import aggregate_valid
from tillstream.operators.windows import count_and_total
from tillstream.schemas import QUARANTINE
from tillstream.sinks.batches import BatchFolders
from tillstream.sources.topics import ReadPosition
from tillstream.storage import Folder
from tillstream.streaming.savepoints import Progress, Savepoint
from tillstream.streaming.totals import TOTALS

_QUARANTINE_FOLDER = "quarantine"


def get_latest_exported_savepoint(
    saved_totals_df: DataFrame, saved_offsets_df: DataFrame
) -> Savepoint:
    """Return the exported savepoint with the highest id among those that have offsets."""
    is_latest = (
        col("savepoint_id") == saved_offsets_df.agg(F.max("savepoint_id")).first()[0]
    )
    offsets = (
        saved_offsets_df.filter(is_latest)
        .select("partition_id", "next_msg_id")
        .collect()
    )
    totals_df = saved_totals_df.filter(is_latest).select(
        "user_id", "txn_count", to_decimal("total").alias("total")
    )
    return Savepoint(
        {TOTALS: totals_df}, Progress(ReadPosition(dict(map(tuple, offsets))))
    )


class TotalsTable:
    """Per-user totals updated incrementally by a batch job. Each version is a savepoint a stream can resume from.

    Totals, read positions and rejected messages are committed atomically, so no message is lost or counted twice,
    and reruns are idempotent.
    """

    def __init__(self, folder: Folder, initial_savepoint: Savepoint):
        """Open the table, initializing it from ``initial_savepoint`` if it does not exist."""
        self._versions = BatchFolders(folder / "versions")
        initial_df = initial_savepoint.state[TOTALS].withColumn("action", lit("kept"))
        self._versions.commit(
            0, Savepoint({TOTALS: initial_df}, initial_savepoint.progress).write
        )

    def current(self) -> Savepoint:
        """Return the latest version. ``action`` shows whether the last merge inserted, updated or kept each row."""
        return Savepoint.read(self._versions.folder_of(self._versions.latest()))

    def quarantine(self) -> DataFrame:
        """Return the messages quarantined by all merges so far."""
        version_dirs = (
            self._versions.folder_of(version)
            for version in self._versions.batch_ids()[1:]
        )
        reader = self._versions.folder.spark.read.schema(QUARANTINE)
        return reader.parquet(
            *((version_dir / _QUARANTINE_FOLDER).path for version_dir in version_dirs)
        )

    def merge_unread(self, messages_df: DataFrame) -> None:
        """Merge messages past the stored read position into the totals, quarantining those without a valid user."""
        previous = self.current()
        version = self._versions.next_batch_id()
        unread_df = messages_df.filter(previous.progress.position.is_unread())
        new_position = previous.progress.position.past(unread_df)
        if new_position == previous.progress.position:
            return
        decoded_df = codec.decode(
            unread_df, require_user=True, computes_with=["amount"]
        )
        updates_df, rejected_df = aggregate_valid(
            decoded_df, {"user_id": col("user_id")}, count_and_total()
        )

        action = (
            when(bool_and("is_new"), "inserted")
            .when(bool_or("is_new"), "updated")
            .otherwise("kept")
        )
        existing_df = previous.state[TOTALS].select(
            *updates_df.columns, lit(False).alias("is_new")
        )
        merged_df = (
            existing_df.unionByName(updates_df.withColumn("is_new", lit(True)))
            .groupBy("user_id")
            .agg(
                F.sum("txn_count").alias("txn_count"),
                exact_sum("total").alias("total"),
                action.alias("action"),
            )
        )

        def write_version(staging_dir: Folder) -> None:
            Savepoint({TOTALS: merged_df}, Progress(new_position)).write(staging_dir)
            rejected_df.write.parquet((staging_dir / _QUARANTINE_FOLDER).path)

        self._versions.commit(version, write_version)
