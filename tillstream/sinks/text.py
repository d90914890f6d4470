"""UTF-8 text logs partitioned by hour, with optional console output."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, java_method, lit, octet_length

from tillstream.rules import MAX_FILE_BYTES
from tillstream.sinks.batches import BATCH_ID
from tillstream.storage import Folder


def line_bytes() -> Column:
    return octet_length("line") + 1


def split_interval_bytes(max_line_bytes: Column, max_file_bytes: int) -> Column:
    """Return a split size that keeps files within the size limit when each split extends to the next line boundary.

    A file can exceed the limit only if it contains a line longer than half the limit.
    """
    return greatest(max_file_bytes - max_line_bytes, lit(max(max_file_bytes // 2, 1)))


def _echo_to_stdout(lines: DataFrame) -> DataFrame:
    """Print each line to the stdout of the executor that processes it."""
    return lines.filter(
        java_method(lit("scala.Console"), lit("println"), "line").isNotNull()
    )


class TextLog:
    """Text files under ``hour_folder=<hour>/batch_id=<n>``. An hour's share of a batch appears whole, and once.

    Every batch closes its files, so they roll at the job's trigger interval as well as at ``max_file_bytes``. With
    ``echo``, every line is also printed as it is written, so a repeated task or batch prints its lines again.
    """

    def __init__(
        self, folder: Folder, max_file_bytes: int = MAX_FILE_BYTES, echo: bool = False
    ):
        self.folder = folder
        self.max_file_bytes = max_file_bytes
        self.echo = echo

    def write(
        self, lines: DataFrame, batch_id: int, sort_columns: Sequence[str]
    ) -> None:
        """Commit a batch with ``hour_folder`` and ``line`` columns, sorting each file by ``sort_columns``."""
        sorted_df = lines.sortWithinPartitions("hour_folder", *sort_columns).select(
            "hour_folder", "line"
        )
        with self.folder.draft() as staging:
            (_echo_to_stdout(sorted_df) if self.echo else sorted_df).write.partitionBy(
                "hour_folder"
            ).text(staging.path)
            for hour in staging.names():
                target = self.folder / hour / f"{BATCH_ID}={batch_id}"
                if not target.exists():
                    self._rolled(staging / hour, staging / f"_rolled-{hour}").move_to(
                        target
                    )

    def _rolled(self, source: Folder, target: Folder) -> Folder:
        """Return ``source`` if its files are within the size limit, or split them into ``target`` and return that.

        Spark's writer can limit files only by row count, but its text reader splits them by size at line boundaries.
        """
        if source.largest_file_bytes() <= self.max_file_bytes:
            return source
        spark = self.folder.spark.newSession()
        lines = spark.read.schema("line string").text(source.path, lineSep="\n")
        split_bytes = lines.agg(
            split_interval_bytes(F.max(line_bytes()), self.max_file_bytes)
        ).first()[0]
        # Setting the file open cost to the split size stops Spark from packing multiple splits into one task.
        for setting in ("maxPartitionBytes", "openCostInBytes"):
            spark.conf.set(f"spark.sql.files.{setting}", split_bytes)
        lines.write.text(target.path)
        return target

    def read(self) -> DataFrame:
        """Read the committed text, split on line feeds, as ``line``, ``hour_folder`` and ``batch_id`` columns."""
        spark = self.folder.spark
        schema = f"line string, hour_folder string, {BATCH_ID} bigint"
        if not self.folder.names():
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).text(self.folder.path, lineSep="\n")
