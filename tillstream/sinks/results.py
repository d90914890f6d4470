"""The standard job sink: a typed table for queries, a human-readable text log and console output."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tillstream.functions.clock import hour_folder
from tillstream.sinks.batches import BatchTable
from tillstream.sinks.text import TextLog


@dataclass
class ResultSink:
    """Writes each batch of results to the table, then reads it back for the log and the console.

    This computes the results only once and keeps the log consistent with the table even if the job fails between the
    two writes. ``line`` formats a row as text. Each file is sorted by ``order``, whose first column is the timestamp
    that determines the hourly partition.
    """

    name: str
    table: BatchTable
    log: TextLog
    line: Column
    order: Sequence[str]

    def write(self, results: DataFrame, batch_id: int) -> None:
        # Sorting enables time-based pruning of the table's files and makes the log's own sort cheap.
        self.table.write(results.sortWithinPartitions(*self.order), batch_id)
        self.log.write(self.read([batch_id]), batch_id, self.order)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the committed results with their formatted lines. Unlike the log, this keeps multiline values intact."""
        return self.table.read(batch_ids).withColumns(
            {"hour_folder": hour_folder(self.order[0]), "line": self.line}
        )
