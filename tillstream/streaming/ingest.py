"""The ingest job and a fault-injection variant for testing crash recovery."""

from pyspark.sql import DataFrame

from tillstream.functions.clock import ARRIVAL_ORDER
from tillstream.functions.lines import format_line
from tillstream.schemas import RECORDS
from tillstream.streaming.config import JobConfig
from tillstream.streaming.job import StreamJob
from tillstream.streaming.microbatch import MicroBatch


class IngestJob(StreamJob):
    """Writes each transaction to a typed table and to a text log partitioned by arrival hour."""

    name = "ingest_log_job"

    def __init__(self, config: JobConfig):
        super().__init__(config)
        self.transactions = self.add_sink(
            "ingest", RECORDS, format_line("transaction"), ARRIVAL_ORDER
        )

    def process(self, batch: MicroBatch) -> None:
        self.transactions.write(batch.records, batch.id)


class CrashDrillJob(IngestJob):
    """Simulates a partial write: once ``armed`` is set, writes the next batch only to the table and then fails."""

    def __init__(self, config: JobConfig):
        super().__init__(config)
        self.armed = False
        self.has_crashed = False

    def process(self, batch: MicroBatch) -> None:
        if self.armed:
            self.transactions.table.write(batch.records, batch.id)
            self.has_crashed = True
            raise OSError(
                f"recovery drill: batch {batch.id} is in the table but in neither log nor quarantine"
            )
        super().process(batch)

    def set_aside(self, rejected_df: DataFrame, batch_id: int) -> None:
        if not self.armed:
            super().set_aside(rejected_df, batch_id)
