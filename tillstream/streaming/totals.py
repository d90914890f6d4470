"""Streaming job that computes per-user running totals."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from tillstream.functions.clock import ARRIVAL_ORDER, arrival_position
from tillstream.functions.lines import format_line
from tillstream.functions.money import (
    MONEY_DECIMAL_TYPE,
    to_decimal,
    exact_sum,
    round_cents,
)
from tillstream.operators.records import filter_known_users
from tillstream.operators.totals import derive_running_totals
from tillstream.schemas import schema_of
from tillstream.sinks.batches import BATCH_ID
from tillstream.streaming.aggregating import AggregatingJob, count_with_saved
from tillstream.streaming.config import JobConfig
from tillstream.streaming.microbatch import MicroBatch

# State table holding each user's count and unrounded total.
TOTALS = "totals"


class RunningTotalsJob(AggregatingJob):
    """Writes the user's running count and total, up to and including each transaction.

    The totals use a streaming aggregation, which partially aggregates hot keys before the shuffle and updates only
    the users in each batch. Per-transaction values are then derived within the batch.
    """

    name = "running_totals_job"
    record_columns = (*ARRIVAL_ORDER, "user_id", "amount")
    requires_user = True
    computes_with = ("amount",)
    output_mode = "update"
    state_schemas = {
        TOTALS: schema_of("user_id", "txn_count", total=MONEY_DECIMAL_TYPE)
    }

    def __init__(self, config: JobConfig):
        super().__init__(config)
        schema = schema_of(
            "record_id",
            "arrival_ms",
            "user_id",
            "restored",
            "running_count",
            "running_total",
        )
        line = format_line("running", txn_count="running_count", total="running_total")
        self.totals = self.add_sink("totals", schema, line, ARRIVAL_ORDER)

    def aggregate(self, df: DataFrame) -> DataFrame:
        amounts_df = self.with_saved(
            filter_known_users(df).select(
                "user_id", to_decimal("amount").alias("total")
            ),
            TOTALS,
        )
        is_restored = F.max("saved_count").isNotNull().alias("restored")
        return amounts_df.groupBy("user_id").agg(
            count_with_saved(), F.sum("total").alias("total"), is_restored
        )

    def process(self, batch: MicroBatch) -> None:
        if batch.record_count and self.config.transaction_lines:
            self.totals.write(
                derive_running_totals(batch.records, batch.emitted, batch.row_count),
                batch.id,
            )

    def state_after(self, name: str, batch_id: int) -> DataFrame:
        txn_count = (zeroifnull("value.max") + col("value.count")).alias("txn_count")
        state_df = self.checkpoint.aggregation_after(batch_id)
        return state_df.select(
            "key.user_id", txn_count, to_decimal("value.sum").alias("total")
        )

    def commits(self) -> DataFrame:
        """Return output and quarantine counts and a state summary for each retained, non-empty checkpointed batch."""
        lines_df = self.totals.table.read().select(
            BATCH_ID, *ARRIVAL_ORDER, lit(True).alias("has_line")
        )
        rejected_df = self.quarantine.read().select(
            BATCH_ID, "arrival_ms", "msg_id", lit(False)
        )
        by_batch = lines_df.union(rejected_df).groupBy(BATCH_ID)
        batch_stats_df = by_batch.agg(
            count("*").alias("messages"),
            F.max(arrival_position())["record_id"].alias("last_msg_id"),
            count_if("has_line").alias("line_count"),
            count_if(~col("has_line")).alias("quarantined"),
        )
        retained_batch_ids = self.checkpoint.batch_ids() or [None]
        return batch_stats_df.join(
            reduce(DataFrame.union, map(self._state_summary, retained_batch_ids)),
            BATCH_ID,
        )

    def _state_summary(self, batch_id: int | None) -> DataFrame:
        snapshot = self.snapshot(batch_id)
        return snapshot.state[TOTALS].agg(
            lit(batch_id).cast("bigint").alias(BATCH_ID),
            lit(snapshot.progress.rows_read).cast("bigint").alias("rows_read"),
            count("*").alias("state_users"),
            round_cents(exact_sum("total")).alias("state_total"),
        )
