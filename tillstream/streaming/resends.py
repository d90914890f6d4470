"""Streaming job that deduplicates resent transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillstream.functions.clock import ARRIVAL_ORDER, arrival_position
from tillstream.operators.resends import has_txn_id
from tillstream.schemas import RECORDS, schema_of
from tillstream.streaming.aggregating import AggregatingJob
from tillstream.streaming.config import JobConfig
from tillstream.streaming.microbatch import MicroBatch

# State table holding the first arrival of each transaction id.
FIRST_ARRIVALS = "first_arrivals"


class ResendFilterJob(AggregatingJob):
    """Deduplicates records by transaction id and appends them to ``clean``. Records without an id pass through.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch and shuffle all rows for an id to one task.
    This job instead aggregates each id's first arrival and keeps the matching record. Ids are never evicted from
    state, because a duplicate can arrive at any time.
    """

    name = "resend_dedup_stream"
    output_mode = "update"
    state_schemas = {FIRST_ARRIVALS: schema_of("txn_id", *ARRIVAL_ORDER)}

    def __init__(self, config: JobConfig):
        super().__init__(config)
        self.clean = self.add_table("clean", RECORDS)

    def aggregate(self, df: DataFrame) -> DataFrame:
        first_record_id = F.min(arrival_position())["record_id"].alias("record_id")
        arrivals_df = self.with_saved(
            df.filter(col("reason").isNull() & has_txn_id()), FIRST_ARRIVALS
        )
        return arrivals_df.groupBy("txn_id").agg(first_record_id).drop("txn_id")

    def state_after(self, name: str, batch_id: int) -> DataFrame:
        return self.checkpoint.aggregation_after(batch_id).select(
            "key.txn_id", "value.min.*"
        )

    def process(self, batch: MicroBatch) -> None:
        # Force a sort-merge join: most records are first arrivals, so a broadcast would collect most ids on the driver.
        deduplicated_df = batch.records.join(
            batch.emitted.hint("merge"), "record_id", "left_semi"
        )
        self.clean.write(
            deduplicated_df.unionByName(batch.records.filter(~has_txn_id())), batch.id
        )
