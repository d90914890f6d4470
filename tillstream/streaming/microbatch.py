"""Micro-batch wrappers that expose a batch's input rows, valid records and emitted rows."""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstream.session import overridden
from tillstream.storage import materialize, resolve_work_folder
from tillstream.streaming.savepoints import Progress

# Spark config overrides applied while a batch is processed.
_BATCH_SETTINGS = {
    # A stateful query disables AQE, although only the streaming plan itself requires that.
    "spark.sql.adaptive.enabled": "true",
    # Let AQE coalesce the partitions of small cached results so they are written as fewer files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A batch is cached for only seconds, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


def latest(*timestamps: int | None) -> int | None:
    return max(set(timestamps) - {None}, default=None)


class MicroBatch:
    """A micro-batch that is read and counted once, and stays cached until ``scope`` exits.

    ``received``
        All input rows, including rejected messages.
    ``records``
        The valid input rows.
    ``emitted``
        Rows generated by the job's own plan: streaming aggregation output or clock ticks.
    ``peak_before``, ``peak_after``
        The maximum event time seen so far, before and after this batch. None if no records have been seen.
    ``clock_before``, ``last_arrival``, ``last_tick``
        The job's clock before the batch, and the maximum arrival times of the received and emitted rows.
    ``rows_read``
        The cumulative number of rows the job has received, including this batch.
    """

    def __init__(
        self,
        batch_id: int,
        rows: DataFrame,
        record_columns: Sequence[str],
        emitted_columns: Sequence[str],
        before: Progress,
        scope: ExitStack,
    ):
        self.id = batch_id
        self._scope = scope
        scope.enter_context(overridden(rows.sparkSession, _BATCH_SETTINGS))

        # In a no-data batch, Spark may report a sort order on a dropped column and then fail to cache the
        # batch. Adding this column here rather than in the streaming plan clears that sort order.
        rows = self.keep(
            rows.withColumn("is_record", expr("NOT is_emitted AND reason IS NULL"))
        )
        self.received = rows.filter("NOT is_emitted")
        self.records = rows.filter("is_record").select(*record_columns)
        self.emitted = rows.filter("is_emitted").select(*emitted_columns)

        stats = rows.selectExpr(
            "count_if(is_record)",
            "count(reason)",
            "count_if(is_emitted)",
            "max(event_time) FILTER (WHERE is_record)",
            "max(arrival_ms) FILTER (WHERE NOT is_emitted)",
            "max(arrival_ms) FILTER (WHERE is_emitted)",
        ).first()
        (
            self.record_count,
            self.reject_count,
            self.emitted_count,
            max_event_time,
            self.last_arrival,
            self.last_tick,
        ) = stats
        self.clock_before = before.clock_ms
        self.peak_before = before.max_event_time
        self.peak_after = latest(max_event_time, self.peak_before)
        self.rows_read = before.rows_read + self.record_count + self.reject_count

    @property
    def row_count(self) -> int:
        """The total number of valid records and emitted rows."""
        return self.record_count + self.emitted_count

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame until the end of the batch."""
        self._scope.callback(df.unpersist)
        return df.persist()


class StoredBatch(MicroBatch):
    """A batch of any size, such as a full archive, materialized to shared scratch storage, not cached on executors."""

    def keep(self, df: DataFrame) -> DataFrame:
        return materialize(df)


class DetachedBatch(MicroBatch):
    """A batch from a stateful query, stored as Parquet in shared scratch storage until ``scope`` exits.

    Caching would retain the lineage of the stateful plan, which has a metric for each state partition. Every
    task in every pass over the batch would report all of those metrics to the driver.
    """

    def keep(self, df: DataFrame) -> DataFrame:
        scratch_dir = resolve_work_folder(df.sparkSession)
        self._scope.callback(scratch_dir.discard)
        df.write.parquet(scratch_dir.path)
        return df.sparkSession.read.schema(df.schema).parquet(scratch_dir.path)
