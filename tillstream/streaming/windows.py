"""Jobs that aggregate event-time windows per category.

Spark's built-in watermark advances only between micro-batches and drops late rows before user code sees them, so it
supports neither batching-independent results nor a late-data output. ``WindowJob`` instead classifies each record with
``with_lateness`` and persists the few unexpired windows between batches in a state table in its checkpoint.
``PeriodicSummaryJob`` and ``WindowUsersJob`` need neither feature and use a standard streaming aggregation.
"""

from abc import abstractmethod
from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    hll_sketch_estimate,
    hll_union,
    least,
    lit,
    struct,
    window,
    zeroifnull,
)
from pyspark.sql.types import BinaryType

from tillstream.functions.clock import ARRIVAL_ORDER, watermark_timestamp
from tillstream.functions.lines import format_line
from tillstream.functions.money import MONEY_DECIMAL_TYPE, to_decimal
from tillstream.operators.estimates import user_sketch
from tillstream.operators.resends import deduplicate_records, has_txn_id
from tillstream.operators.watermarks import (
    ON_TIME,
    has_lateness,
    watermark_at,
    window_end,
    with_lateness,
    with_window,
)
from tillstream.operators.windows import SUMMARY_COLUMNS, WINDOW_KEY, format_summaries
from tillstream.schemas import RECORDS, schema_of
from tillstream.session import run_together
from tillstream.streaming.aggregating import AggregatingJob, count_with_saved
from tillstream.streaming.config import JobConfig
from tillstream.streaming.job import StreamJob
from tillstream.streaming.microbatch import MicroBatch

# State tables holding the sums of unexpired windows and, for DedupSummaryJob, the transaction ids seen in them.
WINDOW_STATE = "windows"
SEEN_IDS = "ids"
# State table for WindowUsersJob, holding each window's count and HyperLogLog sketch.
SKETCHES = "sketches"

_DEDUP_KEY = ["txn_id", "event_time"]


class WindowJob(StreamJob):
    """Merges each batch into the window state, delegates output to the subclass, and evicts expired windows."""

    computes_with = ("event_time",)

    def __init__(self, config: JobConfig):
        super().__init__(config)
        self.rule = config.windows

    def rules(self) -> dict[str, int]:
        return asdict(self.rule)

    def classify(self, batch: MicroBatch) -> DataFrame:
        """Return the batch's records with ``window_start`` and ``lateness`` columns added."""
        return with_lateness(batch.records, self.rule, batch.peak_before, batch.keep)

    @abstractmethod
    def addends(self, batch: MicroBatch, classified_df: DataFrame) -> DataFrame:
        """Return each record's increments to its window: the window key and one column per sum."""

    @abstractmethod
    def publish_windows(self, batch: MicroBatch, windows_df: DataFrame) -> None:
        """Write window results. Each row has cumulative sums and a ``closes`` flag, set if this batch closes it."""

    def publish_records(self, batch: MicroBatch, classified_df: DataFrame) -> None:
        """Write record-level output or state. Does nothing by default."""

    def is_held(self, batch: MicroBatch) -> Column:
        """Return a predicate for rows whose window has not expired by the end of the batch."""
        return window_end(self.rule) + self.rule.allowed_ms > watermark_at(
            batch.peak_after, self.rule
        )

    def _carry(self, name: str, df: DataFrame, batch: MicroBatch) -> None:
        self.checkpoint.carry(
            name, self.state_schemas[name], df.filter(self.is_held(batch)), batch.id
        )

    def process(self, batch: MicroBatch) -> None:
        classified_df = self.classify(batch)
        increments_df = self.addends(batch, classified_df)
        end_time = window_end(self.rule)
        was_open = coalesce(
            end_time > watermark_at(batch.peak_before, self.rule), lit(True)
        )
        windows_df = batch.keep(
            increments_df.unionByName(
                self.state_after(WINDOW_STATE, batch.id - 1), allowMissingColumns=True
            )
            .groupBy(*WINDOW_KEY)
            .agg(
                *(
                    zeroifnull(F.sum(name)).alias(name)
                    for name in increments_df.columns
                    if name not in WINDOW_KEY
                )
            )
            .withColumn(
                "closes",
                was_open & (end_time <= watermark_at(batch.peak_after, self.rule)),
            )
        )
        run_together(
            self.spark,
            lambda: self._carry(WINDOW_STATE, windows_df, batch),
            lambda: self.publish_windows(batch, windows_df),
            lambda: self.publish_records(batch, classified_df),
        )


class WindowSummaryJob(WindowJob):
    """Writes each window's count and total once, when the watermark closes it. Late records are dropped."""

    name = "category_window_job"
    record_columns = (*ARRIVAL_ORDER, "category", "amount", "event_time")
    computes_with = ("amount", "event_time")
    state_schemas = {
        WINDOW_STATE: schema_of(*WINDOW_KEY, "txn_count", total=MONEY_DECIMAL_TYPE)
    }

    def __init__(self, config: JobConfig):
        super().__init__(config)
        self.rule = replace(config.windows, allowed_ms=0)
        schema = schema_of(*SUMMARY_COLUMNS)
        sort_columns = ("window_end", "category")
        self.summaries = self.add_sink(
            "windows", schema, format_line("summary"), sort_columns
        )

    def addends(self, batch: MicroBatch, classified_df: DataFrame) -> DataFrame:
        on_time_df = classified_df.filter(has_lateness(ON_TIME))
        return on_time_df.select(
            *WINDOW_KEY, lit(1).alias("txn_count"), to_decimal("amount").alias("total")
        )

    def publish_windows(self, batch: MicroBatch, windows_df: DataFrame) -> None:
        self.summaries.write(
            format_summaries(windows_df.filter("closes"), self.rule), batch.id
        )


class DedupSummaryJob(WindowSummaryJob):
    """Computes window summaries after deduplicating records by transaction id and event time.

    A duplicate falls in the same window as the original and is dropped as late once that window has closed, so ids
    stay in state only while their window is open.
    """

    name = "dedup_window_totals_stream"
    record_columns = tuple(column for column in RECORDS.names if column != "user_id")
    state_schemas = {**WindowSummaryJob.state_schemas, SEEN_IDS: schema_of(*_DEDUP_KEY)}

    def addends(self, batch: MicroBatch, classified_df: DataFrame) -> DataFrame:
        on_time_df = classified_df.filter(has_lateness(ON_TIME))
        seen_ids_df = self.state_after(SEEN_IDS, batch.id - 1)
        deduplicated_df = deduplicate_records(
            on_time_df.filter(has_txn_id()), _DEDUP_KEY
        )
        new_records_df = deduplicated_df.join(seen_ids_df, _DEDUP_KEY, "left_anti")
        return super().addends(
            batch, new_records_df.unionByName(on_time_df.filter(~has_txn_id()))
        )

    def publish_records(self, batch: MicroBatch, classified_df: DataFrame) -> None:
        # No lateness filter is needed: every record in a window that is still open was on time.
        incoming_ids_df = batch.records.filter(has_txn_id()).select(*_DEDUP_KEY)
        seen_ids_df = incoming_ids_df.unionByName(
            self.state_after(SEEN_IDS, batch.id - 1)
        ).distinct()
        self._carry(SEEN_IDS, with_window(seen_ids_df, self.rule), batch)


class PeriodicSummaryJob(AggregatingJob):
    """Computes window summaries using Spark's built-in watermark, which advances only between batches."""

    name = "window_totals_periodic_stream"
    record_columns = ("category", "amount", "event_time")
    computes_with = ("amount", "event_time")
    state_schemas = WindowSummaryJob.state_schemas
    settings = {
        # Drop late rows using the same watermark that closes windows, not the previous batch's watermark.
        "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    }

    def __init__(self, config: JobConfig):
        super().__init__(config)
        self.summaries = self.add_table("windows", schema_of(*SUMMARY_COLUMNS))

    def rules(self) -> dict[str, int]:
        return {
            "size_ms": self.config.windows.size_ms,
            "delay_ms": self.config.windows.delay_ms,
        }

    def aggregate(self, df: DataFrame) -> DataFrame:
        """Aggregate by window. Spark's watermark resets on a savepoint restore, so the saved windows re-advance it."""
        rule = self.config.windows
        saved_max_event_time = self.checkpoint.origin_progress().max_event_time
        was_open = coalesce(
            window_end(rule) > watermark_at(saved_max_event_time, rule), lit(True)
        )
        valid_df = (
            with_window(df.filter("reason IS NULL"), rule)
            .filter(was_open)
            .withColumn("total", to_decimal("amount"))
        )
        event_time = coalesce(
            "event_time", least(window_end(rule) - 1, lit(saved_max_event_time))
        )
        return (
            self.with_saved(valid_df, WINDOW_STATE)
            .withColumn("time", watermark_timestamp(event_time, rule.size_ms))
            .withWatermark("time", f"{rule.delay_ms} milliseconds")
            .groupBy(window("time", f"{rule.size_ms} milliseconds"), *WINDOW_KEY)
            .agg(count_with_saved(), F.sum("total").alias("total"))
            .drop("window")
        )

    def state_after(self, name: str, batch_id: int) -> DataFrame:
        txn_count = (zeroifnull("value.max") + col("value.count")).alias("txn_count")
        state_df = self.checkpoint.aggregation_after(batch_id)
        return state_df.select(
            "key.*", txn_count, to_decimal("value.sum").alias("total")
        ).drop("window")

    def process(self, batch: MicroBatch) -> None:
        if batch.emitted_count:
            self.summaries.write(
                format_summaries(batch.emitted, self.config.windows), batch.id
            )


class WindowUsersJob(AggregatingJob):
    """Upserts each window's transaction count and approximate distinct user count. Late records are never dropped.

    The state for each window is its count and one HyperLogLog sketch of bounded size.
    """

    name = "approx_window_users_stream"
    record_columns = ("user_id", "category", "event_time")
    computes_with = ("event_time",)
    output_mode = "update"
    state_schemas = {SKETCHES: schema_of(*WINDOW_KEY, "txn_count", users=BinaryType())}

    def __init__(self, config: JobConfig):
        super().__init__(config)
        self.estimates = self.add_keyed_table(
            "users", schema_of(*WINDOW_KEY, "txn_count", "user_estimate"), WINDOW_KEY
        )

    def rules(self) -> dict[str, int]:
        return {"size_ms": self.config.windows.size_ms}

    @staticmethod
    def _so_far(
        new_count: Column, new_sketch: Column, saved_state: Column
    ) -> tuple[Column, Column]:
        merged_sketch = coalesce(
            hll_union(new_sketch, saved_state["users"]), new_sketch
        )
        return (new_count + zeroifnull(saved_state["saved_count"])).alias(
            "txn_count"
        ), merged_sketch

    def aggregate(self, df: DataFrame) -> DataFrame:
        records_df = self.with_saved(
            with_window(df.filter("reason IS NULL"), self.config.windows), SKETCHES
        )
        saved_state = F.max(struct("saved_count", "users"))
        txn_count, sketch = self._so_far(
            count_if(col("saved_count").isNull()), user_sketch(), saved_state
        )
        return records_df.groupBy(*WINDOW_KEY).agg(
            txn_count, hll_sketch_estimate(sketch).alias("user_estimate")
        )

    def state_after(self, name: str, batch_id: int) -> DataFrame:
        txn_count, sketch = self._so_far(
            col("value.count"), col("value.buf"), col("value.max")
        )
        return self.checkpoint.aggregation_after(batch_id).select(
            "key.*", txn_count, sketch.alias("users")
        )

    def process(self, batch: MicroBatch) -> None:
        self.estimates.upsert(batch.emitted, batch.id)
