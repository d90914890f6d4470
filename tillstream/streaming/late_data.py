"""Jobs that count transactions per category and window, correcting closed windows within the allowed lateness."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, least, lit, sequence, when
from pyspark.sql.types import LongType

from tillstream.functions.clock import ARRIVAL_ORDER
from tillstream.functions.lines import format_line
from tillstream.operators.watermarks import (
    ALLOWED,
    TOO_LATE,
    has_lateness,
    lateness_at,
    watermark_at,
    window_end,
    with_window,
)
from tillstream.operators.windows import COUNT_COLUMNS, WINDOW_KEY
from tillstream.schemas import RECORDS, schema_of
from tillstream.streaming.config import JobConfig
from tillstream.streaming.microbatch import MicroBatch
from tillstream.streaming.windows import WINDOW_STATE, WindowJob

# A window's corrections are generated in runs (chunks) of this size so they can be distributed across tasks.
CORRECTIONS_PER_RUN = 50_000
_RUNS_PER_TASK = 8

_FIRINGS_SCHEMA = schema_of(*COUNT_COLUMNS, "is_correction")


def _accepted_count() -> Column:
    return (col("on_time") + col("allowed")).alias("txn_count")


class _CountingJob(WindowJob):
    """Counts on-time and allowed late records per window. ``newly_allowed`` covers only the current batch."""

    state_schemas = {
        WINDOW_STATE: schema_of(*WINDOW_KEY, on_time=LongType(), allowed=LongType())
    }

    def addends(self, batch: MicroBatch, classified_df: DataFrame) -> DataFrame:
        allowed = has_lateness(ALLOWED).cast("int")
        return classified_df.filter(~has_lateness(TOO_LATE)).select(
            *WINDOW_KEY,
            (1 - allowed).alias("on_time"),
            allowed.alias("allowed"),
            allowed.alias("newly_allowed"),
        )

    def held_counts(self) -> DataFrame:
        """Return the windows in the latest checkpoint: open, or ``closed`` but still within the allowed lateness."""
        snapshot = self.snapshot()
        end_time = window_end(self.rule)
        is_closed = (
            end_time <= watermark_at(snapshot.progress.max_event_time, self.rule)
        ).alias("closed")
        return snapshot.state[WINDOW_STATE].select(
            "window_start", end_time, "category", _accepted_count(), is_closed
        )


class LateDataJob(_CountingJob):
    """Emits a window's count on close and again for each allowed late record. Too-late records go to ``late``."""

    name = "late_data_job"

    def __init__(self, config: JobConfig):
        super().__init__(config)
        sort_columns = ("window_end", "category", "txn_count")
        self.counts = self.add_sink(
            "ontime", _FIRINGS_SCHEMA, format_line("firing"), sort_columns, echo=False
        )
        self.late = self.add_sink("late", RECORDS, format_line("late"), ARRIVAL_ORDER)

    def publish_windows(self, batch: MicroBatch, windows_df: DataFrame) -> None:
        """Emit a sequence of counts per window. Each correction adds one, so the records need no sorting."""
        last_count = _accepted_count()
        base_count = last_count - col("newly_allowed")
        first_count = when(expr("closes AND on_time > 0"), base_count).otherwise(
            base_count + 1
        )
        run_end = least(col("run") + (CORRECTIONS_PER_RUN - 1), last_count)
        firings_df = (
            windows_df.filter(first_count <= last_count)
            .withColumn(
                "run",
                explode(sequence(first_count, last_count, lit(CORRECTIONS_PER_RUN))),
            )
            .repartition(
                math.ceil(
                    (batch.record_count + 1) / CORRECTIONS_PER_RUN / _RUNS_PER_TASK
                ),
                *WINDOW_KEY,
                "run",
            )
            .withColumn("txn_count", explode(sequence("run", run_end)))
            .select(
                "*",
                window_end(self.rule),
                (col("txn_count") > base_count).alias("is_correction"),
            )
        )
        self.counts.write(firings_df, batch.id)

    def publish_records(self, batch: MicroBatch, classified_df: DataFrame) -> None:
        self.late.write(classified_df.filter(has_lateness(TOO_LATE)), batch.id)


class PeriodicLateDataJob(_CountingJob):
    """Writes counts and too-late records to separate tables, using a watermark that advances only between batches.

    A window emits one corrected count for each batch in which it receives allowed late records.
    """

    name = "late_data_periodic_stream"

    def __init__(self, config: JobConfig):
        super().__init__(config)
        self.counts = self.add_table("ontime", _FIRINGS_SCHEMA)
        self.late = self.add_table("late", RECORDS)

    def classify(self, batch: MicroBatch) -> DataFrame:
        lateness = lateness_at(watermark_at(batch.peak_before, self.rule), self.rule)
        return with_window(batch.records, self.rule).withColumn("lateness", lateness)

    def publish_windows(self, batch: MicroBatch, windows_df: DataFrame) -> None:
        # Corrections apply only to windows closed by an earlier batch, so the firing conditions are mutually exclusive.
        is_correction = expr("newly_allowed > 0").alias("is_correction")
        fired_df = windows_df.filter(expr("closes AND on_time > 0") | is_correction)
        self.counts.write(
            fired_df.select(
                *WINDOW_KEY, window_end(self.rule), _accepted_count(), is_correction
            ),
            batch.id,
        )

    def publish_records(self, batch: MicroBatch, classified_df: DataFrame) -> None:
        self.late.write(classified_df.filter(has_lateness(TOO_LATE)), batch.id)


class WindowCountsJob(_CountingJob):
    """Upserts each window's count into a table when the window closes and when allowed late records correct it."""

    name = "window_counts_upsert_stream"
    record_columns = (*ARRIVAL_ORDER, "category", "event_time")

    def __init__(self, config: JobConfig):
        super().__init__(config)
        self.counts = self.add_keyed_table(
            "counts", schema_of(*COUNT_COLUMNS, "corrections"), WINDOW_KEY
        )

    def publish_windows(self, batch: MicroBatch, windows_df: DataFrame) -> None:
        changed_df = windows_df.filter("closes OR newly_allowed > 0")
        df = changed_df.select(
            *WINDOW_KEY,
            window_end(self.rule),
            _accepted_count(),
            col("allowed").alias("corrections"),
        )
        self.counts.upsert(df, batch.id)
