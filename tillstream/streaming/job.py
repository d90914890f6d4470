"""Base class for streaming jobs: topic reading, decoding, quarantine, sinks and lifecycle management.

A job is a single streaming query that reads its topic once and writes through ``foreachBatch``. Each micro-batch is
handled by ordinary DataFrame code (see ``process``). Sinks are idempotent and skip batches they have already
written, which gives exactly-once output across crashes and restarts.

Spark's file source can limit a batch only by file count or size, which could split a delivery. A job with a backlog
in a folder topic therefore runs its query once per bounded chunk, on the same checkpoint, before streaming live data.
"""

import threading
import time
import traceback
import zlib
from abc import ABC, abstractmethod
from collections.abc import Sequence
from concurrent.futures import Future, wait
from contextlib import ExitStack
from typing import ClassVar, Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, min_by, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstream.functions.clock import ARRIVAL_ORDER, arrival_position
from tillstream.operators import codec
from tillstream.operators.intake import InvalidMessageError
from tillstream.schemas import QUARANTINE, RECORDS
from tillstream.session import (
    run_in_background,
    overridden,
    run_together,
    get_shuffle_partitions,
)
from tillstream.sinks.batches import BatchTable
from tillstream.sinks.results import ResultSink
from tillstream.sinks.text import TextLog
from tillstream.sinks.upsert import UpsertTable
from tillstream.sources.topics import Topic, get_batch_rows
from tillstream.streaming.checkpoints import Checkpoint
from tillstream.streaming.config import JobConfig
from tillstream.streaming.microbatch import MicroBatch, StoredBatch, latest
from tillstream.streaming.savepoints import Progress, Savepoint

# Serialize query starts so one job's session overrides do not leak into a job starting on another thread.
_START_LOCK = threading.Lock()

_POLL_SECONDS = 0.02

_ROWS_PER_SHUFFLE_PARTITION = 100_000


class StreamJob(ABC):
    """A streaming job that consumes a topic of typed records, or of raw messages that it decodes.

    As a context manager, the job starts on entry and stops on exit. Re-entering resumes from the checkpoint.
    """

    name: ClassVar[str]
    # Record columns required by the job.
    record_columns: ClassVar[Sequence[str]] = RECORDS.names
    # Whether a message without a user is quarantined.
    requires_user: ClassVar[bool] = False
    # Numeric fields used in arithmetic. Messages that would overflow are quarantined, or they would fail every restart.
    computes_with: ClassVar[Sequence[str]] = ()
    output_mode: ClassVar[str] = "append"
    batch_type: ClassVar[type[MicroBatch]] = MicroBatch
    # SQL settings that the job's results depend on.
    settings: ClassVar[dict[str, str]] = {}
    # Schemas of the state tables in a savepoint.
    state_schemas: ClassVar[dict[str, StructType]] = {}

    def __init__(self, config: JobConfig):
        self.config = config
        self.spark = config.topic.spark
        self.checkpoint = Checkpoint(config.checkpoint)
        self.sinks: dict[str, ResultSink] = {}
        self.query: StreamingQuery | None = None
        self.decodes = "payload" in config.topic.schema.names
        self.emitted_columns: list[str] = []
        self._tables: list[BatchTable | UpsertTable] = []
        self._backlog: Future | None = None
        self._switching = threading.Lock()
        self._stopping = False
        self._begun_batch_id = -1
        self.quarantine = self.add_table("quarantine", QUARANTINE)

    @abstractmethod
    def process(self, batch: MicroBatch) -> None:
        """Process a micro-batch and write its results. The same batch is replayed after a crash."""

    def rules(self) -> dict[str, int]:
        """Return the settings that the job's state depends on, which must not change across restarts."""
        return {}

    def clock_after(self, batch: MicroBatch) -> int | None:
        """Return the job's arrival clock at the end of a batch."""
        return latest(batch.clock_before, batch.last_arrival, batch.last_tick)

    def set_aside(self, rejected_df: DataFrame, batch_id: int) -> None:
        """Write a batch's rejected messages to the quarantine table."""
        self.quarantine.write(rejected_df, batch_id)

    def state_after(self, name: str, batch_id: int) -> DataFrame:
        """Read one of the tables in ``state_schemas`` as of a committed batch."""
        return self.checkpoint.carried_after(name, self.state_schemas[name], batch_id)

    def add_table(self, name: str, schema: StructType) -> BatchTable:
        self._tables.append(
            table := BatchTable(self.config.output / "tables" / name, schema)
        )
        return table

    def add_keyed_table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        merge_exprs: Sequence[Column] = (),
    ) -> UpsertTable:
        self._tables.append(
            table := UpsertTable(
                self.config.output / "tables" / name, schema, keys, merges=merge_exprs
            )
        )
        return table

    def add_sink(
        self,
        name: str,
        schema: StructType,
        line_expr: Column,
        sort_columns: Sequence[str],
        echo: bool = True,
    ) -> ResultSink:
        log = TextLog(
            self.config.output / "logs" / name,
            self.config.max_file_bytes,
            echo and self.config.echo,
        )
        self.sinks[name] = ResultSink(
            name, self.add_table(name, schema), log, line_expr, sort_columns
        )
        return self.sinks[name]

    def receive(self, topic: Topic) -> DataFrame:
        """Stream the topic from the job's initial read position."""
        return topic.stream(self.name, self.checkpoint.origin_progress().position)

    def as_records(self, df: DataFrame) -> DataFrame:
        """Convert topic rows to records, with ``reason`` and ``payload`` populated for rejected messages."""
        if not self.decodes:
            return df.withColumn("reason", lit(None).cast("string"))
        decoded_df = codec.decode(df, self.requires_user, self.computes_with)
        # Null out the user on rejected rows so downstream aggregations do not count them toward that user.
        user_id = when(col("reason").isNull(), col("user_id"))
        return codec.drop_valid_payloads(decoded_df).withColumns(
            {"user_id": user_id, "record_id": col("msg_id")}
        )

    def plan(self, df: DataFrame) -> DataFrame:
        """Build the stream passed to ``foreachBatch``. Input rows have ``is_emitted`` set to false."""
        return df.withColumn("is_emitted", lit(False))

    def _needed(self, df: DataFrame) -> DataFrame:
        """Prune unused columns, since the whole batch is cached. Only rejected rows keep their quarantine details."""
        required = {
            *ARRIVAL_ORDER,
            "reason",
            *self.config.topic.position_columns,
            *self.record_columns,
        }
        reject_columns = [
            name
            for name in df.columns
            if name in {"event_time", *QUARANTINE.names} - required
        ]
        masked_columns = (
            when(col("reason").isNotNull(), col(name)).alias(name)
            for name in reject_columns
        )
        return df.select(
            *(name for name in df.columns if name in required), *masked_columns
        )

    def _run_batch(
        self, batch_df: DataFrame, query_batch_id: int, batch_type: type[MicroBatch]
    ) -> None:
        if self._stopping:
            self._await_stop()
        batch_id = self._begun_batch_id = (
            self.checkpoint.first_batch_id + query_batch_id
        )
        prev_progress = self.checkpoint.progress_after(batch_id - 1)
        with ExitStack() as stack:
            batch = batch_type(
                batch_id,
                batch_df,
                self.record_columns,
                self.emitted_columns,
                prev_progress,
                stack,
            )
            stack.enter_context(
                overridden(batch_df.sparkSession, self._shuffle_settings(batch))
            )
            if batch.reject_count and self.config.strict:
                error = codec.format_parse_error(
                    min_by("payload", arrival_position("msg_id"))
                )
                raise InvalidMessageError(
                    codec.get_rejected_messages(batch.received).agg(error).first()[0]
                )
            run_together(
                self.spark,
                lambda: self.process(batch),
                lambda: self._keep_books(batch, prev_progress),
            )

    def _shuffle_settings(self, batch: MicroBatch) -> dict[str, str]:
        """Scale shuffle partitions with batch size, up to the session's count, even if the state store has fewer."""
        target = min(
            batch.row_count // _ROWS_PER_SHUFFLE_PARTITION,
            get_shuffle_partitions(self.spark),
        )
        return {
            "spark.sql.shuffle.partitions": str(
                max(target, get_shuffle_partitions(batch.received.sparkSession))
            )
        }

    def _keep_books(self, batch: MicroBatch, prev_progress: Progress) -> None:
        if batch.reject_count:
            self.set_aside(codec.get_rejected_messages(batch.received), batch.id)
        position = self.config.topic.position_after(
            batch.received, prev_progress.position
        )
        progress = Progress(
            position,
            batch.peak_after,
            self.rules(),
            self.clock_after(batch),
            batch.rows_read,
        )
        self.checkpoint.save_progress(progress, batch.id)

    def _await_stop(self) -> None:
        """Block without processing the batch until Spark interrupts the query thread."""
        try:
            while True:
                self.spark._jvm.Thread.sleep(1000)
        except Py4JJavaError as exc:
            # Spark detects a stop from the first lines of this message; a long message causes a stack overflow.
            first_lines = "".join(traceback.format_exception_only(exc)).splitlines()[:2]
            raise InterruptedError(" ".join(first_lines)) from None

    def _next_free_batch_id(self) -> int:
        return max(table.next_batch_id() for table in self._tables)

    def _check_rules(self, progress: Progress) -> None:
        if progress.rules and progress.rules != self.rules():
            raise ValueError(
                f"the state was built under {progress.rules} and cannot continue under {self.rules()}"
            )

    def start(self) -> Self:
        """Start the job from its checkpoint, falling back to its savepoint or the earliest message."""
        if (
            not self.checkpoint.query.exists()
            and self._next_free_batch_id() > self.checkpoint.first_batch_id
        ):
            raise FileExistsError(
                f"{self.config.output.path} holds the output of a run with another checkpoint"
            )
        progress = self.checkpoint.last_progress()
        self._check_rules(progress)
        self._stopping, self._begun_batch_id = False, -1
        max_rows = self.config.backlog_rows or get_batch_rows(self.spark)
        first_boundary, *remaining = (
            *self.config.topic.backlog_cuts(progress.position, max_rows),
            None,
        )
        self._start_query(first_boundary)
        self._backlog = (
            run_in_background(self.spark, lambda: self._work_off(remaining))
            if remaining
            else None
        )
        return self

    def _work_off(self, boundaries: Sequence[int | None]) -> None:
        for boundary in boundaries:
            self.query.awaitTermination()
            with self._switching:
                if self._stopping:
                    return
                self._start_query(boundary)

    def _start_query(self, end: int | None) -> None:
        """Start a query that reads the backlog up to ``end`` (exclusive), or with no upper bound if it is None."""
        source = self.config.topic.portion(
            self.checkpoint.last_progress().position, end
        )
        writer = (
            self.plan(self._needed(self.as_records(self.receive(source))))
            .writeStream.queryName(
                f"{self.name}-{zlib.crc32(self.config.checkpoint.path.encode()):08x}"
            )
            .outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint.query.path)
            .trigger(
                **(self.config.trigger() if end is None else {"availableNow": True})
            )
            .foreachBatch(
                lambda batch_df, query_batch_id: self._run_batch(
                    batch_df, query_batch_id, self.batch_type
                )
            )
        )
        # A query copies the session settings when it starts, so the overrides are only needed here.
        with _START_LOCK, overridden(
            self.spark, self.config.query_settings() | self.settings
        ):
            self.query = writer.start()

    @property
    def is_running(self) -> bool:
        has_backlog = self._backlog is not None and not self._backlog.done()
        return has_backlog or (self.query is not None and self.query.isActive)

    def live_query(self) -> StreamingQuery:
        """Wait for the backlog queries to finish and return the live query. Re-raises any backlog failure."""
        if self._backlog is not None:
            self._backlog.result()
        return self.query

    def catch_up(self) -> None:
        """Block until all available input is committed. Re-raises any job failure."""
        self.live_query().processAllAvailable()

    def drain(self, last_arrival_ms: int) -> None:
        """Advance the clock past the end of the input until any pending timers have fired."""
        self.catch_up()

    def stop(self) -> None:
        """Stop the query gracefully, letting the in-flight batch commit without starting another."""
        with self._switching:
            self._stopping = True
        while (
            self.is_running and self.checkpoint.last_batch_id() < self._begun_batch_id
        ):
            time.sleep(_POLL_SECONDS)
        if self.query is not None:
            self.query.stop()
        if self._backlog is not None:
            wait([self._backlog])

    def __enter__(self) -> Self:
        return self.start()

    def __exit__(self, *error) -> None:
        self.stop()

    def snapshot(self, batch_id: int | None = None) -> Savepoint:
        """Return a savepoint for a retained batch, by default the latest. Can be called while the job is running."""
        if batch_id is None:
            batch_id = self.checkpoint.last_batch_id()
        elif batch_id not in self.checkpoint.batch_ids():
            raise ValueError(
                f"job {self.name!r} keeps no checkpoint of batch {batch_id}"
            )
        if batch_id < self.checkpoint.first_batch_id:
            state = {
                name: self.checkpoint.origin_table(name, schema)
                for name, schema in self.state_schemas.items()
            }
        else:
            state = {
                name: self.state_after(name, batch_id) for name in self.state_schemas
            }
        return Savepoint(state, self.checkpoint.progress_after(batch_id))

    def backfill(self, archive: DataFrame) -> Savepoint:
        """Process archived topic rows as one static batch and return a savepoint that a live job can ``restore``.

        Results are written to the job's regular sinks. A failed backfill can be retried with the same archive.
        """
        if (
            self.checkpoint.query.exists()
            or self._next_free_batch_id() > self.checkpoint.first_batch_id + 1
        ):
            raise FileExistsError(
                "a backfill needs an output and a checkpoint folder that no stream has used"
            )
        batch_id = self.checkpoint.first_batch_id
        self._run_batch(
            self._needed(self.as_records(archive)).withColumn("is_emitted", lit(False)),
            0,
            StoredBatch,
        )
        state = {name: self.state_after(name, batch_id) for name in self.state_schemas}
        return Savepoint(state, self.checkpoint.progress_after(batch_id))

    def restore(self, savepoint: Savepoint) -> Self:
        """Initialize a new checkpoint directory from a savepoint. Batch ids continue after any existing output."""
        if savepoint.state.keys() != self.state_schemas.keys():
            raise ValueError(
                f"job {self.name!r} cannot start from a savepoint of {sorted(savepoint.state)}"
            )
        self._check_rules(savepoint.progress)
        state = {
            name: savepoint.state[name].select(*schema.names).to(schema)
            for name, schema in self.state_schemas.items()
        }
        self.checkpoint.begin_at(
            Savepoint(state, savepoint.progress), self._next_free_batch_id()
        )
        return self
