"""Replay of a stored table to streaming jobs in arrival order."""

import math
from collections import deque
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tillstream.functions.clock import floor_to
from tillstream.operators.records import get_arrival_span
from tillstream.operators.scan import running_count, scan
from tillstream.operators.slicing import compute_slice_boundaries, with_slice
from tillstream.session import get_shuffle_partitions
from tillstream.sources.topics import FolderTopic, TableTopic, get_batch_rows
from tillstream.storage import Folder, resolve_work_folder

# Every state partition writes files in every batch, so scale to n partitions only once each has n times this many rows.
_ROWS_PER_STATE_PARTITION = 100_000

# Up to this many deliveries, each task writes one file per delivery. Above it, shuffle to avoid small files.
_MAX_UNSHUFFLED_DELIVERIES = 16


class Consumer(Protocol):
    def catch_up(self) -> None:
        """Block until all data delivered so far is committed."""


class Replay:
    """Replays a table of messages or records to ``topic``, one micro-batch at a time.

    A table's files are unordered, so it is first staged in a temporary folder, split into deliveries of roughly equal
    size, of exactly ``delivery_rows`` rows, or of ``period_ms`` of arrival time each. ``pause`` adds a split after
    arrival time ``pause_ms``, which defaults to the midpoint. A table that needs no splitting is not copied. When
    used as a context manager, the replay deletes its copy on exit.
    """

    def __init__(
        self,
        table: TableTopic,
        period_ms: int | None = None,
        pause: bool = False,
        pause_ms: int | None = None,
        delivery_rows: int | None = None,
    ):
        df, order = table.read(), table.reading_order
        self.span = get_arrival_span(df)
        pause_ms = self.span.middle_ms if pause_ms is None else pause_ms
        self._scratch = resolve_work_folder(table.spark)
        staging = self._scratch / "waiting"

        if period_ms:
            num_slices = (
                self.span.last_ms // period_ms - self.span.first_ms // period_ms + 1
            )
            sliced_df = df.withColumn("piece", floor_to("arrival_ms", period_ms))
        elif delivery_rows:
            num_slices = math.ceil(self.span.rows / delivery_rows)
            numbered_df = scan(
                df, [], order, {"piece": running_count()}, self.span.rows
            )
            sliced_df = numbered_df.withColumn(
                "piece", expr(f"(piece - 1) div {delivery_rows}")
            )
        else:
            num_slices = math.ceil(self.span.rows / get_batch_rows(table.spark))
            sliced_df = with_slice(
                df,
                "piece",
                order,
                compute_slice_boundaries(df, order, num_slices, self.span.rows),
            )

        if num_slices > 1 or period_ms or pause:
            self.topic = FolderTopic(self._scratch / "topic", table.schema)
            self._prepare(
                sliced_df, num_slices, pause_ms if pause else self.span.last_ms, staging
            )
        else:
            self.topic = table
        self._before_pause = _build_piece_queue(staging / "after_pause=false")
        self._after_pause = _build_piece_queue(staging / "after_pause=true")

    @staticmethod
    def _prepare(
        sliced_df: DataFrame, num_slices: int, pause_ms: int, staging: Folder
    ) -> None:
        if num_slices > _MAX_UNSHUFFLED_DELIVERIES:
            sliced_df = sliced_df.hint("rebalance", "piece")
        flagged_df = sliced_df.withColumn("after_pause", col("arrival_ms") > pause_ms)
        flagged_df.write.partitionBy("after_pause", "piece").parquet(staging.path)

    @property
    def state_partitions(self) -> int:
        """The state partition count, sized for all cores and the table, and capped at the session's shuffle partitions.

        Each stateful task reports a metric for every state partition to the driver. Scaling the partition count with
        the square root of the row count keeps that overhead at most linear in the table size.
        """
        spark = self.topic.spark
        target_count = max(
            spark.sparkContext.defaultParallelism,
            math.isqrt(self.span.rows // _ROWS_PER_STATE_PARTITION),
        )
        return min(target_count, get_shuffle_partitions(spark))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error) -> None:
        self._scratch.discard()

    def _deliver(self, queue: deque[Folder], consumers: tuple[Consumer, ...]) -> None:
        while queue:
            self.topic.deliver(queue.popleft())
            for consumer in consumers:
                consumer.catch_up()

    def play_to_pause(self, *consumers: Consumer) -> None:
        """Deliver rows up to the pause, waiting for the running ``consumers`` to catch up after each delivery."""
        for consumer in consumers:
            consumer.catch_up()
        self._deliver(self._before_pause, consumers)

    def play(self, *consumers: Consumer) -> None:
        """Deliver all remaining rows, waiting for the running ``consumers`` to catch up after each delivery."""
        self.play_to_pause(*consumers)
        self._deliver(self._after_pause, consumers)

    def play_empty_period(self, *consumers: Consumer) -> None:
        """Append an empty delivery to a periodic replay to trigger one more micro-batch in the ``consumers``."""
        self.topic.append(self.topic.read().filter(lit(False)))
        for consumer in consumers:
            consumer.catch_up()


def _build_piece_queue(folder: Folder) -> deque[Folder]:
    return deque(folder / f"piece={slice_id}" for slice_id in folder.numbers("piece"))
