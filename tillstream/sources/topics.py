"""Topic interfaces for streaming sources, and their file-backed implementations."""

from __future__ import annotations

import copy
import json
from abc import ABC, abstractmethod
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    pmod,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from tillstream.functions.clock import ARRIVAL_ORDER
from tillstream.operators.codec import encode
from tillstream.schemas import MESSAGES, schema_of
from tillstream.session import get_shuffle_partitions
from tillstream.storage import Folder

DEFAULT_PARTITIONS = 16

DELIVERY = "delivery"

# Session config for the maximum rows per micro-batch. The default scales with the shuffle partition count, which is
# sized for the full cluster even when dynamic allocation has started only a few executors.
BATCH_ROWS_SETTING = "spark.tillstream.replay.batchRows"
_BATCH_ROWS_PER_PARTITION = 1_000_000


def get_batch_rows(spark: SparkSession) -> int:
    return int(
        spark.conf.get(BATCH_ROWS_SETTING, None)
        or _BATCH_ROWS_PER_PARTITION * get_shuffle_partitions(spark)
    )


@dataclass(frozen=True)
class ReadPosition:
    """A consumer's offsets in a topic. Defaults to the earliest position.

    For each partition in ``next_msg_ids``, messages with a lower id have been consumed. In a file-backed topic,
    so have all deliveries below ``next_delivery``.
    """

    next_msg_ids: dict[int, int] = field(default_factory=dict)
    next_delivery: int = 0

    def is_unread(self) -> Column:
        """Return a predicate matching messages at or after their partition's offset."""
        if not self.next_msg_ids:
            return lit(True)
        offsets = from_json(lit(json.dumps(self.next_msg_ids)), "map<string,bigint>")
        return coalesce(
            col("msg_id") >= offsets[col("partition_id").cast("string")], lit(True)
        )

    def past(self, messages: DataFrame) -> ReadPosition:
        """Return a new position with the offsets advanced past ``messages``."""
        end_offsets = (
            messages.groupBy("partition_id").agg(F.max("msg_id") + 1).collect()
        )
        return ReadPosition(
            {**self.next_msg_ids, **dict(map(tuple, end_offsets))}, self.next_delivery
        )


EARLIEST = ReadPosition()


def routing_hash() -> Column:
    """Return a partitioning hash of ``user_id``. Null users need no ordering, so they are spread by ``record_id``."""
    return when(col("user_id").isNull(), xxhash64("record_id")).otherwise(
        xxhash64("user_id")
    )


class Topic(ABC):
    """A streaming source of raw messages or typed records, depending on ``schema``."""

    # Stream columns required by ``position_after``.
    position_columns: tuple[str, ...]

    def __init__(self, spark: SparkSession, schema: StructType):
        self.spark = spark
        self.schema = schema

    @abstractmethod
    def stream(self, consumer: str, start: ReadPosition = EARLIEST) -> DataFrame:
        """Stream rows from ``start``. A query with an existing checkpoint resumes from the checkpoint instead."""

    @abstractmethod
    def position_after(
        self, batch_df: DataFrame, previous: ReadPosition
    ) -> ReadPosition:
        """Return the read position after consuming a micro-batch."""

    @abstractmethod
    def delivered_ms(self) -> Column:
        """Return the wall-clock time at which each row of ``stream`` was written to the topic."""

    def backlog_cuts(self, position: ReadPosition, max_rows: int) -> list[int]:
        """Return the batch boundaries for the backlog, or an empty list if the source does its own batching."""
        return []

    def portion(self, position: ReadPosition, end: int | None) -> Topic:
        """Return a view of the topic that stops before ``end`` and may skip data before ``position``."""
        return self


class WritableTopic(Topic):
    """A topic that records can be published to."""

    @abstractmethod
    def publish(self, records: DataFrame) -> None:
        """Encode and publish records as messages keyed by user, preserving each user's arrival order."""


class _FileTopic(Topic):
    """A topic backed by numbered sets of Parquet files (*deliveries*). A micro-batch never splits a delivery."""

    position_columns = (DELIVERY,)

    @abstractmethod
    def _deliveries(self) -> DataFrame:
        """Return a stream of all rows, tagged with their delivery number."""

    def stream(self, consumer: str, start: ReadPosition = EARLIEST) -> DataFrame:
        return self._deliveries().filter(
            (col(DELIVERY) >= start.next_delivery) & start.is_unread()
        )

    def position_after(
        self, batch_df: DataFrame, previous: ReadPosition
    ) -> ReadPosition:
        last_delivery = batch_df.agg(F.max(DELIVERY)).first()[0]
        return (
            previous
            if last_delivery is None
            else ReadPosition(previous.next_msg_ids, last_delivery + 1)
        )

    def delivered_ms(self) -> Column:
        return unix_millis("_metadata.file_modification_time")

    def _file_stream(self, path: str, schema: StructType, **options: str) -> DataFrame:
        # Effectively disable maxFileAge, since a file may be written long before it is moved into the topic.
        return (
            self.spark.readStream.schema(schema)
            .options(maxFileAge="36500d", **options)
            .parquet(path)
        )


class TableTopic(_FileTopic):
    """A static table, streamed in place as a single delivery."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, schema)
        self.path = path
        self.reading_order = (
            "arrival_ms",
            "msg_id" if "msg_id" in schema.names else "record_id",
        )

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def _deliveries(self) -> DataFrame:
        # The file source treats a plain path as a directory, so use a glob to also match a single file.
        parent, slash, name = self.path.rpartition("/")
        return self._file_stream(f"{parent}{slash}{{{name}}}", self.schema).withColumn(
            DELIVERY, lit(0)
        )


class LaggingTable(TableTopic):
    """A message table with simulated consumer lag. Rows are read ``lag_ms`` after arrival, in ``read_ms`` order."""

    def __init__(self, messages: TableTopic, lag_ms: Column):
        super().__init__(
            messages.spark, messages.path, schema_of(*MESSAGES.names, "read_ms")
        )
        self.reading_order = ("read_ms", "msg_id")
        self._read_ms = col("arrival_ms") + lag_ms

    def read(self) -> DataFrame:
        return super().read().withColumn("read_ms", self._read_ms)

    def _deliveries(self) -> DataFrame:
        return super()._deliveries().withColumn("read_ms", self._read_ms)


def build_range_glob(start: int, end: int | None = None) -> str:
    """Build a glob matching the integers in ``[start, end)``, with no upper bound if ``end`` is None."""
    if end is not None:
        return "{" + ",".join(map(str, range(start, end))) + "}"
    digits = str(start)
    same_length_globs = [
        f"{digits[:index]}[{int(digit) + 1}-9]{'?' * (len(digits) - index - 1)}"
        for index, digit in enumerate(digits)
        if digit != "9"
    ]
    longer_glob = "?" * (len(digits) + 1) + "*"
    return "{" + ",".join([digits, *same_length_globs, longer_glob]) + "}"


class FolderTopic(_FileTopic, WritableTopic):
    """A directory that emulates a broker topic, partitioned into ``delivery=0``, ``delivery=1`` and so on.

    A delivery can contain any number of files and is committed with a single rename. Its rows must come after
    those of the previous delivery in arrival order.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType = MESSAGES,
        partitions: int = DEFAULT_PARTITIONS,
    ):
        super().__init__(folder.spark, schema)
        self.folder = folder
        self.partitions = partitions
        self._stored_schema = StructType([*schema, StructField(DELIVERY, LongType())])
        self._listed = "*"

    def read(self) -> DataFrame:
        """Read all existing deliveries as a batch DataFrame."""
        return self.spark.read.schema(self._stored_schema).parquet(
            self.folder.create().path
        )

    def _deliveries(self) -> DataFrame:
        root = self.folder.create().path
        return self._file_stream(
            f"{root}/{DELIVERY}={self._listed}", self._stored_schema, basePath=root
        )

    def backlog_cuts(self, position: ReadPosition, max_rows: int) -> list[int]:
        """Return the delivery numbers that start a new batch. A delivery over ``max_rows`` gets its own batch."""
        pending = [
            delivery
            for delivery in self.folder.numbers(DELIVERY)
            if delivery >= position.next_delivery
        ]
        if len(pending) < 2:
            return []
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.folder.path
        )
        backlog_df = reader.parquet(
            f"{self.folder.path}/{DELIVERY}={build_range_glob(pending[0])}"
        )
        boundaries, batch_size = [], 0
        for delivery, row_count in sorted(
            backlog_df.groupBy(DELIVERY).count().collect()
        ):
            if batch_size and batch_size + row_count > max_rows:
                boundaries.append(delivery)
                batch_size = 0
            batch_size += row_count
        return boundaries

    def portion(self, position: ReadPosition, end: int | None) -> FolderTopic:
        view = copy.copy(self)
        view._listed = build_range_glob(position.next_delivery, end)
        return view

    def deliver(self, staging_dir: Folder) -> None:
        """Move a directory of Parquet files into the topic as the next delivery. Both must share a file system."""
        next_delivery = max(self.folder.numbers(DELIVERY), default=-1) + 1
        staging_dir.move_to(self.folder / f"{DELIVERY}={next_delivery}")

    def append(self, df: DataFrame) -> None:
        """Write rows matching the topic's schema as the next delivery."""
        with self.folder.draft() as staging_dir:
            df.to(self.schema).write.parquet(staging_dir.path)
            self.deliver(staging_dir)

    def publish(self, records: DataFrame) -> None:
        """Encode and append records, partitioned by user, with ``record_id`` as the message id.

        When files are read in name order, each key's messages are contiguous and in arrival order. The sort uses
        range partitioning, so a hot key is spread across multiple files and tasks.
        """
        partitioned_df = records.withColumn(
            "partition_id", pmod(routing_hash(), lit(self.partitions))
        )
        sorted_df = partitioned_df.orderBy("partition_id", "user_id", *ARRIVAL_ORDER)
        self.append(encode(sorted_df).withColumnRenamed("record_id", "msg_id"))
