"""Kafka topics. Requires Spark's Kafka connector, ``spark-sql-kafka-0-10``, on the classpath."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, unix_millis

from tillstream.functions.clock import ARRIVAL_ORDER
from tillstream.operators.codec import encode
from tillstream.schemas import MESSAGES
from tillstream.session import get_shuffle_partitions
from tillstream.sources.topics import (
    EARLIEST,
    ReadPosition,
    WritableTopic,
    get_batch_rows,
    routing_hash,
)

# Default brokers and topic for publishing transactions.
DEFAULT_BROKERS = "localhost:9092"
DEFAULT_TOPIC = "transactions"

# msg_id = offset * _PARTITION_SLOTS + partition, so IDs are unique and increase within each partition.
_PARTITION_SLOTS = 2**16

# The connector's sentinel value for a partition's earliest available offset.
_EARLIEST_OFFSET = -2


class KafkaTopic(WritableTopic):
    """A Kafka topic of raw messages. A message's arrival time is its broker timestamp.

    The connector can seek only when given an offset for every partition. Unless ``partitions`` specifies the topic's
    partition count, a job restored from a savepoint filters out already consumed messages instead of seeking.
    ``options``, such as ``maxOffsetsPerTrigger`` or ``kafka.security.protocol``, are passed through to the connector.
    """

    connector = "kafka"
    position_columns = ("partition_id", "msg_id")

    def __init__(
        self,
        spark: SparkSession,
        brokers: str = DEFAULT_BROKERS,
        name: str = DEFAULT_TOPIC,
        partitions: int | None = None,
        options: dict[str, str] | None = None,
    ):
        super().__init__(spark, MESSAGES)
        self.name = name
        self.partitions = partitions
        self.options = {"kafka.bootstrap.servers": brokers, **(options or {})}

    def read_options(
        self, consumer: str, start: ReadPosition = EARLIEST
    ) -> dict[str, str]:
        """Build the connector's read options for a job. Each job uses its own consumer group."""
        offsets = dict.fromkeys(range(self.partitions or 0), _EARLIEST_OFFSET)
        for partition, msg_id in start.next_msg_ids.items():
            offsets[partition] = (
                msg_id - partition + _PARTITION_SLOTS - 1
            ) // _PARTITION_SLOTS
        should_seek = self.partitions and start.next_msg_ids
        return {
            "kafka.group.id": consumer,
            "subscribe": self.name,
            "startingOffsets": (
                json.dumps({self.name: offsets}) if should_seek else "earliest"
            ),
            # Process a backlog in bounded batches, each with its own checkpoint.
            "maxOffsetsPerTrigger": str(get_batch_rows(self.spark)),
            # Without this, each Kafka partition is read by a single task regardless of skew.
            "minPartitions": str(get_shuffle_partitions(self.spark)),
            **self.options,
        }

    @staticmethod
    def as_messages(kafka_df: DataFrame) -> DataFrame:
        """Convert Kafka source rows to the ``MESSAGES`` schema."""
        return kafka_df.select(
            (col("offset") * _PARTITION_SLOTS + col("partition")).alias("msg_id"),
            col("partition").cast("bigint").alias("partition_id"),
            unix_millis("timestamp").alias("arrival_ms"),
            make_valid_utf8(col("key").cast("string")).alias("msg_key"),
            make_valid_utf8(col("value").cast("string")).alias("payload"),
        )

    @staticmethod
    def as_outgoing(records: DataFrame) -> DataFrame:
        """Encode records for the Kafka sink. Per-key ordering requires one producer to send all of a key's records."""
        sorted_df = records.repartition(routing_hash()).sortWithinPartitions(
            *ARRIVAL_ORDER
        )
        return encode(sorted_df).select(
            col("msg_key").alias("key"), col("payload").alias("value")
        )

    def stream(self, consumer: str, start: ReadPosition = EARLIEST) -> DataFrame:
        kafka_df = self.spark.readStream.load(
            format=self.connector, **self.read_options(consumer, start)
        )
        return self.as_messages(kafka_df).filter(start.is_unread())

    def delivered_ms(self) -> Column:
        return col("arrival_ms")

    def position_after(
        self, df: DataFrame, previous_position: ReadPosition
    ) -> ReadPosition:
        return previous_position.past(df)

    def publish(self, records: DataFrame) -> None:
        """Encode and publish records keyed by user, preserving each user's arrival order.

        Delivery is at-least-once: a retried task resends its messages. A single task sends all of a user's records,
        so use ``PublishJob`` to publish a large table in bounded slices.
        """
        self.as_outgoing(records).write.save(
            format=self.connector, mode="append", topic=self.name, **self.options
        )
