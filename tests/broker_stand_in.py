"""A file-backed Spark data source that mimics the Kafka connector's rows and options.

Pass a directory as the broker address. It holds one JSON Lines file per topic partition, and an empty marker file for
each consumer group that has read from it.
"""

import json
import sys
import zlib
from datetime import UTC, datetime
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_PARTITIONS = 3


class _Producer(DataSourceWriter):
    def __init__(self, options):
        self.folder = Path(options["kafka.bootstrap.servers"])
        self.topic = options["topic"]

    def write(self, iterator):
        for key, value in iterator:
            partition = zlib.crc32(repr(key).encode()) % NUM_PARTITIONS
            with (self.folder / f"{self.topic}-{partition}").open("a") as log:
                log.write(
                    json.dumps([key, value, datetime.now(UTC).isoformat()]) + "\n"
                )
        return WriterCommitMessage()


class _Consumer(DataSourceStreamReader):
    def __init__(self, options):
        self.folder = Path(options["kafka.bootstrap.servers"])
        self.topic = options["subscribe"]
        self.starting_offsets = options["startingOffsets"]
        (self.folder / f"group-{options['kafka.group.id']}").touch()

    def _log(self, partition: str) -> list[str]:
        log_path = self.folder / f"{self.topic}-{partition}"
        return log_path.read_text().splitlines() if log_path.exists() else []

    def latestOffset(self):
        return {
            partition: len(self._log(partition))
            for partition in map(str, range(NUM_PARTITIONS))
        }

    def initialOffset(self):
        if self.starting_offsets == "earliest":
            return dict.fromkeys(self.latestOffset(), 0)
        configured_offsets = json.loads(self.starting_offsets)[self.topic]
        return {
            partition: max(configured_offsets[partition], 0)
            for partition in self.latestOffset()
        }

    def partitions(self, start, end):
        return [
            InputPartition((partition, start[partition], end[partition]))
            for partition in end
        ]

    def read(self, partition):
        partition_id, start_offset, end_offset = partition.value
        for offset, line in enumerate(
            self._log(partition_id)[start_offset:end_offset], start_offset
        ):
            key, value, sent_at = json.loads(line)
            encoded_key = None if key is None else key.encode()
            yield encoded_key, value.encode(), int(
                partition_id
            ), offset, datetime.fromisoformat(sent_at)


class FakeBrokerDataSource(DataSource):
    def schema(self):
        return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

    def writer(self, schema, overwrite):
        return _Producer(self.options)

    def streamReader(self, schema):
        return _Consumer(self.options)
