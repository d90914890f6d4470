"""Streaming job configuration and the Spark settings derived from it."""

from dataclasses import dataclass

from tillstream.rules import (
    CHECKPOINT_INTERVAL_MS,
    DEFAULT_WINDOWS,
    INACTIVITY_TIMEOUT_MS,
    MAX_FILE_BYTES,
    WindowRule,
)
from tillstream.sources.topics import Topic
from tillstream.storage import Folder

_STATE_STORE = "spark.sql.streaming.stateStore"
_STREAMING_CLASSES = "org.apache.spark.sql.execution.streaming"

# RocksDB keeps state off the JVM heap, and changelog checkpointing uploads only the changes.
_STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": f"{_STREAMING_CLASSES}.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local or mounted disk, Spark's default checkpoint file manager spawns several shell commands per rename.
_MOUNTED_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_CLASSES}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class JobConfig:
    """A job's source topic, output and checkpoint locations, and processing options."""

    topic: Topic
    output: Folder
    checkpoint: Folder
    windows: WindowRule = DEFAULT_WINDOWS
    timeout_ms: int = INACTIVITY_TIMEOUT_MS
    # How far one topic partition may lag behind the others. Alerts are delayed this long to wait for its messages.
    partition_lag_ms: int = 0
    # Trigger (and checkpoint) interval. 0 processes input as it arrives; None processes available input and stops.
    trigger_ms: int | None = CHECKPOINT_INTERVAL_MS
    # Maximum rows per batch for a folder topic's backlog. Defaults to the session's ``BATCH_ROWS_SETTING``.
    backlog_rows: int | None = None
    # Total row count of a bounded topic. The batch that reads the last row also fires all pending timers.
    total_rows: int | None = None
    # Whether to run no-data micro-batches to emit results finalized by the watermark. If not, they wait for new input.
    idle_batches: bool = True
    # Whether the totals job and the monitor write a line per transaction. Does not affect state or alerts.
    transaction_lines: bool = True
    # Whether the executors print every line to their console.
    echo: bool = True
    max_file_bytes: int = MAX_FILE_BYTES
    # Whether a rejected message fails the job instead of being quarantined.
    strict: bool = False
    # Defaults to the session's shuffle partition count. Fixed per checkpoint; restore from a savepoint to change it.
    state_partitions: int | None = None

    def __post_init__(self) -> None:
        if self.timeout_ms <= 0 or self.partition_lag_ms < 0:
            raise ValueError(
                "the timeout must be positive and the partition lag not negative"
            )

    def trigger(self) -> dict[str, str | bool]:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        if self.trigger_ms is None:
            return {"availableNow": True}
        return {"processingTime": f"{self.trigger_ms} milliseconds"}

    def query_settings(self) -> dict[str, str]:
        """Return the SQL settings for starting the query. Values set on the session override the defaults."""
        defaults = _STATE_DEFAULTS | (
            _MOUNTED_DISK_DEFAULTS if self.checkpoint.scheme == "file" else {}
        )
        settings = {
            name: self.topic.spark.conf.get(name, None) or value
            for name, value in defaults.items()
        }
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = str(
            self.idle_batches
        )
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings
