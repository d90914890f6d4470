"""Schemas of the stored tables. A column name has the same type in every table, and times are epoch milliseconds.

*Arrival order* sorts by ``arrival_ms``, then by row ID. A decoded message is a record whose ``record_id`` is its
``msg_id``, so all code downstream of decoding handles both kinds of input.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

COLUMN_TYPES: dict[str, DataType] = {
    # Messages
    "msg_id": LongType(),
    "partition_id": LongType(),
    "arrival_ms": LongType(),
    "read_ms": LongType(),
    "msg_key": StringType(),
    "payload": StringType(),
    "reason": StringType(),
    # Transactions
    "record_id": LongType(),
    "txn_id": StringType(),
    "user_id": StringType(),
    "category": StringType(),
    "amount": DoubleType(),
    "event_time": LongType(),
    # Windows
    "window_start": LongType(),
    "window_end": LongType(),
    "txn_count": LongType(),
    "total": DoubleType(),
    "corrections": LongType(),
    "is_correction": BooleanType(),
    "user_estimate": LongType(),
    # Running totals and their savepoints
    "running_count": LongType(),
    "running_total": DoubleType(),
    "restored": BooleanType(),
    "savepoint_id": LongType(),
    "next_msg_id": LongType(),
    "taken_ms": LongType(),
    # Activity and alerts
    "kind": StringType(),
    "at_ms": LongType(),
    "first_ms": LongType(),
    "last_activity_ms": LongType(),
    "alert_ms": LongType(),
    "behind_ms": LongType(),
    "alerts": LongType(),
    # Text logs
    "run_id": LongType(),
    "sink": StringType(),
    "hour_folder": StringType(),
    "file_name": StringType(),
    "modified_ms": LongType(),
    "line_no": LongType(),
    "line": StringType(),
    "logged_count": LongType(),
    "late_count": LongType(),
    "repaired_count": LongType(),
}


def schema_of(*names: str, **extra_columns: DataType) -> StructType:
    """Build a schema from names in ``COLUMN_TYPES``, followed by any explicitly typed extra columns."""
    columns = {name: COLUMN_TYPES[name] for name in names} | extra_columns
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A raw topic message; the payload is a JSON-encoded transaction.
MESSAGES = schema_of("msg_id", "partition_id", "arrival_ms", "msg_key", "payload")

# A rejected message with its raw payload.
QUARANTINE = schema_of("msg_id", "partition_id", "arrival_ms", "payload", "reason")

TRANSACTION = schema_of("txn_id", "user_id", "category", "amount", "event_time")

# One delivery of a transaction. A resend is the same transaction with a new record_id.
RECORDS = schema_of("record_id", "arrival_ms", *TRANSACTION.names)

# Per-user state and source offsets exported from savepoints of the running totals job.
SAVED_TOTALS = schema_of("savepoint_id", "user_id", "txn_count", "total")
SAVED_OFFSETS = schema_of("savepoint_id", "partition_id", "next_msg_id", "taken_ms")

# Text file lines collected from the sinks of previous runs.
SINK_LINES = schema_of(
    "run_id", "sink", "hour_folder", "file_name", "modified_ms", "line_no", "line"
)
