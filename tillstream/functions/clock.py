"""Arithmetic on epoch milliseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    timestamp_millis,
)

from tillstream.functions.columns import ColumnOrName, as_column, named_struct
from tillstream.rules import VALUE_LIMITS

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Arrival-time sampling interval for the monitoring reports.
TICK_MS = 10_000

# Sentinel below every real time or ID, so that rows representing prior history sort first.
MIN_TIME_MS = -(2**63)

ARRIVAL_ORDER = ("arrival_ms", "record_id")


def floor_to(time_ms: ColumnOrName, interval_ms: int | Column) -> Column:
    """Round a time down to the start of its epoch-aligned interval; -1 falls in the interval before 0."""
    time_ms = as_column(time_ms)
    return time_ms - pmod(time_ms, lit(interval_ms))


def hour_folder(time_ms: ColumnOrName) -> Column:
    """The UTC hour as a folder name, such as ``2025-02-28--23``."""
    day = date_from_unix_date((floor_to(time_ms, DAY_MS) / DAY_MS).cast("int"))
    hour = (pmod(time_ms, lit(DAY_MS)) / HOUR_MS).cast("int")
    return concat(day.cast("string"), lit("--"), lpad(hour.cast("string"), 2, "0"))


def arrival_position(id_column: str = "record_id") -> Column:
    """Return a struct sort key that orders rows by arrival time, then ID."""
    return named_struct(arrival_ms="arrival_ms", record_id=id_column)


def watermark_timestamp(time_ms: ColumnOrName, alignment_ms: int = 1) -> Column:
    """Convert a time to a timestamp for ``withWatermark``, shifted forward by a multiple of ``alignment_ms``.

    Spark's initial watermark is the epoch, so negative times would be dropped even in the first batch. The shift
    makes every time positive and keeps windows of size ``alignment_ms`` aligned. It never appears in the output.
    """
    shift_ms = (VALUE_LIMITS["event_time"] // alignment_ms + 1) * alignment_ms
    return timestamp_millis(as_column(time_ms) + shift_ms)
