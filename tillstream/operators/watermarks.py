"""Per-record watermarks and lateness classification.

A record's watermark is the maximum event time of all preceding records in arrival order, minus the rule's delay.
The record is *on time* if the watermark has not reached its window end, *too late* if the watermark is past the end
by at least the allowed lateness, and *allowed* in between. Unlike the Structured Streaming watermark, which advances
only between micro-batches, this one does not depend on how the input is batched.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    lit,
    posexplode,
    when,
)

from tillstream.functions.clock import (
    ARRIVAL_ORDER,
    MIN_TIME_MS,
    arrival_position,
    floor_to,
)
from tillstream.operators.scan import running_max, running_min, scan
from tillstream.rules import DEFAULT_WINDOWS, WindowRule
from tillstream.storage import materialize

ON_TIME = "on_time"
ALLOWED = "allowed"
TOO_LATE = "too_late"

# Each deadline is two integers, so this limits the broadcast to roughly 60 MB.
MAX_BROADCAST_DEADLINES = 1_000_000

# Materializes a DataFrame that will be read several times.
RowFilter = Callable[[DataFrame], DataFrame]

# Maps each watermark name to the time a record advances it to, such as event time minus a delay.
Watermarks = dict[str, Column]


def has_lateness(*classes: str) -> Column:
    return col("lateness").isin(*classes)


def window_end(rule: WindowRule) -> Column:
    return (col("window_start") + rule.size_ms).alias("window_end")


def with_window(records: DataFrame, rule: WindowRule = DEFAULT_WINDOWS) -> DataFrame:
    return records.withColumn("window_start", floor_to("event_time", rule.size_ms))


def watermark_at(peak: int | None, rule: WindowRule) -> Column:
    """Return the watermark for a maximum observed event time of ``peak``, or null before the first record."""
    return lit(None if peak is None else peak - rule.delay_ms).cast("bigint")


def final_watermark(records: DataFrame, rule: WindowRule = DEFAULT_WINDOWS) -> Column:
    """Return the watermark after the last record as a scalar subquery."""
    return records.agg(F.max("event_time")).scalar() - rule.delay_ms


def lateness_at(watermark: Column, rule: WindowRule) -> Column:
    """Classify a row's lateness from its ``window_start`` and a watermark. A null watermark means on time."""
    past_end_ms = watermark - window_end(rule)
    return (
        when(past_end_ms >= rule.allowed_ms, TOO_LATE)
        .when(past_end_ms >= 0, ALLOWED)
        .otherwise(ON_TIME)
    )


def with_peak(records: DataFrame) -> DataFrame:
    """Add ``peak``, the maximum event time of all preceding records (null for the first record)."""
    return scan(
        records, [], ARRIVAL_ORDER, {"peak": running_max("event_time", inclusive=False)}
    )


def with_watermark(records: DataFrame, rule: WindowRule = DEFAULT_WINDOWS) -> DataFrame:
    """Add ``window_start``, ``watermark`` and ``lateness``."""
    watermarked = with_window(with_peak(records), rule).withColumn(
        "watermark", col("peak") - rule.delay_ms
    )
    return watermarked.drop("peak").withColumn(
        "lateness", lateness_at(col("watermark"), rule)
    )


def _find_first_crossings(
    records: DataFrame, watermarks: Watermarks, rule: WindowRule
) -> DataFrame:
    """Flag non-empty windows and find the first arrival that advances each watermark past a window but no later one."""
    window_starts = {
        "own": floor_to("event_time", rule.size_ms),
        **{
            name: floor_to(time, rule.size_ms) - rule.size_ms
            for name, time in watermarks.items()
        },
    }
    role = col("role")
    return (
        records.groupBy(*(start.alias(name) for name, start in window_starts.items()))
        .agg(F.min(arrival_position()).alias("first"))
        .select(
            "first", posexplode(array(*window_starts)).alias("role", "window_start")
        )
        .groupBy("window_start")
        .agg(
            bool_or(role == 0).alias("occupied"),
            *(
                F.min(when(role == index, col("first"))).alias(name)
                for index, name in enumerate(watermarks, 1)
            ),
        )
    )


def _compute_deadlines(
    first_crossings: DataFrame, watermarks: Watermarks, rows: int | None = None
) -> DataFrame:
    """Compute deadlines as a running minimum, newest window first, since passing a window passes all older ones."""
    measures = {f"{name}_at": running_min(name) for name in watermarks}
    scanned = scan(
        first_crossings.withColumn("age", -col("window_start")),
        [],
        ["age"],
        measures,
        rows,
    )
    return scanned.filter("occupied").select("window_start", *measures)


def compute_window_deadlines(
    records: DataFrame, watermarks: Watermarks, rule: WindowRule = DEFAULT_WINDOWS
) -> DataFrame:
    """Return the arrival position ``<name>_at``, if any, where each watermark reaches each non-empty window's end."""
    return _compute_deadlines(
        materialize(_find_first_crossings(records, watermarks, rule)), watermarks
    )


def compute_slowest_partition_deadlines(
    records: DataFrame, rule: WindowRule = DEFAULT_WINDOWS
) -> DataFrame:
    """Return closed windows with ``closed_at``, using the minimum watermark across topic partitions.

    A window closes when the slowest partition passes it. Any partition with records is included from the start.
    """
    latest_passed_window = (
        floor_to(col("event_time") - rule.delay_ms, rule.size_ms) - rule.size_ms
    )
    first_arrivals = materialize(
        with_window(records, rule)
        .groupBy("partition_id", "window_start", latest_passed_window.alias("passed"))
        .agg(F.min(arrival_position()).alias("first"))
    )
    # Windows beyond a partition's previous watermark cannot close before the arrival that advances it.
    arrivals = first_arrivals.select("partition_id", "passed", "first", "first.*")
    progress = scan(
        arrivals,
        ["partition_id"],
        ARRIVAL_ORDER,
        {"before": running_max("passed", inclusive=False)},
    )
    oldest_open = coalesce(col("before") + rule.size_ms, lit(MIN_TIME_MS))
    advances = progress.filter(col("passed") >= oldest_open).select(
        oldest_open.alias("window_start"), "first"
    )
    windows = materialize(
        advances.unionByName(
            first_arrivals.select("window_start"), allowMissingColumns=True
        )
        .groupBy("window_start")
        .agg(F.max("first").alias("awaited"))
    )
    last_closed = (
        first_arrivals.groupBy("partition_id")
        .agg(F.max("passed").alias("passed"))
        .agg(F.min("passed"))
        .scalar()
    )
    scanned = scan(windows, [], ["window_start"], {"closed_at": running_max("awaited")})
    return scanned.filter(col("window_start") <= last_closed).select(
        "window_start", "closed_at"
    )


def with_windows_passed(
    records: DataFrame,
    watermarks: Watermarks,
    rule: WindowRule = DEFAULT_WINDOWS,
    keep: RowFilter = materialize,
) -> DataFrame:
    """Add ``window_start`` and a flag per watermark for whether it had reached the window end when the record arrived.

    A flag is true exactly when the record arrives after the one that advanced the watermark to the window end.
    These deadlines are a small aggregate, so a broadcast join avoids shuffling the records. Falls back to a sort
    if there are too many windows to broadcast.
    """
    first_crossings = keep(_find_first_crossings(records, watermarks, rule))
    window_count = first_crossings.count()
    windowed = with_window(records, rule)
    if window_count * len(watermarks) <= MAX_BROADCAST_DEADLINES:
        enriched = windowed.join(
            broadcast(_compute_deadlines(first_crossings, watermarks, window_count)),
            "window_start",
            "left",
        )
        position = arrival_position()
        has_passed = {name: position > col(f"{name}_at") for name in watermarks}
    else:
        running_watermarks = {
            name: running_max(time, inclusive=False)
            for name, time in watermarks.items()
        }
        enriched = scan(windowed, [], ARRIVAL_ORDER, running_watermarks)
        has_passed = {name: col(name) >= window_end(rule) for name in watermarks}
    flags = (
        coalesce(condition, lit(False)).alias(name)
        for name, condition in has_passed.items()
    )
    return enriched.select(*windowed.columns, *flags)


def with_lateness(
    records: DataFrame,
    rule: WindowRule = DEFAULT_WINDOWS,
    earlier_peak: int | None = None,
    keep: RowFilter = materialize,
) -> DataFrame:
    """Add ``window_start`` and ``lateness``. This is cheaper than ``with_watermark``, which sorts the records.

    ``earlier_peak`` is the maximum event time of any input that preceded these records.
    """
    watermark = col("event_time") - rule.delay_ms
    flagged = with_windows_passed(
        records,
        {"closed": watermark, "expired": watermark - rule.allowed_ms},
        rule,
        keep,
    )
    past_end_ms = watermark_at(earlier_peak, rule) - window_end(rule)
    lateness = (
        when(col("expired") | (past_end_ms >= rule.allowed_ms), TOO_LATE)
        .when(col("closed") | (past_end_ms >= 0), ALLOWED)
        .otherwise(ON_TIME)
    )
    return flagged.select(*records.columns, "window_start", lateness.alias("lateness"))
