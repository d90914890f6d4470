"""Parse and analyze the text output that earlier runs wrote to their sinks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    nullif,
    regexp_extract,
    try_add,
    when,
)

from tillstream.functions.clock import floor_to, hour_folder
from tillstream.functions.columns import named_struct, with_pushdown_barrier
from tillstream.functions.lines import (
    FIELD_TYPES,
    SINK_KINDS,
    line_fields,
    line_pattern,
)
from tillstream.functions.money import exact_sum, round_cents
from tillstream.functions.numbers import parse_finite_double
from tillstream.operators.scan import previous, scan
from tillstream.rules import DEFAULT_WINDOWS, WindowRule
from tillstream.storage import materialize

# Deduplication key for log lines. Rows with the same key come from a file that was collected twice.
LINE_KEY = ("run_id", "file_name", "line_no")
LINE_VALUES = (
    "user_id",
    "category",
    "amount",
    "event_time",
    "window_start",
    "window_end",
    "txn_count",
    "total",
)
UNREADABLE = "unreadable"

LOGGED_WINDOW_KEY = ("run_id", "window_start", "category")


def filter_committed_lines(lines: DataFrame) -> DataFrame:
    """Return lines from committed files, excluding in-progress files, whose names start with a dot."""
    return lines.filter(~col("file_name").startswith("."))


def _parse_line_values(kind: str) -> Column:
    """Parse a line of the given kind into a struct of typed values and the expected field count.

    Out-of-range numbers become null, so callers can detect them by checking against that count.
    """
    values = {name: lit(None).cast(FIELD_TYPES[name]) for name in LINE_VALUES}
    for group_idx, name in enumerate(line_fields(kind), 1):
        text = regexp_extract("line", line_pattern(kind), group_idx)
        values[name] = (
            parse_finite_double(text)
            if FIELD_TYPES[name] == "double"
            else text.try_cast(FIELD_TYPES[name])
        )
    return named_struct(kind=lit(kind), expected=lit(len(line_fields(kind))), **values)


def parse(lines: DataFrame, sinks: Sequence[str] = tuple(SINK_KINDS)) -> DataFrame:
    """Add ``kind`` and the parsed value columns. Lines matching none of their sink's formats are ``unreadable``.

    The string ``null`` is parsed as null. Only the formats of ``sinks`` are tried.
    """
    matches = (
        when(
            (col("sink") == sink) & col("line").rlike(line_pattern(kind)),
            _parse_line_values(kind),
        )
        for sink in sinks
        for kind in SINK_KINDS[sink]
    )
    parsed_df = lines.select("*", with_pushdown_barrier(coalesce(*matches)))
    is_readable = sum(col(name).isNotNull().cast("int") for name in LINE_VALUES) == col(
        "expected"
    )
    values = {
        name: when(
            is_readable,
            nullif(name, lit("null")) if FIELD_TYPES[name] == "string" else col(name),
        )
        for name in LINE_VALUES
    }
    return parsed_df.withColumns(
        {"kind": when(is_readable, col("kind")).otherwise(UNREADABLE), **values}
    ).drop("expected")


def _get_readable_lines(lines: DataFrame, sink: str) -> DataFrame:
    """Return a sink's committed lines that parse successfully, without deduplicating them."""
    return parse(
        filter_committed_lines(lines).filter(col("sink") == sink), [sink]
    ).filter(col("kind") != UNREADABLE)


def get_logged_counts(lines: DataFrame) -> DataFrame:
    """Return the final count in the ``ontime`` sink per run and window, which is also the maximum."""
    return (
        _get_readable_lines(lines, "ontime")
        .groupBy(*LOGGED_WINDOW_KEY)
        .agg(F.max("txn_count").alias("logged_count"))
    )


def get_late_counts(lines: DataFrame, rule: WindowRule = DEFAULT_WINDOWS) -> DataFrame:
    """Count the transactions written to the ``late`` sink per run and window."""
    window_start = floor_to("event_time", rule.size_ms).alias("window_start")
    late_df = (
        _get_readable_lines(lines, "late")
        .select(*LINE_KEY, window_start, "category")
        .distinct()
    )
    return late_df.groupBy(*LOGGED_WINDOW_KEY).agg(F.count("*").alias("late_count"))


def reconcile(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Compare hourly counts and totals of the stored records with those parsed from the ingest log."""
    stored_df = records.select(
        hour_folder("arrival_ms").alias("hour_folder"),
        lit("stored").alias("source"),
        "amount",
    )
    source = (
        when(col("kind") == UNREADABLE, UNREADABLE).otherwise("logged").alias("source")
    )
    logged_df = parse(filter_committed_lines(lines), ["ingest"]).select(
        "hour_folder", source, "amount"
    )
    source_filters = {
        name: col("source") == name for name in ("stored", "logged", UNREADABLE)
    }
    counts = (
        count_if(condition).alias(name) for name, condition in source_filters.items()
    )
    totals = (
        round_cents(exact_sum(when(source_filters[name], col("amount")))).alias(
            f"{name}_total"
        )
        for name in ("stored", "logged")
    )
    return stored_df.unionByName(logged_df).groupBy("hour_folder").agg(*counts, *totals)


def find_continuity_breaks(lines: DataFrame) -> DataFrame:
    """Find ``totals`` sink lines whose count is not one more than the user's previous count in the same run."""
    count = col("running_count")
    previous_count = col("previous_count")
    logged_user_id = coalesce("user_id", lit("null")).alias("user_id")
    counts_df = _get_readable_lines(lines, "totals").select(
        *LINE_KEY,
        "modified_ms",
        logged_user_id,
        col("txn_count").alias("running_count"),
    )
    lagged_df = scan(
        materialize(counts_df.distinct()),
        keys=["run_id", "user_id"],
        order=["modified_ms", "file_name", "line_no"],
        measures={"previous_count": previous(count)},
    )
    problem = (
        when(count == 1, "reset")
        .when(count <= previous_count, "replay")
        .otherwise("gap")
    )
    breaks_df = lagged_df.filter(
        previous_count.isNotNull() & ~count.eqNullSafe(try_add(previous_count, lit(1)))
    )
    return breaks_df.select(
        *LINE_KEY, "user_id", previous_count, count, problem.alias("problem")
    )
