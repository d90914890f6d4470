"""Counts and totals per category and event-time window.

Categories are matched exactly, and null is a separate category. All operators pre-aggregate before shuffling, so
hot categories and windows do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    sqrt,
    when,
)

from tillstream.functions.clock import (
    ARRIVAL_ORDER,
    MIN_TIME_MS,
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    arrival_position,
    floor_to,
)
from tillstream.functions.money import exact_sum, round_cents
from tillstream.operators.joins import broadcast_if_small
from tillstream.operators.scan import running_count, scan
from tillstream.operators.watermarks import (
    ALLOWED,
    ON_TIME,
    TOO_LATE,
    final_watermark,
    has_lateness,
    compute_slowest_partition_deadlines,
    window_end,
    with_lateness,
    with_window,
)
from tillstream.rules import DEFAULT_WINDOWS, WindowRule
from tillstream.storage import materialize

WINDOW_KEY = ("window_start", "category")
COUNT_COLUMNS = ("window_start", "window_end", "category", "txn_count")
SUMMARY_COLUMNS = (*COUNT_COLUMNS, "total")

ROLLUP_SIZES_MS = (DEFAULT_WINDOWS.size_ms, MINUTE_MS, HOUR_MS, DAY_MS)

# Each category's windows are scored in chunks ("runs") of this size, each handled by a single task.
_WINDOWS_PER_RUN = 100_000


def count_and_total() -> list[Column]:
    """Return aggregate expressions for the record count and the unrounded total amount."""
    return [F.count("*").alias("txn_count"), exact_sum("amount").alias("total")]


def format_summaries(
    totals: DataFrame, rule: WindowRule = DEFAULT_WINDOWS
) -> DataFrame:
    """Convert window totals to the published summary schema."""
    return totals.select(
        "window_start",
        window_end(rule),
        "category",
        "txn_count",
        round_cents("total").alias("total"),
    )


def summarize_closed_windows(
    records: DataFrame, rule: WindowRule = DEFAULT_WINDOWS
) -> DataFrame:
    """Summarize on-time records as a live stream would, excluding windows still open at the end of the input."""
    totals = (
        with_lateness(records, rule)
        .filter(has_lateness(ON_TIME))
        .groupBy(*WINDOW_KEY)
        .agg(*count_and_total())
    )
    return format_summaries(
        totals.filter(window_end(rule) <= final_watermark(records, rule)), rule
    )


def summarize_with_partition_watermarks(
    records: DataFrame, rule: WindowRule = DEFAULT_WINDOWS
) -> DataFrame:
    """Summarize windows as a stream with one reader per topic partition would, using the minimum watermark."""
    deadlines = broadcast_if_small(compute_slowest_partition_deadlines(records, rule))
    on_time = (
        with_window(records, rule)
        .join(deadlines, "window_start")
        .filter(arrival_position() < col("closed_at"))
    )
    return format_summaries(on_time.groupBy(*WINDOW_KEY).agg(*count_and_total()), rule)


def compute_final_counts(
    records: DataFrame, rule: WindowRule = DEFAULT_WINDOWS
) -> DataFrame:
    """Return each closed window's final count and the number of corrections from allowed late records."""
    return (
        with_lateness(records, rule)
        .filter(has_lateness(ON_TIME, ALLOWED))
        .groupBy("window_start", window_end(rule), "category")
        .agg(
            F.count("*").alias("txn_count"),
            count_if(has_lateness(ALLOWED)).alias("corrections"),
        )
        .filter(window_end(rule) <= final_watermark(records, rule))
    )


def compute_firings(
    records: DataFrame, rule: WindowRule = DEFAULT_WINDOWS
) -> DataFrame:
    """Return every count emitted under allowed lateness: one at window close, then one per allowed late record.

    ``firing`` is the sequence number within the window, and ``record_id`` is the triggering late record, if any.
    """
    # On-time records share a sentinel sort key, so they aggregate into one row that sorts before the late records.
    sort_keys = (
        when(has_lateness(ALLOWED), col(name)).otherwise(MIN_TIME_MS).alias(name)
        for name in ARRIVAL_ORDER
    )
    triggers = (
        with_lateness(records, rule)
        .filter(has_lateness(ON_TIME, ALLOWED))
        .groupBy(*WINDOW_KEY, *sort_keys)
        .agg(F.count("*").alias("added"))
        .filter(window_end(rule) <= final_watermark(records, rule))
    )
    measures = {"firing": running_count(), "txn_count": running_count("added")}
    trigger_record_id = when(col("arrival_ms") != MIN_TIME_MS, col("record_id")).alias(
        "record_id"
    )
    firings = scan(materialize(triggers), WINDOW_KEY, ARRIVAL_ORDER, measures)
    return firings.select(
        "window_start", window_end(rule), "category", *measures, trigger_record_id
    )


def audit_late_data_loss(
    records: DataFrame, rule: WindowRule = DEFAULT_WINDOWS
) -> DataFrame:
    """Report what an on-time-only summary drops and what allowed lateness recovers, per window with late records."""
    classes = (ON_TIME, ALLOWED, TOO_LATE)
    lateness_totals = (
        with_lateness(records, rule)
        .groupBy(*WINDOW_KEY)
        .agg(
            *(count_if(has_lateness(name)).alias(name) for name in classes),
            *(
                exact_sum(when(has_lateness(name), col("amount"))).alias(
                    f"{name}_total"
                )
                for name in classes
            ),
        )
    )
    dropped_total = col("allowed_total") + col("too_late_total")
    return lateness_totals.filter(col(ALLOWED) + col(TOO_LATE) > 0).select(
        "window_start",
        window_end(rule),
        "category",
        *classes,
        round_cents(col("on_time_total") + dropped_total).alias("full_total"),
        round_cents(dropped_total).alias("dropped_total"),
        round_cents("allowed_total").alias("recovered_total"),
    )


def rollup(records: DataFrame, sizes_ms: Sequence[int] = ROLLUP_SIZES_MS) -> DataFrame:
    """Roll up counts and totals from the smallest window size to each given size, per category and overall."""
    min_size_ms = min(sizes_ms)
    if any(size % min_size_ms for size in sizes_ms):
        raise ValueError(f"every size must be a multiple of the smallest: {sizes_ms}")
    base_totals = records.groupBy(
        floor_to("event_time", min_size_ms).alias("start"), "category"
    ).agg(*count_and_total())
    return (
        base_totals.withColumn(
            "size_ms", explode(lit(list(sizes_ms)).cast("array<bigint>"))
        )
        .withColumn("all_categories", explode(lit([False, True])))
        .groupBy(
            "size_ms",
            floor_to("start", col("size_ms")).alias("window_start"),
            "all_categories",
            when(~col("all_categories"), col("category")).alias("category"),
        )
        .agg(
            F.sum("txn_count").alias("txn_count"),
            round_cents(exact_sum("total")).alias("total"),
        )
    )


def score_volume_anomalies(
    records: DataFrame, rule: WindowRule = DEFAULT_WINDOWS, lookback: int = 30
) -> DataFrame:
    """Score each window's count against the category's previous ``lookback`` windows, counting empty ones as 0.

    The score is ``(count - mean) / sqrt(1 + variance)``, using the mean and population variance of those windows.
    """
    lookback_ms = lookback * rule.size_ms
    run_ms = max(_WINDOWS_PER_RUN, lookback) * rule.size_ms
    start = col("window_start")
    count = col("txn_count")
    counts = (
        with_window(records, rule)
        .groupBy(*WINDOW_KEY)
        .agg(F.count("*").alias("txn_count"))
    )

    # Replicate each run's trailing windows into the next run to cover its lookback range.
    current_run = floor_to(start, run_ms)
    runs = counts.withColumn(
        "run",
        explode(
            array_distinct(array(current_run, floor_to(start + lookback_ms, run_ms)))
        ),
    )
    baseline_window = (
        Window.partitionBy("category", "run")
        .orderBy(start)
        .rangeBetween(-lookback_ms, -rule.size_ms)
    )
    decimal_count = count.cast("decimal(15,0)")
    sums = runs.withColumns(
        {
            "sum": coalesce(F.sum(decimal_count).over(baseline_window), lit(0)),
            "squares": coalesce(
                F.sum(decimal_count * decimal_count).over(baseline_window), lit(0)
            ),
        }
    ).filter(col("run") == current_run)

    mean = col("sum").cast("double") / lookback
    variance = (col("squares") * lookback - col("sum") * col("sum")).cast(
        "double"
    ) / lookback**2
    score = (count - mean) / sqrt(1 + variance)
    return sums.select(
        *WINDOW_KEY, count, mean.alias("baseline_mean"), score.alias("score")
    )
