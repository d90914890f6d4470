"""Reports on watermark progress, stalls and jumps, and their effect on latency and late data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    least,
    sequence,
    struct,
)

from tillstream.functions.clock import (
    ARRIVAL_ORDER,
    TICK_MS,
    arrival_position,
    floor_to,
)
from tillstream.functions.columns import named_struct
from tillstream.functions.money import exact_sum, round_cents
from tillstream.operators.joins import broadcast_if_small
from tillstream.operators.scan import running_count, running_max, scan
from tillstream.operators.watermarks import (
    compute_window_deadlines,
    window_end,
    with_lateness,
    with_window,
    with_windows_passed,
)
from tillstream.rules import DEFAULT_WINDOWS, WindowRule
from tillstream.storage import materialize


def progress(
    records: DataFrame, rule: WindowRule = DEFAULT_WINDOWS, tick_ms: int = TICK_MS
) -> DataFrame:
    """Return the watermark, its advance and its lag at the end of each arrival-time tick."""
    ticks_df = records.groupBy(floor_to("arrival_ms", tick_ms).alias("tick_start")).agg(
        count("*").alias("arrivals"), F.max("event_time").alias("max_event_time")
    )
    scanned_df = scan(
        materialize(ticks_df),
        [],
        ["tick_start"],
        {"before": running_max("max_event_time", inclusive=False)},
    )
    peak_event_time = greatest("before", "max_event_time")
    watermark = peak_event_time - rule.delay_ms
    return scanned_df.select(
        *ticks_df.columns,
        watermark.alias("watermark"),
        (peak_event_time - col("before")).alias("advance_ms"),
        (col("tick_start") + tick_ms - watermark).alias("lag_ms"),
    )


def summarize_lateness(
    records: DataFrame, rule: WindowRule = DEFAULT_WINDOWS
) -> DataFrame:
    """Return the record count and total amount per category and lateness class."""
    aggregates = count("*").alias("txn_count"), round_cents(exact_sum("amount")).alias(
        "total"
    )
    return with_lateness(records, rule).groupBy("category", "lateness").agg(*aggregates)


def find_partition_stalls(
    records: DataFrame, rule: WindowRule = DEFAULT_WINDOWS, tick_ms: int = TICK_MS
) -> DataFrame:
    """Return the global watermark and the slowest partition per tick, assuming one reader per topic partition.

    Each partition keeps its own watermark, even while idle. The global watermark is the minimum across partitions.
    """
    deliveries_df = materialize(
        records.groupBy(
            "partition_id", floor_to("arrival_ms", tick_ms).alias("tick_start")
        ).agg(F.max("event_time").alias("max_event_time"))
    )
    tick_starts_df = materialize(deliveries_df.select("tick_start").distinct())
    tick_count = tick_starts_df.count()
    ticks_df = scan(
        tick_starts_df, [], ["tick_start"], {"tick_no": running_count()}, tick_count
    )

    # A partition has at most one row per tick. Forward-fill its watermark until its next delivery.
    partition_window = Window.partitionBy("partition_id").orderBy("tick_no")
    watermark_intervals_df = deliveries_df.join(ticks_df, "tick_start").select(
        "partition_id",
        col("tick_no").alias("delivered_in"),
        (lead("tick_no", default=tick_count + 1).over(partition_window) - 1).alias(
            "stands_until"
        ),
        (F.max("max_event_time").over(partition_window) - rule.delay_ms).alias(
            "own_watermark"
        ),
    )
    tick_stats_df = (
        watermark_intervals_df.withColumn(
            "tick_no", explode(sequence("delivered_in", "stands_until"))
        )
        .groupBy("tick_no")
        .agg(
            F.min("own_watermark").alias("watermark"),
            F.min(struct("own_watermark", "partition_id"))["partition_id"].alias(
                "slowest_partition"
            ),
            (F.max("own_watermark") - F.min("own_watermark")).alias("spread_ms"),
            count_if(col("delivered_in") < col("tick_no")).alias("idle_partitions"),
        )
    )
    return ticks_df.join(tick_stats_df, "tick_no").drop("tick_no")


def compute_close_latency(
    records: DataFrame, rule: WindowRule = DEFAULT_WINDOWS
) -> DataFrame:
    """Return each window's closing record, its latency from window end to close, and its count of later arrivals."""
    deadlines_df = broadcast_if_small(
        compute_window_deadlines(
            records, {"closed": col("event_time") - rule.delay_ms}, rule
        )
    )
    closed_at = col("closed_at")
    window_counts_df = (
        with_window(records, rule)
        .join(deadlines_df, "window_start")
        .groupBy(
            "window_start",
            closed_at["record_id"].alias("closing_record_id"),
            closed_at["arrival_ms"].alias("closed_ms"),
        )
        .agg(
            count("*").alias("txn_count"),
            count_if(arrival_position() > closed_at).alias("after_close"),
        )
    )
    latency = (col("closed_ms") - window_end(rule)).alias("latency_ms")
    return window_counts_df.select(
        "window_start",
        window_end(rule),
        "txn_count",
        "closing_record_id",
        "closed_ms",
        latency,
        "after_close",
    )


def measure_clock_skew_impact(
    records: DataFrame, rule: WindowRule = DEFAULT_WINDOWS
) -> DataFrame:
    """Find future-dated records that made others too late, with the count and total of the affected records.

    A record's ``leader`` is the earlier record that set its watermark. ``is_victim`` flags records that are too
    late, but would not be if every event time were capped at its arrival time.
    """
    grace_ms = rule.delay_ms + rule.allowed_ms
    watermarks = {
        "expired": col("event_time") - grace_ms,
        "expired_anyway": least("event_time", "arrival_ms") - grace_ms,
    }
    # Only a future-dated record can set an affected record's watermark, so filter out the rest before sorting.
    candidates_df = (
        with_windows_passed(records, watermarks, rule)
        .withColumn("is_victim", col("expired") & ~col("expired_anyway"))
        .select(*ARRIVAL_ORDER, "user_id", "amount", "event_time", "is_victim")
        .filter("is_victim OR event_time > arrival_ms")
    )
    # Invert the arrival position so that the running max breaks event-time ties by earliest arrival.
    ranking_key = named_struct(
        event_time="event_time",
        arrival_ms=bitwise_not("arrival_ms"),
        record_id=bitwise_not("record_id"),
        user_id="user_id",
    )
    leader = col("leader")
    return (
        scan(
            materialize(candidates_df),
            [],
            ARRIVAL_ORDER,
            {"leader": running_max(ranking_key, inclusive=False)},
        )
        .filter("is_victim")
        .groupBy(
            bitwise_not(leader["record_id"]).alias("record_id"),
            leader["user_id"].alias("user_id"),
            (leader["event_time"] - bitwise_not(leader["arrival_ms"])).alias("lead_ms"),
        )
        .agg(
            count("*").alias("victims"),
            round_cents(exact_sum("amount")).alias("victim_total"),
        )
    )
