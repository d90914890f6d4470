"""Compute inactivity alerts from historical records.

Alerts are based on arrival time. An alert fires one timeout after a user's record arrives if their next record is
more than a timeout later or never arrives. A gap exactly equal to the timeout does not trigger an alert.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lead,
    least,
    lit,
    sequence,
)

from tillstream.functions.clock import TICK_MS, floor_to
from tillstream.functions.money import exact_sum, round_cents
from tillstream.operators.records import filter_known_users
from tillstream.operators.windows import count_and_total
from tillstream.rules import INACTIVITY_TIMEOUT_MS

SWEEP_TIMEOUTS_MS = (10_000, 30_000, 60_000, 120_000, 300_000, 900_000)


def _aggregate_bursts(
    records: DataFrame, bucket_ms: int, *aggregates: Column
) -> DataFrame:
    """Compute the first and last arrival per user and time bucket, plus the user's next arrival after the bucket.

    Gaps within a bucket are shorter than ``bucket_ms``, so only gaps between buckets can trigger alerts.
    Pre-aggregating reduces even high-volume users to one row per bucket before the window function runs.
    """
    return (
        filter_known_users(records)
        .groupBy("user_id", floor_to("arrival_ms", bucket_ms).alias("span_start"))
        .agg(
            F.min("arrival_ms").alias("first_ms"),
            F.max("arrival_ms").alias("last_ms"),
            *aggregates,
        )
        .withColumn(
            "next_ms",
            lead("first_ms").over(Window.partitionBy("user_id").orderBy("first_ms")),
        )
    )


def _gap_exceeds_timeout(timeout_ms: int | Column) -> Column:
    return col("next_ms").isNull() | (col("next_ms") - col("last_ms") > timeout_ms)


def detect_alerts(
    records: DataFrame, timeout_ms: int = INACTIVITY_TIMEOUT_MS
) -> DataFrame:
    """Return all inactivity alerts, with ``returned_ms`` set to the user's next arrival, if any."""
    inactivity_gaps = _aggregate_bursts(records, timeout_ms).filter(
        _gap_exceeds_timeout(timeout_ms)
    )
    return inactivity_gaps.select(
        "user_id",
        col("last_ms").alias("last_activity_ms"),
        (col("last_ms") + timeout_ms).alias("alert_ms"),
        col("next_ms").alias("returned_ms"),
    )


def sessionize(
    records: DataFrame, timeout_ms: int = INACTIVITY_TIMEOUT_MS
) -> DataFrame:
    """Return the session preceding each alert, with its start time, transaction count and total."""
    preceding_window = (
        Window.partitionBy("user_id")
        .orderBy("first_ms")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _aggregate_bursts(records, timeout_ms, *count_and_total())
        .withColumn(
            "session_no",
            count_if(_gap_exceeds_timeout(timeout_ms)).over(preceding_window),
        )
        .groupBy("user_id", "session_no")
        .agg(
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_activity_ms"),
            (F.max("last_ms") + timeout_ms).alias("alert_ms"),
            F.sum("txn_count").alias("txn_count"),
            round_cents(exact_sum("total")).alias("total"),
        )
        .drop("session_no")
    )


def sweep_timeouts(
    records: DataFrame, timeouts_ms: Sequence[int] = SWEEP_TIMEOUTS_MS
) -> DataFrame:
    """For each timeout, count alerts, user returns after an alert, and returns within one additional timeout."""
    exploded_timeouts = explode(lit(list(timeouts_ms)).cast("array<bigint>")).alias(
        "timeout_ms"
    )
    timeout = col("timeout_ms")
    gap = col("next_ms") - col("last_ms")
    counts = {
        "alerts": F.count("*"),
        "returned": F.count(gap),
        "quick_returns": count_if(gap <= 2 * timeout),
    }
    per_user = (
        _aggregate_bursts(records, min(timeouts_ms))
        .select("*", exploded_timeouts)
        .filter(_gap_exceeds_timeout(timeout))
        .groupBy("user_id", timeout)
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    zero_counts = records.sparkSession.range(1).select(
        exploded_timeouts, *(lit(0).alias(name) for name in counts)
    )
    return (
        per_user.drop("user_id")
        .unionByName(zero_counts)
        .groupBy(timeout)
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            count_if(col("returned") > 0).alias("returning_users"),
        )
    )


def build_active_timeline(
    records: DataFrame, timeout_ms: int = INACTIVITY_TIMEOUT_MS, tick_ms: int = TICK_MS
) -> DataFrame:
    """For each tick, count users with a pending timeout and alerts fired since the previous tick.

    Each burst marks its user as active from its first arrival until it times out or the user's next burst starts.
    A user's intervals never overlap, so counting intervals gives the distinct user count.
    """
    active_until_ms = least(col("last_ms") + timeout_ms, col("next_ms") - 1)
    first_tick = floor_to(col("first_ms") + (tick_ms - 1), tick_ms)
    expiry_tick = floor_to(active_until_ms, tick_ms) + tick_ms
    is_active = col("tick_ms") <= active_until_ms
    return (
        _aggregate_bursts(records, timeout_ms)
        .withColumn("tick_ms", explode(sequence(first_tick, expiry_tick, lit(tick_ms))))
        .filter(is_active | _gap_exceeds_timeout(timeout_ms))
        .groupBy("tick_ms")
        .agg(
            count_if(is_active).alias("active_users"),
            count_if(~is_active).alias("alerts"),
        )
    )


def find_false_alerts(
    records: DataFrame, timeout_ms: int = INACTIVITY_TIMEOUT_MS
) -> DataFrame:
    """Find alerts for which late-arriving records show that the user was active during the timeout period.

    A delayed record whose event time falls in that period must have arrived after the alert. Delayed records can
    therefore be pre-aggregated per user and millisecond, then joined on user and timeout-sized time bucket. Even for
    high-volume users, each join key has at most one row per millisecond on one side and two alerts on the other.
    """
    last_activity_ms = col("last_activity_ms")
    alert_ms = col("alert_ms")
    event_time = col("event_time")
    alerts = (
        detect_alerts(records, timeout_ms)
        .filter(col("returned_ms").isNotNull())
        .withColumn(
            "span_start",
            explode(
                array(
                    floor_to(last_activity_ms, timeout_ms),
                    floor_to(alert_ms, timeout_ms),
                )
            ),
        )
    )
    delayed = (
        records.filter(col("arrival_ms") > event_time)
        .groupBy("user_id", event_time)
        .agg(*count_and_total(), F.min("arrival_ms").alias("known_ms"))
        .withColumn("span_start", floor_to(event_time, timeout_ms))
    )
    return (
        delayed.join(alerts, ["user_id", "span_start"])
        .filter((last_activity_ms < event_time) & (event_time <= alert_ms))
        .groupBy("user_id", last_activity_ms, alert_ms)
        .agg(
            F.sum("txn_count").alias("hidden_count"),
            round_cents(exact_sum("total")).alias("hidden_total"),
            F.min("known_ms").alias("known_ms"),
        )
    )
