"""Model the probability that a transaction is a user's last before an inactivity alert.

Transactions are grouped hierarchically: by whether the user was still active, then by the user's mean gap between
arrivals, then by the latest gap. A group's risk is its training alert rate smoothed toward its parent's risk, so
sparse groups fall back to the parent estimate. Training is a single aggregation of integer counts, which makes it
deterministic, and the model is a table of at most a few hundred rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log2,
    when,
)

from tillstream.functions.clock import ARRIVAL_ORDER
from tillstream.operators.records import filter_known_users
from tillstream.operators.scan import (
    following,
    previous,
    running_count,
    running_min,
    scan,
)
from tillstream.rules import INACTIVITY_TIMEOUT_MS

FEATURES = ("was_active", "pace_class", "gap_class")

# Number of transactions at which a group's own alert rate has the same weight as its parent's risk.
_SMOOTHING_WEIGHT = 100
_PRIOR_RISK = 0.5

# Durations are bucketed by log2(duration / timeout), clamped to this many buckets on each side of zero.
_MAX_LOG2_BUCKET = 5


def _duration_bucket(duration_ms: Column, timeout_ms: int) -> Column:
    """Bucket a duration: 0 for up to one timeout, 1 for up to two, -1 for up to half, etc. Nulls get their own bucket."""
    log2_bucket = ceil(
        log2(greatest(duration_ms / timeout_ms, lit(2.0**-_MAX_LOG2_BUCKET)))
    )
    return when(duration_ms.isNull(), _MAX_LOG2_BUCKET + 1).otherwise(
        least(log2_bucket, lit(_MAX_LOG2_BUCKET))
    )


def build_labeled_examples(
    records: DataFrame, timeout_ms: int = INACTIVITY_TIMEOUT_MS
) -> DataFrame:
    """Build point-in-time features and the ``alerted`` label for each record with a user."""
    window_exprs = {
        "previous_ms": previous("arrival_ms"),
        "next_ms": following("arrival_ms"),
        "first_ms": running_min("arrival_ms"),
        "seen": running_count(),
    }
    history = scan(
        filter_known_users(records).select("user_id", *ARRIVAL_ORDER),
        ["user_id"],
        ARRIVAL_ORDER,
        window_exprs,
    )
    arrival_ms = col("arrival_ms")
    gap_ms = arrival_ms - col("previous_ms")
    # Assume a long idle period before the first record, so a single early burst does not make a user look high-frequency.
    mean_gap_ms = (
        arrival_ms - col("first_ms") + timeout_ms * 2**_MAX_LOG2_BUCKET
    ) / col("seen")
    return history.select(
        "record_id",
        "arrival_ms",
        "user_id",
        coalesce(gap_ms <= timeout_ms, lit(False)).alias("was_active"),
        _duration_bucket(mean_gap_ms, timeout_ms).alias("pace_class"),
        _duration_bucket(gap_ms, timeout_ms).alias("gap_class"),
        coalesce(col("next_ms") - arrival_ms > timeout_ms, lit(True)).alias("alerted"),
    )


def train(examples: DataFrame) -> DataFrame:
    """Fit the model, with one row per observed feature combination. ``risk_<n>`` uses the first n features."""
    model = examples.groupBy(*FEATURES).agg(
        count("*").alias("records"), count_if("alerted").alias("alerts")
    )
    for depth in range(1, len(FEATURES) + 1):
        group_window = Window.partitionBy(*FEATURES[:depth])
        alert_count = F.sum("alerts").over(group_window)
        record_count = F.sum("records").over(group_window)
        if depth > 1:
            alert_count = alert_count + _SMOOTHING_WEIGHT * col(f"risk_{depth - 1}")
            record_count = record_count + _SMOOTHING_WEIGHT
        model = model.withColumn(f"risk_{depth}", alert_count / record_count)
    return model


def score(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``risk`` column from each example's most specific group seen in training."""
    scored = examples
    depths = range(len(FEATURES), 0, -1)
    for depth in depths:
        join_keys = list(FEATURES[:depth])
        scored = scored.join(
            broadcast(model.select(*join_keys, f"risk_{depth}").distinct()),
            join_keys,
            "left",
        )
    risk = coalesce(*(f"risk_{depth}" for depth in depths), lit(_PRIOR_RISK))
    return scored.select(*examples.columns, risk.alias("risk"))
