"""Tune the watermark delay and allowed lateness using historical data."""

from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tillstream.functions.columns import named_struct, explode_structs
from tillstream.functions.money import exact_sum, round_cents
from tillstream.operators.joins import broadcast_if_small
from tillstream.operators.scan import running_count, scan
from tillstream.operators.watermarks import (
    window_end,
    with_peak,
    with_window,
    with_windows_passed,
)
from tillstream.rules import DEFAULT_WINDOWS, WindowRule
from tillstream.storage import materialize

SWEEP_DELAYS_MS = (0, 1_000, 5_000, 10_000, 20_000, 30_000, 60_000)
SWEEP_ALLOWED_MS = (0, 5_000, 30_000)

TIER_CENTROIDS_MS = (0, 5_000, 20_000, 60_000)
MAX_TIER_DELAY_MS = 60_000


def _with_required_delay(records: DataFrame, rule: WindowRule) -> DataFrame:
    """Add ``need_ms``, the minimum watermark delay required for the record to be on time."""
    required_delay = greatest(col("peak") - window_end(rule) + 1, lit(0))
    return with_window(with_peak(records), rule).withColumn("need_ms", required_delay)


def _count_records_where(condition: Column) -> Column:
    """Sum the record counts of the histogram bins that match ``condition``."""
    return coalesce(F.sum(when(condition, col("records"))), lit(0))


def sweep_lateness(
    records: DataFrame,
    delays_ms: Sequence[int] = SWEEP_DELAYS_MS,
    allowed_ms: Sequence[int] = SWEEP_ALLOWED_MS,
    rule: WindowRule = DEFAULT_WINDOWS,
) -> DataFrame:
    """Return counts by lateness class and the dropped amount for each watermark delay and allowed lateness pair.

    To avoid replaying the history for every pair, each record is tagged with the largest threshold it missed (a
    delay, or a delay plus an allowed lateness). This reduces the data to a histogram with a few bins.
    """
    param_grid = list(product(delays_ms, allowed_ms))
    thresholds_ms = sorted(
        {*delays_ms, *(delay + allowed for delay, allowed in param_grid)}, reverse=True
    )
    watermarks = {f"missed_{ms}": col("event_time") - ms for ms in thresholds_ms}
    max_missed = coalesce(
        *(when(col(name), ms) for name, ms in zip(watermarks, thresholds_ms)), lit(-1)
    )
    missed_ms = col("missed_ms")
    histogram_df = (
        with_windows_passed(records, watermarks, rule)
        .withColumn("missed_ms", max_missed)
        .groupBy(missed_ms)
        .agg(
            count("*").alias("records"),
            exact_sum(when(missed_ms >= 0, col("amount"))).alias("total"),
        )
    )
    empty_bin_df = records.sparkSession.range(1).select(lit(-1).alias("missed_ms"))
    exploded_grid = explode_structs(
        *(
            named_struct(
                delay_ms=lit(d).cast("bigint"), allowed_ms=lit(a).cast("bigint")
            )
            for d, a in param_grid
        )
    )
    is_on_time = missed_ms < col("delay_ms")
    is_too_late = missed_ms >= col("delay_ms") + col("allowed_ms")
    return (
        histogram_df.unionByName(empty_bin_df, allowMissingColumns=True)
        .select("*", exploded_grid)
        .groupBy("delay_ms", "allowed_ms")
        .agg(
            _count_records_where(is_on_time).alias("on_time"),
            _count_records_where(~is_on_time & ~is_too_late).alias("allowed"),
            _count_records_where(is_too_late).alias("too_late"),
            round_cents(exact_sum(when(is_too_late, col("total")))).alias(
                "too_late_total"
            ),
        )
    )


def learn_delays(
    records: DataFrame,
    cutoff_ms: int,
    percentile: int = 95,
    rule: WindowRule = DEFAULT_WINDOWS,
) -> DataFrame:
    """Find the minimum delay per category that keeps ``percentile`` percent of training records on time.

    Records arriving up to ``cutoff_ms`` form the training set. Later records are used to compare the learned delay
    with ``rule.delay_ms``, which is also the fallback for categories with no training data. The percentile is exact,
    computed from the cumulative histogram of required delays.
    """
    required_delay = col("need_ms")
    is_training = col("training")
    histogram_df = materialize(
        _with_required_delay(records, rule)
        .groupBy(
            struct("category").alias("key"),
            (col("arrival_ms") <= cutoff_ms).alias("training"),
            "need_ms",
        )
        .agg(count("*").alias("records"))
    )
    train_counts_df = (
        histogram_df.filter(is_training)
        .groupBy("key")
        .agg(F.sum("records").alias("size"))
    )
    learned_delays_df = (
        scan(
            histogram_df.filter(is_training),
            ["key"],
            ["need_ms"],
            {"covered": running_count("records")},
        )
        .join(broadcast_if_small(train_counts_df), "key")
        .filter(col("covered") * 100 >= col("size") * percentile)
        .groupBy("key")
        .agg(F.min(required_delay).alias("learned_ms"))
    )
    delay = coalesce("learned_ms", lit(rule.delay_ms))
    return (
        histogram_df.join(broadcast_if_small(learned_delays_df), "key", "left")
        .groupBy(col("key")["category"].alias("category"))
        .agg(
            _count_records_where(is_training).alias("train_count"),
            _count_records_where(~is_training).alias("test_count"),
            F.max(delay).alias("delay_ms"),
            _count_records_where(~is_training & (required_delay <= delay)).alias(
                "on_time_learned"
            ),
            _count_records_where(
                ~is_training & (required_delay <= rule.delay_ms)
            ).alias("on_time_default"),
        )
    )


def _fit_centroids(
    histogram: dict[int, int], centroids_ms: Sequence[int], max_passes: int
) -> list[Fraction]:
    """Run one-dimensional k-means on a histogram and return the centroids used for the final assignment."""
    delays = sorted(histogram)
    cum_counts = [0, *accumulate(histogram[delay] for delay in delays)]
    cum_sums = [0, *accumulate(histogram[delay] * delay for delay in delays)]
    centroids = [Fraction(centroid) for centroid in sorted(centroids_ms)]
    for _ in range(max_passes - 1):
        edges = [
            0,
            *(
                bisect_right(delays, (low + high) / 2)
                for low, high in pairwise(centroids)
            ),
            len(delays),
        ]
        new_centroids = [
            (
                Fraction(
                    cum_sums[end] - cum_sums[start], cum_counts[end] - cum_counts[start]
                )
                if end > start
                else centroid
            )
            for centroid, (start, end) in zip(centroids, pairwise(edges))
        ]
        if new_centroids == centroids:
            break
        centroids = new_centroids
    return centroids


def cluster_delays(
    records: DataFrame,
    centroids_ms: Sequence[int] = TIER_CENTROIDS_MS,
    max_passes: int = 50,
) -> DataFrame:
    """Cluster arrival delays, clamped to 0-60 seconds, into tiers using k-means. Ties go to the lower tier.

    Spark aggregates the records into a histogram of at most 60,001 bins, so the iterations are cheap regardless of
    table size. An empty tier keeps its centroid.
    """
    clamped_delay = least(
        greatest(col("arrival_ms") - col("event_time"), lit(0)), lit(MAX_TIER_DELAY_MS)
    )
    histogram_df = materialize(
        records.groupBy(clamped_delay.alias("delay_ms")).agg(
            count("*").alias("records")
        )
    )
    centroids = _fit_centroids(
        dict(map(tuple, histogram_df.collect())), centroids_ms, max_passes
    )

    delay = col("delay_ms")
    tier = sum(
        (
            (delay > (low + high) // 2).cast("bigint")
            for low, high in pairwise(centroids)
        ),
        lit(1),
    )
    all_tiers_df = records.sparkSession.range(1).select(
        explode_structs(
            *(
                named_struct(tier=lit(n), unmoved_ms=lit(float(c)))
                for n, c in enumerate(centroids, 1)
            )
        )
    )
    mean_delay = try_divide(F.sum(delay * col("records")), F.sum("records"))
    return (
        histogram_df.withColumn("tier", tier.cast("bigint"))
        .unionByName(all_tiers_df, allowMissingColumns=True)
        .groupBy("tier")
        .agg(
            coalesce(mean_delay, F.max("unmoved_ms")).alias("centre_ms"),
            _count_records_where(delay.isNotNull()).alias("txn_count"),
            F.min(delay).alias("min_delay_ms"),
            F.max(delay).alias("max_delay_ms"),
        )
    )
