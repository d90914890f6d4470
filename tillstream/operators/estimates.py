"""Approximate aggregations using mergeable sketches.

Each task emits one sketch per group, regardless of group size. Sketches are merged in two stages, first across
adjacent partitions and then globally, so no single task has to merge a sketch from every partition of a large table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tillstream.functions.clock import HOUR_MS, MINUTE_MS, floor_to
from tillstream.functions.columns import named_struct, explode_structs
from tillstream.operators.records import filter_known_users
from tillstream.operators.scan import RunningAggregate, scan
from tillstream.storage import materialize

DELAY_PERMILLES = (500, 900, 950, 990, 999)

# 2**14 HyperLogLog buckets: at most 16 KB per sketch and a standard error of 0.8%.
_USER_SKETCH_BITS = 14

# A KLL sketch of this size uses about 400 KB and has a rank error below 0.02% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 16_384

# The frequent-items sketch has a per-key count error below 3 / _MAX_TRACKED_KEYS of the total count.
_MAX_TRACKED_KEYS = 4_096

TASKS_PER_MERGE = 1_024


def _aggregate_sketches(
    rows: DataFrame, key: str, sketch: Column, merge_fn: Callable[[str], Column]
) -> DataFrame:
    """Compute the row count (``rows``) and ``sketch`` per ``key``. ``merge_fn`` aggregates a column of sketches."""
    partition_groups = rows.withColumn(
        "tasks", floor(spark_partition_id() / TASKS_PER_MERGE)
    ).groupBy(key, "tasks")
    partial_sketches = partition_groups.agg(
        count("*").alias("rows"), sketch.alias("sketch")
    )
    return partial_sketches.groupBy(key).agg(
        F.sum("rows").alias("rows"), merge_fn("sketch").alias("sketch")
    )


def user_sketch() -> Column:
    """Aggregate distinct users into an HLL sketch. IDs are hashed first because the sketch skips empty strings."""
    return hll_sketch_agg(
        when(col("user_id").isNotNull(), xxhash64("user_id")), _USER_SKETCH_BITS
    )


def _merge_sketches(own: Column, earlier: Column) -> Column:
    """Merge two HLL sketches, skipping ``earlier`` if it is empty.

    A union over no sketches returns an empty sketch of Spark's default size, which must not be merged.
    """
    return when(hll_sketch_estimate(earlier) > 0, hll_union(own, earlier)).otherwise(
        own
    )


def estimate_state_growth(records: DataFrame) -> DataFrame:
    """Count transactions and estimate distinct and cumulative distinct users for each minute."""
    bucketed = filter_known_users(records).select(
        floor_to("arrival_ms", MINUTE_MS).alias("minute_start"), "user_id"
    )
    per_minute = _aggregate_sketches(
        bucketed, "minute_start", user_sketch(), hll_union_agg
    )
    cumulative_sketch = RunningAggregate(col("sketch"), hll_union_agg, _merge_sketches)
    return scan(
        materialize(per_minute), [], ["minute_start"], {"so_far": cumulative_sketch}
    ).select(
        "minute_start",
        col("rows").alias("txn_count"),
        hll_sketch_estimate("sketch").alias("users_in_minute"),
        hll_sketch_estimate("so_far").alias("users_so_far"),
    )


def estimate_delay_quantiles(
    records: DataFrame, permilles: Sequence[int] = DELAY_PERMILLES
) -> DataFrame:
    """Estimate event-to-arrival delay quantiles, returning one row per category and permille."""
    delays = records.select(
        "category", (col("arrival_ms") - col("event_time")).alias("delay_ms")
    )
    sketch = kll_sketch_agg_bigint("delay_ms", _QUANTILE_SKETCH_SIZE)
    sketches = _aggregate_sketches(
        delays,
        "category",
        sketch,
        lambda sketch_col: kll_merge_agg_bigint(sketch_col, _QUANTILE_SKETCH_SIZE),
    )
    ranks = lit([permille / 1000 for permille in permilles])
    per_category = sketches.withColumn(
        "delays", kll_sketch_get_quantile_bigint("sketch", ranks)
    )
    quantile_structs = (
        named_struct(
            permille=lit(permille).cast("bigint"),
            txn_count="rows",
            delay_ms=col("delays")[index],
        )
        for index, permille in enumerate(permilles)
    )
    return per_category.select("category", explode_structs(*quantile_structs))


def find_hot_keys(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Find all keys with at least ``share`` of each hour's keyed messages, and none with less than half that share."""
    threshold = 0.75 * share
    max_candidates = int(2 / share)
    max_tracked_keys = max(_MAX_TRACKED_KEYS, int(16 / share))
    keyed_messages = messages.select(
        floor_to("arrival_ms", HOUR_MS).alias("hour_start"), "msg_key"
    ).filter("msg_key IS NOT NULL")
    sketch = call_function("approx_top_k_accumulate", "msg_key", lit(max_tracked_keys))
    top_keys = call_function("approx_top_k_estimate", "sketch", lit(max_candidates))

    def merge_top_k(sketch_col: str) -> Column:
        return call_function("approx_top_k_combine", sketch_col, lit(max_tracked_keys))

    return (
        _aggregate_sketches(keyed_messages, "hour_start", sketch, merge_top_k)
        .select("hour_start", col("rows").alias("hour_messages"), inline(top_keys))
        .filter(col("count") >= threshold * col("hour_messages"))
        .select(
            "hour_start",
            col("item").alias("msg_key"),
            "hour_messages",
            col("count").alias("message_estimate"),
        )
    )
