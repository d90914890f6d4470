"""Reports on exported savepoints of the running totals job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    inline,
    lit,
    map_from_entries,
    octet_length,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tillstream.functions.columns import named_struct, explode_structs
from tillstream.functions.money import round_cents
from tillstream.operators.joins import broadcast_if_small
from tillstream.operators.scan import following, previous, scan
from tillstream.storage import materialize


def diff_savepoints(saved_totals: DataFrame) -> DataFrame:
    """Return the per-user state changes between consecutive savepoints."""
    ids_df = materialize(saved_totals.select("savepoint_id").distinct())
    measures = {"before": previous("savepoint_id"), "after": following("savepoint_id")}
    adjacent_ids_df = scan(ids_df, [], ["savepoint_id"], measures)

    # Each row is the newer side of one comparison and the older side of the next, so all diffs share one shuffle.
    diff_sides = explode_structs(
        named_struct(newer_id="savepoint_id", previous_id="before", is_newer=lit(True)),
        named_struct(newer_id="after", previous_id="savepoint_id", is_newer=lit(False)),
    )
    is_newer = col("is_newer")
    pairs_df = (
        saved_totals.join(broadcast_if_small(adjacent_ids_df), "savepoint_id")
        .select("user_id", "txn_count", "total", diff_sides)
        .dropna(subset=["newer_id", "previous_id"])
        .groupBy(col("newer_id").alias("savepoint_id"), "previous_id", "user_id")
        .agg(
            F.max(when(is_newer, col("txn_count"))).alias("new_count"),
            F.max(when(is_newer, col("total"))).alias("new_total"),
            F.max(when(~is_newer, col("txn_count"))).alias("old_count"),
            F.max(when(~is_newer, col("total"))).alias("old_total"),
        )
    )
    new_count = col("new_count")
    old_count = col("old_count")
    status = (
        when(old_count.isNull(), "added")
        .when(new_count.isNull(), "removed")
        .when(new_count > old_count, "advanced")
        .when(new_count < old_count, "regressed")
        .when(col("new_total") != col("old_total"), "altered")
    )
    return pairs_df.filter(status.isNotNull()).select(
        "savepoint_id",
        "previous_id",
        "user_id",
        status.alias("status"),
        (zeroifnull(new_count) - zeroifnull(old_count)).alias("count_change"),
        round_cents(zeroifnull("new_total") - zeroifnull("old_total")).alias(
            "total_change"
        ),
    )


def compute_backlog(messages: DataFrame, saved_offsets: DataFrame) -> DataFrame:
    """Summarize the messages that a restore would read, per savepoint and partition.

    A partition with no saved offset is read in full.
    """
    savepoints_df = saved_offsets.groupBy("savepoint_id").agg(
        F.max("taken_ms").alias("taken_ms"),
        map_from_entries(collect_set(struct("partition_id", "next_msg_id"))).alias(
            "positions"
        ),
    )
    # There is one offset per savepoint and partition, so this list does not grow with message volume.
    all_savepoints = savepoints_df.agg(collect_list(struct("*"))).scalar()
    size = zeroifnull(octet_length("payload")).alias("size")
    next_msg_id = try_element_at("positions", col("partition_id")).alias("next_msg_id")
    is_unread = col("next_msg_id").isNull() | (col("msg_id") >= col("next_msg_id"))
    return (
        messages.select(
            "partition_id",
            "msg_id",
            "arrival_ms",
            size,
            all_savepoints.alias("savepoints"),
        )
        .select("*", inline("savepoints"))
        .select("*", next_msg_id)
        .groupBy(
            "savepoint_id",
            "partition_id",
            col("next_msg_id").isNotNull().alias("has_position"),
        )
        .agg(
            count_if(is_unread).alias("unread"),
            F.sum(when(is_unread, col("size")).otherwise(0)).alias("unread_bytes"),
            count_if(is_unread & (col("arrival_ms") <= col("taken_ms"))).alias(
                "lag_at_save"
            ),
            F.min(when(is_unread, col("arrival_ms"))).alias("oldest_unread_ms"),
        )
    )
