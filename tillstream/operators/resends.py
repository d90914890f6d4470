"""Detect and deduplicate transactions that were delivered more than once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from tillstream.functions.clock import ARRIVAL_ORDER, arrival_position
from tillstream.functions.money import to_decimal, exact_sum, round_cents
from tillstream.schemas import TRANSACTION


def has_txn_id() -> Column:
    """Check that ``txn_id`` is neither null nor empty. Records without an ID cannot be identified as resends."""
    return coalesce(col("txn_id") != "", lit(False))


def deduplicate_records(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate records on ``keys``, keeping the earliest arrival.

    Uses an aggregation rather than a ranking window so that duplicates of a hot key are combined before the shuffle.
    """
    value_columns = [
        name for name in records.columns if name not in (*keys, *ARRIVAL_ORDER)
    ]
    earliest_df = records.groupBy(*keys).agg(
        F.min(struct(*ARRIVAL_ORDER, *value_columns)).alias("first")
    )
    return earliest_df.select(*keys, "first.*").select(*records.columns)


def find_id_conflicts(records: DataFrame) -> DataFrame:
    """Return the delivery count, version count and overcounted amount for each duplicated transaction ID."""
    versions_df = (
        records.filter(has_txn_id())
        .groupBy(*TRANSACTION.names)
        .agg(
            count("*").alias("copies"),
            F.min(arrival_position()).alias("position"),
            F.max("arrival_ms").alias("last_ms"),
            exact_sum("amount").alias("total"),
        )
    )
    txn_stats_df = versions_df.groupBy("txn_id").agg(
        F.sum("copies").alias("deliveries"),
        count("*").alias("versions"),
        F.min(struct("position", "amount")).alias("first"),
        F.max("last_ms").alias("last_ms"),
        exact_sum("total").alias("total"),
    )
    return txn_stats_df.filter(col("deliveries") > 1).select(
        "txn_id",
        "deliveries",
        "versions",
        col("first.position.record_id").alias("first_record_id"),
        (col("last_ms") - col("first.position.arrival_ms")).alias("span_ms"),
        round_cents(col("total") - to_decimal("first.amount")).alias("excess_total"),
    )
