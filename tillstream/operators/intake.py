"""Batch ingestion of raw messages: aggregation with quarantine, strict ingestion, and topic profiling reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    octet_length,
    struct,
    when,
)

from tillstream.functions.clock import HOUR_MS, arrival_position, floor_to
from tillstream.operators import codec
from tillstream.operators.joins import broadcast_if_small
from tillstream.schemas import QUARANTINE
from tillstream.storage import materialize


class InvalidMessageError(ValueError):
    """Raised when strict ingestion encounters a message it cannot decode."""


def aggregate_valid(
    decoded: DataFrame, group_keys: dict[str, Column], aggregates: Sequence[Column]
) -> tuple[DataFrame, DataFrame]:
    """Return the valid messages aggregated by ``group_keys`` and the rejected messages, in a single pass.

    Each rejected message forms its own group in the aggregation, so payloads are parsed once and only the small
    result is materialized.
    """
    reject_key = when(col("reason").isNotNull(), struct(*QUARANTINE.names)).alias(
        "reject"
    )
    aggregated = materialize(
        decoded.groupBy(
            reject_key, *(key.alias(name) for name, key in group_keys.items())
        ).agg(*aggregates)
    )
    is_valid = col("reject").isNull()
    return aggregated.filter(is_valid).drop("reject"), aggregated.filter(
        ~is_valid
    ).select("reject.*")


def ingest_until_invalid(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Read each partition up to its first invalid message. Returns the accepted records and a partition report."""
    position = arrival_position("msg_id")
    first_failures = materialize(
        codec.get_rejected_messages(codec.decode(messages))
        .groupBy("partition_id")
        .agg(
            F.min(position).alias("failed_at"),
            codec.format_parse_error(min_by("payload", position)).alias("error"),
        )
    )
    joined = messages.join(
        broadcast_if_small(first_failures.drop("error")), "partition_id", "left"
    )
    is_blocked = coalesce(position >= col("failed_at"), lit(False))
    report = (
        joined.groupBy("partition_id")
        .agg(
            count_if(~is_blocked).alias("accepted"),
            count_if(is_blocked).alias("blocked"),
        )
        .join(first_failures, "partition_id", "left")
        .select(
            "partition_id",
            "accepted",
            "blocked",
            col("failed_at.record_id").alias("failed_msg_id"),
            "error",
        )
    )
    return codec.get_valid_records(codec.decode(joined.filter(~is_blocked))), report


def raise_if_blocked(report: DataFrame) -> None:
    """Raise the error of the lowest-numbered blocked partition in an ``ingest_until_invalid`` report, if any."""
    error = (
        report.filter(col("error").isNotNull())
        .agg(min_by("error", "partition_id"))
        .first()[0]
    )
    if error is not None:
        raise InvalidMessageError(error)


def build_quality_report(messages: DataFrame) -> DataFrame:
    """Count invalid messages, and valid messages with missing fields or a mismatched key, per hour and partition."""
    is_valid = col("reason").isNull()
    quality_checks = {
        "no_txn_id": col("txn_id").isNull(),
        "no_user": col("user_id").isNull(),
        "no_category": col("category").isNull(),
        "amount_defaulted": col("amount_defaulted"),
        "time_defaulted": col("time_defaulted"),
        "key_mismatch": ~col("msg_key").eqNullSafe(col("user_id")),
    }
    return (
        codec.decode(messages)
        .groupBy(floor_to("arrival_ms", HOUR_MS).alias("hour_start"), "partition_id")
        .agg(
            count("*").alias("messages"),
            count_if(~is_valid).alias("invalid"),
            *(
                count_if(is_valid & has_issue).alias(name)
                for name, has_issue in quality_checks.items()
            ),
        )
    )


def profile_unknown_fields(messages: DataFrame) -> DataFrame:
    """Report each unknown JSON field's count, first and last arrival, and whether it is a known field in the wrong case."""
    candidates = messages.filter(codec.may_have_unknown_fields(col("payload")))
    is_case_mismatch = col("field_name").rlike(
        rf"(?i)\A(?:{'|'.join(codec.JSON_FIELDS)})\z"
    )
    return (
        codec.decode(candidates)
        .filter(col("reason").isNull())
        .select(
            "arrival_ms",
            explode(codec.extract_unknown_fields(col("payload"))).alias("field_name"),
        )
        .groupBy("field_name")
        .agg(
            count("*").alias("messages"),
            F.min("arrival_ms").alias("first_ms"),
            F.max("arrival_ms").alias("last_ms"),
        )
        .withColumn("wrong_case", is_case_mismatch)
    )


def measure_partition_skew(messages: DataFrame) -> DataFrame:
    """Report each partition's share of the topic, distinct key count and most frequent key (smallest key on ties)."""
    per_key = messages.groupBy("partition_id", "msg_key").agg(
        count("*").alias("sent"), F.sum(octet_length("payload")).alias("bytes")
    )
    keyed_message_count = when(col("msg_key").isNotNull(), col("sent"))
    top_key_order = when(col("msg_key").isNotNull(), struct(-col("sent"), "msg_key"))
    per_partition = per_key.groupBy("partition_id").agg(
        F.sum("sent").alias("messages"),
        coalesce(F.sum("bytes"), lit(0)).alias("payload_bytes"),
        count("msg_key").alias("key_count"),
        min_by("msg_key", top_key_order).alias("top_key"),
        coalesce(F.max(keyed_message_count), lit(0)).alias("top_key_messages"),
    )
    share = (col("messages") / messages.agg(count("*")).scalar()).alias("share")
    return per_partition.select(
        "partition_id",
        "messages",
        share,
        "payload_bytes",
        "key_count",
        "top_key",
        "top_key_messages",
    )
