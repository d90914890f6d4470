"""Running counts and totals per user. High-volume users are split across tasks to avoid skew (see ``scan``)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, lit

from tillstream.functions.clock import ARRIVAL_ORDER, MIN_TIME_MS
from tillstream.functions.money import to_decimal, round_cents
from tillstream.operators.records import filter_known_users
from tillstream.operators.scan import running_count, running_max, running_total, scan
from tillstream.storage import materialize

EVENT_ORDER = ("event_time", *ARRIVAL_ORDER)


def with_running_totals(
    records: DataFrame, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Add per-user ``running_count`` and ``running_total`` columns, dropping records with a null ``user_id``."""
    measures = {
        "running_count": running_count(),
        "running_total": running_total("amount"),
    }
    totals_df = scan(filter_known_users(records), ["user_id"], order, measures)
    return totals_df.withColumn("running_total", round_cents("running_total"))


def restate_in_event_order(records: DataFrame) -> DataFrame:
    """Recompute running totals in event-time order. ``displacement`` is arrival rank minus event-time rank."""
    projected_df = filter_known_users(records).select("user_id", "amount", *EVENT_ORDER)
    ranked_df = materialize(
        scan(
            projected_df, ["user_id"], ARRIVAL_ORDER, {"arrival_rank": running_count()}
        )
    )
    displacement = (col("arrival_rank") - col("running_count")).alias("displacement")
    restated_df = with_running_totals(ranked_df, EVENT_ORDER)
    return restated_df.select(
        "record_id", "user_id", "running_count", "running_total", displacement
    )


def derive_running_totals(
    records: DataFrame, final_totals: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Derive per-record running totals from each user's end-of-batch totals.

    A streaming aggregation only emits each user's state at the end of a micro-batch. Subtracting records from that
    state in reverse arrival order recovers the totals at each record. This avoids a join, and so avoids skew from
    high-volume users. ``final_totals`` has ``user_id``, ``txn_count``, ``total`` and a ``restored`` flag that is
    passed through. ``row_count`` is the approximate combined row count of both inputs, if known.
    """
    # Bitwise NOT reverses the sort order, and applying it again restores the original value.
    inverted_order = {name: bitwise_not(name) for name in ARRIVAL_ORDER}
    deltas_df = filter_known_users(records).withColumns(
        inverted_order | {"txn_count": lit(-1), "total": to_decimal(-col("amount"))}
    )
    seed_df = final_totals.withColumns(
        dict.fromkeys(ARRIVAL_ORDER, lit(MIN_TIME_MS)) | {"total": to_decimal("total")}
    )
    measures = {
        "running_count": running_count("txn_count", inclusive=False),
        "unrounded": running_total("total", inclusive=False),
        "was_restored": running_max("restored", inclusive=False),
    }
    return (
        scan(
            deltas_df.unionByName(seed_df, allowMissingColumns=True),
            ["user_id"],
            ARRIVAL_ORDER,
            measures,
            row_count,
        )
        .filter(col("arrival_ms") != MIN_TIME_MS)
        .withColumns(
            inverted_order
            | {
                "restored": col("was_restored"),
                "running_total": round_cents("unrounded"),
            }
        )
        .select(*ARRIVAL_ORDER, "user_id", "restored", "running_count", "running_total")
    )
