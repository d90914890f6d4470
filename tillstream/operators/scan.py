"""Skew-tolerant running aggregates (sum, min, max) and lag/lead over ordered groups of any size.

A plain window function processes each group in one task, which does not scale to a global window or a hot key, such
as a user with a third of all rows. ``scan`` range-partitions large groups into slices, applies the window function
within each slice, and merges in the other slices' partial results. Rows are shuffled once, as with a plain window.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from tillstream.functions.columns import ColumnOrName, as_column
from tillstream.functions.money import to_decimal
from tillstream.operators.slicing import compute_slice_boundaries, with_slice
from tillstream.session import get_shuffle_partitions

MIN_SLICE_ROWS = 2_000
MAX_SLICE_ROWS = 2_000_000

# Slices are hash-partitioned across tasks, so using several per task balances the load.
_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate over a group's preceding rows, optionally including the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    inclusive: bool = True

    def within_slice(self, rows: WindowSpec) -> Column:
        return self.aggregate(self.value).over(
            rows.rowsBetween(Window.unboundedPreceding, 0 if self.inclusive else -1)
        )

    def summary(self, place: Column) -> Column:
        return self.aggregate(self.value)

    def across_slices(self, summary: Column, window: WindowSpec) -> Column:
        return self.aggregate(summary).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


@dataclass(frozen=True)
class AdjacentValue:
    """The lag or lead of a value within a group; null at the group boundary. The input value must not be null."""

    value: Column
    forward: bool

    def within_slice(self, rows: WindowSpec) -> Column:
        return self.across_slices(self.value, rows)

    def summary(self, place: Column) -> Column:
        return (min_by if self.forward else max_by)(self.value, place)

    def across_slices(self, summary: Column, window: WindowSpec) -> Column:
        return (lead if self.forward else lag)(summary).over(window)

    def merge(self, local_value: Column, carry_value: Column) -> Column:
        return coalesce(local_value, carry_value)


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def running_count(
    weight: ColumnOrName | None = None, inclusive: bool = True
) -> RunningAggregate:
    """Build a running row count, optionally weighted by the integer column ``weight``."""
    return RunningAggregate(
        lit(1) if weight is None else as_column(weight),
        F.sum,
        _null_safe_add,
        inclusive,
    )


def running_total(amount: ColumnOrName, inclusive: bool = True) -> RunningAggregate:
    """Build an exact running sum of ``amount``."""
    return RunningAggregate(
        to_decimal(amount),
        F.sum,
        lambda left, right: _null_safe_add(to_decimal(left), to_decimal(right)),
        inclusive,
    )


def running_max(value: ColumnOrName, inclusive: bool = True) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.max, greatest, inclusive)


def running_min(value: ColumnOrName, inclusive: bool = True) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.min, least, inclusive)


def previous(value: ColumnOrName) -> AdjacentValue:
    return AdjacentValue(as_column(value), forward=False)


def following(value: ColumnOrName) -> AdjacentValue:
    return AdjacentValue(as_column(value), forward=True)


def _slice_large_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], rows: int
) -> DataFrame | None:
    """Add a ``_slice`` index that follows each group's sort order, or return None if no group needs slicing."""
    num_tasks = get_shuffle_partitions(df.sparkSession)
    num_slices = max(
        min(num_tasks * _SLICES_PER_TASK, rows // MIN_SLICE_ROWS),
        math.ceil(rows / MAX_SLICE_ROWS),
    )
    if num_slices < 2:
        return None
    if not keys:
        return with_slice(
            df, "_slice", order, compute_slice_boundaries(df, order, num_slices, rows)
        )

    # Sample key hashes because they have a fixed size. A group with at most one boundary does not need slicing.
    hashed_df = df.withColumn("_group", xxhash64(*keys))
    columns = ["_group", *order]
    boundaries = compute_slice_boundaries(hashed_df, columns, num_slices, rows)
    large_groups = {
        group
        for group, count in Counter(boundary[0] for boundary in boundaries).items()
        if count > 1
    }
    if not large_groups:
        return None
    flagged_df = hashed_df.withColumn(
        "_large", col("_group").isin(sorted(large_groups))
    )
    boundaries = [boundary for boundary in boundaries if boundary[0] in large_groups]
    return with_slice(flagged_df, "_slice", columns, boundaries, only=col("_large"))


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, RunningAggregate | AdjacentValue],
    rows: int | None = None,
) -> DataFrame:
    """Add one new column per measure, computed over a window partitioned by ``keys`` and sorted by ``order``.

    With no keys, the whole DataFrame is one group. The ``order`` columns are sorted ascending, must be non-null and
    must uniquely identify a row within its group. ``df`` is read several times (to count it unless ``rows`` is given,
    to sample it and to summarize its slices), so it should be materialized or otherwise cheap to recompute.
    """
    sliced_df = _slice_large_groups(
        df, keys, order, df.count() if rows is None else rows
    )
    if sliced_df is None:
        group_window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumns(
            {
                name: measure.within_slice(group_window)
                for name, measure in measures.items()
            }
        )

    join_key = struct(*keys, "_slice").alias("_part")
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    local_df = sliced_df.select(
        *df.columns,
        join_key,
        *(m.within_slice(slice_window).alias(n) for n, m in measures.items()),
    )

    # One row per slice of a large group: fewer than 2 * MAX_SLICES rows, regardless of input size.
    summaries_df = (
        (sliced_df.filter("_large") if keys else sliced_df)
        .groupBy(*keys, "_slice")
        .agg(
            *(
                measure.summary(struct(*order)).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    carry_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_df = summaries_df.select(
        join_key,
        *(
            measure.across_slices(col(name), carry_window).alias(f"_{name}")
            for name, measure in measures.items()
        ),
    )
    merged_columns = (
        measure.merge(col(name), col(f"_{name}")).alias(name)
        for name, measure in measures.items()
    )
    return local_df.join(broadcast(carry_df), "_part", "left").select(
        *df.columns, *merged_columns
    )
