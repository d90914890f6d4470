"""Range-partition rows into slices of roughly equal size.

Boundaries are sampled once and embedded in the query plan as literals. Slice assignment is therefore deterministic:
unlike the partition IDs from ``repartitionByRange``, it is stable across plan branches and task retries. The sample
only affects load balancing, never the results.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, get, lit, struct, when
from pyspark.sql.types import ArrayType, StructType

from tillstream.functions.columns import with_pushdown_barrier

# Together these cap the sample at about a million sort keys.
MAX_SLICES = 2**16
_SAMPLES_PER_SLICE = 16


def compute_slice_boundaries(
    df: DataFrame, columns: Sequence[str], num_slices: int, row_count: int
) -> list[tuple]:
    """Sample ascending boundaries that split ``df`` into ``num_slices`` on ``columns``, which must be non-null."""
    num_slices = min(num_slices, MAX_SLICES, row_count)
    if num_slices < 2:
        return []
    sample_size = max(num_slices * _SAMPLES_PER_SLICE, 1_000)
    sample = sorted(
        map(
            tuple,
            df.select(*columns)
            .sample(min(1.0, sample_size / row_count), seed=0)
            .collect(),
        )
    )
    return sorted({sample[i * len(sample) // num_slices] for i in range(1, num_slices)})


def _array_literal(boundaries: Sequence[tuple], schema: StructType) -> Column:
    """Build an array literal from JSON, so the boundaries reach the JVM in one call and are parsed once at planning."""
    return from_json(
        lit(json.dumps([dict(zip(schema.names, b)) for b in boundaries])),
        ArrayType(schema),
    )


def with_slice(
    df: DataFrame,
    name: str,
    columns: Sequence[str],
    boundaries: Sequence[tuple],
    only: Column | None = None,
) -> DataFrame:
    """Add the slice index as column ``name``: the number of ``boundaries`` at or before the row's sort key.

    Rows where ``only`` is false get index 0. The binary search computes one bit of the index per projection, which
    keeps it within whole-stage codegen. Each step embeds only its own pivots, so every boundary is in the plan once.
    """
    key_schema = df.select(*columns).schema
    slice_idx = col(name)
    sort_key = struct(*columns) if only is None else when(only, struct(*columns))
    indexed_df = df.withColumns({"_place": sort_key, name: lit(0)})
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots = _array_literal(boundaries[2**bit - 1 :: 2 ** (bit + 1)], key_schema)
        bit_value = when(col("_place") >= get(pivots, slice_idx), 1).otherwise(0)
        indexed_df = indexed_df.withColumn(name, 2 * slice_idx + bit_value)
    # Each step references the previous one twice. If inlined as a join key, the expression would double per step.
    return indexed_df.select(*df.columns, with_pushdown_barrier(struct(name)))
