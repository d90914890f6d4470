"""Pack and shuffle rows of small integers in bulk.

A language model shuffles a few integers per word of the corpus, and one Spark row for each would be several times the
size of the text. Instead, a task's rows for one shard are packed into a *parcel*: a single binary value of varints.
Encoding is vectorized over whole batches, so a single-row parcel costs little more per row than one with thousands.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.llm.arrays import (
    rebatch_by_bytes,
    lengths_to_offsets,
    raw_bytes,
    run_offsets,
)

ColumnBatch = dict[str, object]

_VARINT_LIMITS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)


def encode(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode unsigned integers (seven bits per byte) into one binary value per segment."""
    byte_offsets = lengths_to_offsets(
        np.searchsorted(_VARINT_LIMITS, values, side="right") + 1
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_continuation = values > 127
        data[positions] = values.astype(np.uint8) | has_continuation.view(np.uint8) << 7
        remaining = np.flatnonzero(has_continuation)
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
    buffers = [None, pa.py_buffer(byte_offsets[offsets]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def decode(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode`` back into values and segment offsets."""
    data, byte_offsets = raw_bytes(encoded)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.uint64)
    pending = np.flatnonzero(data[ends - 1] > 127)
    positions = ends[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 127
        remaining = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[remaining]
        positions = positions[remaining] - 1
    return values, np.searchsorted(ends, byte_offsets)


def pack_rows(rows: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Pack rows into one parcel per ``offsets`` segment, or a single parcel by default. Column 0 is XOR-delta encoded."""
    offsets = np.array([0, len(rows)]) if offsets is None else offsets
    delta_rows = rows.astype(np.uint64, order="C")
    if len(rows):
        base_values = delta_rows[offsets[:-1], 0]
        delta_rows[1:, 0] ^= delta_rows[:-1, 0].copy()
        delta_rows[offsets[:-1], 0] = base_values
    return encode(delta_rows.ravel(), offsets * rows.shape[1])


def unpack(parcels: pa.Array, num_columns: int) -> np.ndarray:
    """Unpack all parcels into one array of rows. Null parcels contribute no rows."""
    values, offsets = decode(parcels)
    rows = values.reshape(-1, num_columns)
    offsets = offsets // num_columns
    prefix_xor = np.bitwise_xor.accumulate(
        np.concatenate([np.zeros(1, np.uint64), rows[:, 0]])
    )
    rows[:, 0] = prefix_xor[1:] ^ np.repeat(prefix_xor[offsets[:-1]], np.diff(offsets))
    return rows


def pack_by_shard(rows: np.ndarray, shards: np.ndarray) -> ColumnBatch:
    """Group rows by destination shard into ``shard`` and ``parcel`` columns, preserving row order within each shard."""
    sort_order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(shards[sort_order])
    return {
        "shard": shards[sort_order[offsets[:-1]]].astype(np.int64),
        "parcel": pack_rows(rows.take(sort_order, axis=0), offsets),
    }


def unpack_batches(
    batches: Iterable[pa.RecordBatch], num_columns: int
) -> Iterator[np.ndarray]:
    """Unpack a stream of parcels into row chunks of bounded size."""
    return (
        unpack(batch["parcel"], num_columns)
        for batch in rebatch_by_bytes(batches, "parcel")
    )


def map_columns(
    df: DataFrame, func: Callable[..., Iterator[ColumnBatch]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns by name, filling omitted columns with nulls."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            num_rows = len(next(iter(columns.values())))
            yield pa.record_batch(
                [columns.get(f.name, pa.nulls(num_rows, f.type)) for f in arrow_schema],
                arrow_schema,
            )

    return df.mapInArrow(map_batches, spark_schema)


def deliver(
    parcels: DataFrame,
    table: DataFrame | None,
    handler: Callable,
    schema: str,
    num_salts: int = 1,
) -> DataFrame:
    """Shuffle parcels by shard and call ``handler(shard, shard_row, batches)`` for each shard.

    ``shard_row`` is the shard's row of ``table``, or None. Parcels are streamed, so a shard can receive any number.
    Each shard is salted into ``num_salts`` groups, so that up to that many tasks can share its load.
    """
    salted_df = parcels.withColumns(
        {"lane": pmod(F.hash("parcel"), lit(num_salts)), "is_parcel": lit(True)}
    )
    if table is not None:
        replicated_df = table.withColumn(
            "lane", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        salted_df = salted_df.unionByName(
            replicated_df.withColumn("is_parcel", lit(False)), allowMissingColumns=True
        )
    salted_df = salted_df.withColumn("address", col("shard") * num_salts + col("lane"))

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        runs = (
            batch[start:end]
            for batch in batches
            for start, end in pairwise(
                run_offsets(batch["address"].to_numpy()).tolist()
            )
        )
        for salted_key, group in groupby(
            runs, key=lambda run: run["address"][0].as_py()
        ):
            first_run = next(group)
            shard_row, first_run = (
                (None, first_run)
                if first_run["is_parcel"][0].as_py()
                else (first_run[:1], first_run[1:])
            )
            yield from handler(
                salted_key // num_salts, shard_row, chain([first_run], group)
            )

    return map_columns(
        salted_df.repartition("address").sortWithinPartitions("address", "is_parcel"),
        process_partition,
        schema,
    )
