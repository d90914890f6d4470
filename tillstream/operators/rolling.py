"""Compute the files produced by a rolling text writer.

A writer processes lines in arrival order. It rolls over to a new file when a line arrives ``max_age_ms`` or more
after the current file's first line, or when that file already exceeds ``max_bytes``. Each rollover depends on the
previous one, but a writer's data may be too large for one task. Lines are therefore assigned byte offsets and
partitioned into blocks of a few files each:

1. Each block links every candidate start offset of its first file to the start of the next block's first file.
2. Following these links from offset 0 by pointer doubling resolves the actual start of each block's first file.
3. Each block lists the files that start in it.

Writers that fit in one block need only the last step.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
)

from tillstream.functions.clock import ARRIVAL_ORDER, HOUR_MS, floor_to, hour_folder
from tillstream.functions.lines import format_line
from tillstream.operators.scan import running_count, scan
from tillstream.rules import MAX_FILE_AGE_MS, MAX_FILE_BYTES
from tillstream.storage import materialize

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WRITER_KEY = ("partition_id", "hour_start")
_BLOCK_KEY = (*_WRITER_KEY, "block")
_LINK_COLUMNS = (*_BLOCK_KEY, "origin", "entry")
_FILE_COLUMNS = (
    *_WRITER_KEY,
    "start",
    "first_ms",
    "last_ms",
    "line_count",
    "byte_count",
)
_FILES_PER_BLOCK = 3


def _bigint_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} bigint" for name in columns)


def _to_arrow_table(columns: Sequence[str], *values: int | np.ndarray) -> pa.Table:
    return pa.table(
        [value.astype(np.int64) for value in np.broadcast_arrays(*values)],
        names=list(columns),
    )


@dataclass(frozen=True)
class _BlockFileRoller:
    """Applies the rollover policy within one block.

    The input holds the block's own lines, plus any lines of the next block that its last file could include.
    """

    max_age_ms: int
    max_bytes: int

    @property
    def block_bytes(self) -> int:
        return _FILES_PER_BLOCK * (self.max_bytes + 1)

    def _lay_out(
        self, block: int, table: pa.Table
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the sorted lines and, for each line the block owns, the rollover index of a file starting there."""
        sorted_table = table.select(["start", "end", "arrival_ms", "size"]).sort_by(
            "start"
        )
        lines = {
            name: sorted_table[name].to_numpy() for name in sorted_table.column_names
        }
        block_end = np.searchsorted(lines["start"], (block + 1) * self.block_bytes)
        age_rollovers = np.searchsorted(
            lines["arrival_ms"], lines["arrival_ms"][:block_end] + self.max_age_ms
        )
        size_rollovers = np.searchsorted(
            lines["start"], lines["start"][:block_end] + self.max_bytes, side="right"
        )
        return lines, np.minimum(age_rollovers, size_rollovers)

    def links(self, key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """Map each candidate start offset of this block's first file to that of the next block's first file."""
        *writer_key, block = (part.as_py() for part in key)
        lines, rollovers = self._lay_out(block, table)
        exit_indices = np.concatenate(
            [rollovers, np.arange(len(rollovers), table.num_rows + 1)]
        )
        while exit_indices[0] < len(rollovers):
            exit_indices = exit_indices[exit_indices]
        overlap_count = np.searchsorted(
            lines["start"], block * self.block_bytes + self.max_bytes, side="right"
        )
        candidate_starts = np.arange(
            min(overlap_count + 1, len(rollovers)) if block else 1
        )
        exit_offsets = lines["end"][exit_indices[candidate_starts] - 1]
        return _to_arrow_table(
            _LINK_COLUMNS,
            *writer_key,
            block + 1,
            lines["start"][candidate_starts],
            exit_offsets,
        )

    def files(
        self, key: tuple[pa.Scalar, ...], table: pa.Table, entry: pa.Table
    ) -> pa.Table:
        """List the files that start in this block, beginning at the offset in ``entry``."""
        *writer_key, block = (part.as_py() for part in key)
        lines, rollovers = self._lay_out(block, table)
        start_indices = []
        line_idx = np.searchsorted(
            lines["start"], entry["entry"][0].as_py() if block else 0
        )
        while line_idx < len(rollovers):
            start_indices.append(line_idx)
            line_idx = rollovers[line_idx]
        starts = np.array(start_indices, dtype=np.int64)
        ends = rollovers[starts]
        arrivals = lines["arrival_ms"]
        cum_bytes = np.concatenate([[0], np.cumsum(lines["size"])])
        file_stats = (
            arrivals[starts],
            arrivals[ends - 1],
            ends - starts,
            cum_bytes[ends] - cum_bytes[starts],
        )
        return _to_arrow_table(
            _FILE_COLUMNS, *writer_key, lines["start"][starts], *file_stats
        )


def _compose_links(links_df: DataFrame, last_block: int) -> DataFrame:
    """Compose links by pointer doubling until all start in block 0, leaving one link per block."""
    stride = 1
    while stride < last_block:
        links_df = materialize(links_df)
        shifted_df = links_df.withColumn(
            "block", col("block") + stride
        ).withColumnRenamed("entry", "via")
        composed_df = shifted_df.join(
            links_df.withColumnRenamed("origin", "via"), [*_BLOCK_KEY, "via"]
        ).drop("via")
        links_df = links_df.filter(col("block") <= stride).unionByName(composed_df)
        stride *= 2
    return links_df


def build_file_manifest(
    records: DataFrame,
    max_age_ms: int = MAX_FILE_AGE_MS,
    max_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """List the ingest log files, with one writer per topic partition and hour. Each writer numbers files from 0."""
    if max_age_ms <= 0 or max_bytes < 0:
        raise ValueError(
            "the age limit must be positive and the size limit not negative"
        )
    roller = _BlockFileRoller(max_age_ms, max_bytes)
    size = (octet_length(format_line("transaction")) + 1).cast("bigint")
    hour_start = floor_to("arrival_ms", HOUR_MS).alias("hour_start")
    sizes_df = materialize(
        records.select("partition_id", hour_start, *ARRIVAL_ORDER, size.alias("size"))
    )

    # An oversized line always ends its file. Capping its size just above the limit prevents empty blocks.
    capped_size = least("size", lit(max_bytes + 1))
    max_offset = (
        sizes_df.groupBy(*_WRITER_KEY)
        .agg(F.sum(capped_size).alias("bytes"))
        .agg(F.max("bytes"))
        .first()[0]
        or 0
    )
    end_offsets_df = scan(
        sizes_df, _WRITER_KEY, ARRIVAL_ORDER, {"end": running_count(capped_size)}
    )
    offsets_df = end_offsets_df.withColumn("start", col("end") - capped_size)
    owning_block = expr(f"start div {roller.block_bytes}")
    first_block = expr(f"greatest(start - {max_bytes + 1}, 0) div {roller.block_bytes}")
    lines_df = offsets_df.withColumn(
        "block", explode(sequence(first_block, owning_block))
    ).drop("record_id")

    last_block = max_offset // roller.block_bytes
    if last_block:
        lines_df = materialize(lines_df)
    links_df = lines_df.groupBy(*_BLOCK_KEY).applyInArrow(
        lambda key, table: roller.links(key, table), _bigint_schema(_LINK_COLUMNS)
    )
    entries_df = (
        _compose_links(links_df, last_block) if last_block else links_df.limit(0)
    )
    files_df = (
        lines_df.groupBy(*_BLOCK_KEY)
        .cogroup(entries_df.groupBy(*_BLOCK_KEY))
        .applyInArrow(
            lambda key, table, entry: roller.files(key, table, entry),
            _bigint_schema(_FILE_COLUMNS),
        )
    )
    file_no = (
        row_number()
        .over(Window.partitionBy(*_WRITER_KEY).orderBy("start"))
        .cast("bigint")
        - 1
    )
    return files_df.select(
        "partition_id",
        hour_folder("hour_start").alias("hour_folder"),
        file_no.alias("file_no"),
        "first_ms",
        "last_ms",
        "line_count",
        "byte_count",
    )
