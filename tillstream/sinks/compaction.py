"""Compaction of many small text files into a few large ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    expr,
    lit,
    pmod,
    xxhash64,
)

from tillstream.operators.joins import broadcast_if_small
from tillstream.operators.logs import LINE_KEY, filter_committed_lines
from tillstream.operators.scan import running_count, scan
from tillstream.rules import MAX_FILE_BYTES
from tillstream.session import get_shuffle_partitions
from tillstream.sinks.text import split_interval_bytes, line_bytes
from tillstream.storage import Folder, materialize

_FOLDER_KEY = ["sink", "hour_folder"]
_LINE_ORDER = [*_FOLDER_KEY, *LINE_KEY]
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _summarize_folder_contents(lines: DataFrame) -> DataFrame:
    """Compute each folder's source file count, line count, total bytes and maximum line size."""
    return lines.groupBy(*_FOLDER_KEY).agg(
        count_distinct("run_id", "file_name").alias("source_files"),
        count("*").alias("line_count"),
        F.sum(line_bytes()).alias("byte_count"),
        F.max(line_bytes()).alias("longest_line"),
    )


def _write_folders(
    lines: DataFrame, target: Folder, contents: DataFrame, max_file_bytes: int
) -> None:
    """Split each folder's lines into files by byte offset. Consecutive task IDs keep the file names in order."""
    split_sizes = contents.withColumn(
        "step", split_interval_bytes(col("longest_line"), max_file_bytes)
    )
    num_files = ceil(col("byte_count") / col("step"))
    max_files, total_bytes, line_count = split_sizes.agg(
        F.max(num_files), F.sum("byte_count"), F.sum("line_count")
    ).first()
    num_buckets = max(
        total_bytes // max_file_bytes, get_shuffle_partitions(target.spark)
    )

    offset_aggs = {"bytes_before": running_count(line_bytes(), inclusive=False)}
    offsets_df = scan(lines, _FOLDER_KEY, LINE_KEY, offset_aggs, line_count)
    joined_df = offsets_df.join(
        broadcast_if_small(split_sizes.select(*_FOLDER_KEY, "step")), _FOLDER_KEY
    )
    task_id = pmod(xxhash64(*_FOLDER_KEY), lit(num_buckets)) + expr(
        "zeroifnull(bytes_before) div step"
    )
    partitioned_df = joined_df.withColumn("task", task_id.cast("int")).repartitionById(
        num_buckets + max_files, "task"
    )
    sorted_df = partitioned_df.sortWithinPartitions(*_LINE_ORDER).select(
        *_FOLDER_KEY, "line"
    )
    sorted_df.write.partitionBy(*_FOLDER_KEY).text(target.path)


def _summarize_written_files(target: Folder) -> DataFrame:
    """Compute each folder's file count and total size from the file listing, without reading the contents."""
    reader = target.spark.read.format("binaryFile").schema(
        f"{_FILE_LISTING_SCHEMA}, sink string, hour_folder string"
    )
    # Spark reads an empty partition value back as null.
    files = reader.load(target.path).fillna("", _FOLDER_KEY)
    return files.groupBy(*_FOLDER_KEY).agg(
        count("*").alias("written_files"), F.sum("length").alias("written_bytes")
    )


def compact(
    lines: DataFrame, output: Folder, max_file_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Compact the committed lines into one folder per sink and hour, and return per-folder statistics.

    When the new files are read in name order, each source file's lines are contiguous and in their original order.
    The new folders replace those of a previous run only after all of their byte counts are validated against the input.
    """
    source_df = materialize(
        filter_committed_lines(lines).select(*_LINE_ORDER, "line").distinct()
    )
    folder_stats = materialize(_summarize_folder_contents(source_df))
    expected_stats = folder_stats.drop("longest_line")
    if folder_stats.isEmpty():
        return expected_stats.withColumn("written_files", lit(0).cast("bigint"))
    with output.draft() as staging:
        _write_folders(source_df, staging, folder_stats, max_file_bytes)
        report = materialize(
            expected_stats.join(_summarize_written_files(staging), _FOLDER_KEY, "left")
        )
        if mismatch := report.filter(
            ~col("byte_count").eqNullSafe(col("written_bytes"))
        ).first():
            raise OSError(f"a compacted folder does not match its input: {mismatch}")
        for sink in staging.names():
            for hour in (staging / sink).names():
                output.replace(f"{sink}/{hour}", staging / sink / hour)
    return report.drop("written_bytes")
