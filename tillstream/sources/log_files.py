"""Ingestion of text logs into the ``sink_lines`` table, the input to the historical log tools."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    split,
    unix_millis,
)

from tillstream.schemas import SINK_LINES
from tillstream.storage import Folder

# Group 1 captures a log file's path from the hour onward; group 2 captures just the hour.
_HOUR_FOLDER_PATH_PATTERN = r".*[/=](([0-9]{4}-[0-9]{2}-[0-9]{2}--[0-9]{2})/.+)"


def read_log_files(folder: Folder, sink: str, run_id: int = 0) -> DataFrame:
    """The lines of the finished files in one sink's hourly folders, named ``<hour>`` or ``hour_folder=<hour>``.

    Hidden files are still being written and are left out. To number its lines a file is read in one piece, which
    the size limit of a rolling log keeps small.
    """
    file_name, hour = (
        regexp_extract("_metadata.file_path", _HOUR_FOLDER_PATH_PATTERN, group)
        for group in (1, 2)
    )
    lines = split(
        left("value", length("value") - col("value").endswith("\n").cast("int")), "\n"
    )
    return (
        folder.spark.read.text(folder.path, wholetext=True, recursiveFileLookup=True)
        .filter((hour != "") & (col("value") != ""))
        .select(
            lit(run_id).alias("run_id"),
            lit(sink).alias("sink"),
            hour.alias("hour_folder"),
            concat(lit(f"{sink}/"), file_name).alias("file_name"),
            unix_millis("_metadata.file_modification_time").alias("modified_ms"),
            posexplode(lines).alias("place", "line"),
        )
        .withColumn("line_no", col("place") + 1)
        .to(SINK_LINES)
    )
