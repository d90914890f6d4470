"""Plans for text sink maintenance: parsing, validating and repairing past output, and managing file layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, try_add, when

from tillstream.operators import codec, logs, rolling
from tillstream.plans.replaying import run_replay
from tillstream.schemas import schema_of
from tillstream.sinks.compaction import compact
from tillstream.sinks.tables import save_table
from tillstream.sinks.upsert import UpsertTable
from tillstream.sources.log_files import read_log_files
from tillstream.sources.tables import read_messages, read_sink_lines, get_messages_topic
from tillstream.storage import resolve_work_folder
from tillstream.streaming.ingest import IngestJob


def sink_lines_parse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse committed lines from previous runs into the ``lines`` table, copying malformed ones to ``quarantine``."""
    folder = resolve_work_folder(spark, output)
    lines = (
        logs.filter_committed_lines(read_sink_lines(spark, data_dir))
        .select(*logs.LINE_KEY, "sink", "line")
        .distinct()
    )
    is_malformed = col("kind") == logs.UNREADABLE
    parsed = save_table(
        logs.parse(lines).withColumn("line", when(is_malformed, col("line"))),
        folder,
        "lines",
    )
    save_table(parsed.filter(is_malformed).select(*lines.columns), folder, "quarantine")
    return parsed.select(*logs.LINE_KEY, "kind", *logs.LINE_VALUES)


def late_log_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert window counts logged by previous runs into the ``windows`` table, then merge in their late counts."""
    lines = read_sink_lines(spark, data_dir)
    key_cols = logs.LOGGED_WINDOW_KEY
    schema = schema_of(*key_cols, "logged_count", "late_count", "repaired_count")
    table = UpsertTable(
        resolve_work_folder(spark, output) / "windows", schema, key_cols
    )

    # Each upsert preserves the count written by the other, so a rerun that fails midway cannot undo a repair.
    for counts, preserved_col in (
        (logs.get_logged_counts(lines), "late_count"),
        (logs.get_late_counts(lines), "logged_count"),
    ):
        existing = table.read().select(struct(*key_cols).alias("key"), preserved_col)
        merged = counts.join(existing, struct(*key_cols) == col("key"), "left").fillna(
            0, preserved_col
        )
        table.upsert(
            merged.withColumn("repaired_count", try_add("logged_count", "late_count")),
            table.next_batch_id(),
        )
    return table.read()


def totals_log_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resets, replays and gaps in the counts logged by the running totals job."""
    return logs.find_continuity_breaks(read_sink_lines(spark, data_dir))


def ingest_log_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the topic, then reconcile the text log files against the typed table by hour."""
    sink = run_replay(
        IngestJob, get_messages_topic(spark, data_dir), output
    ).transactions
    return logs.reconcile(
        read_log_files(sink.log.folder.create(), sink.name), sink.table.read()
    )


def sink_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact small files from previous runs into a few large files per sink and hour, under ``compacted``."""
    return compact(
        read_sink_lines(spark, data_dir),
        resolve_work_folder(spark, output) / "compacted",
    )


def rolling_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ingest log files and sizes produced by a rolling policy of 10 seconds and 64 MiB."""
    return rolling.build_file_manifest(
        codec.get_valid_records(codec.decode(read_messages(spark, data_dir)))
    )
