"""Streaming and batch jobs that compute counts and totals per category and 10-second window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillstream.functions.clock import ARRIVAL_ORDER, floor_to
from tillstream.operators import codec, windows
from tillstream.operators.intake import aggregate_valid
from tillstream.operators.watermarks import with_window
from tillstream.operators.windows import SUMMARY_COLUMNS, WINDOW_KEY
from tillstream.plans.replaying import (
    build_replay_config,
    run_replay,
    restarted,
    resumed,
)
from tillstream.rules import DEFAULT_WINDOWS
from tillstream.sinks.batches import BATCH_ID
from tillstream.sinks.tables import save_table
from tillstream.sources.replay import Replay
from tillstream.sources.tables import (
    read_messages,
    read_records,
    get_messages_topic,
    get_records_topic,
)
from tillstream.storage import materialize, resolve_work_folder
from tillstream.streaming.late_data import (
    LateDataJob,
    PeriodicLateDataJob,
    WindowCountsJob,
)
from tillstream.streaming.windows import (
    DedupSummaryJob,
    PeriodicSummaryJob,
    WindowSummaryJob,
    WindowUsersJob,
)

# Arrival-time interval covered by each delivery to the periodic streams.
DELIVERY_PERIOD_MS = 600_000


def category_window_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the topic and emit a count and total per category and window when the window closes."""
    job = run_replay(WindowSummaryJob, get_messages_topic(spark, data_dir), output)
    return job.summaries.read().select(*SUMMARY_COLUMNS, "line")


def category_window_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize the records by window across a job restart, tagging each summary with its run number."""
    job, run_no = restarted(
        WindowSummaryJob, get_records_topic(spark, data_dir), output
    )
    return job.summaries.read().select(*SUMMARY_COLUMNS, run_no)


def dedup_window_totals_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the topic into window summaries, deduplicating resent transactions."""
    return (
        run_replay(DedupSummaryJob, get_messages_topic(spark, data_dir), output)
        .summaries.read()
        .select(*SUMMARY_COLUMNS)
    )


def window_totals_periodic_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the records into window summaries, advancing the watermark only between ten-minute deliveries."""
    # Each batch emits the windows closed by the previous delivery, so only the last delivery needs an extra batch.
    with (
        Replay(get_records_topic(spark, data_dir), DELIVERY_PERIOD_MS) as replay,
        PeriodicSummaryJob(
            build_replay_config(replay, output, idle_batches=False)
        ) as job,
    ):
        replay.play(job)
        replay.play_empty_period(job)
    return job.summaries.read().select(*SUMMARY_COLUMNS)


def _union_sink_lines(job: LateDataJob) -> DataFrame:
    counts, late = (
        sink.read().select(lit(sink.name).alias("sink"), "line", BATCH_ID)
        for sink in job.sinks.values()
    )
    return counts.unionByName(late)


def late_data_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the topic into window counts, correcting them within the allowed lateness and logging later records."""
    return _union_sink_lines(
        run_replay(LateDataJob, get_messages_topic(spark, data_dir), output)
    ).select("sink", "line")


def late_data_restart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the late-data job's output lines across a restart, each tagged with its run number."""
    job, run_no = restarted(LateDataJob, get_messages_topic(spark, data_dir), output)
    return _union_sink_lines(job).select(run_no, "sink", "line")


def late_data_savepoint_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the late-data output lines when a new job restores the window state and watermark from a savepoint."""
    job, run_no = resumed(LateDataJob, get_messages_topic(spark, data_dir), output)
    return _union_sink_lines(job).select(run_no, "sink", "line")


def late_data_periodic_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return initial counts, corrections and too-late records, advancing the watermark only between deliveries."""
    job = run_replay(
        PeriodicLateDataJob,
        get_records_topic(spark, data_dir),
        output,
        DELIVERY_PERIOD_MS,
    )
    kind = when(col("is_correction"), "update").otherwise("first")
    counts = job.counts.read().select(kind.alias("kind"), *WINDOW_KEY, "txn_count")
    late = with_window(job.late.read(), job.rule).select(
        lit("late").alias("kind"), *WINDOW_KEY, "record_id"
    )
    return counts.unionByName(late, allowMissingColumns=True)


def window_counts_upsert_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the records and upsert the latest count per category and window into a table."""
    return run_replay(
        WindowCountsJob, get_records_topic(spark, data_dir), output
    ).counts.read()


def approx_window_users_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the records into a transaction count and approximate distinct user count per category and window."""
    return run_replay(
        WindowUsersJob, get_records_topic(spark, data_dir), output
    ).estimates.read()


def window_state_inspect(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the windows remaining in the late-data job's checkpointed state after it has read all records."""
    return run_replay(
        LateDataJob, get_records_topic(spark, data_dir), output
    ).held_counts()


def window_totals_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce a live stream's exact window summaries in a single batch, dropping the same late records."""
    return windows.summarize_closed_windows(read_records(spark, data_dir))


def window_totals_partitioned_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the topic using per-partition watermarks, closing each window on the minimum watermark."""
    records = codec.get_valid_records(
        codec.decode(
            read_messages(spark, data_dir), computes_with=WindowSummaryJob.computes_with
        )
    )
    projected_df = records.select(
        "partition_id", *ARRIVAL_ORDER, "category", "amount", "event_time"
    )
    return windows.summarize_with_partition_watermarks(materialize(projected_df))


def window_counts_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each closed window's final count in a single batch, including records within the allowed lateness."""
    return windows.compute_final_counts(read_records(spark, data_dir))


def window_firings_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the late-data job's firings in a single batch: each window's initial count and its corrections."""
    return windows.compute_firings(read_records(spark, data_dir))


def window_totals_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the ``windows`` table from all valid messages, however late, and write invalid ones to ``quarantine``."""
    folder = resolve_work_folder(spark, output)
    group_keys = {
        "window_start": floor_to("event_time", DEFAULT_WINDOWS.size_ms),
        "category": col("category"),
    }
    decoded_df = codec.decode(
        read_messages(spark, data_dir), computes_with=WindowSummaryJob.computes_with
    )
    totals_df, invalid_df = aggregate_valid(
        decoded_df, group_keys, windows.count_and_total()
    )
    save_table(invalid_df, folder, "quarantine")
    return save_table(windows.format_summaries(totals_df), folder, "windows")


def window_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per category and window, the late data the basic summary drops and how much allowed lateness recovers."""
    return windows.audit_late_data_loss(read_records(spark, data_dir))


def window_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up counts and totals at 10-second, minute, hour and day granularity, by category and overall."""
    return windows.rollup(read_records(spark, data_dir))


def window_volume_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each window's count against the preceding five minutes to detect volume spikes."""
    return windows.score_volume_anomalies(read_records(spark, data_dir))
