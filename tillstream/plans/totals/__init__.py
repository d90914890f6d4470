"""Per-user running totals: streaming jobs, savepoint and state tools, and batch equivalents for historical data."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.functions.money import round_cents
from tillstream.operators import estimates, savepoint_reports, totals
from tillstream.plans.replaying import build_replay_config, run_replay, resumed
from tillstream.session import overridden
from tillstream.sinks.batches import BATCH_ID
from tillstream.sinks.tables import save_table
from tillstream.sources.replay import Replay
from tillstream.sources.tables import (
    read_messages,
    read_records,
    read_saved_offsets,
    read_saved_totals,
    get_messages_topic,
    get_records_topic,
)
from tillstream.storage import resolve_work_folder
from tillstream.streaming.checkpoints import RETAINED_BATCHES_SETTING
from tillstream.streaming.saved_totals import TotalsTable, get_latest_exported_savepoint
from tillstream.streaming.savepoints import Savepoint
from tillstream.streaming.totals import TOTALS, RunningTotalsJob

_RUNNING_COLUMNS = ("running_count", "running_total")


def _msg_id() -> Column:
    return col("record_id").alias("msg_id")


def _load_latest_savepoint(spark: SparkSession, data_dir: str) -> Savepoint:
    return get_latest_exported_savepoint(
        read_saved_totals(spark, data_dir), read_saved_offsets(spark, data_dir)
    )


def _get_rounded_totals(savepoint: Savepoint) -> DataFrame:
    return savepoint.state[TOTALS].withColumn("total", round_cents("total"))


def running_totals_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the topic and emit one line per transaction with the user's running count and total."""
    job = run_replay(RunningTotalsJob, get_messages_topic(spark, data_dir), output)
    return job.totals.read().select(_msg_id(), "user_id", *_RUNNING_COLUMNS, "line")


def backlog_catch_up_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    commit_rows: int | None = None,
) -> DataFrame:
    """Run the running totals job with the entire topic as backlog and report progress per commit.

    Each commit processes ``commit_rows`` messages, which defaults to one eighth of the backlog.
    """
    topic = get_messages_topic(spark, data_dir)
    folder = resolve_work_folder(spark, output)
    backlog_size = topic.read().count()
    commit_rows = commit_rows or max(math.ceil(backlog_size / 8), 1)
    retain_all_conf = {RETAINED_BATCHES_SETTING: str(backlog_size // commit_rows + 2)}
    with overridden(spark, retain_all_conf), Replay(
        topic, delivery_rows=commit_rows
    ) as replay:
        replay.play()
        with RunningTotalsJob(
            build_replay_config(replay, folder.path, backlog_rows=commit_rows)
        ) as job:
            job.catch_up()
    return save_table(job.commits(), folder, "commits").select(
        (col(BATCH_ID) + 1).alias("commit_no"),
        "messages",
        "last_msg_id",
        (backlog_size - col("rows_read")).alias("remaining"),
        "line_count",
        "quarantined",
        "state_users",
        "state_total",
    )


def running_totals_savepoint_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cancel the running totals job halfway with a savepoint named ``midway``, then resume from it in a new job."""
    job, run_no = resumed(RunningTotalsJob, get_messages_topic(spark, data_dir), output)
    return job.totals.read().select(_msg_id(), run_no, "user_id", *_RUNNING_COLUMNS)


def running_totals_restore_saved(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the running totals job from the latest exported savepoint and stream the unread messages."""
    with Replay(get_messages_topic(spark, data_dir)) as replay:
        job = RunningTotalsJob(build_replay_config(replay, output))
        with job.restore(_load_latest_savepoint(spark, data_dir)):
            replay.play(job)
    return job.totals.read().select(_msg_id(), "user_id", "restored", *_RUNNING_COLUMNS)


def totals_state_inspect(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the running totals job over the records and return the per-user state in its latest checkpoint."""
    job = run_replay(
        RunningTotalsJob,
        get_records_topic(spark, data_dir),
        output,
        transaction_lines=False,
    )
    retained_batch_ids = job.checkpoint.batch_ids()
    print(f"-- {job.name} keeps the checkpoints of batches {retained_batch_ids}")
    return _get_rounded_totals(job.snapshot(max(retained_batch_ids, default=None)))


def saved_totals_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the unread messages into a copy of the latest exported savepoint in a single batch."""
    table = TotalsTable(
        resolve_work_folder(spark, output), _load_latest_savepoint(spark, data_dir)
    )
    table.merge_unread(read_messages(spark, data_dir))
    return _get_rounded_totals(table.current())


def savepoint_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users whose state advanced, was lost or regressed between consecutive exported savepoints."""
    return savepoint_reports.diff_savepoints(read_saved_totals(spark, data_dir))


def savepoint_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog that a restore would have to read, per exported savepoint and partition."""
    return savepoint_reports.compute_backlog(
        read_messages(spark, data_dir), read_saved_offsets(spark, data_dir)
    )


def running_totals_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each record's per-user running count and total, in arrival order, in a single batch."""
    return totals.with_running_totals(read_records(spark, data_dir)).select(
        "record_id", "user_id", *_RUNNING_COLUMNS
    )


def running_totals_event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute running totals in event-time order and report the differences caused by late arrivals."""
    return totals.restate_in_event_order(read_records(spark, data_dir))


def approx_state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the running totals state (cumulative distinct users) at each minute."""
    return estimates.estimate_state_growth(read_records(spark, data_dir))
