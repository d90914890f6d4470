"""Plans for decoding, encoding, ingesting and profiling topic messages."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tillstream.functions.clock import hour_folder
from tillstream.functions.lines import format_line
from tillstream.functions.money import exact_sum, round_cents
from tillstream.operators import codec, estimates, intake, resends
from tillstream.plans.replaying import build_replay_config, run_replay
from tillstream.schemas import RECORDS, TRANSACTION
from tillstream.sinks.tables import save_table
from tillstream.sources.replay import Replay
from tillstream.sources.tables import (
    read_messages,
    read_records,
    get_messages_topic,
    get_records_topic,
)
from tillstream.sources.topics import FolderTopic
from tillstream.storage import resolve_work_folder
from tillstream.streaming.ingest import CrashDrillJob, IngestJob
from tillstream.streaming.resends import ResendFilterJob


def decode_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the valid messages into the typed table ``transactions``."""
    records = codec.get_valid_records(codec.decode(read_messages(spark, data_dir)))
    transactions = records.select(col("record_id").alias("msg_id"), *TRANSACTION.names)
    return save_table(transactions, resolve_work_folder(spark, output), "transactions")


def reject_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write undecodable messages to the ``quarantine`` table with their raw payload and rejection reason."""
    rejects = codec.get_rejected_messages(codec.decode(read_messages(spark, data_dir)))
    return save_table(rejects, resolve_work_folder(spark, output), "quarantine").drop(
        "arrival_ms"
    )


def record_display_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each record as full display text for logs and debugging exports."""
    return read_records(spark, data_dir).select(
        "record_id", format_line("display").alias("line")
    )


def publish_records_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish records as JSON messages keyed by user to the folder-backed ``topic``, and return its contents."""
    topic = FolderTopic(resolve_work_folder(spark, output) / "topic")
    topic.publish(read_records(spark, data_dir))
    return topic.read().select(col("msg_id").alias("record_id"), "msg_key", "payload")


def ingest_log_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the topic into a text log partitioned by hour, with one human-readable line per transaction."""
    job = run_replay(IngestJob, get_messages_topic(spark, data_dir), output)
    return job.transactions.read().select("hour_folder", "line")


def ingest_strict_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each partition's transactions up to its first invalid message, and report where it is blocked."""
    records, report = intake.ingest_until_invalid(read_messages(spark, data_dir))
    save_table(records, resolve_work_folder(spark, output), "accepted")
    return report


def ingest_or_fail(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run strict ingestion for a scheduler, raising ``InvalidMessageError`` if any partition is blocked."""
    report = ingest_strict_job(spark, data_dir, output)
    intake.raise_if_blocked(report)
    return report


def ingest_crash_recovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """A recovery drill: crash the ingest job between two writes of a batch, restart it, and count its outputs.

    Halfway through, a batch reaches the table but neither the text log nor the quarantine. The report has, per
    hour, what each output holds in the end: log and table agree, and nothing is there twice.
    """
    with Replay(get_messages_topic(spark, data_dir), pause=True) as replay:
        config = build_replay_config(replay, output)
        with CrashDrillJob(config) as failing_job:
            replay.play_to_pause(failing_job)
            failing_job.armed = True
            try:
                replay.play(failing_job)
            except StreamingQueryException:
                if not failing_job.has_crashed:
                    raise
        with IngestJob(config) as job:
            replay.play(job)

    # Values may contain line breaks, so count only the last line of each transaction.
    logged = job.transactions.log.read().filter(
        col("line").rlike(r" amount=\S+ eventTime=-?[0-9]+\z")
    )
    hour = hour_folder("arrival_ms").alias("hour_folder")
    outputs = (
        job.transactions.table.read()
        .select(hour, lit("stored").alias("output"), "amount")
        .unionByName(
            logged.select("hour_folder", lit("logged").alias("output")),
            allowMissingColumns=True,
        )
        .unionByName(
            job.quarantine.read().select(hour, lit("quarantined").alias("output")),
            allowMissingColumns=True,
        )
    )
    return outputs.groupBy("hour_folder").agg(
        *(
            count_if(col("output") == name).alias(name)
            for name in ("logged", "stored", "quarantined")
        ),
        round_cents(exact_sum("amount")).alias("total"),
    )


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid messages, defaulted values, missing fields and incorrect keys per hour and partition."""
    return intake.build_quality_report(read_messages(spark, data_dir))


def unknown_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile JSON fields ignored by the decoder to detect schema drift and misspelled names."""
    return intake.profile_unknown_fields(read_messages(spark, data_dir))


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message skew across topic partitions and the hottest key in each."""
    return intake.measure_partition_skew(read_messages(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message keys that account for roughly 1% or more of each hour's traffic."""
    return estimates.find_hot_keys(read_messages(spark, data_dir))


def resend_dedup_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the records into a table deduplicated by transaction ID."""
    return (
        run_replay(ResendFilterJob, get_records_topic(spark, data_dir), output)
        .clean.read()
        .select(*RECORDS.names)
    )


def txn_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate transaction IDs, whether their records conflict, and their impact on the totals."""
    return resends.find_id_conflicts(read_records(spark, data_dir))
