"""Plans that orchestrate multiple jobs."""

from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from tillstream.functions.money import exact_sum, round_cents
from tillstream.operators.records import get_arrival_span
from tillstream.plans.replaying import build_replay_config
from tillstream.plans.windows import DELIVERY_PERIOD_MS
from tillstream.sinks.batches import BATCH_ID
from tillstream.sources.kafka import DEFAULT_TOPIC, KafkaTopic
from tillstream.sources.replay import Replay
from tillstream.sources.tables import get_messages_topic, get_records_topic
from tillstream.sources.topics import FolderTopic
from tillstream.storage import Folder, resolve_work_folder
from tillstream.streaming.config import JobConfig
from tillstream.streaming.ingest import IngestJob
from tillstream.streaming.job import StreamJob
from tillstream.streaming.late_data import LateDataJob
from tillstream.streaming.manager import CORE_JOBS, JobManager
from tillstream.streaming.publish import PublishJob
from tillstream.streaming.resends import ResendFilterJob
from tillstream.streaming.savepoints import Savepoint
from tillstream.streaming.totals import RunningTotalsJob
from tillstream.streaming.windows import (
    PeriodicSummaryJob,
    WindowSummaryJob,
    WindowUsersJob,
)

BROKERS_SETTING = "spark.tillstream.brokers"
TOPIC_SETTING = "spark.tillstream.topic"

# Maps each rescaled job to a reader for its final output table.
_FINAL_OUTPUTS: dict[str, Callable[[StreamJob], DataFrame]] = {
    ResendFilterJob.name: lambda job: job.clean.read().selectExpr(
        "1 AS txn_count", "amount AS total"
    ),
    WindowUsersJob.name: lambda job: job.estimates.read(),
    PeriodicSummaryJob.name: lambda job: job.summaries.read(),
}


def broker_round_trip_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream records into a topic, consume it from the earliest offset with two jobs, and report on their sinks.

    If the session config ``spark.tillstream.brokers`` is set, the topic is on those Kafka brokers and each job
    uses its own consumer group. Otherwise, a folder-backed topic is used. In both cases, each job tracks its
    offsets in its own checkpoint.
    """
    folder = resolve_work_folder(spark, output)
    brokers = spark.conf.get(BROKERS_SETTING, None)
    if brokers:
        topic = KafkaTopic(spark, brokers, spark.conf.get(TOPIC_SETTING, DEFAULT_TOPIC))
    else:
        topic = FolderTopic(folder / "topic")
    consumer_config = JobConfig(
        topic, folder / "output", folder / "checkpoints", trigger_ms=0
    )
    with (
        Replay(get_records_topic(spark, data_dir)) as replay,
        PublishJob(
            build_replay_config(replay, (folder / "publisher").path), topic
        ) as publisher,
        JobManager(
            replace(consumer_config, state_partitions=replay.state_partitions)
        ) as manager,
    ):
        replay.play(
            publisher,
            manager.start(IngestJob.name),
            manager.start(RunningTotalsJob.name),
        )
    return manager.sink_report()


def _prepare_rescaled_jobs(
    names: list[str], replay: Replay, folder: Folder
) -> JobManager:
    """Run jobs until the replay pauses, take savepoints, and restore the jobs with twice the state partitions."""
    config = build_replay_config(replay, folder.path, idle_batches=False)
    with JobManager(config) as manager:
        replay.play_to_pause(*map(manager.start, names))
        savepoints = {
            name: manager.save(name, folder / "savepoints", name) for name in names
        }
    rescaled_config = replace(
        config,
        checkpoint=folder / "checkpoint-rescaled",
        state_partitions=2 * config.state_partitions,
    )
    rescaled_manager = JobManager(rescaled_config)
    for name in names:
        rescaled_manager.restore(name, savepoints[name])
    return rescaled_manager


def _summarize_output(job: StreamJob) -> DataFrame:
    output_df = _FINAL_OUTPUTS[job.name](job)
    rows_since_restore = (
        job.checkpoint.last_progress().rows_read
        - job.checkpoint.origin_progress().rows_read
    )
    return output_df.agg(
        lit(job.name).alias("job"),
        lit(rows_since_restore).cast("bigint").alias("resumed_records"),
        count("*").alias("row_count"),
        zeroifnull(F.sum("txn_count")).alias("txn_count"),
        (
            round_cents(exact_sum("total"))
            if "total" in output_df.columns
            else lit(None).cast("double")
        ).alias("total"),
    )
