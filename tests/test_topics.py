"""Tests for publishing to topics, reading from saved offsets, and replaying tables."""

import random
from dataclasses import replace
from itertools import groupby, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests import broker_stand_in
from tests.awkward_data import generate_edge_case_records
from tests.support import (
    Record,
    create_df,
    to_row_multiset,
    read_text_lines,
    list_visible_files,
)
from tillstream.functions.clock import arrival_position
from tillstream.plans.replaying import run_replay
from tillstream.session import overridden
from tillstream.sources.kafka import KafkaTopic
from tillstream.sources.replay import Replay
from tillstream.sources.tables import get_records_topic
from tillstream.sources.topics import BATCH_ROWS_SETTING, DELIVERY, FolderTopic
from tillstream.streaming.config import JobConfig
from tillstream.streaming.ingest import IngestJob
from tillstream.streaming.totals import RunningTotalsJob


def test_publish_groups_messages_by_key_in_arrival_order(spark, folder, tmp_path):
    records = generate_edge_case_records(random.Random(8), 500)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        FolderTopic(folder, partitions=4).publish(create_df(spark, records))
    published = [
        row
        for file in list_visible_files(tmp_path)
        for row in pq.read_table(file).to_pylist()
    ]
    assert sorted(row["msg_id"] for row in published) == sorted(
        record.record_id for record in records
    )

    keyed_rows = (row for row in published if row["msg_key"] is not None)
    key_groups = [
        list(group) for _, group in groupby(keyed_rows, key=lambda row: row["msg_key"])
    ]
    assert len(key_groups) == len({record.user_id for record in records} - {None})
    for group in key_groups:
        assert len({row["partition_id"] for row in group}) == 1
        assert group == sorted(
            group, key=lambda row: (row["arrival_ms"], row["msg_id"])
        )


def test_replay_delivers_all_rows_in_arrival_order_and_cleans_up(spark, awkward_dir):
    source_topic = get_records_topic(spark, awkward_dir)
    with overridden(spark, {BATCH_ROWS_SETTING: "30"}), Replay(
        source_topic, pause=True
    ) as replay:
        replay.play_to_pause()
        first_half_df = source_topic.read().filter(
            col("arrival_ms") <= replay.span.middle_ms
        )
        assert to_row_multiset(replay.topic.read().drop(DELIVERY)) == to_row_multiset(
            first_half_df
        )
        replay.play()
        assert to_row_multiset(replay.topic.read().drop(DELIVERY)) == to_row_multiset(
            source_topic.read()
        )
        bounds = F.min(arrival_position()).alias("first"), F.max(
            arrival_position()
        ).alias("last")
        deliveries = (
            replay.topic.read()
            .groupBy(DELIVERY)
            .agg(*bounds)
            .orderBy(DELIVERY)
            .collect()
        )
    assert len(deliveries) >= 20
    assert all(earlier.last < later.first for earlier, later in pairwise(deliveries))
    assert not replay.topic.folder.exists()


def test_replay_supports_multi_file_tables(spark, awkward_dir, tmp_path):
    records_df = get_records_topic(spark, awkward_dir).read()
    records_df.repartition(3).write.parquet(str(tmp_path / "txn_records.parquet"))
    job = run_replay(IngestJob, get_records_topic(spark, str(tmp_path)), None)
    assert to_row_multiset(
        job.transactions.read(), *records_df.columns
    ) == to_row_multiset(records_df)


def test_kafka_topic_limits_offsets_per_trigger(spark):
    assert KafkaTopic(spark).read_options("job")["maxOffsetsPerTrigger"] == "8000000"
    assert (
        KafkaTopic(spark, options={"maxOffsetsPerTrigger": "5"}).read_options("job")[
            "maxOffsetsPerTrigger"
        ]
        == "5"
    )


@pytest.mark.parametrize("partitions", [None, broker_stand_in.NUM_PARTITIONS])
def test_kafka_topic_reads_from_earliest_then_resumes_from_savepoint_offsets(
    spark, folder, tmp_path, partitions
):
    spark.dataSource.register(broker_stand_in.FakeBrokerDataSource)
    topic = KafkaTopic(spark, (folder / "broker").create().path, partitions=partitions)
    topic.connector = broker_stand_in.FakeBrokerDataSource.name()
    config = JobConfig(topic, folder / "output", folder / "checkpoint", trigger_ms=0)

    topic.publish(
        create_df(spark, [Record(1, 20, amount=2.0), Record(2, 10, amount=1.0)])
    )
    with RunningTotalsJob(config) as initial_job:
        initial_job.catch_up()
    topic.publish(
        create_df(
            spark,
            [
                Record(3, 30, amount=4.0),
                Record(4, 30, user_id="zoë"),
                Record(5, 30, user_id=None),
            ],
        )
    )
    with RunningTotalsJob(replace(config, checkpoint=folder / "resumed")).restore(
        initial_job.snapshot()
    ) as resumed_job:
        resumed_job.catch_up()

    assert sorted(read_text_lines(tmp_path / "output" / "logs")) == [
        "user=ann runningCount=1 runningTotal=1.0",
        "user=ann runningCount=2 runningTotal=3.0",
        "user=ann runningCount=3 runningTotal=7.0",
        "user=zoë runningCount=1 runningTotal=1.0",
    ]
    assert to_row_multiset(resumed_job.quarantine.read(), "reason") == {("no_user",): 1}
    assert (tmp_path / "broker" / f"group-{RunningTotalsJob.name}").exists()
