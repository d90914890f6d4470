"""Compare the file manifest with a reference rolling writer that processes lines sequentially."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tests.support import Record, create_df, to_row_multiset
from tillstream.functions.clock import ARRIVAL_ORDER, hour_folder
from tillstream.functions.lines import format_line
from tillstream.operators import codec
from tillstream.operators.rolling import build_file_manifest
from tillstream.plans.logs import rolling_file_manifest
from tillstream.rules import MAX_FILE_AGE_MS, MAX_FILE_BYTES
from tillstream.sources.tables import read_messages


def _simulate_rolling_writer(
    records_df: DataFrame, max_age_ms: int, max_bytes: int
) -> Counter:
    columns = (
        "partition_id",
        hour_folder("arrival_ms"),
        "arrival_ms",
        format_line("transaction"),
    )
    files_by_writer = defaultdict(list)
    for partition, hour, arrival_ms, line in (
        records_df.orderBy(*ARRIVAL_ORDER).select(*columns).collect()
    ):
        files = files_by_writer[partition, hour]
        if (
            not files
            or arrival_ms - files[-1][0] >= max_age_ms
            or files[-1][3] > max_bytes
        ):
            files.append((arrival_ms, arrival_ms, 0, 0))
        first_ms, _, line_count, byte_count = files[-1]
        files[-1] = (
            first_ms,
            arrival_ms,
            line_count + 1,
            byte_count + len(line.encode()) + 1,
        )
    return Counter(
        (*writer, i, *file)
        for writer, files in files_by_writer.items()
        for i, file in enumerate(files)
    )


def test_manifest_matches_reference_with_default_limits(spark, data_dir):
    records_df = codec.get_valid_records(codec.decode(read_messages(spark, data_dir)))
    expected = _simulate_rolling_writer(records_df, MAX_FILE_AGE_MS, MAX_FILE_BYTES)
    assert to_row_multiset(rolling_file_manifest(spark, data_dir)) == expected


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize(
    ("max_age_ms", "max_bytes"), [(1_000, 470), (10**9, 188), (1, 3_000)]
)
def test_manifest_matches_reference_when_writers_span_many_blocks(
    spark, max_age_ms, max_bytes
):
    """A typical line is 47 bytes, so files often hit the size limit exactly. Some individual lines exceed it."""
    rng = random.Random(max_bytes)
    arrival_ms = -20_000
    rows = []
    for record_id in rng.sample(range(9_999), 500):
        arrival_ms += rng.choice([0, 0, 0, 1, 99, 100, 500])
        rows.append(
            Record(
                record_id,
                arrival_ms,
                user_id=rng.choice(["ann"] * 20 + [None, "é" * 300]),
            )
        )
    records_df = create_df(spark, rows).withColumn(
        "partition_id", (col("record_id") % 5 == 0).cast("bigint")
    )
    expected = _simulate_rolling_writer(records_df, max_age_ms, max_bytes)
    assert (
        to_row_multiset(build_file_manifest(records_df, max_age_ms, max_bytes))
        == expected
    )
