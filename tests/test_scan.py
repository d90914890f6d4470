"""Verify that running aggregates over sliced groups match Spark's built-in window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    lead,
    row_number,
    spark_partition_id,
    when,
)

from tests.support import create_df, to_row_multiset
from tillstream.functions.money import to_decimal
from tillstream.operators.scan import (
    following,
    previous,
    running_count,
    running_max,
    running_min,
    running_total,
    scan,
)
from tillstream.operators.slicing import (
    MAX_SLICES,
    compute_slice_boundaries,
    with_slice,
)
from tillstream.session import overridden


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("keys", [[], ["key"], ["key", "tag"]])
def test_scan_measures_match_window_functions(spark, keys):
    rng = random.Random(4)
    rows = [
        (
            rng.choice(["hot", "hot", None, "", f"k{n % 40}"]),
            rng.choice("aé\U0001f6d2￮"),
            n,
            rng.randint(-99, 99),
        )
        for n in range(-400, 400)
    ]
    df = create_df(spark, rows, "key string, tag string, id bigint, value bigint")
    measures = {
        "count": running_count(),
        "total": running_total("value"),
        "earlier_max": running_max("value", inclusive=False),
        "min": running_min("value"),
        "before": previous("value"),
        "after": following("value"),
    }
    window_spec = Window.partitionBy(*keys).orderBy("tag", "id")
    expected_df = df.select(
        "*",
        row_number().over(window_spec),
        F.sum(to_decimal("value")).over(window_spec),
        F.max("value").over(window_spec.rowsBetween(Window.unboundedPreceding, -1)),
        F.min("value").over(window_spec),
        lag("value").over(window_spec),
        lead("value").over(window_spec),
    )
    assert to_row_multiset(scan(df, keys, ["tag", "id"], measures)) == to_row_multiset(
        expected_df
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_scan_splits_skewed_group_across_tasks(spark, keys):
    """One third of the rows have the same key and timestamp."""
    num_rows = 300_000
    is_hot_key = col("id") % 3 == 0
    skewed_df = spark.range(num_rows).withColumns(
        {name: when(is_hot_key, 0).otherwise(col("id")) for name in ("key", "time")}
    )
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, settings):
        scanned_df = scan(skewed_df, keys, ["time", "id"], {"place": running_count()})
        partition_stats = (
            scanned_df.groupBy(spark_partition_id())
            .agg(F.count("place").alias("rows"), F.max("place"))
            .collect()
        )
    assert max(stats.rows for stats in partition_stats) < num_rows / 8
    assert max(stats[-1] for stats in partition_stats) == (
        num_rows // 3 if keys else num_rows
    )


def test_scan_handles_max_slice_count(spark, monkeypatch):
    monkeypatch.setattr("tillstream.operators.scan.MAX_SLICE_ROWS", 2)
    df = spark.range(2 * MAX_SLICES).withColumn("key", col("id") % 2)
    scanned_df = scan(df, ["key"], ["id"], {"place": running_count()})
    assert scanned_df.filter("place = id div 2 + 1").count() == 2 * MAX_SLICES


def test_slices_are_contiguous_and_balanced(spark):
    df = spark.range(50_000).withColumn("time", expr("id div 20000"))
    sort_columns = ["time", "id"]
    sliced_df = with_slice(
        df,
        "slice",
        sort_columns,
        compute_slice_boundaries(df, sort_columns, 10, 50_000),
    )
    slice_stats = (
        sliced_df.groupBy("slice")
        .agg(F.min("id"), F.max("id"), F.count("*"))
        .orderBy("slice")
        .collect()
    )
    assert [stats.slice for stats in slice_stats] == list(range(10))
    assert all(
        max_id - min_id + 1 == count and 2_500 < count < 10_000
        for _, min_id, max_id, count in slice_stats
    )
