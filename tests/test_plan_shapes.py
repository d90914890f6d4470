"""Tests for the physical plan properties that determine scalability on large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from tillstream.operators import codec
from tillstream.plans import inactivity, lateness, messages, totals, windows
from tillstream.session import overridden
from tillstream.sources.tables import read_messages


@pytest.fixture
def explained(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan.

    Automatic broadcast joins are disabled so that nothing is broadcast just because the test data is small.
    """

    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield explain


@pytest.mark.parametrize(
    ("plan", "columns"),
    [
        (
            windows.window_totals_replay,
            "record_id arrival_ms category amount event_time",
        ),
        (windows.window_totals_rollup, "category amount event_time"),
        (windows.window_volume_scores, "category event_time"),
        (lateness.record_lateness, "record_id watermark window_start lateness"),
        (lateness.lateness_setting_sweep, "record_id arrival_ms amount event_time"),
        (totals.running_totals_backfill, "record_id arrival_ms user_id amount"),
        (inactivity.inactivity_timeout_sweep, "arrival_ms user_id"),
        (inactivity.false_inactivity_alerts, "arrival_ms user_id amount event_time"),
        (messages.approx_hot_keys, "arrival_ms msg_key"),
        (lateness.approx_delay_quantiles, "arrival_ms category event_time"),
    ],
)
def test_plan_prunes_columns_and_avoids_cross_joins_coalesce_and_python_udfs(
    spark, stored_dir, explained, plan, columns
):
    physical_plan = explained(plan(spark, stored_dir))
    read_schemas = ",".join(re.findall(r"ReadSchema: struct<(.*)>", physical_plan))
    assert set(re.findall(r"(\w+):", read_schemas)) == set(columns.split())
    assert not re.search(
        "CartesianProduct|Coalesce|NestedLoopJoin|EvalPython|InPandas|InArrow",
        physical_plan,
    )


def test_window_replay_shuffles_only_partial_aggregates(spark, stored_dir, explained):
    physical_plan = explained(windows.window_totals_replay(spark, stored_dir))
    shuffled_columns = re.findall(r"\) Exchange\nInput .*: \[(.*)\]", physical_plan)
    assert shuffled_columns and not any(
        "record_id#" in columns for columns in shuffled_columns
    )


def test_filters_on_decoded_columns_do_not_reparse_payload(
    spark, stored_dir, explained
):
    records_df = codec.get_valid_records(codec.decode(read_messages(spark, stored_dir)))
    physical_plan = explained(records_df.where("amount > 0 AND user_id IS NOT NULL"))
    assert physical_plan.count("from_json(") == 1
    assert "Exchange" not in physical_plan
