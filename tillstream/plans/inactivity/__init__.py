"""Plans for user inactivity monitoring, monitor state and historical alert analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.functions.lines import format_line
from tillstream.operators import alert_risk, inactivity
from tillstream.operators.records import get_arrival_span
from tillstream.plans.replaying import run_replay, restarted, resumed
from tillstream.rules import INACTIVITY_TIMEOUT_MS
from tillstream.sinks.batches import BATCH_ID
from tillstream.sinks.tables import save_table
from tillstream.sources.tables import (
    read_records,
    get_messages_topic,
    get_records_topic,
)
from tillstream.sources.topics import LaggingTable
from tillstream.storage import resolve_work_folder


def user_sessions_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize all records in one batch to backfill the sessions table for the period before its stream started."""
    return inactivity.sessionize(read_records(spark, data_dir))


def inactivity_timeout_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare six timeouts by alert count and by how many alerts are unnecessary because the user soon returns."""
    return inactivity.sweep_timeouts(read_records(spark, data_dir))


def active_users_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users with a pending inactivity deadline and newly raised alerts at 10-second intervals."""
    return inactivity.build_active_timeline(read_records(spark, data_dir))


def false_inactivity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find false positives, where the user was active but the transaction arrived after the alert."""
    return inactivity.find_false_alerts(read_records(spark, data_dir))


def learned_alert_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the alert risk model on the first half of the history, save it as ``model``, and score the second.

    Records within one timeout of the end of their split are excluded because their labels are not yet known.
    """
    records = read_records(spark, data_dir)
    span = get_arrival_span(records)
    arrival = col("arrival_ms")
    train_examples = alert_risk.build_labeled_examples(
        records.filter(arrival <= span.middle_ms)
    )
    trained_model = alert_risk.train(
        train_examples.filter(arrival <= span.middle_ms - INACTIVITY_TIMEOUT_MS)
    )
    model = save_table(trained_model, resolve_work_folder(spark, output), "model")
    is_holdout = arrival.between(
        span.middle_ms + 1, span.last_ms - INACTIVITY_TIMEOUT_MS
    )
    holdout_examples = alert_risk.build_labeled_examples(records).filter(is_holdout)
    return alert_risk.score(holdout_examples, model).select(
        "record_id", "user_id", "alerted", "risk"
    )
