"""Plans for analyzing late transactions and watermark behavior, and for tuning lateness settings."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.lines import format_line
from tillstream.operators import codec, estimates, tuning, watermark_reports
from tillstream.operators.records import get_arrival_span
from tillstream.operators.watermarks import (
    TOO_LATE,
    has_lateness,
    window_end,
    with_lateness,
    with_watermark,
)
from tillstream.rules import DEFAULT_WINDOWS
from tillstream.sinks.tables import save_table
from tillstream.sources.tables import read_messages, read_records
from tillstream.storage import resolve_work_folder


def record_lateness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each record's window, watermark and lateness to ``classes``, and too-late records to ``too_late``."""
    records = read_records(spark, data_dir)
    folder = resolve_work_folder(spark, output)
    watermarked = save_table(with_watermark(records), folder, "classes")
    save_table(
        watermarked.filter(has_lateness(TOO_LATE)).select(*records.columns),
        folder,
        "too_late",
    )
    return watermarked.select(
        "record_id",
        "watermark",
        "window_start",
        window_end(DEFAULT_WINDOWS),
        "lateness",
    )


def late_records_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, in one batch, the full records that the late-data job classifies as too late, with their log lines."""
    records = read_records(spark, data_dir)
    too_late = with_lateness(records).filter(has_lateness(TOO_LATE))
    return too_late.select(*records.columns, format_line("late").alias("line"))


def lateness_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize on-time, allowed-late and too-late record counts and amounts per category."""
    return watermark_reports.summarize_lateness(read_records(spark, data_dir))


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the watermark with arrival time at 10-second intervals to show where event time stalls or jumps."""
    return watermark_reports.progress(read_records(spark, data_dir))


def partition_watermark_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic partition that would stall a per-partition watermark, and its lag, at 10-second intervals."""
    return watermark_reports.find_partition_stalls(
        codec.get_valid_records(codec.decode(read_messages(spark, data_dir)))
    )


def window_close_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latency from each window's end to its close, and the record that closed it."""
    return watermark_reports.compute_close_latency(read_records(spark, data_dir))


def fast_clock_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find future-dated records that made other records too late, and measure the resulting loss."""
    return watermark_reports.measure_clock_skew_impact(read_records(spark, data_dir))


def lateness_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records and amounts dropped under 21 combinations of watermark delay and allowed lateness."""
    return tuning.sweep_lateness(read_records(spark, data_dir))


def learned_watermark_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-category delay that keeps 95% of the first half of the history on time, and test it on the second."""
    records = read_records(spark, data_dir)
    return tuning.learn_delays(records, get_arrival_span(records).middle_ms)


def delay_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster transaction arrival delays into four tiers."""
    return tuning.cluster_delays(read_records(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per category, from the median to the upper tail."""
    return estimates.estimate_delay_quantiles(read_records(spark, data_dir))
