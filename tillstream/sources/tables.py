"""Readers for the source tables. Each is a file or directory named ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstream import schemas
from tillstream.sources.topics import TableTopic


def get_messages_topic(spark: SparkSession, data_dir: str) -> TableTopic:
    """Return a topic backed by the raw message archive."""
    return TableTopic(spark, f"{data_dir}/txn_messages.parquet", schemas.MESSAGES)


def get_records_topic(spark: SparkSession, data_dir: str) -> TableTopic:
    """Return a topic backed by the typed transaction history."""
    return TableTopic(spark, f"{data_dir}/txn_records.parquet", schemas.RECORDS)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_messages_topic(spark, data_dir).read()


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_records_topic(spark, data_dir).read()


def read_saved_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.SAVED_TOTALS).parquet(
        f"{data_dir}/saved_totals.parquet"
    )


def read_saved_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.SAVED_OFFSETS).parquet(
        f"{data_dir}/saved_offsets.parquet"
    )


def read_sink_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.SINK_LINES).parquet(
        f"{data_dir}/sink_lines.parquet"
    )
