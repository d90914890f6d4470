"""DataFrame helpers shared by the corpus operators."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    split,
    transform,
    when,
    xxhash64,
)

from tillstream.session import overridden
from tillstream.storage import materialize


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` also changes non-ASCII letters, so it is applied only to ASCII runs."""
    runs = regexp_extract_all(text, lit(r"\p{ASCII}+|\P{ASCII}+"), 0)
    lowered = transform(
        runs, lambda run: when(F.ascii(run) < 128, lower(run)).otherwise(run)
    )
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        array_join(lowered, "")
    )


def split_words(text: Column, separators: str) -> Column:
    """Split ``text`` on the ASCII characters in ``separators``, dropping empty tokens. Null text returns null.

    The regex lists each separator explicitly: the JVM then uses a lookup table, which is much faster than range checks.
    """
    escaped_separators = "".join(rf"\x{ord(character):02x}" for character in separators)
    return array_remove(split(text, f"[{escaped_separators}]"), "")


def word_count(text: Column, separators: str) -> Column:
    """Count the words produced by ``split_words``, returning 0 for null text."""
    return coalesce(array_size(split_words(text, separators)), lit(0)).cast("long")


def document_key() -> Column:
    """Build a join key that tolerates null or duplicate ids. Only rows with the same id and text share a key."""
    return F.struct(
        xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns of the same name."""
    struct_name = unique_column_name(df, "fields")
    with_struct = df.withColumn(struct_name, struct)
    fields = with_struct.schema[struct_name].dataType.names
    return with_struct.withColumns(
        {field: col(struct_name)[field] for field in fields}
    ).drop(struct_name)


def left_join_results(df: DataFrame, join_key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results`` onto ``df``, matching ``join_key`` to its ``key`` column. Unmatched rows get nulls."""
    key_name = unique_column_name(df, "join_key")
    struct_name = unique_column_name(df, "found")
    value_columns = [name for name in results.columns if name != "key"]
    packed = results.select(
        col("key").alias(key_name), F.struct(*value_columns).alias(struct_name)
    )
    joined = df.withColumn(key_name, join_key).join(packed, key_name, "left")
    return with_struct_fields(joined, col(struct_name)).drop(key_name, struct_name)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which shuffle files are deleted when a query ends, rather than at garbage collection."""
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def checkpoint_to_scratch(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared scratch storage and delete its upstream shuffle files."""
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df.select("*"))


def hash_sample(df: DataFrame, max_rows: int, *columns: str) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by the hash of ``columns``."""
    return df.orderBy(xxhash64(*columns)).limit(max_rows)
