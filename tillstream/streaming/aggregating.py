"""Base class and helpers for jobs that use a built-in streaming aggregation backed by Spark's state store."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, zeroifnull

from tillstream.streaming.job import StreamJob
from tillstream.streaming.microbatch import DetachedBatch
from tillstream.streaming.savepoints import Savepoint


def _with_reusable_shuffle(df: DataFrame) -> DataFrame:
    """Add a shuffle that multiple branches of the plan can reuse, so ``df`` is computed only once.

    Spark reuses an exchange only if it is identical in every branch. Packing the columns into an array prevents
    per-branch column pruning and predicate pushdown.
    """
    packed_df = df.select("record_id", array(struct("*")).alias("row"))
    return packed_df.repartition("record_id").select(inline("row"))


def count_with_saved() -> Column:
    """Count a group's new rows and add its savepoint count, if any. Expects the output of ``with_saved``."""
    return (
        zeroifnull(F.max("saved_count")) + count_if(col("saved_count").isNull())
    ).alias("txn_count")


class AggregatingJob(StreamJob):
    """A job whose micro-batches contain both the input rows and the aggregation output."""

    batch_type = DetachedBatch

    @abstractmethod
    def aggregate(self, df: DataFrame) -> DataFrame:
        """Build the streaming aggregation. Rejected rows have a non-null ``reason`` and a null ``user_id``."""

    def plan(self, df: DataFrame) -> DataFrame:
        if self.decodes:
            df = _with_reusable_shuffle(df)
        agg_df = self.aggregate(df)
        self.emitted_columns = agg_df.columns
        missing_columns = {
            f.name: lit(None).cast(f.dataType)
            for f in df.schema
            if f.name not in agg_df.columns
        }
        emitted_df = agg_df.withColumns(missing_columns | {"is_emitted": lit(True)})
        return super().plan(df).unionByName(emitted_df, allowMissingColumns=True)

    def backfill(self, archive: DataFrame) -> Savepoint:
        raise ValueError(
            f"job {self.name!r} keeps its state in the state store, which only a stream can fill"
        )

    def with_saved(self, df: DataFrame, name: str) -> DataFrame:
        """Union ``df`` with a one-time read of a savepoint table, if any, renaming ``txn_count`` to ``saved_count``."""
        schema = self.state_schemas[name]
        df = df.withColumns(
            {
                f.name: lit(None).cast(f.dataType)
                for f in schema
                if f.name not in df.columns
            }
        )
        if (savepoint_df := self.checkpoint.origin_stream(name, schema)) is not None:
            df = df.unionByName(savepoint_df, allowMissingColumns=True)
        return df.withColumnRenamed("txn_count", "saved_count")
