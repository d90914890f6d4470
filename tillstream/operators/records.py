"""Common helpers for record DataFrames."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count


@dataclass(frozen=True)
class ArrivalSpan:
    """A table's minimum and maximum arrival times (both 0 if it is empty) and its row count."""

    first_ms: int
    last_ms: int
    rows: int

    @property
    def middle_ms(self) -> int:
        return (self.first_ms + self.last_ms) // 2


def get_arrival_span(df: DataFrame) -> ArrivalSpan:
    first_ms, last_ms, row_count = df.agg(
        F.min("arrival_ms"), F.max("arrival_ms"), count("*")
    ).first()
    return ArrivalSpan(first_ms or 0, last_ms or 0, row_count)


def filter_known_users(records: DataFrame) -> DataFrame:
    """Return records with a non-null ``user_id``. The empty string is a valid user ID."""
    return records.filter(col("user_id").isNotNull())
