"""Deterministic aggregation of monetary amounts.

Amounts are doubles, and floating-point addition is order-dependent. Summing them as decimals makes totals
independent of partitioning, retries and micro-batch boundaries. Totals are rounded only for output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, when
from pyspark.sql.types import DecimalType

from tillstream.functions.columns import ColumnOrName, as_column

# Two digits below Spark's maximum decimal precision, so that adding two values loses no precision.
MONEY_DECIMAL_TYPE = DecimalType(36, 15)


def to_decimal(amount: ColumnOrName) -> Column:
    return as_column(amount).cast(MONEY_DECIMAL_TYPE)


def exact_sum(amount: ColumnOrName) -> Column:
    """Aggregate amounts or partial sums into an unrounded decimal total, or 0 if there are none."""
    return to_decimal(coalesce(F.sum(to_decimal(amount)), lit(0)))


def round_cents(total: ColumnOrName) -> Column:
    """Round a total to cents as a double. Ties round toward positive infinity, so -0.005 becomes 0.0."""
    value = as_column(total).cast("double")
    # Larger doubles are already integral, and their value in cents could overflow the long that ``floor`` returns.
    return when(F.abs(value) < 2**53, floor(value * 100 + 0.5) / 100.0).otherwise(value)
