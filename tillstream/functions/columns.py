"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def named_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with one field per keyword argument."""
    return F.struct(*(as_column(value).alias(name) for name, value in fields.items()))


def explode_structs(*structs: Column) -> Column:
    """Explode each input row into one row per struct; the struct fields become columns."""
    return inline(array(*structs))


def with_pushdown_barrier(struct: Column) -> Column:
    """Expand a struct into columns that are evaluated only once.

    Predicate pushdown inlines a column's expression into every pushed filter. The optimizer cannot push filters
    on generator output, so this passes the fields through a single-row generator.
    """
    return explode_structs(struct)
