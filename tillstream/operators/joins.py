"""Size-aware broadcast join hints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from tillstream.storage import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join and add a broadcast hint if its measured size is within the limit.

    Larger inputs fall back to a shuffle join, where adaptive query execution handles key skew on the other side.
    """
    materialized = materialize(df)
    size_bytes = (
        materialized.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    return (
        broadcast(materialized) if size_bytes <= MAX_BROADCAST_BYTES else materialized
    )
