"""Split skewed buckets across tasks while preserving every candidate pair."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillstream.operators.joins import broadcast_if_small


def group_into_tiles(
    df: DataFrame, block_rows: int, clique: Column | None = None
) -> GroupedData:
    """Group ``df`` (``bucket``, ``node``) into bounded-size tiles so that every pair of rows in a bucket shares a tile.

    A bucket of up to ``block_rows`` rows is a single tile. A larger bucket is hash-partitioned into blocks of about
    that size, identified by ``block``, with one tile per block pair (``low_block``, ``high_block``), self-pairs included.

    Rows with the same non-null ``clique`` need not be compared. A bucket's largest clique gets dedicated blocks that
    are never paired with each other, so its cost is linear in its size.
    """
    clique = lit(None).cast("int") if clique is None else clique
    clique_sizes_df = df.groupBy("bucket", clique.alias("clique")).count()
    clique_rows = when(col("clique").isNotNull(), col("count")).otherwise(0)
    bucket_stats_df = clique_sizes_df.groupBy("bucket").agg(
        F.sum("count").alias("rows"),
        max_by("clique", clique_rows).alias("largest_clique"),
        ceil(F.max(clique_rows) / block_rows).alias("clique_blocks"),
        greatest(
            ceil((F.sum("count") - F.max(clique_rows)) / block_rows), lit(1)
        ).alias("open_blocks"),
    )
    joined_df = df.join(
        broadcast_if_small(bucket_stats_df.filter(col("rows") > block_rows)),
        "bucket",
        "left",
    )

    regular_blocks = coalesce("open_blocks", lit(1))
    clique_blocks = coalesce("clique_blocks", lit(0))
    in_clique = clique == col("largest_clique")
    node_hash = xxhash64("node")
    block = when(in_clique, regular_blocks + pmod(node_hash, clique_blocks)).otherwise(
        pmod(node_hash, regular_blocks)
    )
    n_partners = when(in_clique, regular_blocks).otherwise(
        regular_blocks + clique_blocks
    )
    partner_block = explode(sequence(lit(0), n_partners - 1))
    replicated_df = joined_df.select(
        *df.columns, block.alias("block"), partner_block.alias("partner")
    )
    tile_keys = {
        "low_block": least("block", "partner"),
        "high_block": greatest("block", "partner"),
    }
    return (
        replicated_df.withColumns(tile_keys)
        .drop("partner")
        .groupBy("bucket", *tile_keys)
    )
