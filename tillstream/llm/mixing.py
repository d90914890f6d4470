"""Mix sources to target weights by hash-threshold sampling, using only DataFrame functions.

Each document gets a deterministic pseudo-random value, ``draw``. A source is included for as many full epochs as its
target allows, and the remainder is filled with documents whose draw is below a threshold. The threshold is found with
nested histograms: word counts are summed by source and by the leading bits of the draw, and only the bucket that
exhausts the budget is subdivided. Documents are never sorted or shuffled, and the sample for a smaller budget is a
subset of the sample for a larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillstream.llm.frames import left_join_results, checkpoint_to_scratch
from tillstream.llm.words import WORD_PATTERN
from tillstream.operators.joins import broadcast_if_small

# Four histogram levels of 1,024 buckets can distinguish up to about 10^11 documents per source.
_LEVELS, _LEVEL_BITS = 4, 10


def with_size_and_draw(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``size`` (word count, 0 for null text) and ``draw`` (sampling hash).

    Rows with the same id and text get the same draw, so they are sampled together.
    """
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    draw = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _LEVELS * _LEVEL_BITS
    )
    return documents.withColumns({"size": size, "draw": draw})


def cyclic_weights(documents: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weight_cycle`` round-robin, in code point order with nulls last."""
    rank = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    weight = get(
        array(*(lit(float(value)) for value in weight_cycle)), rank % len(weight_cycle)
    )
    return documents.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    sized_df: DataFrame, weights: DataFrame, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Return one row per source with ``source_size``, ``target``, full ``epochs`` and the partial-epoch ``threshold``.

    A budget of ``budget_ratio`` times the total word count is split by ``weights`` (``source``, ``weight``). Each
    target is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight. Null is treated
    as a regular source, and a source without a positive weight gets no budget. A source's sampled word count is within
    half a document of its target.

    ``sized_df`` is scanned once per histogram level, so it should be materialized without its text column.
    """
    doc_sizes_df = sized_df.select(_null_safe_source_key().alias("key"), "size", "draw")
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remaining_budget = col("target") - epochs * col("source_size")
    initial_columns = {
        "epochs": epochs,
        "budget": remaining_budget,
        "prefix": lit(0).cast("long"),
    }
    plan = _compute_targets(
        doc_sizes_df, weights, budget_ratio, max_epochs
    ).withColumns(initial_columns)
    for level in reversed(range(_LEVELS)):
        plan = _refine_thresholds(
            broadcast_if_small(plan), doc_sizes_df, level * _LEVEL_BITS
        )
    include_boundary = (2 * col("budget") > col("boundary_size")).cast("long")
    threshold = coalesce(col("prefix") + include_boundary, lit(0))
    return plan.select(
        "key.source", "source_size", "target", "epochs", threshold.alias("threshold")
    )


def allocate_copies(sized_df: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns, ``copies`` (times the document is sampled) and ``taken`` (total words in those copies)."""
    keyed_plan = broadcast_if_small(
        plan.withColumn("key", _null_safe_source_key()).drop("source")
    )
    copies = coalesce(
        col("epochs") + (col("draw") < col("threshold")).cast("long"), lit(0)
    )
    return left_join_results(sized_df, _null_safe_source_key(), keyed_plan).withColumns(
        {"copies": copies, "taken": copies * col("size")}
    )


def mix_corpus(
    documents: DataFrame,
    weights: DataFrame,
    budget_ratio: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus with one row per sampled copy of a document, adding ``size`` and a 1-based ``epoch``."""
    sized_df = with_size_and_draw(
        documents.select("doc_id", "text", "source", struct("*").alias("row")), seed
    )
    plan = plan_mix(
        checkpoint_to_scratch(sized_df.select("source", "size", "draw")),
        weights,
        budget_ratio,
        max_epochs,
    )
    sampled_df = (
        allocate_copies(sized_df, plan)
        .filter("copies > 0")
        .withColumn("epoch", explode(sequence(lit(1), "copies")))
    )
    row = col("row").withField("size", col("size")).withField("epoch", col("epoch"))
    return sampled_df.select(row.alias("row")).select("row.*")


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct("source")


def _compute_targets(
    doc_sizes_df: DataFrame, weights: DataFrame, budget_ratio: float, max_epochs: float
) -> DataFrame:
    """Compute target word counts with the water-filling algorithm, on one row per source.

    Sources saturate in order of capacity per unit weight. Each source gives a candidate water level (words per unit
    weight) by assuming all earlier sources are saturated and the rest share the remaining budget. The true level is
    the maximum of these candidates.
    """
    keyed_weights = weights.groupBy(_null_safe_source_key().alias("key")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = (
        doc_sizes_df.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(keyed_weights, "key", "left")
    )
    weight = greatest("weight", lit(0.0))
    capacity = when(weight > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    saturation_window = Window.orderBy(try_divide(capacity, weight), "key")
    global_window = Window.partitionBy()
    saturated_size = coalesce(
        F.sum(capacity).over(
            saturation_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lit(0.0),
    )
    remaining_weight = F.sum(weight).over(global_window) + weight
    remaining_weight -= F.sum(weight).over(
        saturation_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    water_level = try_divide(
        F.sum("source_size").over(global_window) * float(budget_ratio) - saturated_size,
        remaining_weight,
    )
    target = least(capacity, weight * F.max("level").over(global_window))
    return sources.withColumn("level", water_level).select(
        "key", "source_size", target.alias("target")
    )


def _refine_thresholds(
    plan: DataFrame, doc_sizes_df: DataFrame, low_bits: int
) -> DataFrame:
    """Subdivide each source's boundary bucket and select the sub-bucket that exhausts the remaining budget."""
    boundary_df = doc_sizes_df.join(plan, "key").filter(
        shiftright("draw", low_bits + _LEVEL_BITS) == col("prefix")
    )
    buckets = boundary_df.groupBy(
        "key", "budget", shiftright("draw", low_bits).alias("prefix")
    )
    histogram_df = buckets.agg(F.sum("size").alias("boundary_size"))
    preceding_size = F.sum("boundary_size").over(
        Window.partitionBy("key").orderBy("prefix")
    ) - col("boundary_size")
    refined_df = histogram_df.withColumn(
        "budget", col("budget") - preceding_size
    ).filter("budget >= 0 AND budget < boundary_size")
    return plan.select("key", "source_size", "target", "epochs").join(
        refined_df, "key", "left"
    )
