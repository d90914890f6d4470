"""Corpus preparation pipeline: quality filtering, near-dedup, substring dedup, decontamination and source mixing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the data
directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Extra columns pass through every stage,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tillstream.llm import (
    decontamination,
    mixing,
    quality,
    queries,
    simhash,
    substrings,
)
from tillstream.llm.frames import eager_shuffle_cleanup
from tillstream.storage import resolve_work_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents. Null text is scored as empty.

    The classifier is trained on the stored tables, so a document's score does not depend on the rest of ``docs``. With
    no labels, every document scores 0.5 and is dropped.
    """
    model = quality.train(
        queries.read_table(spark, sf_dir, "documents"),
        queries.training_labels(spark, sf_dir),
    )
    return (
        quality.score(_with_original_row(docs), model)
        .filter(col("score") >= queries.MIN_QUALITY)
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest id. Null and empty texts form a single cluster."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings and update ``n_chars``.

    Documents that lose all their words are dropped; documents that were already empty are kept.
    """
    deduped_df = substrings.remove_duplicate_substrings(
        _with_original_row(docs)
    ).filter("n_removed = 0 OR n_removed < n_words")
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars")),
        )
    return deduped_df.select(row.alias("row")).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word n-gram with a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document, with its ``size`` and ``epoch``. Null is a separate source."""
    weights = mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix_corpus(docs, weights, queries.MIX_SHARE, queries.MAX_EPOCHS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to ``output_dir`` or the shared scratch space."""
    folder = resolve_work_folder(spark, output_dir)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with eager_shuffle_cleanup(spark):
            result.write.parquet((folder / name).path)
        docs = spark.read.schema(result.schema).parquet((folder / name).path)
    return docs


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator's input columns and nest the original row in a struct to avoid column name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
