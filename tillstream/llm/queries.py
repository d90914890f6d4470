"""Report queries that run each corpus operator with its production settings on the tables in a data directory."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    format_string,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from tillstream.llm import (
    decontamination,
    embeddings,
    extraction,
    katz,
    mixing,
    quality,
    scoring,
    simhash,
    substrings,
    urls,
    warc,
)
from tillstream.llm.frames import checkpoint_to_scratch
from tillstream.storage import resolve_work_folder

MIN_QUALITY = 0.7
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
URL_RULES = (
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)

_QUALITY_FOLDS = 4
_LANGUAGE_MODEL_FOLDS = 7
_HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that defines the expected result of the report ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels, excluding the held-out fold (one of four)."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(_QUALITY_FOLDS))
    return labels.select("doc_id", col("quality").alias("label"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out fold's labels."""
    documents = read_table(spark, data_dir, "documents")
    scored_df = quality.score(
        documents, quality.train(documents, training_labels(spark, data_dir))
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out(_QUALITY_FOLDS).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, the number removed in duplicate 35-word windows, and a digest of the rest."""
    deduplicated_df = substrings.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's link count at cosine similarity >= 0.9, its connected component, and whether it is kept."""
    components_df = embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )
    return components_df.select("vec_id", "n_links", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the weighted mix, with its source's size and target."""
    documents = read_table(spark, data_dir, "documents")
    sized_df = checkpoint_to_scratch(
        mixing.with_size_and_draw(documents).select("doc_id", "source", "size", "draw")
    )
    plan = mixing.plan_mix(
        sized_df, mixing.cyclic_weights(sized_df, SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS
    )
    return mixing.allocate_copies(sized_df, plan).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def archive_read_back(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and report each record's metadata."""
    folder = resolve_work_folder(spark, output)
    warc.write_archives(read_table(spark, data_dir, "pages"), folder.path)
    records = warc.read_archives(spark, folder.path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in a window shared with a benchmark item, and which items match."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.flag_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and its connected component at Hamming distance <= 3."""
    components_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return components_df.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def main_texts(pages: DataFrame, labelled_pages: DataFrame) -> DataFrame:
    """Extract each page's main content with a model trained on ``labelled_pages``."""
    extracted_df = extraction.extract(pages, extraction.train(labelled_pages))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def url_verdicts(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to a model trained on ``labelled_urls``."""
    classified_df = urls.classify(
        pages.select("page_id", "url"), urls.train(labelled_urls), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log10 probability under a Katz model and a unigram baseline, trained on six of seven folds."""
    documents = read_table(spark, data_dir, "documents")
    documents = documents.select(
        "doc_id", _is_held_out(_LANGUAGE_MODEL_FOLDS).alias("held_out"), "text"
    )
    model = katz.train(documents.filter(~col("held_out")))
    scored_df = scoring.score(documents, model).withColumn(
        "train_tokens", lit(model.tokens).cast("long")
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def _is_held_out(num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the held-out fold. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(_HELD_OUT_FOLD)
