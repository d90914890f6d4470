"""Classify document quality from whole-text statistics, using an additive model with pairwise interactions.

Scores depend only on the text. Scoring is a single pass with no shuffle, and the model has a few thousand parameters.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from tillstream.llm import additive, trees
from tillstream.llm.additive import AdditiveModel
from tillstream.llm.arrays import (
    slice_by_bytes,
    raw_bytes,
    segment_positions,
    rolling_hashes,
)
from tillstream.llm.frames import hash_sample
from tillstream.llm.words import split_words

# Any byte outside these classes counts as a symbol.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "full_stop": b".",
    "exclamation": b"!?",
    "punctuation": b",;:'\"()-",
    "non_ascii": bytes(range(128, 256)),
}
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20

FEATURES = (
    *(f"{byte_class}_share" for byte_class in (*_BYTE_CLASSES, "symbol")),
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "words_per_line",
    "distinct_line_share",
)


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    num_cycles: int = 40,
    num_interactions: int = 6,
) -> AdditiveModel:
    """Fit a model on a hash sample of at most ``max_examples`` rows of ``labels`` (``doc_id``, ``label`` 0 or 1).

    Null labels, null ids and labels with no matching document are ignored. Multiple labels for one id are averaged.
    With no training examples, the model scores every document 0.5.
    """
    valid_labels = labels.filter(col("label").isNotNull()).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    targets = valid_labels.groupBy("doc_id").agg(
        avg(col("label").cast("double")).alias("label")
    )
    sampled_labels = broadcast(hash_sample(targets, max_examples, "doc_id"))
    training_df = documents.select("doc_id", "text").join(sampled_labels, "doc_id")

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_features(texts).T), pa.list_(pa.float64()))

    features_df = training_df.select(
        "doc_id", "label", extract_features("text").alias("features")
    )
    examples = features_df.orderBy("doc_id").limit(max_examples).toArrow()
    features = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, len(FEATURES)).T
    )
    return additive.fit(
        np.ascontiguousarray(features),
        examples["label"].to_numpy(),
        num_cycles,
        num_interactions,
    )


def score(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability of label 1. Null text is treated as empty; identical texts get the same score."""

    @arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.array(trees.probability(model.log_odds(text_features(texts))))

    return documents.withColumn("score", predict_quality("text"))


def text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per entry in ``FEATURES`` and one column per text."""
    chunks = (texts[chunk_slice].fill_null("") for chunk_slice in slice_by_bytes(texts))
    chunk_features = [
        np.vstack([_byte_shares(chunk), _word_features(chunk)]) for chunk in chunks
    ]
    return np.hstack([np.empty((len(FEATURES), 0)), *chunk_features])


def _byte_shares(texts: pa.Array) -> np.ndarray:
    num_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.full(256, num_classes - 1, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    data, offsets = raw_bytes(texts)
    sizes = np.diff(offsets)
    bin_indices = np.repeat(np.arange(len(texts)) * num_classes, sizes)
    bin_indices += byte_to_class[data]
    return np.bincount(bin_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    ).T / np.maximum(sizes, 1)


def _word_features(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    text_indices, positions = segment_positions(words.counts)
    word_ids = words.numbers()
    lengths = pc.binary_length(words.values).to_numpy()
    total_words = np.maximum(words.counts, 1)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)) / total_words

    distinct_words, top_word_counts = _distinct_and_max_counts(
        text_indices, word_ids, len(texts)
    )
    is_within_text = positions[2:] >= 2
    trigram_hashes = rolling_hashes(word_ids.astype(np.uint64), 3)[is_within_text] >> 32
    distinct_trigrams, _ = _distinct_and_max_counts(
        text_indices[2:][is_within_text], trigram_hashes, len(texts)
    )
    lines = pc.split_pattern(texts, "\n")
    line_counts = pc.list_value_length(lines).to_numpy()
    line_ids = lines.values.dictionary_encode().indices.to_numpy()
    distinct_lines, _ = _distinct_and_max_counts(
        segment_positions(line_counts)[0], line_ids, len(texts)
    )
    return [
        words.counts,
        mean_per_text(lengths),
        mean_per_text(lengths <= _SHORT_WORD_BYTES),
        mean_per_text(lengths >= _LONG_WORD_BYTES),
        distinct_words / total_words,
        top_word_counts / total_words,
        mean_per_text((word_ids == np.roll(word_ids, 1)) & (positions > 0)),
        (np.maximum(words.counts - 2, 0) - distinct_trigrams) / total_words,
        words.counts / line_counts,
        distinct_lines / line_counts,
    ]


def _distinct_and_max_counts(
    text_indices: np.ndarray, items: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct 32-bit items and the count of its most frequent item."""
    pairs, counts = np.unique(
        (text_indices << 32) | items.astype(np.int64), return_counts=True
    )
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, pairs >> 32, counts)
    return np.bincount(pairs >> 32, minlength=num_texts), max_counts
