"""Tokenization for language models: one token id per lowercased word, followed by an end-of-text token."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from tillstream.llm import parcels
from tillstream.llm.arrays import (
    rebatch_by_bytes,
    lengths_to_offsets,
    mix_bits,
    segment_positions,
)
from tillstream.llm.words import split_words

# End-of-text token, also used to left-pad n-grams at the start of a text.
BOUNDARY_TOKEN = 0

_SAMPLE_DOCUMENTS = 20_000
_MAX_SHORT_CODES = 1 << 19


def build_frequent_vocabulary(documents: DataFrame) -> np.ndarray:
    """Return the hashes of frequent words, most frequent first.

    A frequent word's token id is its rank; any other word uses 62 bits of its hash. The vocabulary only reduces the
    size of the tokenized corpus, so building it from a sample is sufficient.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            hashes, counts = np.unique(
                split_words(pc.ascii_lower(batch["text"])).hashes(), return_counts=True
            )
            yield pa.record_batch({"word": hashes.view(np.int64), "count": counts})

    sample_df = documents.select("text").sample(
        min(_SAMPLE_DOCUMENTS / max(documents.count(), 1), 1.0), seed=0
    )
    counts_df = (
        sample_df.mapInArrow(count_words, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    frequent_df = (
        counts_df.where("count > 1")
        .orderBy(desc("count"), "word")
        .limit(_MAX_SHORT_CODES)
    )
    return frequent_df.toArrow()["word"].to_numpy().view(np.uint64)


def tokenize(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and encoded ``tokens``. Null and empty texts yield only ``BOUNDARY_TOKEN``."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_index = pd.Index(vocabulary)
        for batch in rebatch_by_bytes(batches, "text"):
            words = split_words(pc.ascii_lower(batch["text"]))
            hashes = words.hashes()
            rank = (vocab_index.get_indexer(hashes) + 1).view(np.uint64)
            token_ids = np.insert(
                np.where(rank > 0, rank, hashes >> 2 | 1 << 62),
                words.counts.cumsum(),
                BOUNDARY_TOKEN,
            )
            output_batch = batch.drop_columns("text").append_column(
                "n_tokens", pa.array(words.counts + 1)
            )
            yield output_batch.append_column(
                "tokens",
                parcels.encode(token_ids, lengths_to_offsets(words.counts + 1)),
            )

    token_cols = {
        "n_tokens": lit(None).cast("long"),
        "tokens": lit(None).cast("binary"),
    }
    input_df = documents.drop(*token_cols)
    return input_df.mapInArrow(
        tokenize_batches, input_df.drop("text").withColumns(token_cols).schema
    )


def ngrams(tokens: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's document index and the n-gram of ``order`` token ids that ends at that token."""
    token_ids, offsets = parcels.decode(tokens)
    doc_idx, position = segment_positions(np.diff(offsets))
    columns = [
        np.where(position >= lag, np.roll(token_ids, lag), BOUNDARY_TOKEN)
        for lag in reversed(range(order))
    ]
    return doc_idx, np.column_stack(columns)


def row_hashes(rows: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(rows), np.uint64)
    for column in rows.T:
        hashes = mix_bits(hashes + column)
    return hashes


def sum_by_key(rows: np.ndarray) -> np.ndarray:
    """Sum the last column, grouping by all the other columns."""
    group_ids, unique_hashes = pd.factorize(row_hashes(rows[:, :-1]))
    representative_idx = np.empty(len(unique_hashes), np.int64)
    representative_idx[group_ids] = np.arange(len(rows))
    aggregated = rows.take(representative_idx, axis=0)
    aggregated[:, -1] = np.bincount(group_ids, rows[:, -1].astype(np.float64))
    return aggregated


class NgramLookup:
    """Lookup table that maps distinct n-grams (rows of token ids) to pairs of floats."""

    def __init__(
        self,
        rows: np.ndarray,
        first: np.ndarray | float = 0.0,
        second: np.ndarray | float = 0.0,
    ):
        self.rows = rows
        self._numbers = np.zeros((2, len(rows) + 1))
        self._numbers[0, :-1], self._numbers[1, :-1] = first, second

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(row_hashes(self.rows))

    def __getstate__(self) -> dict:
        return {"rows": self.rows, "_numbers": self._numbers}

    def find(self, rows: np.ndarray) -> np.ndarray:
        """Return the index of each n-gram, or -1 if it is missing."""
        return self._index.get_indexer(row_hashes(rows))

    def get(self, rows: np.ndarray) -> np.ndarray:
        """Return both values for each n-gram, or zeros if it is missing."""
        return self._numbers.take(self.find(rows), axis=1)
