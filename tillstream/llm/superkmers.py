"""Split texts into super-k-mers, as in genomic k-mer counting (Li et al., VLDB 2013).

A window's *minimiser* is its smallest word n-gram under a pseudo-random ordering. Identical windows always share a
minimiser, and adjacent windows usually do. Each run of such windows is shuffled to the minimiser's bucket as one
*super-k-mer*, so a word is shuffled about three times instead of once per window.

A document sample drives two optimisations, neither of which affects the result. First, n-grams that are common in the
sample rank last, so frequent lines do not skew the buckets; a window with only common n-grams is bucketed separately by
its own hash. Second, the sample is used to train the dictionary that compresses the super-k-mers.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, left, lit

from tillstream.llm.arrays import (
    rebatch_by_bytes,
    lengths_to_offsets,
    run_offsets,
    segment_positions,
    rolling_hashes,
)
from tillstream.llm.frames import document_key, checkpoint_to_scratch
from tillstream.llm.words import Words, split_words

_MINIMISER_WORDS = 5
_COMMON_COUNT = 8
_MAX_COMMON = 1 << 16
_COMMON_SLOTS = 1 << 22
_DICTIONARY_BYTES = 1 << 16
_DICTIONARY_EXCERPT_CHARS = 512
_SUPERKMER_BATCH_SIZE = 1 << 15
_MAX_CACHE_BYTES = 16 << 20


class PackingConfig(NamedTuple):
    """Settings for bucketing and compressing windows. Must be identical across tasks."""

    window_words: int
    minimiser_words: int
    common: np.ndarray
    dictionary: bytes

    def packer(self) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(
            1, zstandard.ZstdCompressionDict(self.dictionary), write_dict_id=False
        )

    def unpack(self, packed: pa.Array) -> Words:
        decompress = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        ).decompress
        texts = pa.array(
            map(decompress, packed.to_numpy(zero_copy_only=False)), pa.large_binary()
        )
        return split_words(texts.view(pa.large_string()))


def plan_packing(
    documents: DataFrame, window_words: int, sample_documents: int
) -> PackingConfig:
    width = min(_MINIMISER_WORDS, window_words)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            hashes, counts = np.unique(
                rolling_hashes(split_words(batch["text"]).hashes(), width),
                return_counts=True,
            )
            yield pa.record_batch({"sequence": hashes.view(np.int64), "count": counts})

    fraction = min(sample_documents / max(documents.count(), 1), 1.0)
    sample_df = checkpoint_to_scratch(
        documents.select("text").dropna().sample(fraction, seed=0)
    )
    grouped_counts = sample_df.mapInArrow(
        count_ngrams, "sequence long, count long"
    ).groupBy("sequence")
    common_df = grouped_counts.agg(F.sum("count").alias("count")).filter(
        col("count") >= _COMMON_COUNT
    )
    hashes = (
        common_df.orderBy(desc("count"))
        .limit(_MAX_COMMON)
        .toArrow()["sequence"]
        .to_numpy()
        .view(np.uint64)
    )
    excerpts = (
        sample_df.select(left("text", lit(_DICTIONARY_EXCERPT_CHARS)).cast("binary"))
        .toArrow()[0]
        .to_pylist()
    )
    return PackingConfig(
        window_words,
        width,
        hashes,
        _train_compression_dictionary([b" ".join(text.split()) for text in excerpts]),
    )


def build_superkmers(documents: DataFrame, config: PackingConfig) -> DataFrame:
    """Return all super-k-mers: ``minimiser``, document ``key``, word range ``start`` to ``end``, and ``packed`` text.

    If a task sees a super-k-mer twice, all its windows are known duplicates. Its text is emitted only once, so other
    super-k-mers can match it, and its occurrences become rows with a null ``packed`` that are partitioned by document.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_common = np.zeros(_COMMON_SLOTS, bool)
        is_common[config.common % _COMMON_SLOTS] = True
        duplicate_cache: set[bytes] = set()
        for batch in rebatch_by_bytes(batches, "text"):
            if sum(map(len, duplicate_cache)) > _MAX_CACHE_BYTES:
                duplicate_cache.clear()
            yield from _split_into_superkmers(batch, config, is_common, duplicate_cache)

    schema = "minimiser long, key struct<id_hash: long, text_hash: long>, start int, end int, packed binary"
    return documents.select(document_key().alias("key"), "text").mapInArrow(
        split_batches, schema
    )


def merge_spans(
    text_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text. Input must be sorted by text index, start and end."""
    is_new_span = np.ones(len(text_idx), bool)
    is_new_span[1:] = (text_idx[1:] != text_idx[:-1]) | (start[1:] > end[:-1])
    return text_idx[is_new_span], start[is_new_span], end[np.roll(is_new_span, -1)]


def _train_compression_dictionary(excerpts: list[bytes]) -> bytes:
    """Train a Zstandard dictionary. Return empty bytes if there is too little training data."""
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, excerpts, k=64, d=6, level=1
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_minimiser_runs(
    words: Words, config: PackingConfig, is_common: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the minimiser, document index, start word and end word of each run of windows that share a minimiser."""
    word_hashes = words.hashes()
    ngram_hashes = rolling_hashes(word_hashes, config.minimiser_words)
    # Bit layout, most significant first: common n-gram flag, 31 hash bits, then the position as a tie-breaker.
    rank = (
        is_common[ngram_hashes & (_COMMON_SLOTS - 1)].astype(np.uint64) << 63
        | ngram_hashes >> 33 << 32
    )
    rank |= np.arange(len(rank), dtype=np.uint64)

    doc_idx, position = segment_positions(
        np.maximum(words.counts - config.window_words + 1, 0)
    )
    first_word = lengths_to_offsets(words.counts)[doc_idx] + position
    min_rank = _sliding_minimum(rank, config.window_words - config.minimiser_words + 1)[
        first_word
    ].view(np.int64)
    is_all_common = min_rank < 0
    run_bounds = run_offsets(np.where(is_all_common, ~first_word, min_rank))
    first, last = run_bounds[:-1], run_bounds[1:] - 1
    window_hashes = rolling_hashes(word_hashes, config.window_words)[first_word[first]]
    minimiser = np.where(
        is_all_common[first], window_hashes, ngram_hashes[min_rank[first] & 0xFFFFFFFF]
    ).view(np.int64)
    position = position.astype(np.int32)
    return (
        minimiser,
        doc_idx[first],
        position[first],
        position[last] + config.window_words,
    )


def _split_into_superkmers(
    batch: pa.RecordBatch,
    config: PackingConfig,
    is_common: np.ndarray,
    duplicate_cache: set[bytes],
):
    words = split_words(batch["text"])
    if words.counts.max() < config.window_words:
        return
    buffer, byte_offsets = words.spaced()
    doc_offsets = lengths_to_offsets(words.counts)
    compress = config.packer().compress
    partition_keys = (
        batch["key"].field("id_hash").to_numpy()
        ^ batch["key"].field("text_hash").to_numpy()
    )

    def build_batch(
        minimiser: np.ndarray,
        doc_idx: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
        packed: list,
    ):
        columns = (
            minimiser,
            batch["key"].take(doc_idx),
            start,
            end,
            pa.array(packed, pa.binary()),
        )
        return pa.record_batch(
            list(columns), ["minimiser", "key", "start", "end", "packed"]
        )

    runs = _find_minimiser_runs(words, config, is_common)
    for offset in range(0, len(runs[0]), _SUPERKMER_BATCH_SIZE):
        minimiser, doc_idx, start, end = (
            column[offset : offset + _SUPERKMER_BATCH_SIZE] for column in runs
        )
        bounds = zip(
            byte_offsets[doc_offsets[doc_idx] + start].tolist(),
            (byte_offsets[doc_offsets[doc_idx] + end] - 1).tolist(),
        )
        texts = [buffer[a:b] for a, b in bounds]
        uncached_texts = {
            text: index
            for index, text in enumerate(texts)
            if text not in duplicate_cache
        }
        emit_idx = np.fromiter(uncached_texts.values(), np.int64, len(uncached_texts))
        yield build_batch(
            minimiser[emit_idx],
            doc_idx[emit_idx],
            start[emit_idx],
            end[emit_idx],
            list(map(compress, uncached_texts)),
        )

        duplicate_cache.update(
            text for text, count in Counter(texts).items() if count > 1
        )
        is_duplicate = np.fromiter(
            map(duplicate_cache.__contains__, texts), bool, len(texts)
        )
        doc_idx, start, end = merge_spans(
            doc_idx[is_duplicate], start[is_duplicate], end[is_duplicate]
        )
        yield build_batch(
            partition_keys[doc_idx], doc_idx, start, end, [None] * len(doc_idx)
        )
