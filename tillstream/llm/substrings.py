"""Exact substring deduplication: remove passages that occur more than once in a corpus.

Texts are split into super-k-mers so that identical windows land in the same bucket. Within a bucket, windows are sorted
and counted by their actual words, so window hash collisions cannot affect the result.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    shiftleft,
    sort_array,
)

from tillstream.llm.arrays import (
    lengths_to_offsets,
    run_offsets,
    mix_bits,
    segment_positions,
    rolling_hashes,
)
from tillstream.llm.frames import (
    left_join_results,
    document_key,
    checkpoint_to_scratch,
    with_struct_fields,
)
from tillstream.llm.superkmers import (
    PackingConfig,
    merge_spans,
    build_superkmers,
    plan_packing,
)

_WORD_AND_SPACE = re.compile(rb"\S+\s*")
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})


def remove_duplicate_substrings(
    documents: DataFrame,
    window_words: int = 35,
    sample_documents: int = 2048,
    max_bucket_pieces: int = 10_000,
) -> DataFrame:
    """Remove from ``text`` every word covered by a window of ``window_words`` words that occurs more than once.

    Duplicates are detected on the original input, and all occurrences are removed, even within a single document. Each
    word is removed with its trailing whitespace. Texts without duplicates, including nulls, are unchanged. Adds
    ``n_words`` (before removal), ``n_removed`` and ``removed`` (the zero-based ``start`` and exclusive ``end`` word
    index of each span). Repeated rows count as duplicates regardless of id. Texts shorter than a window are unchanged.

    ``sample_documents`` and ``max_bucket_pieces`` bound memory and do not change the result.
    """

    @arrow_udf(
        "text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"
    )
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.large_binary()), spans.to_numpy(zero_copy_only=False))
        cleaned, n_words, n_removed, removed = zip(
            *(_remove_spans(text.as_py(), doc_spans) for text, doc_spans in rows)
        )
        cleaned = pa.array(cleaned, pa.binary()).view(pa.string())
        columns = (
            cleaned,
            pa.array(n_words),
            pa.array(n_removed),
            pa.array(removed, pa.list_(_SPAN_TYPE)),
        )
        return pa.StructArray.from_arrays(
            columns, ["text", "n_words", "n_removed", "removed"]
        )

    spans_df = find_duplicate_spans(
        documents, window_words, sample_documents, max_bucket_pieces
    )
    encoded_span = shiftleft(col("start").cast("long"), 32) + col("end")
    doc_spans_df = spans_df.groupBy("key").agg(
        sort_array(collect_set(encoded_span)).alias("removed")
    )
    return with_struct_fields(
        left_join_results(documents, document_key(), doc_spans_df),
        remove_spans_udf("text", "removed"),
    )


def find_duplicate_spans(
    documents: DataFrame,
    window_words: int,
    sample_documents: int,
    max_bucket_pieces: int,
) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` for each span of duplicate windows. Spans may overlap.

    A bucket with more than ``max_bucket_pieces`` super-k-mers is counted in chunks. Each chunk emits its distinct
    windows in ``open_window``, and a second pass counts those across chunks.
    """
    config = plan_packing(documents, window_words, sample_documents)

    def count_bucket_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, is_partial in _rebatch_by_bucket(batches, max_bucket_pieces):
            yield from _count_windows(batch, is_partial, config)

    buckets_df = (
        build_superkmers(documents, config)
        .repartition("minimiser")
        .sortWithinPartitions("minimiser")
    )
    schema = "key struct<id_hash: long, text_hash: long>, start int, end int, open_window binary"
    spans_df = checkpoint_to_scratch(
        buckets_df.mapInArrow(count_bucket_windows, schema)
    )
    is_unresolved = col("open_window").isNotNull()
    cross_chunk_df = spans_df.filter(is_unresolved).withColumn(
        "parts", count("*").over(Window.partitionBy("open_window"))
    )
    return (
        spans_df.filter(~is_unresolved)
        .unionByName(cross_chunk_df.filter("parts > 1").drop("parts"))
        .drop("open_window")
    )


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch], max_bucket_rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to bucket boundaries. Yield each with a mask of the rows whose bucket had to be split."""
    pending, split_buckets = [], []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        minimisers = rows["minimiser"].to_numpy()
        end = int(np.searchsorted(minimisers, minimisers[-1]))
        if len(rows) - end > max_bucket_rows:
            split_buckets = [*split_buckets[-1:], minimisers[-1]]
            end = len(rows)
        yield rows[:end], np.isin(minimisers[:end], split_buckets)
        pending = [rows[end:]]
    for rows in pending:
        yield rows, np.isin(rows["minimiser"].to_numpy(), split_buckets)


def _duplicate_mask(sorted_values: np.ndarray) -> np.ndarray:
    run_lengths = np.diff(run_offsets(sorted_values))
    return np.repeat(run_lengths > 1, run_lengths)


def _count_windows(
    batch: pa.RecordBatch, is_partial: np.ndarray, config: PackingConfig
) -> Iterator[pa.RecordBatch]:
    width = config.window_words

    def build_span_batch(
        row_idx: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
        windows: list[bytes] | None = None,
    ):
        bounds = pa.array(start, pa.int32()), pa.array(end, pa.int32())
        texts = (
            pa.array(windows, pa.binary())
            if windows
            else pa.nulls(len(row_idx), pa.binary())
        )
        return pa.record_batch(
            [batch["key"].take(row_idx), *bounds, texts],
            ["key", "start", "end", "open_window"],
        )

    is_known_duplicate = batch["packed"].is_null().to_numpy(zero_copy_only=False)
    yield build_span_batch(
        np.flatnonzero(is_known_duplicate),
        batch["start"].to_numpy()[is_known_duplicate],
        batch["end"].to_numpy()[is_known_duplicate],
    )

    # Skip single-row buckets: each window of a super-k-mer has the minimiser at a different offset, so all are distinct.
    selected_rows = np.flatnonzero(
        ~is_known_duplicate
        & (is_partial | _duplicate_mask(batch["minimiser"].to_numpy()))
    )
    if not len(selected_rows):
        return
    words = config.unpack(batch["packed"].take(selected_rows))
    word_ids = words.numbers()
    superkmer_idx, position = segment_positions(words.counts - width + 1)
    first_word = lengths_to_offsets(words.counts)[superkmer_idx] + position

    # Sort by hash to filter out most unique windows, then sort the remaining candidates by their words.
    hashes = rolling_hashes(mix_bits(word_ids.astype(np.uint64)), width)[first_word]
    hash_order = np.argsort(hashes)
    is_candidate = is_partial[selected_rows][superkmer_idx]
    is_candidate[hash_order[_duplicate_mask(hashes[hash_order])]] = True
    row_idx, first_word = (
        selected_rows[superkmer_idx[is_candidate]],
        first_word[is_candidate],
    )
    start = batch["start"].to_numpy()[row_idx] + position[is_candidate]
    windows = sliding_window_view(word_ids, width)[first_word].view(
        f"V{width * word_ids.itemsize}"
    )[:, 0]
    _, unique_idx, inverse, counts = np.unique(
        windows, return_index=True, return_inverse=True, return_counts=True
    )
    is_duplicate = counts[inverse] > 1
    yield build_span_batch(
        *merge_spans(
            row_idx[is_duplicate], start[is_duplicate], start[is_duplicate] + width
        )
    )

    if len(unresolved_idx := unique_idx[is_partial[row_idx[unique_idx]]]):
        buffer, byte_offsets = words.spaced()
        texts = [
            buffer[byte_offsets[i] : byte_offsets[i + width] - 1]
            for i in first_word[unresolved_idx]
        ]
        yield build_span_batch(
            row_idx[unresolved_idx],
            start[unresolved_idx],
            start[unresolved_idx] + width,
            texts,
        )


def _remove_spans(
    text: bytes | None, spans: np.ndarray | None
) -> tuple[bytes | None, int, int, list[tuple[int, int]]]:
    """Return the text with ``spans`` removed, the original word count, the removed word count and the merged spans."""
    if spans is None:
        return text, len((text or b"").split()), 0, []
    words = _WORD_AND_SPACE.findall(text)
    retained_words = []
    merged_spans = []
    prev_end = 0
    for span in spans.tolist():
        start, end = divmod(span, 1 << 32)
        if merged_spans and start <= prev_end:
            start = merged_spans.pop()[0]
        else:
            retained_words += words[prev_end:start]
        prev_end = max(prev_end, end)
        merged_spans.append((start, prev_end))
    retained_words += words[prev_end:]
    return (
        b"".join(retained_words).rstrip(),
        len(words),
        len(words) - len(retained_words),
        merged_spans,
    )
