"""Near-duplicate document detection with SimHash (Charikar, STOC 2002) and vantage-point trees.

Finding the groups reads each text once and never shuffles it. Documents that share a fingerprint are indexed as a
single point, so a large group of duplicates costs no more than one document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillstream.llm import vantage
from tillstream.llm.arrays import (
    rebatch_by_bytes,
    lengths_to_offsets,
    segment_positions,
)
from tillstream.llm.components import with_component_ids
from tillstream.llm.frames import (
    document_key,
    unique_column_name,
    checkpoint_to_scratch,
)
from tillstream.llm.words import HASH_SEED, split_words

_SHINGLE_BATCH_SIZE = 1 << 16


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``key`` and the 64-bit SimHash ``fingerprint`` (a long) for each row.

    Text is ASCII-lowercased first. A bit is set if it is set in the XXH64 hash of more than half the shingles, counting
    duplicates. A text shorter than a shingle counts as one shingle. Null texts and texts without words hash to zero.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            fingerprints = _majority_bits(
                *_shingle_hashes(batch["text"], shingle_words)
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints)
            )

    keyed_df = documents.select("doc_id", document_key().alias("key"), "text")
    schema = (
        keyed_df.drop("text").withColumn("fingerprint", lit(None).cast("long")).schema
    )
    return keyed_df.mapInArrow(fingerprint_batches, schema)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_shard_rows: int = vantage.MAX_SHARD_ROWS,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns the columns of ``compute_fingerprints`` plus ``component_id`` and ``root``, the component's smallest id and
    smallest fingerprint. Fingerprints are connected if their Hamming distance is at most ``max_distance``. This
    includes fingerprint zero, so all empty texts share a component. Duplicate rows each get a result. Rows with a null
    id are connected as usual, but ``component_id`` is null only if every id in the component is null.
    """
    fingerprints_df = checkpoint_to_scratch(
        compute_fingerprints(documents, shingle_words)
    )
    nodes_df = checkpoint_to_scratch(
        fingerprints_df.groupBy(col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("first_id")
        )
    )
    components_df = with_component_ids(
        nodes_df, vantage.find_spanning_links(nodes_df, max_distance, max_shard_rows)
    )
    lookup_df = components_df.select(
        col("node").alias("fingerprint"), "component_id", "root"
    )
    return fingerprints_df.join(lookup_df, "fingerprint").select(
        *fingerprints_df.columns, "component_id", "root"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, unchanged. Ties keep a single row.

    A row with a null id is kept only if every id in its group is null.
    """
    groups_df = find_near_duplicate_groups(documents, shingle_words, max_distance)
    min_id_df = groups_df.filter(col("doc_id").eqNullSafe(col("component_id")))
    key_col = unique_column_name(documents, "key")
    retained_keys_df = (
        min_id_df.groupBy("root").agg(F.min("key").alias(key_col)).select(key_col)
    )
    return (
        documents.withColumn(key_col, document_key())
        .join(retained_keys_df, key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes and the number of shingles per text."""
    words = split_words(pc.ascii_lower(texts))
    buffer, byte_offsets = words.spaced()
    widths = np.clip(words.counts, 1, shingle_words)
    shingle_counts = words.counts - widths + 1
    doc_idx, position = segment_positions(shingle_counts)
    first_word = lengths_to_offsets(words.counts)[doc_idx] + position
    starts = byte_offsets[first_word]
    ends = byte_offsets[first_word + widths[doc_idx]] - 1
    hashes = np.empty(len(first_word), np.uint64)
    digest = xxhash.xxh64_intdigest
    for offset in range(0, len(first_word), _SHINGLE_BATCH_SIZE):
        chunk = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        hashes[chunk] = [
            digest(buffer[a:b], HASH_SEED)
            for a, b in zip(starts[chunk].tolist(), ends[chunk].tolist())
        ]
    return hashes, shingle_counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes, one byte at a time, from a histogram of byte values."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float64)
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    result = np.empty((len(counts), 8), np.uint8)
    for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        bit_counts = (
            np.bincount(bin_offsets + values, minlength=len(counts) * 256).reshape(
                -1, 256
            )
            @ byte_to_bits
        )
        result[:, byte_idx] = np.packbits(2 * bit_counts > counts[:, None], axis=1)[
            :, 0
        ]
    return result.view(np.int64)[:, 0]
