"""Executor-side array utilities: size-based chunking, run detection and 64-bit hashing."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in chunks of about this size, since per-byte and per-word arrays are many times larger than the input.
CHUNK_BYTES = 2 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def slice_by_bytes(
    values: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return slices of about ``target_bytes`` each over a string or binary array, without splitting any value."""
    starts = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(starts // target_bytes).tolist())
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` of data in ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch[column], target_bytes)
    )


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective uint64 hash finalizer that diffuses each input bit across all output bits."""
    values = (values ^ (values >> 32)) * np.uint64(_MULTIPLIER)
    values = (values ^ (values >> 29)) * np.uint64(_MULTIPLIER)
    return values ^ (values >> 32)


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a polynomial hash modulo 2^64 for each sliding window of ``window_size`` values, using prefix sums."""
    if len(values) < window_size:
        return np.empty(0, np.uint64)
    powers = np.full(len(values), _MULTIPLIER, np.uint64).cumprod()
    inverse_powers = np.full(
        len(values) - window_size + 1, pow(_MULTIPLIER, -1, 1 << 64), np.uint64
    ).cumprod()
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), (values * powers).cumsum()])
    return mix_bits(
        (prefix_sums[window_size:] - prefix_sums[:-window_size]) * inverse_powers
    )
