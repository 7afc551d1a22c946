"""Flat NumPy views of Arrow batches, for vectorized text processing in bounded memory.

Ragged data is a flat array with ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from triplemill.session import register_module_by_value

register_module_by_value(__name__)

SLICE_BYTES = 2 << 20

# The five primes of XXH64.
_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
SPARK_HASH_SEED = 42


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row. Empty rows sum to zero."""
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    if len(non_empty_rows):
        sums[non_empty_rows] = np.add.reduceat(
            values, offsets[non_empty_rows], dtype=dtype
        )
    return sums


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and row offsets of a string or binary array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def spans(lengths: np.ndarray, size: int) -> Iterator[slice]:
    """Split rows into slices whose total length exceeds ``size`` by less than their last row."""
    split_points = np.flatnonzero(np.diff(lengths_to_offsets(lengths)[:-1] // size)) + 1
    return (
        slice(a, b)
        for a, b in pairwise([0, *split_points.tolist(), len(lengths)])
        if a < b
    )


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``size`` bytes of text, releasing unused Arrow memory after each."""
    for span in spans(pc.binary_length(texts).to_numpy(), size):
        yield span
        pa.default_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about ``size`` bytes in its ``text`` column."""
    for batch in batches:
        yield from (batch[span] for span in iter_text_slices(batch["text"], size))


def hash_longs(values: np.ndarray) -> np.ndarray:
    """Compute Spark's ``xxhash64`` of each 64-bit integer. Distinct integers never collide."""
    p1, p2, p3, p4, p5 = _PRIMES
    lane = values.astype(np.uint64) * p2
    state = (p5 + SPARK_HASH_SEED + 8) ^ ((lane << 31 | lane >> 33) * p1)
    state = (state << 27 | state >> 37) * p1 + p4
    state = (state ^ state >> 33) * p2
    state = (state ^ state >> 29) * p3
    return (state ^ state >> 32).view(np.int64)
