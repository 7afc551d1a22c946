"""Compresses whole texts into Zstandard frames, cutting their shuffle size by more than half."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from triplemill.llm.arrays import SLICE_BYTES, spans
from triplemill.llm.edit_distance import bounded_distance, bounded_distances
from triplemill.session import register_module_by_value

register_module_by_value(__name__)

_LONG_PAIR_BYTES = 16 << 10


def packed(text: Column | str) -> Column:
    """Compress a non-null text into a Zstandard frame. Equal texts produce equal frames."""

    @F.arrow_udf("binary")
    def compress_texts(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.array([compress(text.as_buffer()) for text in texts], pa.binary())

    return compress_texts(text)


def rowwise_distances(
    left_frames: pa.Array, right_frames: pa.Array, max_edits: int
) -> np.ndarray:
    """Compute row-wise ``bounded_distances`` between two arrays of compressed texts."""
    encoded = pa.concat_arrays([left_frames, right_frames]).dictionary_encode()
    frames = encoded.dictionary.to_pylist()
    pairs = encoded.indices.to_numpy().reshape(2, -1)
    return packed_distances(frames, pairs, max_edits)


def packed_distances(
    frames: list[bytes], pairs: np.ndarray, max_edits: int
) -> np.ndarray:
    """Compute ``bounded_distances`` for ``pairs``, a ``(2, n)`` array of indices into ``frames``.

    Long texts are decompressed one pair at a time, and short texts in batches of bounded size.
    """
    decompress = zstandard.ZstdDecompressor().decompress
    frame_ids, inverse = np.unique(pairs, return_inverse=True)
    sizes = np.fromiter(
        (zstandard.frame_content_size(frames[i]) for i in frame_ids), np.int64
    )
    sizes = sizes[inverse.reshape(2, -1)].sum(axis=0)
    distances = np.empty(len(sizes), np.int32)
    short_pairs = np.flatnonzero(sizes <= _LONG_PAIR_BYTES)
    for pair in np.flatnonzero(sizes > _LONG_PAIR_BYTES):
        distance = bounded_distance(
            *(decompress(frames[i]).decode() for i in pairs[:, pair]), max_edits
        )
        distances[pair] = max_edits + 1 if distance is None else distance
    # Each pair also needs memory for a few values per diagonal of its edit distance matrix.
    for span in spans(sizes[short_pairs] + 16 * max_edits, SLICE_BYTES):
        frame_ids, inverse = np.unique(pairs[:, short_pairs[span]], return_inverse=True)
        texts = [decompress(frames[i]).decode() for i in frame_ids]
        distances[short_pairs[span]] = bounded_distances(
            texts, *inverse.reshape(2, -1), max_edits
        )
    return distances
