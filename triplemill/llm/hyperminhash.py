"""Vectorized text shingling and HyperMinHash sketching (Yu and Weber, TKDE 2020).

The leading bits of a shingle's hash select a bucket. Each bucket stores its minimum hash in a
floating-point-style register: a leading-zero count followed by a few mantissa bits. A register is
a quarter the size of the hash. The probability that two sets match in a register is approximately
their Jaccard similarity plus the probability that different hashes collide after truncation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from triplemill.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    hash_longs,
    row_indices,
    row_sums,
)
from triplemill.session import register_module_by_value

register_module_by_value(__name__)

REGISTER_DTYPE = np.dtype("<u2")

_VALUE_BITS = (
    48  # Hash bits used after the bucket prefix; they fit exactly in a double.
)
_LONG_WORD_BYTES = (
    64  # Limit for vectorized 8-byte hashing; longer words are hashed one by one.
)


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated 64-bit shingle hashes, and the per-text offsets.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words produces one shingle, and a text with no words produces none.
    """
    hashes, n_words = _hash_words(texts)
    offsets = lengths_to_offsets(np.maximum(n_words - shingle_words + 1, n_words > 0))
    text_indices = row_indices(offsets)
    starts = (
        np.arange(len(text_indices))
        + (lengths_to_offsets(n_words) - offsets)[text_indices]
    )
    shingles = hashes[starts]
    for word_offset in range(1, shingle_words):
        extended = _mix(shingles) + hashes.take(starts + word_offset, mode="clip")
        np.copyto(shingles, extended, where=(n_words > word_offset)[text_indices])

    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = _run_start_mask(shingles) | _run_start_mask(text_indices)
    return shingles[is_first], lengths_to_offsets(row_sums(is_first, offsets))


def set_digests(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 128-bit digest per set, as two 64-bit arrays. Equal sets have equal digests."""
    return row_sums(shingles.view(np.int64), offsets), row_sums(
        hash_longs(shingles), offsets
    )


@dataclass(frozen=True)
class Sketcher:
    """Builds and compares sketches of ``2 ** bucket_bits`` registers; 0 marks an empty bucket."""

    bucket_bits: int = 8
    mantissa_bits: int = 10

    def __post_init__(self) -> None:
        if not (1 <= self.bucket_bits <= 12 and 0 <= self.mantissa_bits <= 10):
            raise ValueError(
                "A sketch has 1 to 12 bucket bits and at most 10 mantissa bits"
            )

    @property
    def n_buckets(self) -> int:
        return 1 << self.bucket_bits

    def registers(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of registers per shingle set. Each set must be sorted ascending."""
        buckets = (shingles >> 64 - self.bucket_bits).view(np.int64)
        flat_indices = row_indices(offsets) * self.n_buckets + buckets
        is_min = _run_start_mask(flat_indices)
        values = shingles[is_min] << self.bucket_bits >> 64 - _VALUE_BITS
        fraction, exponent = np.frexp(np.maximum(values, 1).astype(np.float64))
        mantissa = np.ldexp(2 * fraction - 1, self.mantissa_bits).astype(np.int32)
        registers = np.zeros((len(offsets) - 1) * self.n_buckets, REGISTER_DTYPE)
        registers[flat_indices[is_min]] = (
            _VALUE_BITS - exponent + 1
        ) << self.mantissa_bits | mantissa
        return registers.reshape(-1, self.n_buckets)

    def banding(self, similarity: float, max_miss_rate: float) -> tuple[int, int]:
        """Return ``(n_bands, width)`` for the widest LSH bands that meet ``max_miss_rate``.

        The miss rate is the false negative probability for a pair with the given ``similarity``.
        """
        for width in range(self.n_buckets, 0, -1):
            for n_bands in range(1, self.n_buckets // width + 1):
                if (1 - similarity**width) ** n_bands <= max_miss_rate:
                    return n_bands, width
        raise ValueError(
            f"{self.n_buckets} registers are too few for a similarity of {similarity}"
        )

    def band_keys(self, registers: np.ndarray, n_bands: int, width: int) -> np.ndarray:
        """Return one LSH key per band for each sketch. Sketches must come from non-empty sets.

        Short texts leave buckets empty and would all collide on their empty bands. Sketches are
        therefore densified: each empty bucket copies the first non-empty bucket in its own random
        probe order.
        """
        tagged = registers + (np.arange(self.n_buckets, dtype=np.uint32) << 16)
        rows, buckets = np.nonzero(registers == 0)
        for source_by_bucket in self._lenders:
            if not len(rows):
                break
            sources = source_by_bucket[buckets]
            is_filled = registers[rows, sources] != 0
            tagged[rows[is_filled], buckets[is_filled]] = tagged[
                rows[is_filled], sources[is_filled]
            ]
            rows = rows[~is_filled]
            buckets = buckets[~is_filled]
        keys = _mix(np.arange(n_bands))
        for band_rows in np.split(tagged[:, : n_bands * width], width, axis=1):
            keys = _mix(keys + band_rows)
        return keys.view(np.int64)

    def similarities(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's Jaccard estimate and the number of buckets filled in either sketch."""
        n_filled = np.count_nonzero(left | right, axis=1)
        n_equal = n_filled - np.count_nonzero(left != right, axis=1)
        n_collisions = self.expected_collisions(left_sizes, right_sizes)
        return (n_equal - n_collisions) / (n_filled - n_collisions), n_filled

    def expected_collisions(
        self, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the expected number of matching registers for disjoint sets of the given sizes.

        A bucket's minimum hash is approximately exponential, with rate ``set size / n_buckets``.
        This integrates the product of the two densities over each power-of-two interval, weighted
        by that interval's quantization step.
        """
        left_rate = left_sizes / self.n_buckets
        right_rate = right_sizes / self.n_buckets
        interval_starts = 0.5 ** np.arange(1, _VALUE_BITS + 1)
        survival = np.exp(-np.outer(left_rate + right_rate, interval_starts))
        per_bucket = (
            left_rate
            * right_rate
            / (left_rate + right_rate)
            * ((survival - survival**2) * interval_starts).sum(axis=1)
        )
        return per_bucket * 2.0 ** (self.bucket_bits - self.mantissa_bits)

    @cached_property
    def _lenders(self) -> np.ndarray:
        """Densification table: column ``b`` lists all buckets in bucket ``b``'s probe order."""
        sort_keys = hash_longs(np.arange(self.n_buckets**2)).reshape(self.n_buckets, -1)
        return sort_keys.argsort(axis=0)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the word count of each text."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(pc.ascii_lower(texts), " " * 8, "")
    )
    is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts, stops = boundaries[::2], boundaries[1::2]
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))

    hashes = _mix(stops - starts)
    unfinished = np.arange(len(starts))
    for byte_offset in range(0, _LONG_WORD_BYTES, 8):
        positions = starts[unfinished] + byte_offset
        remaining_bytes = stops[unfinished] - positions
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
        hashes[unfinished] = _mix(
            hashes[unfinished] ^ uint64_view[positions] << excess_bits
        )
        unfinished = unfinished[remaining_bytes > 8]
    for word_idx in unfinished:
        hashes[word_idx] = xxhash.xxh64_intdigest(
            data[starts[word_idx] : stops[word_idx]]
        )
    return hashes, np.diff(np.searchsorted(starts, offsets))


def _mix(values: np.ndarray) -> np.ndarray:
    return hash_longs(values).view(np.uint64)


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start
