"""One-bit vector quantization with inner product bounds (after Gao and Long, SIGMOD 2024).

Each vector is randomly rotated and only its signs are kept. The signs represent a unit vector, and
the stored ``alignment`` is the rotated vector's inner product with it. The quantization error is a
residual of known norm, so by the Cauchy-Schwarz inequality every estimate has an interval that is
guaranteed to contain the true inner product.

One code leaves a residual of about 0.6 of the vector's norm, which prunes little unless scores
differ widely. The residual can therefore be rotated and quantized in turn; four codes leave 0.13.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from triplemill.session import register_module_by_value

register_module_by_value(__name__)

CODES_PER_VECTOR = 4

_QUERY_BITS = 5
_ROTATION_ROUNDS = 3
_ROUNDING_TOLERANCE = (
    1e-9  # Widens intervals by far more than any floating-point error.
)


class QuantizedVectors(NamedTuple):
    """A batch of quantized vectors, indexed by the last axis of every array."""

    signs: np.ndarray  # Shape: (n_codes, n_words, n_vectors), packed into 64-bit words.
    alignments: np.ndarray  # Shape: (n_codes, n_vectors).
    residuals: np.ndarray

    def take(self, indices: slice | np.ndarray) -> QuantizedVectors:
        return QuantizedVectors(*(array[..., indices] for array in self))


@dataclass(frozen=True)
class Quantizer:
    """Encodes vectors of a fixed dimension. Equal quantizers use the same rotation in every task."""

    dimension: int
    n_codes: int = CODES_PER_VECTOR
    seed: int = 0

    @property
    def n_words(self) -> int:
        return -(-self.dimension // 64)

    def encode(self, vectors: np.ndarray) -> QuantizedVectors:
        """Quantize each row of a matrix."""
        residual = self._padded(vectors)
        signs = []
        alignments = []
        for _ in range(self.n_codes):
            residual = self.rotate(residual)
            scale = np.abs(residual).mean(axis=1)
            signs.append(_pack_bits(residual >= 0).T)
            alignments.append(scale * np.sqrt(residual.shape[1]))
            residual -= np.where(residual >= 0, scale[:, None], -scale[:, None])
        return QuantizedVectors(
            np.array(signs), np.array(alignments), np.linalg.norm(residual, axis=1)
        )

    def probes(self, queries: np.ndarray) -> list[QuantizedQuery]:
        """Rotate each query row once per code and quantize it to a few bit planes."""
        rotated_by_code = [self.rotate(self._padded(queries))]
        while len(rotated_by_code) < self.n_codes:
            rotated_by_code.append(self.rotate(rotated_by_code[-1]))
        rotated = np.stack(rotated_by_code, axis=1)
        max_level = (1 << _QUERY_BITS) - 1
        scales = np.abs(rotated).max(axis=2, keepdims=True) / max_level
        levels = np.rint(
            (rotated / np.where(scales, scales, 1) + max_level) / 2
        ).astype(np.uint8)
        errors = np.linalg.norm(rotated - scales * (2.0 * levels - max_level), axis=2)
        planes = np.stack(
            [_pack_bits(levels >> bit & 1) for bit in range(_QUERY_BITS)], axis=1
        )
        return list(
            map(
                QuantizedQuery,
                planes,
                scales[..., 0],
                errors,
                np.linalg.norm(rotated_by_code[0], axis=1),
            )
        )

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Apply random sign flips and Hartley transforms: orthogonal, with no matrix to broadcast."""
        for flips in self._flips:
            spectrum = np.fft.fft(vectors * flips, norm="ortho")
            vectors = spectrum.real - spectrum.imag
        return vectors

    @cached_property
    def _flips(self) -> np.ndarray:
        shape = _ROTATION_ROUNDS, 64 * self.n_words
        return np.random.RandomState(self.seed).choice([-1.0, 1.0], shape)

    def _padded(self, vectors: np.ndarray) -> np.ndarray:
        return np.pad(vectors.astype(np.float64), [(0, 0), (0, -self.dimension % 64)])


class QuantizedQuery(NamedTuple):
    """A query quantized per code, as a scale (``units``) times the sum of 2**b * sign plane b."""

    planes: (
        np.ndarray
    )  # Shape: (_QUERY_BITS, n_codes, n_words), packed into 64-bit words.
    units: np.ndarray
    errors: np.ndarray  # Norm of the quantization error for each code.
    length: float

    def intervals(self, codes: QuantizedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the query's inner product with each vector."""
        n_bits = 64 * self.planes.shape[2]
        distances = np.zeros(codes.signs.shape, np.uint16)
        for plane in self.planes[::-1]:
            distances += distances
            distances += np.bitwise_count(codes.signs ^ plane[:, :, None])
        dot_products = ((1 << len(self.planes)) - 1) * n_bits - 2 * distances.sum(
            1, np.int32
        )
        weights = self.units / np.sqrt(n_bits)
        estimates = np.einsum("c,cn->n", weights, codes.alignments * dot_products)
        tolerance = _ROUNDING_TOLERANCE * self.length
        error_bounds = np.einsum("c,cn->n", self.errors + tolerance, codes.alignments)
        error_bounds += (self.length + tolerance) * codes.residuals
        return estimates - error_bounds, estimates + error_bounds


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=-1)).view(np.uint64)
