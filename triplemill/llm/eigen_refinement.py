"""Mixed-precision eigendecomposition of a symmetric matrix by iterative refinement.

Follows Ogita and Aishima (JJIAM 2018 and 2019). Eigenproblems are solved only in single precision.
Each iteration then corrects all eigenvectors with a few double-precision matrix products, roughly
doubling the number of correct digits. The correction divides by the eigenvalue gaps, so it cannot
resolve a cluster whose gaps are smaller than the current error. Each cluster is instead solved as
a small subproblem, shifted by its midpoint to increase the relative gaps.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_CLUSTER_GAP_FACTOR = (
    20  # Maximum gap within a cluster, as a multiple of the error bound.
)
_MAX_STEPS = 30


class Eigensystem(NamedTuple):
    """Eigenvalues in descending order, with unit eigenvectors as the columns of ``vectors``.

    ``errors`` bounds the residual relative to the matrix norm, initially and after each iteration.
    """

    values: np.ndarray
    vectors: np.ndarray
    errors: list[float]


def refined_eigensystem(matrix: np.ndarray) -> Eigensystem:
    """Compute all eigenpairs to double precision. Repeated eigenvalues get an arbitrary basis."""
    size, norm = len(matrix), np.linalg.norm(matrix)
    if not norm:
        return Eigensystem(np.zeros(size), np.eye(size), [0.0])
    scaled, errors = matrix / norm, []
    vectors = _approximate_eigenvectors(scaled)
    for _ in range(_MAX_STEPS):
        ortho_error = np.eye(size) - vectors.T @ vectors
        projected = vectors.T @ scaled @ vectors
        values = projected.diagonal() / (1 - ortho_error.diagonal())
        errors.append(
            float(
                np.linalg.norm(projected - np.diag(values))
                + np.linalg.norm(ortho_error)
            )
        )
        if errors[-1] <= rounding_tolerance(size):
            order = np.argsort(-values, kind="stable")
            return Eigensystem(values[order] * norm, vectors[:, order], errors)

        clusters = _cluster_eigenvalues(values, _CLUSTER_GAP_FACTOR * errors[-1])
        gaps = values - values[:, None]
        is_separated = clusters != clusters[:, None]
        correction = np.divide(
            projected + ortho_error * values,
            gaps,
            out=ortho_error / 2,
            where=is_separated,
        )
        vectors = _orthonormalize(vectors + vectors @ correction)
        for cluster in np.flatnonzero(np.bincount(clusters) > 1):
            members = clusters == cluster
            vectors[:, members] = _solve_cluster(
                scaled, vectors[:, members], values[members]
            )
    raise ArithmeticError(
        f"The eigenvectors did not converge; the error is {errors[-1]:.1e}"
    )


def rounding_tolerance(size: int) -> float:
    """Return the relative rounding tolerance for double-precision matrix products of this size."""
    return 8 * size * np.finfo(np.float64).eps


def _approximate_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    matrix_f32 = (matrix / (np.abs(matrix).max() or 1)).astype(np.float32)
    return np.linalg.eigh(matrix_f32).eigenvectors.astype(np.float64)


def _cluster_eigenvalues(values: np.ndarray, max_gap: float) -> np.ndarray:
    """Return a cluster label per value, splitting the sorted values at gaps above ``max_gap``."""
    order = np.argsort(values)
    labels = np.empty(len(values), np.int64)
    labels[order] = np.cumsum(np.diff(values[order], prepend=values.min()) > max_gap)
    return labels


def _solve_cluster(
    matrix: np.ndarray, basis: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Rotate a cluster's subspace basis into eigenvectors. Only the gaps are rounded to float32."""
    midpoint = (values.min() + values.max()) / 2
    shifted = basis.T @ (matrix @ basis - midpoint * basis)
    return basis @ _orthonormalize(_approximate_eigenvectors(shifted + shifted.T))


def _orthonormalize(vectors: np.ndarray) -> np.ndarray:
    """Restore orthonormality with Newton-Schulz iterations, each of which squares the error."""
    for _ in range(3):
        vectors = (
            vectors + vectors @ (np.eye(vectors.shape[1]) - vectors.T @ vectors) / 2
        )
    return vectors
