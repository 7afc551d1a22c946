"""Bounded edit distance in time linear in the text length.

Spark's ``levenshtein`` is quadratic even with a threshold, which is too slow for full documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from triplemill.session import register_module_by_value

register_module_by_value(__name__)

_SEGMENTS_PER_EDIT = 4
_MIN_SEGMENT_LENGTH = 3
_GLANCE, _WINDOW = (
    8,
    128,
)  # Initial and full window widths. Most matches end in the initial window.


def bounded_distance(left: str, right: str, max_edits: int) -> int | None:
    """Return the Levenshtein distance in code points, or ``None`` if it exceeds ``max_edits``.

    Tracks the furthest-reaching match on each diagonal for each edit count (Ukkonen, 1985).
    """
    target_diagonal = len(right) - len(left)
    if abs(target_diagonal) > max_edits or _fails_segment_filter(
        left, right, max_edits
    ):
        return None
    furthest = {0: -1}
    for edits in range(max_edits + 1):
        get_previous = furthest.get
        furthest = {}
        remaining = max_edits - edits
        first = max(-edits, target_diagonal - remaining, -len(left))
        last = min(edits, target_diagonal + remaining, len(right))
        for diagonal in range(first, last + 1):
            substitution = get_previous(diagonal, -2) + 1
            deletion = get_previous(diagonal + 1, -2) + 1
            row = max(substitution, deletion, get_previous(diagonal - 1, -1))
            row = min(row, len(left), len(right) - diagonal)
            furthest[diagonal] = row + _common_prefix_length(
                left, row, right, row + diagonal
            )
        if furthest.get(target_diagonal) == len(left):
            return edits
    return None


def bounded_distances(
    texts: list[str], left: np.ndarray, right: np.ndarray, max_edits: int
) -> np.ndarray:
    """Compute ``bounded_distance`` for index pairs into ``texts``, with ``max_edits + 1`` for ``None``.

    Vectorized over all pairs, each using the ``max_edits + 1`` diagonals that can reach its target.
    """
    lengths = np.fromiter(map(len, texts), np.int32)
    starts = lengths.cumsum(dtype=np.int32) - lengths
    code_points = np.frombuffer(
        "".join([*texts, " " * _WINDOW]).encode("utf-32-le"), "<u4"
    )
    code_points = code_points.astype(np.min_scalar_type(code_points.max()))
    windows = sliding_window_view(code_points, _WINDOW)

    target_diagonal = lengths[right] - lengths[left]
    diagonals = (
        np.arange(max_edits + 1, dtype=np.int32)[:, None]
        - (max_edits - target_diagonal) // 2
    )
    shifts = starts[right] - starts[left] + diagonals
    ends = starts[left] + np.minimum(lengths[left], lengths[right] - diagonals)
    in_bounds = (-lengths[left] <= diagonals) & (diagonals <= lengths[right])
    first_step = np.abs(diagonals)
    last_step = np.where(in_bounds, max_edits - np.abs(diagonals - target_diagonal), -1)
    target_cells = np.clip(target_diagonal - diagonals[0], 0, max_edits) * len(
        left
    ) + np.arange(len(left))

    padded = np.full((max_edits + 3, len(left)), -2, np.int32)
    padded[1:-1] = np.where(diagonals == 0, starts[left] - 1, -2)
    furthest = padded[1:-1].ravel()
    distances = np.zeros(len(left), np.int32)
    for edits in range(max_edits + 1):
        cells = np.flatnonzero((first_step <= edits) & (edits <= last_step))
        match_starts = np.maximum(
            np.maximum(padded[1:-1], padded[2:]) + 1, padded[:-2]
        ).take(cells)
        furthest[cells] = _extend_matches(
            code_points, windows, match_starts, shifts.take(cells), ends.take(cells)
        )
        distances += furthest[target_cells] != starts[left] + lengths[left]
    return distances


def edit_distance(left: Column | str, right: Column | str, max_edits: int) -> Column:
    """Apply ``bounded_distance`` to two text columns, which must not contain nulls."""

    @F.arrow_udf("int")
    def distance(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        pairs = zip(left_texts, right_texts, strict=True)
        return pa.array(
            [bounded_distance(a.as_py(), b.as_py(), max_edits) for a, b in pairs],
            "int32",
        )

    return distance(left, right)


def _fails_segment_filter(left: str, right: str, max_edits: int) -> bool:
    """Check whether more than ``max_edits`` segments of ``left`` have no nearby match in ``right``.

    Each edit changes at most one disjoint segment and shifts the others by at most one position.
    """
    segment_length = max(
        len(left) // (_SEGMENTS_PER_EDIT * (max_edits + 1)), _MIN_SEGMENT_LENGTH
    )
    n_missing = 0
    for start in range(0, len(left), segment_length):
        end = start + segment_length
        n_missing += (
            right.find(left[start:end], max(start - max_edits, 0), end + max_edits) < 0
        )
        if n_missing > max_edits:
            return True
    return False


def _extend_matches(
    code_points: np.ndarray,
    windows: np.ndarray,
    start: np.ndarray,
    shift: np.ndarray,
    end: np.ndarray,
) -> np.ndarray:
    """Advance each ``start`` towards ``end`` while characters match those at offset ``shift``."""
    positions = np.minimum(start, end)
    active = np.flatnonzero(
        code_points.take(positions) == code_points.take(positions + shift)
    )
    width = _GLANCE
    while len(active):
        current, limits = positions[active], end[active]
        mismatches = (
            windows[current, :width] != windows[current + shift[active], :width]
        )
        mismatches[:, -1] = True
        match_lengths = mismatches.argmax(axis=1)
        positions[active] = np.minimum(current + match_lengths, limits)
        active = active[
            (match_lengths == width - 1) & (current + match_lengths < limits)
        ]
        width = _WINDOW
    return positions


def _common_prefix_length(left: str, i: int, right: str, j: int) -> int:
    """Return the common prefix length of ``left[i:]`` and ``right[j:]`` using galloping search."""
    length = 0
    stride = 1
    max_length = min(len(left) - i, len(right) - j)
    while stride:
        end = length + stride
        if (
            end <= max_length
            and left[i + length : i + end] == right[j + length : j + end]
        ):
            length, stride = end, stride * 2
        else:
            stride //= 2
    return length
