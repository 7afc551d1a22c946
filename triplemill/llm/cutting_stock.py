"""Cutting-stock solver for a size histogram, using column generation (Gilmore and Gomory, 1961).

``demand[s - 1]`` is the number of items of size ``s``, and the bin capacity is ``len(demand)``. A
pattern gives the number of items of each size in one bin. Runtime depends on the number of sizes,
not the number of items.
"""

from __future__ import annotations

import logging
from collections import Counter

import numpy as np

Pattern = tuple[tuple[int, int], ...]  # (size, item count) pairs.

_GAP = 1e-4  # Relative optimality gap at which the search stops.
_EPSILON = 1e-7
_ROUNDING_LOSS = (
    0.01  # In bins per size. Smaller improvements would be lost to rounding.
)
_PIVOT_WORK = 1 << 32  # Total budget of entry updates to the basis inverse.
_ROWS_AT_ONCE = 16

_log = logging.getLogger(__name__)


def plan_bins(demand: np.ndarray) -> dict[Pattern, int]:
    """Return a mapping of pattern to bin count that satisfies the demand exactly.

    The LP solution is rounded down, leaving less than one bin per pattern. The remaining items are
    packed with best-fit decreasing.
    """
    patterns, bin_counts = solve_relaxation(demand)
    plan: Counter[Pattern] = Counter()
    remaining = demand.astype(np.int64)
    for counts, bin_count in zip(patterns, bin_counts, strict=True):
        used = np.flatnonzero(counts)
        if n_bins := min(
            int(bin_count + _EPSILON), int((remaining[used] // counts[used]).min())
        ):
            plan[tuple((int(i) + 1, int(counts[i])) for i in used)] += n_bins
            remaining -= n_bins * counts
    plan.update(_best_fit(remaining))
    return dict(plan)


def select_tight_patterns(
    plan: dict[Pattern, int], capacity: int, max_room: int
) -> dict[Pattern, int]:
    """Filter a plan to the patterns with at most ``max_room`` unused capacity per bin.

    Return the full plan if the excluded items would need as many bins even when split arbitrarily.
    """
    slack = {
        pattern: capacity - sum(size * count for size, count in pattern)
        for pattern in plan
    }
    tight_plan = {
        pattern: n_bins
        for pattern, n_bins in plan.items()
        if slack[pattern] <= max_room
    }
    waste = sum(
        slack[pattern] * plan[pattern] for pattern in plan.keys() - tight_plan.keys()
    )
    return tight_plan if waste >= capacity else plan


def solve_relaxation(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation and return patterns (rows of item counts) and fractional bin counts.

    Minimizes total bins with the revised simplex method, starting from a greedy solution. The duals
    price each size, and a knapsack subproblem finds patterns with negative reduced cost. If the
    pivot budget runs out, returns the current feasible solution and logs it against the lower bound.
    """
    capacity = len(demand)
    sizes = np.flatnonzero(demand) + 1
    # Perturb the demand to prevent the simplex method from cycling on degenerate solutions.
    perturbed_demand = demand[sizes - 1] + np.random.default_rng(0).uniform(
        0, 1e-4, len(sizes)
    )
    basis, bin_counts, inverse = _greedy_basis(sizes, perturbed_demand, capacity)
    lower_bound = perturbed_demand @ sizes / capacity

    n_updates = 0
    while len(sizes):
        duals = inverse.sum(axis=0)
        columns = best_patterns(sizes, duals, capacity)
        column_values = columns @ duals
        lower_bound = max(lower_bound, perturbed_demand @ duals / column_values.max())
        if perturbed_demand @ duals <= lower_bound * (1 + _GAP) + _ROUNDING_LOSS * len(
            sizes
        ):
            break
        if n_updates >= _PIVOT_WORK:
            _log.warning(
                "The search ended at %.0f bins; %.0f may be enough",
                bin_counts.sum(),
                lower_bound,
            )
            break
        entry_threshold = 1 + (column_values.max() - 1) / 4
        while column_values.max() > entry_threshold and n_updates < _PIVOT_WORK:
            entering = columns[column_values.argmax()]
            leaving = _pivot(inverse, bin_counts, entering)
            basis[leaving] = entering
            column_values -= (column_values.max() - 1) * np.einsum(
                "ij,j", columns, inverse[leaving]
            )
            n_updates += inverse.size

    patterns = np.zeros((len(sizes), capacity), np.int64)
    patterns[:, sizes - 1] = basis
    return patterns, bin_counts


def best_patterns(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Find the best pattern containing each size (unbounded knapsack). Sizes must be ascending."""
    best_values = np.zeros(capacity + 1)
    counts = np.zeros((capacity + 1, len(sizes)))
    n_fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for limit in range(sizes[0], capacity + 1):
        candidates = (
            values[: n_fitting[limit]] + best_values[limit - sizes[: n_fitting[limit]]]
        )
        item = candidates.argmax()
        if candidates[item] > 0:
            best_values[limit], counts[limit] = (
                candidates[item],
                counts[limit - sizes[item]],
            )
            counts[limit, item] += 1
    return counts[capacity - sizes] + np.eye(len(sizes))


def _greedy_basis(
    sizes: np.ndarray, wanted: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build an initial basis of largest-first patterns, using each until one size is exhausted.

    Later patterns exclude exhausted sizes, so the basis inverse can be computed by substitution.
    """
    basis = np.zeros((len(sizes), len(sizes)))
    bin_counts = np.zeros(len(sizes))
    remaining = wanted.copy()
    is_active = np.ones(len(sizes), bool)
    inverse = np.zeros_like(basis)
    for row, counts in enumerate(basis):
        while len(
            fitting := np.flatnonzero(is_active & (sizes <= capacity - counts @ sizes))
        ):
            counts[fitting[-1]] += 1
        used = np.flatnonzero(counts)
        limiting = used[(remaining[used] / counts[used]).argmin()]
        bin_counts[row], is_active[limiting] = (
            remaining[limiting] / counts[limiting],
            False,
        )
        remaining -= bin_counts[row] * counts
        inverse[row, limiting] = 1
        for prev_row in np.flatnonzero(basis[:row, limiting]):
            inverse[row] -= basis[prev_row, limiting] * inverse[prev_row]
        inverse[row] /= counts[limiting]
    return basis, bin_counts, inverse


def _pivot(inverse: np.ndarray, bin_counts: np.ndarray, entering: np.ndarray) -> int:
    """Pivot the entering column into the basis in place and return the leaving column's index."""
    used = np.flatnonzero(entering)
    direction = inverse[:, used] @ entering[used]
    candidates = np.flatnonzero(direction > _EPSILON)
    leaving = candidates[(bin_counts[candidates] / direction[candidates]).argmin()]
    pivot_row = inverse[leaving] / direction[leaving]
    step = bin_counts[leaving] / direction[leaving]
    changed = np.flatnonzero(np.abs(direction) > _EPSILON**2)
    for start in range(0, len(changed), _ROWS_AT_ONCE):
        rows = changed[start : start + _ROWS_AT_ONCE]
        inverse[rows] -= np.outer(direction[rows], pivot_row)
    np.maximum(bin_counts - step * direction, 0, out=bin_counts)
    inverse[leaving], bin_counts[leaving] = pivot_row, step
    return leaving


def _best_fit(demand: np.ndarray) -> list[Pattern]:
    """Pack each item, largest first, into the fullest bin it fits (best-fit decreasing)."""
    capacity = len(demand)
    bins_by_slack: list[list[Counter[int]]] = [[] for _ in range(capacity)]
    for size in range(capacity, 0, -1):
        for _ in range(demand[size - 1]):
            slack = next(
                (slack for slack in range(size, capacity) if bins_by_slack[slack]),
                capacity,
            )
            items = bins_by_slack[slack].pop() if slack < capacity else Counter()
            items[size] += 1
            bins_by_slack[slack - size].append(items)
    return [tuple(sorted(items.items())) for bins in bins_by_slack for items in bins]
