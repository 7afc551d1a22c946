"""Hamming-distance self-join of 64-bit codes, using the generalized pigeonhole principle.

Split the bits into ``m`` parts and assign each a threshold of at least -1, such that the thresholds
sum to ``distance - m + 1``. Any two codes within ``distance`` are then within the threshold in at
least one part (Qin et al., "GPH: Similarity Search in Hamming Space", ICDE 2018). Every such
allocation finds all pairs, so each code uses the one with the lowest estimated cost: it skips parts
where it has a hot key and searches a wider radius in others.

For distances up to 3, a code with hot keys in every part enumerates its possible neighbours and
looks them up directly. This keeps its cost independent of the size of its near-duplicate cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.llm.arrays import hash_longs
from triplemill.session import register_module_by_value

register_module_by_value(__name__)

BITS = 64
MAX_DISTANCE = 12

_CELLS = 1 << 16  # Counters per part. Only these counters are broadcast.
_PROBE_COST = (
    8  # Shuffling one probe costs about as much as verifying this many candidates.
)
_MAX_PROBES = (
    50_000  # Skip radii that need more probes; smaller radii find the same pairs.
)
_PROBES_PER_BATCH = 1 << 20


def find_pairs_within_distance(codes: DataFrame, distance: int) -> DataFrame:
    """Return all ``code, other`` pairs within ``distance`` bits, with ``other < code``.

    The result may contain duplicates. ``codes`` must have a ``code`` column of distinct longs, and
    should be materialized because it is scanned several times.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be between 0 and {MAX_DISTANCE}")
    codes = codes.select("code")
    n_codes, correlation = _bit_correlation(codes)
    parts = group_bits(correlation, choose_part_count(n_codes, distance))
    bucket_sizes = codes.sparkSession.sparkContext.broadcast(
        _estimate_bucket_sizes(codes, parts, n_codes)
    )

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from ProbePlan(parts, distance, bucket_sizes.value).probes(
                batch["code"].to_numpy()
            )

    probes_df = codes.mapInArrow(generate_probes, "code long, part int, key long")
    index_df = _build_index(codes, [*parts, list(range(BITS))]).withColumnRenamed(
        "code", "other"
    )
    within_distance = f"other < code AND bit_count(code ^ other) <= {distance}"
    return (
        probes_df.join(index_df, ["part", "key"])
        .where(within_distance)
        .select("code", "other")
    )


def choose_part_count(n_codes: int, distance: int) -> int:
    """Return the cheapest part count for uniform codes. Larger corpora get fewer, wider parts."""

    def estimate_cost(n_parts: int) -> float:
        width = BITS // n_parts
        radii = [(distance + 1 + part) // n_parts - 1 for part in range(n_parts)]
        if _ball_size(width, max(radii)) > _MAX_PROBES:
            return np.inf
        return sum(_ball_size(width, r) for r in radii) * (
            _PROBE_COST + n_codes / 2**width
        )

    return min(range(1, distance + 2), key=estimate_cost)


def group_bits(correlation: np.ndarray, n_parts: int) -> list[list[int]]:
    """Greedily group the most correlated bits into ``n_parts`` parts of near-equal width."""
    abs_corr = np.abs(correlation) * (1 - np.eye(BITS))
    unassigned, parts = list(range(BITS)), []
    for remaining in range(n_parts, 0, -1):
        width = len(unassigned) // remaining
        part = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(part) < width:
            part.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, part)].sum(axis=1).argmax())
            )
        parts.append(sorted(part))
    return parts


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the optimal ``thresholds[part, code]`` and their total cost by dynamic programming.

    ``costs[part, t + 1, code]`` is the cost of threshold ``t``, from -1 up to the distance.
    Threshold ``t`` uses ``t + 1`` budget units; a valid allocation uses exactly ``distance + 1``.
    """
    n_parts, n_choices, n_codes = costs.shape
    min_cost = np.full((n_choices, n_codes), np.inf)
    min_cost[0] = 0
    choices = np.zeros(costs.shape, np.int64)
    for part in range(n_parts):
        for budget in reversed(range(n_choices)):
            totals = costs[part, : budget + 1] + min_cost[budget::-1]
            choices[part, budget], min_cost[budget] = totals.argmin(axis=0), totals.min(
                axis=0
            )

    remaining = np.full(n_codes, n_choices - 1)
    thresholds = np.empty((n_parts, n_codes), np.int64)
    for part in reversed(range(n_parts)):
        allocated = choices[part, remaining, np.arange(n_codes)]
        thresholds[part], remaining = allocated - 1, remaining - allocated
    return thresholds, min_cost[-1]


@dataclass(frozen=True)
class ProbePlan:
    """Cost-based probe planner. ``crowding`` holds estimated bucket sizes by part and key hash."""

    parts: list[list[int]]
    distance: int
    crowding: np.ndarray

    def probes(self, codes: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield the join keys to probe for each code. An extra part handles full-code lookups."""
        thresholds, cost = allocate_thresholds(self._costs(codes))
        n_direct = _ball_size(BITS, self.distance)
        use_direct_lookup = (cost > n_direct * _PROBE_COST) & (n_direct <= _MAX_PROBES)
        thresholds[:, use_direct_lookup] = -1
        thresholds = np.vstack(
            [thresholds, np.where(use_direct_lookup, self.distance, -1)]
        )
        for part, bits in enumerate([*self.parts, list(range(BITS))]):
            for radius in set(thresholds[part].tolist()) - {-1}:
                for chunk, keys in _iter_neighbour_keys(
                    codes[thresholds[part] == radius], bits, radius
                ):
                    parts = np.full(keys.size, part, np.int32)
                    columns = [np.repeat(chunk, keys.shape[1]), parts, keys.ravel()]
                    yield pa.record_batch(columns, ["code", "part", "key"])

    def _costs(self, codes: np.ndarray) -> np.ndarray:
        costs = np.full((len(self.parts), self.distance + 2, len(codes)), np.inf)
        costs[:, 0] = 0
        for radius in range(self.distance + 1):
            min_cost = allocate_thresholds(costs)[1]
            for part, bits in enumerate(self.parts):
                n_probes = _ball_size(len(bits), radius)
                may_improve = min_cost > n_probes * _PROBE_COST
                if n_probes <= _MAX_PROBES and may_improve.any():
                    n_candidates = [
                        self.crowding[part, hash_longs(keys) % _CELLS].sum(axis=1)
                        for _, keys in _iter_neighbour_keys(
                            codes[may_improve], bits, radius
                        )
                    ]
                    costs[part, radius + 1, may_improve] = (
                        np.hstack(n_candidates) + n_probes * _PROBE_COST
                    )
        return costs


def _ball_size(width: int, radius: int) -> int:
    return sum(comb(width, n_flips) for n_flips in range(radius + 1))


def _mask(bits: list[int] | tuple[int, ...]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _iter_neighbour_keys(
    codes: np.ndarray, bits: list[int], radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(codes, keys)`` chunks. Each row lists all keys within ``radius`` of a code's key."""
    flip_masks = np.array(
        [_mask(subset) for n in range(radius + 1) for subset in combinations(bits, n)]
    )
    chunk_size = _PROBES_PER_BATCH // len(flip_masks)
    for start in range(0, len(codes), chunk_size):
        chunk = codes[start : start + chunk_size]
        yield chunk, (chunk & _mask(bits))[:, None] ^ flip_masks


def _build_index(codes: DataFrame, parts: list[list[int]]) -> DataFrame:
    keys = F.array(*(F.col("code").bitwiseAND(F.lit(_mask(bits))) for bits in parts))
    return codes.select("code", F.posexplode(keys).alias("part", "key"))


def _estimate_bucket_sizes(
    codes: DataFrame, parts: list[list[int]], n_codes: int
) -> np.ndarray:
    cell = F.pmod(F.xxhash64("key"), F.lit(_CELLS)).alias("cell")
    histogram = _build_index(codes, parts).groupBy("part", cell).count().toArrow()
    counts = np.zeros((len(parts), _CELLS), np.float32)
    counts[histogram["part"].to_numpy(), histogram["cell"].to_numpy()] = histogram[
        "count"
    ].to_numpy()
    # Attribute a cell's excess over the mean to a single key, on top of the uniform baseline.
    baseline = np.array([[n_codes / 2 ** len(bits)] for bits in parts], np.float32)
    return np.maximum(counts - n_codes / _CELLS, 0) + baseline


def _bit_correlation(codes: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of codes and the correlation matrix of their bits."""
    size = BITS + 1  # An extra constant bit provides the row count and per-bit totals.

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cooccurrence = np.zeros((size, size))
        for batch in batches:
            bits = np.ones((batch.num_rows, size))
            bits[:, :BITS] = batch["code"].to_numpy()[:, None] >> np.arange(BITS) & 1
            cooccurrence += bits.T @ bits
        yield pa.record_batch(
            {"pair": np.arange(size * size), "n": cooccurrence.ravel()}
        )

    counts_df = (
        codes.mapInArrow(count_pairs, "pair long, n double").groupBy("pair").sum("n")
    )
    cooccurrence = np.zeros((size, size))
    for pair, n in counts_df.collect():
        cooccurrence.flat[pair] = n
    joint_probs = cooccurrence / max(cooccurrence[BITS, BITS], 1)
    covariance = (joint_probs - np.outer(joint_probs[BITS], joint_probs[BITS]))[
        :BITS, :BITS
    ]
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    return int(cooccurrence[BITS, BITS]), covariance / np.outer(stddev, stddev)
