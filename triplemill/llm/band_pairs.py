"""Find pairs of texts that share a band and are within a maximum edit distance.

Texts are compared in tiles of bounded size. A small band is a single tile, and its few candidate
pairs are emitted as rows. A large band is split into length ranges, and each range into slots;
every pair of slots forms a tile, unless both hold the band's main group. Its pairs are never
materialized as rows: a task verifies them incrementally, skips those that are already connected,
and emits fewer edges than it has members.

No edge between two groups is missed, so comparisons are still quadratic in the number of texts
that share a band and a length but remain in different groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.llm.arrays import lengths_to_offsets, flatten_bytes, row_indices, spans
from triplemill.llm.corpus import join_materialized, get_shuffle_partitions
from triplemill.llm.edit_fingerprints import COUNTERS, N_BANDS
from triplemill.llm.packed_text import packed_distances
from triplemill.scratch import materialize
from triplemill.session import register_module_by_value

register_module_by_value(__name__)

SMALL_BAND = 8
MEMBERS_PER_SLOT = 512
CHARACTERS_PER_SLOT = 8 << 20

_SKETCH = ("id", "group", "size", "counts")
_PAIRS_AT_ONCE = 1 << 12
_RANGE_IN_BOUNDS = 4  # Wider length ranges replicate fewer texts into the next range.


def find_candidate_pairs(members: DataFrame, max_edits: int) -> DataFrame:
    """Return distinct candidate pairs ``a, b`` from different groups that share a small band.

    Each row of ``members`` has a text's ``id, group, size, counts`` and one of its bands as ``key``.
    """

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            for pairs in _iter_candidate_pairs(
                batch, batch["group"].to_numpy(), max_edits
            ):
                pair_ids = batch["id"].to_numpy()[pairs]
                yield pa.record_batch(
                    {"a": pair_ids.min(axis=0), "b": pair_ids.max(axis=0)}
                )

    tiled = members.selectExpr(
        "key AS tile", "id AS side", "false AS is_guest", *_SKETCH
    )
    return (
        _partition_by_tile(tiled)
        .mapInArrow(generate_pairs, "a long, b long")
        .distinct()
    )


def find_tile_candidates(members: DataFrame, max_edits: int) -> DataFrame:
    """Return members of large bands, once per tile in which their sketch has a candidate match.

    ``members`` must also include all ``bands`` of each text and the ``main_group`` of its ``key``.
    """

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            is_candidate = np.zeros(len(batch), bool)
            for pairs in _iter_candidate_pairs(
                batch, batch["group"].to_numpy(), max_edits
            ):
                is_candidate[pairs] = True
            yield batch.filter(is_candidate)

    # Near-duplicates share many bands, so a large band skips pairs that share a lower band key.
    lower_bands_expr = "transform(bands, band -> if(band < key, band, 0)) AS lesser"
    tiled = _assign_tiles(members, max_edits).selectExpr(
        "tile", "side", "is_guest", *_SKETCH, lower_bands_expr
    )
    return _partition_by_tile(tiled).mapInArrow(filter_candidates, tiled.schema)


def find_spanning_edges(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return verified edges ``a, b`` that connect the same groups as all matching pairs would.

    ``candidates`` is the output of ``find_tile_candidates`` plus each packed text as ``frame``.
    """

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            if edges := list(find_edges_in_tiles(batch, max_edits)):
                yield pa.record_batch(list(zip(*edges, strict=True)), names=["a", "b"])

    return _partition_by_tile(candidates).mapInArrow(generate_edges, "a long, b long")


def find_edges_in_tiles(
    batch: pa.RecordBatch, max_edits: int
) -> Iterator[tuple[int, int]]:
    """Yield each id pair that merges two groups. Expects complete tiles, each sorted by size."""
    ids = batch["id"].to_pylist()
    frames = batch["frame"].to_pylist()
    groups = batch["group"].to_numpy().copy()
    for pairs in _iter_candidate_pairs(batch, groups, max_edits):
        for a, b in pairs.T[
            packed_distances(frames, pairs, max_edits) <= max_edits
        ].tolist():
            if groups[a] != groups[b]:
                groups[groups == groups[b]] = groups[a]
                yield ids[a], ids[b]


def edit_distance_lower_bound(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a lower bound on edit distance from two texts' character and bigram counts.

    One edit removes and adds at most one character and at most two bigrams.
    """
    count_diffs = np.abs((left - right).view(np.int8)).view(np.uint8)
    char_diffs, bigram_diffs = (
        count_diffs.reshape(-1, 2, COUNTERS).sum(axis=2, dtype=np.uint16).T
    )
    return np.maximum(char_diffs // 2, bigram_diffs // 4)


def _assign_tiles(members: DataFrame, max_edits: int) -> DataFrame:
    """Replicate members into tiles.

    Two rows of a ``tile`` are compared if their ``side`` differs and the longer one is not a
    replica from another length range (``is_guest``).
    """
    width = _RANGE_IN_BOUNDS * (max_edits + 1)
    ranges = F.expr(
        f"sequence(size div {width}, (bigint(size) + {max_edits}) div {width})"
    )
    with_ranges = members.withColumn("range", F.explode(ranges))
    slot_capacity = f"least({MEMBERS_PER_SLOT}, {CHARACTERS_PER_SLOT} div ((range + 1) * {width}) + 1)"
    slot_counts = with_ranges.groupBy("key", "range").agg(
        F.expr(f"ceil(count_if(group = main_group) / {slot_capacity}) AS n_main"),
        F.expr(f"ceil(count_if(group != main_group) / {slot_capacity}) AS n_outer"),
        F.expr("min(group) != max(group) AS is_open"),
    )
    own_slot = "if(group = main_group, pmod(xxhash64(id), n_main) - n_main, pmod(xxhash64(id), n_outer))"
    other_slots = "explode(sequence(if(group = main_group, 0, -n_main), n_outer - 1))"
    joined = join_materialized(
        with_ranges, materialize(slot_counts.where("is_open")), ["key", "range"]
    )
    tile_columns = {
        "tile": F.expr("xxhash64(key, range, least(own, other), greatest(own, other))"),
        "side": F.expr("if(own = other, id, own)"),
        "is_guest": F.expr(f"range != size div {width}"),
    }
    return joined.selectExpr(
        "*", f"{own_slot} AS own", f"{other_slots} AS other"
    ).withColumns(tile_columns)


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(get_shuffle_partitions(df), "tile").sortWithinPartitions(
        "tile", "size"
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        tiles = combined["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        pending = [combined[last_tile_start:]]
        if last_tile_start:
            yield combined[:last_tile_start]
    yield from pending


def _iter_candidate_pairs(
    batch: pa.RecordBatch, groups: np.ndarray, max_edits: int
) -> Iterator[np.ndarray]:
    """Yield row indices of candidate pairs in chunks. Callers may merge ``groups`` in between."""
    tiles, sides, is_replica, sizes = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("tile", "side", "is_guest", "size")
    )
    counts = flatten_bytes(batch["counts"])[0].reshape(-1, 2 * COUNTERS)
    lower_bands = np.zeros((len(batch), 0), np.int64)
    if "lesser" in batch.column_names:
        lower_bands = batch["lesser"].flatten().to_numpy().reshape(-1, N_BANDS)
    sort_keys = lengths_to_offsets(tiles[1:] != tiles[:-1]) << 40 | sizes
    pairs_per_row = (
        np.searchsorted(sort_keys, sort_keys + max_edits, "right")
        - np.arange(len(batch))
        - 1
    )
    for span in spans(pairs_per_row, _PAIRS_AT_ONCE):
        offsets = lengths_to_offsets(pairs_per_row[span])
        span_rows = row_indices(offsets)
        shorter = span.start + span_rows
        a, b = pairs = np.stack(
            [shorter, shorter + 1 + np.arange(len(span_rows)) - offsets[span_rows]]
        )
        pairs = pairs[
            :, (groups[a] != groups[b]) & (sides[a] != sides[b]) & ~is_replica[b]
        ]
        left, right = lower_bands.take(pairs, axis=0)
        pairs = pairs[:, ~((left == right) & (left != 0)).any(axis=1)]
        pairs = pairs[
            :, edit_distance_lower_bound(*counts.take(pairs, axis=0)) <= max_edits
        ]
        if pairs.size:
            yield pairs
