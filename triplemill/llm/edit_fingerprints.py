"""Locality-sensitive text fingerprints for edit distance, based on the CGK embedding.

A random walk emits its current character, then uses a random bit to decide whether to advance. The
bit depends only on the character and the output position, and is shared by all texts. Walks over
two versions of a text desynchronize at an edit and soon resynchronize, which embeds edit distance
into Hamming distance (Chakraborty, Goldenberg and Koucký, STOC 2016).

A fingerprint samples the outputs of several walks, one byte per sample. Sampled positions are
spread over the whole text and rarely change as the text grows, so fingerprints are comparable
across texts of any length.

Texts that share an LSH band are candidate pairs, verified by exact edit distance (Zhang and Zhang,
"EmbedJoin", KDD 2017). Each band samples one short window of a walk. Walks stay synchronized for
long runs, so similar texts match on a whole band almost as often as on a single sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.llm.arrays import (
    lengths_to_offsets,
    hash_longs,
    row_indices,
    split_batches,
    iter_text_slices,
)
from triplemill.llm.corpus import select_id_and_text, sanitized_text
from triplemill.llm.edit_distance import bounded_distance
from triplemill.session import register_module_by_value

register_module_by_value(__name__)

WALKS = 4
SAMPLES_PER_WALK = 32
BANDS_PER_WALK = 6
N_BANDS = WALKS * BANDS_PER_WALK
SAMPLES_PER_BAND = 12
COUNTERS = 64
MAX_EDITS = 32

_PERIOD = 1024  # The random bits repeat after this many output positions.
_TILE = 16  # Characters per tile. A walk's output position is stored once per tile.
_BAND_STRIDE = 3  # A walk emits each character twice on average.
_JUMPS = 64
_PAIR_MIX = (
    27  # Hash multiplier that spreads an alphabet's bigrams across the counters.
)
_MIN_ABREAST = (
    12  # Below this many texts, a vectorized NumPy step is slower than a Python loop.
)
_TEXTS_IN_CACHE = 64  # Number of texts per batch when looking up target positions.
_SLICE_BYTES = 6 << 20
_COMPARED = "fingerprint string, comparisons array<struct<fingerprint string, likeness double, edits int>>"


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, fingerprint`` for every row, including duplicates. Empty input is allowed.

    A fingerprint is a hex string that depends only on the full text. Null text is treated as empty.
    """
    return select_id_and_text(docs).select(
        "doc_id", sketch_of("text").fingerprint.alias("fingerprint")
    )


def compare_texts(df: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Compare each row's ``text`` with each text in its ``others`` array, treating nulls as empty.

    Both columns are replaced by ``fingerprint`` and a ``comparisons`` array. Each element holds the
    other text's ``fingerprint``, its ``likeness`` (the fraction of matching samples) and ``edits``,
    the edit distance, which is null unless the texts share a band and are within ``max_edits``.
    """
    sanitized_others = F.transform(
        "others", lambda text: F.coalesce(F.make_valid_utf8(text), F.lit(""))
    )
    df = df.drop("fingerprint", "comparisons").withColumn("fingerprint", F.lit(""))
    passthrough = F.struct("*").dropFields("text", "others").alias("row")
    texts_df = df.select(
        passthrough,
        sanitized_text(),
        F.coalesce(sanitized_others, F.array()).alias("others"),
    )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _compare_batch(batch, max_edits)
            for batch in split_batches(batches, _SLICE_BYTES)
        )

    compared_df = texts_df.mapInArrow(
        compare_batches, f"{texts_df.select('row').schema.toDDL()}, {_COMPARED}"
    )
    row = F.col("row").withField("fingerprint", F.col("fingerprint"))
    return compared_df.withColumn("row", row).select("row.*", "comparisons")


def sketch_of(column: str) -> Column:
    """Return a ``fingerprint, bands, counts`` struct for a non-null text column.

    ``counts`` holds a histogram of character buckets followed by one of bigram buckets. Each
    counter is one byte and wraps on overflow.
    """

    @F.arrow_udf("fingerprint string, bands array<long>, counts binary")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_text_slices(texts, _SLICE_BYTES):
                yield _build_sketches(texts[text_slice].to_pylist())

    return sketch(column)


def fingerprint_texts(texts: list[str]) -> np.ndarray:
    """Return one row of sample bytes per text."""
    lengths = np.fromiter(map(len, texts), np.int64)
    hashes = _hash_outputs(texts, lengths, sampled_positions(lengths))
    return hashes.astype(np.uint8).reshape(len(texts), WALKS * SAMPLES_PER_WALK)


def embed_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample bytes and the band hashes, each with one row per text."""
    lengths = np.fromiter(map(len, texts), np.int64)
    positions = sampled_positions(lengths)
    window_offsets = np.arange(SAMPLES_PER_BAND) * _BAND_STRIDE
    windows = (
        np.maximum(positions[:, :, :BANDS_PER_WALK, None] - window_offsets[-1], 0)
        + window_offsets
    )
    windows = windows.reshape(len(texts), WALKS, BANDS_PER_WALK * SAMPLES_PER_BAND)
    hashes = _hash_outputs(texts, lengths, np.concatenate([positions, windows], axis=2))
    samples, window_hashes = np.split(hashes, [SAMPLES_PER_WALK], axis=2)
    bands = window_hashes.reshape(len(texts), N_BANDS, SAMPLES_PER_BAND).sum(axis=2)
    return samples.astype(np.uint8).reshape(len(texts), WALKS * SAMPLES_PER_WALK), bands


def text_to_symbols(text: str) -> np.ndarray:
    """Map each code point to a symbol from 1 to 255. Symbol 0 is reserved for trailing padding."""
    if text.isascii():
        return np.frombuffer(text.encode(), np.uint8) + 1
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return (
        code_points - code_points // 255 * 255 + 1
    )  # NumPy division is much faster than modulo.


def build_repeat_table() -> np.ndarray:
    """Return how many times a walk emits a symbol, indexed by ``[walk, symbol, position]``."""
    advances = (
        hash_longs(np.arange(WALKS * 256 * _PERIOD)).reshape(WALKS, 256, _PERIOD) < 0
    )
    repeats = np.ones(advances.shape, np.uint8)
    is_repeating = ~advances
    while is_repeating.any():
        repeats += is_repeating
        advances = np.roll(advances, -1, axis=2)
        is_repeating &= ~advances
    return repeats


def sampled_positions(lengths: np.ndarray) -> np.ndarray:
    """Return positions uniform in ``[0, 2 * length)``, indexed by ``[text, walk, sample]``.

    Uses jump consistent hashing (Lamping and Veach, 2014): each sample takes the last in-range
    jump of a sequence shared by all texts.
    """
    random_bits = hash_longs(-1 - np.arange(_JUMPS * WALKS * SAMPLES_PER_WALK)).view(
        np.uint64
    )
    uniform = ((random_bits >> 11) + 1) / 2.0**53
    jump = np.zeros((WALKS, SAMPLES_PER_WALK))
    positions = np.zeros((len(lengths), *jump.shape))
    for draws in uniform.reshape(_JUMPS, *jump.shape):
        jump = np.floor((jump + 1) / draws)
        if jump.min() >= 2 * lengths.max(initial=0):
            break
        np.copyto(positions, jump, where=jump < 2 * lengths[:, None, None])
    return positions.astype(np.int64)


def _hash_outputs(
    texts: list[str], lengths: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Hash each walk's output at the target positions, vectorized across texts."""
    offsets = lengths_to_offsets(lengths // _TILE + 1)
    tiles = np.zeros((offsets[-1], _TILE), np.uint8)
    for text, start in zip(texts, offsets * _TILE, strict=False):
        tiles.ravel()[start : start + len(text)] = text_to_symbols(text)

    repeats = build_repeat_table()
    steps = _build_transition_table(repeats)
    tile_starts = _compute_tile_offsets(tiles, offsets, repeats, steps)
    key_prefixes = row_indices(offsets) << 40
    hashes = np.empty(targets.shape, np.int64)
    for walk in range(WALKS):
        tile_keys = key_prefixes | tile_starts[walk]
        for start in range(0, len(texts), _TEXTS_IN_CACHE):
            batch_targets = targets[start : start + _TEXTS_IN_CACHE, walk]
            target_keys = (
                np.arange(start, start + len(batch_targets))[:, None] << 40
                | batch_targets
            )
            low = offsets[start]
            high = offsets[start + len(batch_targets)]
            rows = (
                low
                + np.searchsorted(tile_keys[low:high], target_keys, side="right")
                - 1
            )
            symbols = _symbols_at_targets(
                batch_targets,
                walk,
                tile_starts[walk][rows],
                tiles.take(rows, axis=0),
                steps,
            )
            hashes[start : start + len(batch_targets), walk] = hash_longs(
                batch_targets << 8 | symbols
            )
    return hashes


def _build_transition_table(repeats: np.ndarray) -> np.ndarray:
    """Build the next-state table, indexed by ``[symbol, walk, phase]``.

    A state encodes a walk and a phase, which is a position within the period. The phase axis is
    padded by one tile's maximum output, so each transition is a single lookup with no wraparound.
    """
    padding = _TILE * int(repeats.max())
    padded = np.pad(repeats, [(0, 0), (0, 0), (0, padding)], mode="wrap").transpose(
        1, 0, 2
    )
    states = np.arange(padded[0].size, dtype=np.uint16).reshape(WALKS, -1)
    return np.add(padded, states, order="C")


def _symbols_at_targets(
    targets: np.ndarray,
    walk: int,
    tile_starts: np.ndarray,
    tiles: np.ndarray,
    steps: np.ndarray,
) -> np.ndarray:
    """Return the symbol at each target, given its tile and that tile's starting output position."""
    state = (tile_starts & _PERIOD - 1) + walk * steps.shape[2]
    target_state = np.minimum(state + targets - tile_starts, steps[0].size).astype(
        np.uint16
    )
    symbol_idx = np.zeros(targets.shape, np.uint8)
    for row_offset in _transition_row_offsets(np.moveaxis(tiles, -1, 0)[:-1], steps):
        state = steps.take(row_offset + state)
        symbol_idx += state <= target_state
    return np.take_along_axis(tiles, symbol_idx[..., None], axis=-1)[..., 0]


def _compute_tile_offsets(
    tiles: np.ndarray, offsets: np.ndarray, repeats: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """Return each walk's output position at the start of each tile."""
    n_tiles = np.diff(offsets)
    longest_first = np.argsort(-n_tiles)
    first_rows = offsets[longest_first]
    n_active = len(n_tiles) - np.cumsum(np.bincount(n_tiles))[:-1]
    batch_sizes = n_active[n_active >= _MIN_ABREAST]
    tile_starts = np.empty((WALKS, len(tiles)), np.int64)
    position = np.zeros((WALKS, len(n_tiles)), np.int64)
    walks = np.arange(WALKS)[:, None]
    for tile, n_texts in enumerate(batch_sizes):
        rows = first_rows[:n_texts] + tile
        position = position[:, :n_texts]
        for walk in range(WALKS):
            tile_starts[walk][rows] = position[walk]
        state = initial_state = (position & _PERIOD - 1) + walks * steps.shape[2]
        for row_offset in _transition_row_offsets(tiles.take(rows, axis=0).T, steps):
            state = steps.take(row_offset + state)
        position = position + (state - initial_state)

    unfinished = longest_first[: np.count_nonzero(n_tiles > len(batch_sizes))]
    for walk, table in enumerate(repeats):
        repeats_by_symbol = [row.tobytes() for row in table]
        for text, start in zip(unfinished, position[walk].tolist(), strict=False):
            tail = slice(offsets[text] + len(batch_sizes), offsets[text + 1])
            tile_starts[walk, tail] = list(
                _walk_single_text(tiles[tail].tobytes(), start, repeats_by_symbol)
            )
    return tile_starts


def _walk_single_text(
    symbols: bytes, position: int, repeats: list[bytes]
) -> Iterator[int]:
    """Yield one walk's output position at the start of each remaining tile of a text."""
    phase_mask = _PERIOD - 1
    for start in range(0, len(symbols), _TILE):
        yield position
        for symbol in symbols[start : start + _TILE]:
            position += repeats[symbol][position & phase_mask]


def _transition_row_offsets(symbols: np.ndarray, steps: np.ndarray) -> np.ndarray:
    return symbols.astype(np.int64, order="C") * steps[0].size


def _compare_batch(batch: pa.RecordBatch, max_edits: int) -> pa.RecordBatch:
    texts, others = batch["text"], batch["others"]
    encoded = pa.concat_arrays([texts, others.flatten()]).dictionary_encode()
    unique_texts = encoded.dictionary.to_pylist()
    offsets = lengths_to_offsets(others.value_lengths())
    text_indices, right = np.split(encoded.indices.to_numpy(), [len(texts)])
    left = text_indices[row_indices(offsets)]

    samples = fingerprint_texts(unique_texts)
    is_equal = samples[left] == samples[right]
    pairs = zip(left, right, strict=True)
    edits = [
        bounded_distance(unique_texts[a], unique_texts[b], max_edits) for a, b in pairs
    ]
    # Band hashes need a second pass, so skip pairs that are identical or already exceed max_edits.
    if len(near_pairs := np.flatnonzero([bool(n_edits) for n_edits in edits])):
        bands = embed_texts(
            [unique_texts[idx] for idx in (*left[near_pairs], *right[near_pairs])]
        )[1]
        for pair in near_pairs[~np.equal(*np.split(bands, 2)).any(axis=1)]:
            edits[pair] = None
    fingerprints = _as_hex(samples)
    fields = (
        fingerprints.take(right),
        is_equal.mean(axis=1),
        pa.array(edits, pa.int32()),
    )
    comparisons = pa.StructArray.from_arrays(
        fields, ["fingerprint", "likeness", "edits"]
    )
    batch = batch.append_column("fingerprint", fingerprints.take(text_indices))
    batch = batch.append_column(
        "comparisons", pa.ListArray.from_arrays(offsets, comparisons)
    )
    return batch.drop_columns(["text", "others"])


def _as_hex(samples: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in samples], pa.string())


def _build_sketches(texts: list[str]) -> pa.Array:
    samples, bands = embed_texts(texts)
    fields = (
        _as_hex(samples),
        pa.ListArray.from_arrays(np.arange(len(texts) + 1) * N_BANDS, bands.ravel()),
        pa.array([_counts(text_to_symbols(text)) for text in texts], pa.binary()),
    )
    return pa.StructArray.from_arrays(fields, ["fingerprint", "bands", "counts"])


def _counts(symbols: np.ndarray) -> bytes:
    buckets = (
        symbols & COUNTERS - 1,
        (symbols[:-1] * _PAIR_MIX + symbols[1:]) & COUNTERS - 1,
    )
    return (
        np.array([np.bincount(b, minlength=COUNTERS) for b in buckets])
        .astype("u1")
        .tobytes()
    )
