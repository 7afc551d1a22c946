"""Encode text to token ids inside Spark tasks, using a ``tokenizers`` vocabulary file.

The library spends microseconds on every word, even a recently seen one. Texts are therefore split
at boundaries the pre-tokenizer would use anyway, and each worker caches the ids of the fragments.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cached_property, reduce
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from triplemill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    hash_longs,
)
from triplemill.session import register_module_by_value

register_module_by_value(__name__)

ID_TYPE = np.dtype(
    "<u4"
)  # DataFrames store a text's token ids as one binary value of this dtype.

_MEMO_SLOTS = 1 << 20
_MEMO_BYTES = 24
_MEMO_IDS = 11
_FRAGMENTS_PER_CALL = 256
_SEPARATOR = "\ufdd0"  # A Unicode noncharacter, reserved for internal use.

# If splitting this text into fragments changes its token ids, fall back to encoding whole texts.
_PROBE_TEXT = "It's in the end, of the x_y2 a1  b-c.\n\nThey'll say: (été) 12 345; f(x).\tOK?\r\n "

_BYTES = np.arange(256)
_IS_LETTER = ((_BYTES | 0x20) >= ord("a")) & ((_BYTES | 0x20) <= ord("z"))
_ENDS_WORD = (_BYTES < 0x80) & ~_IS_LETTER
# In UTF-8, non-ASCII whitespace starts with one of these four bytes.
_IS_VISIBLE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[], TextEncoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get its encoder.

    The encoder is cached on the worker's copy of the broadcast value and reused across its tasks.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> TextEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(
                broadcast.value["definition"], end_id
            )
        return broadcast.value["encoder"]

    return get_encoder


class TextEncoder:
    """Encodes texts without special tokens, treating any in the input as ordinary text."""

    def __init__(self, definition: str, end_id: int) -> None:
        self._definition = definition
        self._end_id = end_id
        self._tokenizer = _load(definition)
        self.largest_id = max(end_id, *self._tokenizer.get_vocab().values())
        self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._memo = _FragmentCache(self.largest_id)
        probe = pa.array([_PROBE_TEXT])
        self._by_fragments = np.array_equal(
            self._fragmented(probe)[0], self._whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, with the end id appended to each text."""
        data, offsets = (
            self._fragmented(texts) if self._by_fragments else self._whole(texts)
        )
        ids = data.view(ID_TYPE)
        offsets = offsets // ID_TYPE.itemsize
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return flatten_bytes(self._ask_singly(texts.cast(pa.binary()).to_pylist()))

    def _fragmented(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        prev_bytes, next_bytes = data[:-1], data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _IS_LETTER.take(prev_bytes) & _ENDS_WORD.take(next_bytes)
        is_boundary[1:-2] |= (data[1:-1] == ord(" ")) & _IS_VISIBLE.take(data[2:])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        fragments = to_binary_array(data, boundaries).dictionary_encode()
        ids_by_fragment = self._memo.ids_of(fragments.dictionary, self._ask)
        ids, fragment_offsets = flatten_bytes(ids_by_fragment.take(fragments.indices))
        return ids, fragment_offsets[np.searchsorted(boundaries, offsets)]

    def _ask(self, fragments: pa.Array) -> pa.Array:
        """Encode fragments in batches, joining each batch into one text with a separator token."""
        texts = fragments.to_numpy(zero_copy_only=False).tolist()
        separator = _SEPARATOR.encode()
        joined_texts = (
            separator.join([*batch, b""]).decode()
            for batch in batched(texts, _FRAGMENTS_PER_CALL)
        )
        ids = np.hstack(
            [
                np.zeros(0, ID_TYPE),
                *(_encode(self._tokenizer, text) for text in joined_texts),
            ]
        )
        sep_indices = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR))
        if len(sep_indices) != len(texts):
            return self._ask_singly(texts)
        return to_binary_array(
            np.delete(ids, sep_indices),
            lengths_to_offsets(np.diff(sep_indices, prepend=-1) - 1),
        )

    def _ask_singly(self, texts: list[bytes]) -> pa.Array:
        has_separator = any(_SEPARATOR.encode() in text for text in texts)
        tokenizer = self._unaltered if has_separator else self._tokenizer
        return pa.array(
            [_encode(tokenizer, text.decode()).tobytes() for text in texts], "binary"
        )

    @cached_property
    def _unaltered(self) -> Tokenizer:
        return _load(self._definition)


class _FragmentCache:
    """Fixed-size cache of token ids for short fragments. A slot collision evicts the old entry."""

    def __init__(self, largest_id: int) -> None:
        id_dtype = np.min_scalar_type(largest_id)
        entry_dtype = [
            ("key", np.uint64, _MEMO_BYTES // 8),
            ("ids", id_dtype, _MEMO_IDS),
            ("n_ids", id_dtype),
        ]
        self._table = np.zeros(_MEMO_SLOTS, entry_dtype)

    def ids_of(
        self, fragments: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return packed token ids for non-empty fragments, using ``encode_fn`` for cache misses."""
        data, offsets = flatten_bytes(fragments)
        # Add 1 to each byte so that zero padding and empty slots never match real text.
        keys = _padded(data + 1, offsets, _MEMO_BYTES).view(np.uint64)
        slots = reduce(
            lambda acc, part: hash_longs(acc ^ part), keys.view(np.int64).T, 0
        )
        slots = slots % _MEMO_SLOTS
        is_short = np.diff(offsets) <= _MEMO_BYTES
        entries = self._table.take(slots)
        is_miss = ~is_short | (entries["key"] != keys).any(axis=1)

        encoded_misses = encode_fn(fragments.filter(is_miss))
        new_entries = entries.compress(is_miss)
        ids, id_offsets = flatten_bytes(encoded_misses)
        ids = ids.view(ID_TYPE)
        id_offsets = id_offsets // ID_TYPE.itemsize
        new_entries["key"], new_entries["n_ids"] = keys[is_miss], np.diff(id_offsets)
        new_entries["ids"] = _padded(ids, id_offsets, _MEMO_IDS)
        is_cacheable = is_short[is_miss] & (np.diff(id_offsets) <= _MEMO_IDS)
        self._table.put(
            slots[is_miss][is_cacheable], new_entries.compress(is_cacheable)
        )

        hits = entries.compress(~is_miss)
        id_mask = np.arange(_MEMO_IDS) < hits["n_ids"][:, None]
        cached_ids = to_binary_array(
            hits["ids"][id_mask].astype(ID_TYPE), lengths_to_offsets(hits["n_ids"])
        )
        indices = (
            np.where(is_miss, len(hits) + np.cumsum(is_miss), np.cumsum(~is_miss)) - 1
        )
        return pa.concat_arrays([cached_ids, encoded_misses]).take(indices)


def _padded(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad each row to ``width`` values."""
    windows = sliding_window_view(np.pad(values, (0, width)), width)
    return windows[offsets[:-1]] * (np.arange(width) < np.diff(offsets)[:, None])


def _load(definition: str) -> Tokenizer:
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark allocates one core per task.
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID_TYPE
    )
