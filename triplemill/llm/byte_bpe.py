"""Byte-level BPE tokenization that encodes each distinct word in the corpus exactly once.

1. Split texts into pre-tokens ("words"), one block of documents at a time. Each block is
   dictionary-encoded: it stores its distinct words and a word index for every position.
2. Hash-partition the words so that all occurrences of a word reach the same task, which encodes it
   once and reuses the ids. Even the most frequent word is sent only once per block.
3. Shuffle the ids back, join them to their blocks, and reassemble the documents by position.

Words and ids are shuffled as one compressed row per block and bucket, because one row per word
would take several times the size of the corpus. Decoding looks up ids in a broadcast table of token
bytes, which is only as large as the vocabulary.
"""

from __future__ import annotations

import base64
import hashlib
import sys
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    split_batches,
    spans,
    iter_text_slices,
)
from triplemill.llm.corpus import select_id_and_text, get_shuffle_partitions
from triplemill.llm.tokenizing import ID_TYPE
from triplemill.session import register_module_by_value

register_module_by_value(__name__)

# Standard byte-level pre-tokenizer: contractions and runs of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BLOCK_BYTES = 12 << 20

_WORD_END = b"\xff"  # Safe delimiter: this byte never occurs in valid UTF-8.
_UNASSIGNED = "\uffff"  # A noncharacter, so no Unicode version will ever assign it.
_WORDS_PER_BATCH = 1 << 19
_BLOCKS = "block binary, doc_ids array<long>, n_words array<long>, words binary, positions binary"

Ranks = Mapping[bytes, int]


def load_ranks(path: str) -> dict[bytes, int]:
    """Load a rank file with one Base64-encoded token and its id per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def merge_word(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word by repeatedly merging the lowest-ranked adjacent pair (leftmost on ties)."""
    get_rank, size = ranks.get, len(word)
    if (word_rank := get_rank(word)) is not None:
        return [word_rank]
    ends, previous = list(range(1, size + 1)), list(
        range(-1, size)
    )  # Indexed by token start.
    heap = [
        (r, i, i + 2)
        for i in range(size - 1)
        if (r := get_rank(word[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not 0 < middle < size or ends[middle] != end:
            continue
        ends[start], ends[middle], previous[end] = end, 0, start
        if start and (rank := get_rank(word[previous[start] : end])) is not None:
            heappush(heap, (rank, previous[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heappush(heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def encode_documents(
    docs_df: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, ids`` for every row, with token ids packed as little-endian uint32.

    No special tokens are used, and null or empty text yields no token ids. Duplicate rows and rows
    with a null ``doc_id`` are encoded normally. Extra columns are ignored, and empty input returns
    no rows.

    Letters and digits follow tiktoken's Unicode tables, so the ids match tiktoken's output.

    Each task holds either one block (about ``block_bytes`` of text, or a single longer document) or
    the distinct words of one shuffle partition in memory.
    """
    n_buckets = get_shuffle_partitions(docs_df)
    new_char_class = _new_unicode_char_class()
    broadcast_ranks = docs_df.sparkSession.sparkContext.broadcast(dict(ranks))

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_block(batch, pattern, new_char_class)
            for batch in split_batches(batches, block_bytes)
        )

    def bucket_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words in zip(batch["block"], batch["words"], strict=True):
                yield from _words_by_bucket(
                    block.as_py(), _unpack_words(words), n_buckets
                )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_buckets(batches, broadcast_ranks.value)

    def reassemble(blocks: pa.Table, encoded_buckets: pa.Table) -> pa.Table:
        return _reassemble_documents(blocks, encoded_buckets, n_buckets)

    # Sort so that task retries produce identical blocks. Both consumers reuse the same shuffle.
    texts_df = select_id_and_text(docs_df).sortWithinPartitions("doc_id", "text")
    blocks_df = texts_df.mapInArrow(build_blocks, _BLOCKS).repartition(
        n_buckets, "block"
    )
    words_df = blocks_df.mapInArrow(
        bucket_words, "block binary, bucket int, words binary"
    )
    encoded_df = words_df.repartitionById(n_buckets, "bucket").mapInArrow(
        encode, "block binary, bucket int, n_ids binary, ids binary"
    )
    cogrouped = blocks_df.groupBy("block").cogroup(encoded_df.groupBy("block"))
    return cogrouped.applyInArrow(reassemble, "doc_id long, ids binary")


def decode_ids(spark: SparkSession, ids: Column, ranks: Ranks) -> Column:
    """Decode packed token ids to bytes. Null is treated as empty; unknown ids raise an error."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    broadcast_vocab = spark.sparkContext.broadcast(
        [id_to_token.get(i) for i in range(max(id_to_token) + 1)]
    )

    @F.arrow_udf("binary")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_bytes = pa.array(broadcast_vocab.value, pa.large_binary())
        for column in columns:
            for span in iter_text_slices(column):
                data, offsets = flatten_bytes(column[span])
                tokens = token_bytes.take(data.view(ID_TYPE))
                if tokens.null_count:
                    raise ValueError("An id is not in the vocabulary")
                text, token_offsets = flatten_bytes(tokens)
                yield to_binary_array(text, token_offsets[offsets // ID_TYPE.itemsize])

    return decode(F.coalesce(ids, F.lit(b"")))


@cache
def _new_unicode_char_class() -> str:
    """Build a character class of code points in ``regex`` but not in tiktoken's older tables."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    assigned = regex.sub(r"[\p{Cn}\p{Co}]+", "", all_chars)
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    unknown = bytes(probe.encode_ordinary(assigned + _UNASSIGNED)).decode()
    code_points = np.array(sorted(map(ord, unknown)))
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"


def _pretokenize(
    texts: pa.Array, pattern: str, new_char_class: str
) -> Iterator[list[str]]:
    """Yield each text's pre-tokens, treating characters in ``new_char_class`` as unassigned."""
    splitter = regex.compile(pattern)
    for scalar, has_new_chars in zip(
        texts, pc.match_substring_regex(texts, new_char_class), strict=True
    ):
        text = scalar.as_py()
        if has_new_chars.as_py():
            matches = splitter.finditer(regex.sub(new_char_class, _UNASSIGNED, text))
            yield [text[match.start() : match.end()] for match in matches]
        else:
            yield splitter.findall(text)


def _build_block(
    docs: pa.RecordBatch, pattern: str, new_char_class: str
) -> pa.RecordBatch:
    word_to_index: dict[str, int] = defaultdict(count().__next__)
    positions, doc_offsets = array("I"), [0]
    for pretokens in _pretokenize(docs["text"], pattern, new_char_class):
        positions.extend(map(word_to_index.__getitem__, pretokens))
        doc_offsets.append(len(positions))

    # Give frequent words low indices and sort the rest, so both indices and words compress well.
    words = pa.array(list(word_to_index), pa.binary())
    positions = np.frombuffer(positions, np.uint32)
    log_frequency = np.log2(np.bincount(positions)).astype(np.int8)
    sort_keys = [("frequency", "descending"), ("word", "ascending")]
    order = pc.sort_indices(
        pa.table({"frequency": log_frequency, "word": words}), sort_keys
    ).to_numpy()
    packed_words = _pack_words(words.take(order).to_numpy(zero_copy_only=False))
    packed_positions = _pack_numbers(np.argsort(order).astype(np.uint32)[positions])

    doc_ids = docs["doc_id"].to_pylist()
    n_words = np.diff(doc_offsets).tolist()
    content = repr((doc_ids, n_words)).encode() + packed_words + packed_positions
    return pa.record_batch(
        {
            "block": [hashlib.sha256(content).digest()[:16]],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "n_words": [n_words],
            "words": [packed_words],
            "positions": [packed_positions],
        }
    )


def _bucket_order(words: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's word indices sorted by hash bucket, and the bucket offsets."""
    buckets = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % n_buckets
    return np.argsort(buckets, kind="stable"), lengths_to_offsets(np.bincount(buckets))


def _words_by_bucket(
    block: bytes, words: np.ndarray, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    order, offsets = _bucket_order(words, n_buckets)
    buckets = np.flatnonzero(np.diff(offsets)).astype(np.int32)
    if len(buckets):
        packed = [
            _pack_words(words[order[offsets[b] : offsets[b + 1]]]) for b in buckets
        ]
        yield pa.record_batch(
            {"block": [block] * len(buckets), "bucket": buckets, "words": packed}
        )


def _encode_buckets(
    batches: Iterator[pa.RecordBatch], ranks: Ranks
) -> Iterator[pa.RecordBatch]:
    ids_by_word: dict[bytes, bytes] = {}
    for batch in batches:
        n_ids, ids = [], []
        for packed in batch["words"]:
            words = _unpack_words(packed).tolist()
            for word in set(words).difference(ids_by_word):
                ids_by_word[word] = array("I", merge_word(word, ranks)).tobytes()
            word_ids = list(map(ids_by_word.__getitem__, words))
            n_ids.append(
                _pack_numbers(
                    np.fromiter(map(len, word_ids), ID_TYPE) // ID_TYPE.itemsize
                )
            )
            ids.append(zstandard.compress(b"".join(word_ids)))
        yield pa.record_batch(
            {
                "block": batch["block"],
                "bucket": batch["bucket"],
                "n_ids": n_ids,
                "ids": ids,
            }
        )


def _reassemble_documents(
    blocks: pa.Table, encoded_buckets: pa.Table, n_buckets: int
) -> pa.Table:
    """Rebuild one block's documents. The key is a content hash, so extra rows are duplicates."""
    encoded_buckets = encoded_buckets.sort_by("bucket").take(
        np.arange(0, len(encoded_buckets), len(blocks))
    )
    n_ids = np.concatenate(
        [np.zeros(0, ID_TYPE), *map(_unpack_numbers, encoded_buckets["n_ids"])]
    )
    flat_ids = b"".join(
        zstandard.decompress(ids.as_buffer()) for ids in encoded_buckets["ids"]
    )
    order, _ = _bucket_order(_unpack_words(blocks["words"][0]), n_buckets)
    word_ids = to_binary_array(
        np.frombuffer(flat_ids, ID_TYPE), lengths_to_offsets(n_ids)
    ).take(np.argsort(order))

    positions = _unpack_numbers(blocks["positions"][0])
    n_words = blocks["n_words"][0].values.to_numpy()
    word_offsets = lengths_to_offsets(n_words)
    chunks = []
    for span in spans(n_words, _WORDS_PER_BATCH):
        offsets = word_offsets[span.start : span.stop + 1]
        data, byte_offsets = flatten_bytes(
            word_ids.take(positions[offsets[0] : offsets[-1]])
        )
        chunks.append(to_binary_array(data, byte_offsets[offsets - offsets[0]]))
    documents = pa.table(
        {"doc_id": blocks["doc_ids"][0].values, "ids": pa.chunked_array(chunks)}
    )
    return pa.concat_tables([documents] * len(blocks))


def _pack_words(words: np.ndarray) -> bytes:
    return zstandard.compress(_WORD_END.join([*words.tolist(), b""]))


def _unpack_words(packed: pa.BinaryScalar) -> np.ndarray:
    return np.array(
        zstandard.decompress(packed.as_buffer()).split(_WORD_END)[:-1], object
    )


def _pack_numbers(numbers: np.ndarray) -> bytes:
    """Byte-shuffle 32-bit integers (group their bytes by position) and compress the result."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack_numbers(packed: pa.BinaryScalar) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8)
    return np.stack(np.split(byte_planes, 4), axis=1).ravel().view(ID_TYPE)
