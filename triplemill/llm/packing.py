"""Pack documents into fixed-length training sequences with little padding and few splits.

``split_into_chunks`` tokenizes documents and splits only those longer than a sequence.
``assign_chunks_to_sequences`` solves a cutting-stock problem on the chunk length histogram, ranks
the chunks of each length, and assigns them to the solution's slots by rank. ``pack_documents`` does
both, and also splits chunks that fit no low-padding pattern. ``assemble_sequences`` concatenates
the token ids.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplemill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    row_indices,
    split_batches,
)
from triplemill.llm.corpus import (
    select_id_and_text,
    join_materialized,
    get_shuffle_partitions,
)
from triplemill.llm.cutting_stock import Pattern, plan_bins, select_tight_patterns
from triplemill.llm.sparse_join import join_sparse
from triplemill.llm.tokenizing import ID_TYPE, broadcast_encoder
from triplemill.operators.joins import join_on
from triplemill.scratch import materialize, release
from triplemill.session import register_module_by_value
from triplemill.sizing import create_small_df

register_module_by_value(__name__)

SEQUENCE_TOKENS = 1024
MAX_PADDING = 0.01

_SLOTS_SCHEMA = (
    "size long, first_rank long, end_rank long, first_token long, run long, stride long"
)


def split_into_chunks(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document and split it into chunks of at most ``capacity`` tokens.

    Returns ``doc_id, start, length, doc_tokens, ids``, where ``ids`` holds little-endian uint32s.
    Every document ends with ``end_id``, so null or empty text yields one chunk of length 1.
    Duplicate rows and rows with a null id are processed normally, extra columns are ignored, and
    empty input yields no chunks.
    """
    return _make_chunker(docs.sparkSession, tokenizer_path, end_id, capacity)(docs)


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add a zero-based, contiguous ``sequence_id`` and ``offset`` to chunks without splitting them.

    Each chunk must have a ``length`` from 1 to ``capacity``. Other columns are preserved and used
    as tie-breakers, so the result is independent of partitioning. Duplicate rows each get a slot.
    """
    chunk_structs = materialize(
        chunks.drop("sequence_id", "offset").select(F.struct("*").alias("piece"))
    )
    return _assign_slots(chunk_structs, capacity, max_room=capacity)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    max_padding: float = MAX_PADDING,
    payload: Callable[[Column], Column] = lambda ids: ids.alias("ids"),
) -> DataFrame:
    """Tokenize and chunk documents, then assign each chunk a position in a sequence.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset`` for each chunk. Nulls
    and duplicates are handled as in ``split_into_chunks``.

    Some lengths, such as just over half a sequence, fit no pattern well. Patterns whose padding
    ratio exceeds ``max_padding`` are therefore dropped if that saves a sequence. Their chunks are
    concatenated and split at sequence boundaries.

    ``payload`` maps a chunk's token ids to an aliased column that replaces ``ids``. Only that
    column is materialized and shuffled, so documents with a chunk to split are tokenized again.
    """
    chunker = _make_chunker(docs.sparkSession, tokenizer_path, end_id, capacity)
    chunk_key = F.struct("doc_id", "start", F.xxhash64("ids").alias("digest")).alias(
        "key"
    )
    chunk = F.struct(
        "doc_id", "start", "length", payload(F.col("ids")), "doc_tokens", chunk_key
    )
    chunk_structs = materialize(chunker(docs).select(chunk.alias("piece")))
    assigned = materialize(
        _assign_slots(chunk_structs, capacity, max_room=int(max_padding * capacity))
    )
    release(chunk_structs)

    fits_in_sequence = F.col("offset") + F.col("length") <= capacity
    unsplit = assigned.where(fits_in_sequence).drop("key")
    overflowing = assigned.where(~fits_in_sequence)
    doc_key = F.struct("doc_id").alias(
        "owner"
    )  # The struct makes the join key null-safe.
    overflow_doc_keys = materialize(overflowing.select(doc_key).distinct())
    if overflow_doc_keys.isEmpty():
        return unsplit
    retokenized = chunker(
        join_sparse(
            select_id_and_text(docs).select("*", doc_key),
            overflow_doc_keys,
            "owner",
            "left_semi",
        )
    )
    token_ids = retokenized.select(
        chunk_key, F.col("ids").alias("all_ids")
    ).dropDuplicates(["key"])
    split_chunks = join_on(overflowing, token_ids, "key").selectExpr(
        "doc_id",
        "start",
        "doc_tokens",
        "all_ids",
        f"stack(2, 0L, {capacity} - offset, sequence_id, offset,"
        f" {capacity} - offset, offset + length - {capacity}, sequence_id + 1, 0L)"
        " AS (skipped, length, sequence_id, offset)",
    )
    id_bytes = ID_TYPE.itemsize
    sliced_ids = F.expr(
        f"substr(all_ids, int(skipped * {id_bytes} + 1), int(length * {id_bytes}))"
    )
    split_chunks = split_chunks.withColumn("start", F.expr("start + skipped")).select(
        "*", payload(sliced_ids)
    )
    return unsplit.unionByName(split_chunks.select(*unsplit.columns))


def assemble_sequences(
    assigned_chunks: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate each sequence's token ids in offset order and pad them to ``capacity``.

    Returns ``sequence_id, n_tokens, doc_ids, offsets, ids``.
    """
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.rpad(ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
    )


def _make_chunker(
    spark: SparkSession, tokenizer_path: str, end_id: int, capacity: int
) -> Callable[[DataFrame], DataFrame]:
    """Broadcast the tokenizer once and return a reusable ``split_into_chunks`` transform."""
    get_encoder = broadcast_encoder(spark, tokenizer_path, end_id)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, doc_offsets = get_encoder().encode(batch["text"])
            doc_tokens = np.diff(doc_offsets)
            first_chunk = lengths_to_offsets(-(-doc_tokens // capacity))
            doc_indices = row_indices(first_chunk)
            start = (np.arange(len(doc_indices)) - first_chunk[doc_indices]) * capacity
            chunk_offsets = np.append(doc_offsets[doc_indices] + start, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": start,
                    "length": np.diff(chunk_offsets),
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": to_binary_array(ids, chunk_offsets),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return lambda docs: select_id_and_text(docs).mapInArrow(chunk_batches, schema)


def _assign_slots(chunk_structs: DataFrame, capacity: int, max_room: int) -> DataFrame:
    """Return the fields of each ``piece`` struct with its ``sequence_id`` and ``offset``.

    A chunk that is not assigned to a pattern may overflow its sequence.
    """
    # Salt the ranking to avoid skew: most chunks may have the same length, such as a full sequence.
    salt = F.pmod(F.xxhash64("piece"), F.lit(get_shuffle_partitions(chunk_structs)))
    salted = chunk_structs.withColumns(
        {"size": F.col("piece.length").cast("long"), "salt": salt}
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("size").orderBy("salt")
    ) - F.col("count")
    bucket_counts = materialize(
        salted.groupBy("size", "salt").count().withColumn("earlier", rank_offset)
    )
    demand = np.zeros(capacity, np.int64)
    for size, count in bucket_counts.groupBy("size").sum("count").take(capacity + 1):
        if size is None or not 1 <= size <= capacity:
            raise ValueError(f"Every piece needs a length from 1 to {capacity}")
        demand[size - 1] = count
    plan = select_tight_patterns(plan_bins(demand), capacity, max_room)
    slots = create_small_df(
        chunk_structs.sparkSession, _iter_slots(plan, demand), _SLOTS_SCHEMA
    )

    bucket_rank = (
        F.row_number().over(Window.partitionBy("size", "salt").orderBy("piece")) - 1
    )
    ranked = join_materialized(
        salted.withColumn("place", bucket_rank), bucket_counts, ["size", "salt"]
    )
    return (
        ranked.withColumn("rank", F.col("earlier") + F.col("place"))
        .join(F.broadcast(slots), "size")
        .where("first_rank <= rank AND rank < end_rank")
        .withColumn("nth", F.col("rank") - F.col("first_rank"))
        .withColumn(
            "token", F.expr("first_token + (nth div run) * stride + (nth % run) * size")
        )
        .selectExpr(
            "piece.*",
            f"token div {capacity} sequence_id",
            f"token % {capacity} AS offset",
        )
    )


def _iter_slots(
    plan: dict[Pattern, int], demand: np.ndarray
) -> Iterator[tuple[int, ...]]:
    """Yield a few rows per chunk size that map rank ranges to global token offsets.

    Starting at ``first_token``, ``run`` consecutive chunks are placed every ``stride`` tokens.
    Chunks not covered by the plan are placed contiguously after the planned sequences.
    """
    n_assigned: Counter[int] = Counter()
    capacity, global_offset = len(demand), 0
    for pattern, n_sequences in sorted(plan.items()):
        offset = 0
        for size, run_length in reversed(pattern):
            first_rank = n_assigned[size]
            n_assigned[size] += run_length * n_sequences
            yield size, first_rank, n_assigned[
                size
            ], global_offset + offset, run_length, capacity
            offset += run_length * size
        global_offset += n_sequences * capacity
    for size, n_chunks in enumerate(demand.tolist(), 1):
        if n_remaining := n_chunks - n_assigned[size]:
            yield size, n_assigned[size], n_chunks, global_offset, 1, size
            global_offset += n_remaining * size
