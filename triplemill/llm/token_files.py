"""Store token ids as flat binary files that a training loop can memory-map.

A token folder contains shards of three files each, all little-endian and headerless:

- ``NAME.bin``: token ids as uint16, or uint32 if the vocabulary requires it;
- ``NAME.idx``: uint64 offsets into the token ids, one per document plus a final end offset;
- ``NAME.doc``: an int64 id per document, followed by a byte that is 1 if the id is null.

The ``manifest`` Parquet table lists the shards in ``doc_id`` order with their global token and
document offsets. It is written last and references only files from successful tasks. Each task
attempt uses unique file names, so a failed or retried task cannot corrupt a shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.filesystem import FileSystem
from triplemill.llm.arrays import to_binary_array, split_batches, spans
from triplemill.llm.corpus import select_id_and_text, get_shuffle_partitions
from triplemill.llm.tokenizing import ID_TYPE, broadcast_encoder
from triplemill.scratch import materialize, release
from triplemill.session import register_module_by_value
from triplemill.sizing import create_small_df
from triplemill.sources.task_files import open_file_system

register_module_by_value(__name__)

SHARD_TOKENS = 1 << 28
OFFSET_TYPE = np.dtype("<u8")
DOCUMENT_TYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])

_SHARDS_SCHEMA = "partition int, shard int, name string, id_bytes int, n_documents long, n_tokens long"
_MANIFEST_SCHEMA = f"{_SHARDS_SCHEMA}, first_document long, first_token long"
_DOCUMENTS_SCHEMA = "doc_id long, position long, start long, n_tokens long, ids binary"
_TOKENS_PER_BATCH = 1 << 20

EncodedBatch = tuple[
    pa.Array, np.ndarray, np.ndarray
]  # Document ids, flat token ids and their offsets.


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize the documents, write them in ascending ``doc_id`` order, and return the manifest.

    ``end_id`` is appended to each document, so a null or empty text yields only that token. Null
    ids sort first, ties are broken by text hash, and duplicate rows are kept. A shard is closed
    once it reaches ``shard_tokens`` tokens. Other columns are ignored, and empty input produces an
    empty manifest. Raises ``FileExistsError`` if the folder already has a manifest.
    """
    spark = docs.sparkSession
    hadoop_fs = FileSystem(spark, folder)
    if hadoop_fs.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    folder_uri = hadoop_fs.qualified(folder)
    get_encoder = broadcast_encoder(spark, tokenizer_path, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoder = get_encoder()
        id_bytes = 2 if encoder.largest_id < 1 << 16 else 4
        encoded = (
            (batch["doc_id"], *encoder.encode(batch["text"]))
            for batch in split_batches(batches)
        )
        for shard_id, first_batch in enumerate(encoded):
            name = f"tokens-{partition_id:06d}-{shard_id:04d}-{uuid4().hex[:12]}"
            counts = _write_shard(
                folder_uri, name, chain([first_batch], encoded), id_bytes, shard_tokens
            )
            row = (
                np.int32(partition_id),
                np.int32(shard_id),
                name,
                np.int32(id_bytes),
                *counts,
            )
            column_names = [field.split()[0] for field in _SHARDS_SCHEMA.split(",")]
            yield pa.record_batch([[value] for value in row], column_names)

    sort_keys = "doc_id", F.xxhash64("text")
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = materialize(sorted_docs.mapInArrow(write_partition, _SHARDS_SCHEMA))
    _add_global_offsets(shards).write.parquet(f"{folder}/manifest")
    release(shards)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id, position, start, n_tokens, ids`` for each document in a token folder.

    ``position`` is the document's global index and ``start`` is its global token offset, both
    zero-based. ``ids`` contains the token ids packed as little-endian uint32.
    """
    folder_uri = FileSystem(spark, folder).qualified(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            ids, offsets, documents = load_shard(
                folder_uri, entry["name"], entry["id_bytes"]
            )
            for span in spans(np.diff(offsets), _TOKENS_PER_BATCH):
                batch_offsets = offsets[span.start : span.stop + 1].astype(np.int64)
                batch_ids = ids[batch_offsets[0] : batch_offsets[-1]].astype(ID_TYPE)
                batch_docs = documents[span]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            batch_docs["doc_id"].copy(),
                            mask=batch_docs["is_null"].copy(),
                        ),
                        "position": entry["first_document"]
                        + np.arange(span.start, span.stop),
                        "start": entry["first_token"] + batch_offsets[:-1],
                        "n_tokens": np.diff(batch_offsets),
                        "ids": to_binary_array(
                            batch_ids, batch_offsets - batch_offsets[0]
                        ),
                    }
                )

    manifest = read_manifest(spark, folder)
    repartitioned = manifest.repartitionByRange(
        get_shuffle_partitions(manifest), "first_token"
    )
    return repartitioned.mapInArrow(read_partition, _DOCUMENTS_SCHEMA)


def load_shard(
    folder: str, name: str, id_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Load a shard's token ids, offsets and document records.

    Document ``i`` is ``ids[offsets[i]:offsets[i + 1]]``. Locally mounted files are memory-mapped.
    On an object store, only this shard is downloaded.
    """
    file_system, root = open_file_system(folder)
    open_file = (
        pa.memory_map
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system.open_input_file
    )

    def load_array(suffix: str, dtype: np.dtype) -> np.ndarray:
        with open_file(f"{root}/{name}.{suffix}") as file:
            return np.frombuffer(file.read_buffer(), dtype)

    id_dtype = np.dtype(f"<u{id_bytes}")
    return (
        load_array("bin", id_dtype),
        load_array("idx", OFFSET_TYPE),
        load_array("doc", DOCUMENT_TYPE),
    )


def _write_shard(
    folder: str,
    name: str,
    batches: Iterable[EncodedBatch],
    id_bytes: int,
    shard_tokens: int,
) -> tuple[int, int]:
    """Write batches until the shard is full, and return its document and token counts."""
    file_system, root = open_file_system(folder)
    file_system.create_dir(root)
    n_documents = n_tokens = 0
    with ExitStack() as stack:
        id_file, offset_file, document_file = (
            stack.enter_context(
                file_system.open_output_stream(f"{root}/{name}.{suffix}")
            )
            for suffix in ("bin", "idx", "doc")
        )
        offset_file.write(np.zeros(1, OFFSET_TYPE).tobytes())
        for doc_ids, token_ids, offsets in batches:
            documents = np.empty(len(doc_ids), DOCUMENT_TYPE)
            documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
            documents["is_null"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
            id_file.write(token_ids.astype(f"<u{id_bytes}").tobytes())
            offset_file.write((n_tokens + offsets[1:]).astype(OFFSET_TYPE).tobytes())
            document_file.write(documents.tobytes())
            n_documents, n_tokens = n_documents + len(doc_ids), n_tokens + len(
                token_ids
            )
            if n_tokens >= shard_tokens:
                break
    return n_documents, n_tokens


def _add_global_offsets(shards: DataFrame) -> DataFrame:
    """Add each shard's global document and token offsets using a two-level prefix sum.

    Partition offsets are computed on the driver from one row per partition. A window then adds
    the running total within each partition.
    """
    partition_totals = (
        shards.groupBy("partition").sum("n_documents", "n_tokens").collect()
    )
    rows, document_offset, token_offset = [], 0, 0
    for partition_id, n_documents, n_tokens in sorted(partition_totals):
        rows.append((partition_id, document_offset, token_offset))
        document_offset = document_offset + n_documents
        token_offset = token_offset + n_tokens
    partition_offsets = create_small_df(
        shards.sparkSession, rows, "partition int, documents long, tokens long"
    )
    window_clause = "OVER (PARTITION BY partition ORDER BY shard)"
    return shards.join(F.broadcast(partition_offsets), "partition").selectExpr(
        *shards.columns,
        f"documents + sum(n_documents) {window_clause} - n_documents AS first_document",
        f"tokens + sum(n_tokens) {window_clause} - n_tokens AS first_token",
    )
