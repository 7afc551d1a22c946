"""Near-duplicate removal with SimHash (Charikar, STOC 2002).

Texts are read once to compute fingerprints. Fingerprints are deduplicated before the similarity
search, so exact duplicates collapse to one row, and only fingerprints and ids are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.llm.arrays import SPARK_HASH_SEED, split_batches
from triplemill.llm.corpus import (
    document_key,
    join_materialized,
    pack_keyed_rows,
    sanitized_text,
)
from triplemill.llm.hamming import BITS, find_pairs_within_distance
from triplemill.llm.sparse_join import join_sparse
from triplemill.operators.components import connected_components
from triplemill.scratch import materialize, release
from triplemill.session import register_module_by_value

register_module_by_value(__name__)

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

_SHINGLE_BATCH_SIZE = (
    1 << 16
) - 1  # Largest batch that cannot overflow the uint16 counters.


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash fingerprint of UTF-8 text as a signed long.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set
    in the XXH64 hash of more than half of the space-joined shingles, including duplicates, so a tie
    gives 0. Text with fewer than ``shingle_words`` words forms a single shingle, and text with no
    words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SPARK_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` per row, with the fingerprint as 16 hex digits.

    Documents are connected if their fingerprints are within Hamming distance ``max_bits``.
    ``component_id`` is the smallest non-null id in the connected component, or null if all of its
    ids are null. Null texts and texts with no words form one group. Duplicate rows are preserved,
    extra columns are ignored, and empty input yields no rows.
    """
    members = _cluster_fingerprints(docs, shingle_words, max_bits)
    component_ids = members.groupBy("group").agg(
        F.min("document.doc_id").alias("component_id")
    )
    return join_materialized(members, materialize(component_ids), "group").select(
        "document.doc_id",
        F.lower(F.lpad(F.hex("code"), BITS // 4, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the
    text, and an arbitrary row is kept among those with the same id and text.
    """
    members = _cluster_fingerprints(docs, shingle_words, max_bits)
    sort_key = F.struct(F.col("document.doc_id").isNull(), "document")
    groups = members.groupBy("group").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("n_rows")
    )
    duplicate_groups = materialize(
        groups.where("n_rows > 1").selectExpr("group", "best.document AS best")
    )
    member_counts = (
        join_materialized(members, duplicate_groups, "group")
        .groupBy("document", "best")
        .count()
    )
    # Track only the affected documents: those to drop, and those to keep that have duplicate rows.
    keep_flags = member_counts.selectExpr(
        "document", "document = best AS stays", "count AS n_rows"
    )
    affected = materialize(keep_flags.where("NOT stays OR n_rows > 1").drop("n_rows"))
    release(members)
    release(duplicate_groups)

    keyed_rows = pack_keyed_rows(docs)
    unaffected = join_sparse(keyed_rows, affected, "document", "left_anti")
    if (duplicate_keys := affected.where("stays")).isEmpty():
        return unaffected.select("row.*")
    deduplicated = join_sparse(
        keyed_rows, duplicate_keys, "document", "left_semi"
    ).dropDuplicates(["document"])
    return unaffected.unionByName(deduplicated).select("row.*")


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_bits: int
) -> DataFrame:
    """Cluster documents by fingerprint and return a materialized ``document, code, group`` table.

    ``code`` is the document's fingerprint, and ``group`` is its cluster's representative code.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            codes = pa.array(
                [simhash(text, shingle_words) for text in texts], pa.int64()
            )
            yield pa.record_batch({"document": batch["document"], "code": codes})

    texts = docs.select(document_key(), sanitized_text())
    schema = texts.select("document", F.lit(0).cast("long").alias("code")).schema
    fingerprints = materialize(texts.mapInArrow(compute_fingerprints, schema))
    distinct_codes = materialize(fingerprints.select("code").distinct())
    edges = find_pairs_within_distance(distinct_codes, max_bits).selectExpr(
        "string(code)", "string(other)"
    )
    components = materialize(
        connected_components(edges).selectExpr(
            "bigint(node) code", "bigint(component) group"
        )
    )
    members = join_materialized(fingerprints, components, "code", "left")
    members = materialize(members.withColumn("group", F.coalesce("group", "code")))
    for table in (fingerprints, distinct_codes, components):
        release(table)
    return members
