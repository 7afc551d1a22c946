"""Clusters near-duplicate documents by shingle set similarity, using HyperMinHash sketches.

1. Sketch every text and deduplicate identical sets, so any number of copies becomes one row.
2. Assign sets that match on a whole band of registers to the same LSH bucket, and compare each set
   with one bucket representative.
3. Resolve buckets that still span several components with ``bucket_linking``. A passage shared by
   many documents creates large buckets of sets below the similarity threshold. Their members are
   re-bucketed by their rarest shingles, a prefix filter with no false negatives (Xiao et al.,
   WWW 2008).

Each pair's Jaccard similarity is estimated from the sketches, then verified on the full sets. This
requires a second scan of the texts, which outputs only the documents in shared buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplemill.llm.arrays import to_binary_array, flatten_bytes, split_batches
from triplemill.llm.bucket_linking import (
    MEMBER_COLUMNS,
    SMALL_BUCKET_SIZE,
    ConnectedComponents,
)
from triplemill.llm.corpus import (
    document_key,
    join_materialized,
    pack_keyed_rows,
    sanitized_text,
)
from triplemill.llm.hyperminhash import (
    REGISTER_DTYPE,
    Sketcher,
    set_digests,
    shingle_sets,
)
from triplemill.llm.sparse_join import join_sparse
from triplemill.llm.vectors import as_lists
from triplemill.scratch import materialize, release, limit_output_files
from triplemill.session import register_module_by_value

register_module_by_value(__name__)

SHINGLE_WORDS = 5
MIN_PERCENT = 80
MAX_MISS = (
    1e-5  # Maximum probability that a pair exactly at the threshold shares no band.
)
TILE_BYTES = 32 << 20

_SKETCHER = Sketcher()
_ESTIMATE_SIGMAS = (
    5  # Reject pairs estimated this many standard errors below the threshold.
)
_PAIRS_AT_ONCE = 4096
_SHINGLE_ROW_BYTES = 32
_SLICE_BYTES = 512 << 10
_DOCUMENT = "document struct<doc_id long, digest long>"
_SET = ["digest_1", "digest_2", "size"]

# Takes a tile's sets and the row indices of both sides of each pair; returns a boolean mask.
PairPredicate = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]


def similar_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    sketcher: Sketcher = _SKETCHER,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row.

    Documents are linked if the Jaccard similarity of their full shingle sets is at least
    ``min_percent`` percent. Each connected component is identified by its smallest document id, and
    the row with that id is marked ``kept``. A null or wordless text has no shingles and is never
    linked. A component's id is null only if all of its document ids are null. Duplicate rows get
    the same result, other columns are ignored, and empty input returns no rows.
    """
    labeled = _judge(docs, shingle_words, min_percent, sketcher)
    return labeled.selectExpr(
        "document.doc_id", "size AS n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    sketcher: Sketcher = _SKETCHER,
) -> DataFrame:
    """Return the rows that ``similar_groups`` marks as ``kept``, with all of their columns."""
    labeled = _judge(docs, shingle_words, min_percent, sketcher)
    duplicates = materialize(labeled.where("NOT kept").select("document").distinct())
    return join_sparse(
        pack_keyed_rows(docs), duplicates, "document", "left_anti"
    ).select("row.*")


def _judge(
    docs: DataFrame, shingle_words: int, percent: int, sketcher: Sketcher
) -> DataFrame:
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs at least one word, and a link 1 to 100 percent"
        )
    texts = docs.select(document_key(), sanitized_text())
    doc_sketches = materialize(_build_sketches(texts, shingle_words, sketcher))
    with limit_output_files(
        docs.sparkSession, 4 * sketcher.n_buckets * doc_sketches.count()
    ):
        sets = materialize(_distinct_sets(doc_sketches, percent, sketcher))
        members = _candidate_buckets(sets, percent)
        candidate_ids = materialize(members.select("id").distinct())
        candidates = materialize(
            join_sparse(sets.drop("keys"), candidate_ids, "id", "left_semi")
        )
        n_shingles = candidates.select(F.sum("size")).first()[0] or 0
        with limit_output_files(docs.sparkSession, _SHINGLE_ROW_BYTES * n_shingles):
            shingles = _load_shingle_sets(texts, candidates, shingle_words)
            sketches = candidates.select("id", "size", "registers")
            components = _link_duplicates(
                members, sketches, shingles, percent, sketcher
            )
        component_ids = _assign_component_ids(
            components.label(sets.select(*_SET, "id", "first_id", "n_rows"))
        )
    for table in (sets, members, candidate_ids, candidates, shingles):
        release(table)
    labeled = join_materialized(
        doc_sketches.drop("registers"), component_ids, _SET, "left"
    )
    labeled = labeled.withColumn(
        "component_id", F.coalesce("component_id", "document.doc_id")
    )
    return labeled.withColumn("kept", F.expr("document.doc_id <=> component_id"))


def _link_duplicates(
    members: DataFrame,
    sketches: DataFrame,
    shingles: DataFrame,
    percent: int,
    sketcher: Sketcher,
) -> ConnectedComponents:
    tables = {"sketches": sketches, "shingles": shingles}
    verify_pairs = partial(_confirm, **tables, percent=percent, sketcher=sketcher)
    components = ConnectedComponents(members.sparkSession, verify_pairs)
    components.try_pairs(_pair_with_bucket_representative(members))
    unresolved = components.open_buckets(members)
    is_large = F.col("n_members") > SMALL_BUCKET_SIZE
    if (large_buckets := unresolved.where(is_large)).isEmpty():
        components.settle(unresolved)
    else:
        prefix_buckets = _prefix_filter_buckets(shingles, large_buckets, percent)
        small_buckets = unresolved.where(~is_large).select(*MEMBER_COLUMNS)
        components.settle(components.open_buckets(small_buckets.union(prefix_buckets)))
        release(unresolved)
        release(prefix_buckets)
    return components


def _build_sketches(
    texts: DataFrame, shingle_words: int, sketcher: Sketcher
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES):
            shingles, offsets = shingle_sets(batch["text"], shingle_words)
            registers = sketcher.registers(shingles, offsets).ravel()
            packed = to_binary_array(
                registers, np.arange(len(offsets)) * sketcher.n_buckets
            )
            columns = (
                batch["document"],
                *set_digests(shingles, offsets),
                np.diff(offsets),
                packed,
            )
            yield pa.record_batch(list(columns), ["document", *_SET, "registers"])

    schema = f"{_DOCUMENT}, digest_1 long, digest_2 long, size long, registers binary"
    return texts.mapInArrow(sketch_batches, schema)


def _distinct_sets(
    doc_sketches: DataFrame, percent: int, sketcher: Sketcher
) -> DataFrame:
    """Return each distinct non-empty set with an ``id``, one of its documents and band ``keys``."""
    banding = sketcher.banding(percent / 100, MAX_MISS)

    def add_band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = sketcher.band_keys(_register_matrix(batch), *banding)
            yield batch.append_column("keys", as_lists(keys))

    merged = (
        doc_sketches.where("size > 0")
        .groupBy(_SET)
        .agg(
            F.min("document.doc_id").alias("first_id"),
            F.count("*").alias("n_rows"),
            F.min("document").alias("document"),
            F.first("registers").alias("registers"),
        )
    )
    schema = merged.withColumn("keys", F.lit(None).cast("array<long>")).schema
    return merged.mapInArrow(add_band_keys, schema).withColumn(
        "id", F.monotonically_increasing_id()
    )


def _candidate_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Materialize the members of non-singleton buckets, with each bucket's ``first`` id."""
    bands = sets.select(F.explode("keys").alias("key"), "id", "size")
    buckets = bands.groupBy("key").agg(
        F.count("*").alias("n"),
        F.min("id").alias("first"),
        F.max("size").alias("largest"),
    )
    shared_buckets = materialize(buckets.where("n > 1").drop("n"))
    max_match_size = F.expr(f"100 * size div {percent}")
    members = materialize(
        join_sparse(bands, shared_buckets, "key").withColumn("reach", max_match_size)
    )
    release(shared_buckets)
    return members


def _load_shingle_sets(
    texts: DataFrame, wanted: DataFrame, shingle_words: int
) -> DataFrame:
    """Materialize ``id, shingles`` for the candidate sets in ``wanted``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES):
            shingles, offsets = shingle_sets(batch["text"], shingle_words)
            lists = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
            yield batch.drop_columns("text").append_column("shingles", lists)

    matched = join_sparse(texts, wanted.select("document", "id"), "document").select(
        "id", "text"
    )
    return materialize(
        matched.distinct().mapInArrow(shingle_batches, "id long, shingles array<long>")
    )


def _pair_with_bucket_representative(members: DataFrame) -> DataFrame:
    """Return at most one pair per set. ``size`` is an upper bound, which suffices for tiling."""
    per_set = members.where("id != first").groupBy(F.col("id").alias("b"))
    return per_set.agg(F.min("first").alias("a"), F.expr("max(size + largest) AS size"))


def _prefix_filter_buckets(
    shingles: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    """Re-bucket the members by each of their rarest shingles and materialize the result.

    Shingles are ordered by frequency across these sets. The overlap of two sets cannot exceed the
    number of shingles either has from their rarest shared shingle onward, so that number bounds the
    size of a matching set. Beyond roughly the first fifth of a set, no match can reach the default
    threshold.
    """
    member_sets = join_sparse(shingles, members.select("id", "size").distinct(), "id")
    postings = member_sets.select(F.explode("shingles").alias("key"), "id", "size")
    shared_shingles = materialize(postings.groupBy("key").count().where("count > 1"))
    max_overlap = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("count"), "key")
    )
    ranked = join_sparse(postings, shared_shingles, "key").withColumn(
        "rest", max_overlap
    )
    max_match_size = F.expr(f"{100 + percent}L * rest div {percent} - size")
    prefixes = ranked.where(f"100L * rest >= {percent} * size").withColumn(
        "reach", max_match_size
    )
    buckets = materialize(prefixes.select(*MEMBER_COLUMNS))
    release(shared_shingles)
    return buckets


def _confirm(
    pairs: DataFrame,
    sketches: DataFrame,
    shingles: DataFrame,
    percent: int,
    sketcher: Sketcher,
) -> DataFrame:
    """Filter materialized pairs to those that meet the Jaccard similarity threshold.

    Full shingle sets are shuffled only for pairs that pass the sketch-based estimate.
    """
    passes_estimate = partial(
        _passes_estimated_jaccard, wanted=percent / 100, sketcher=sketcher
    )
    candidates = materialize(
        _filter_pairs(pairs, sketches, str(4 * sketcher.n_buckets), passes_estimate)
    )
    return _filter_pairs(
        candidates,
        shingles,
        "8 * size + 64",
        partial(_passes_exact_jaccard, percent=percent),
    )


def _filter_pairs(
    pairs: DataFrame, sets: DataFrame, pair_bytes: str, predicate: PairPredicate
) -> DataFrame:
    """Filter materialized pairs by a predicate, sending each set once to each tile that uses it."""

    def filter_tile(tile: pa.Table, tile_sets: pa.Table) -> pa.Table:
        (sorted_sets,) = tile_sets.sort_by("id").combine_chunks().to_batches()
        masks = [
            predicate(
                sorted_sets,
                *(
                    np.searchsorted(sorted_sets["id"], batch[col].to_numpy())
                    for col in "ab"
                ),
            )
            for batch in tile.to_batches(_PAIRS_AT_ONCE)
        ]
        return tile.filter(np.concatenate(masks)).select(["a", "b", "size"])

    if not (total_bytes := pairs.selectExpr(f"sum({pair_bytes})").first()[0]):
        return pairs
    parallelism = pairs.sparkSession.sparkContext.defaultParallelism
    n_tiles = max(total_bytes // TILE_BYTES + 1, min(parallelism, total_bytes >> 22))
    tile = f"int(pmod(xxhash64(a, b), {n_tiles})) AS tile"
    tile_set_ids = pairs.selectExpr(tile, "explode(array(a, b)) AS id").distinct()
    tile_pairs, tile_sets = (
        side.repartitionById(n_tiles, "tile").groupBy("tile")
        for side in (pairs.selectExpr("*", tile), join_sparse(sets, tile_set_ids, "id"))
    )
    return tile_pairs.cogroup(tile_sets).applyInArrow(
        filter_tile, "a long, b long, size long"
    )


def _passes_estimated_jaccard(
    sets: pa.RecordBatch,
    a: np.ndarray,
    b: np.ndarray,
    wanted: float,
    sketcher: Sketcher,
) -> np.ndarray:
    registers = _register_matrix(sets)
    sizes = sets["size"].to_numpy()
    estimates, n_filled = sketcher.similarities(
        registers[a], registers[b], sizes[a], sizes[b]
    )
    return estimates >= wanted - _ESTIMATE_SIGMAS * np.sqrt(
        wanted * (1 - wanted) / n_filled
    )


def _passes_exact_jaccard(
    sets: pa.RecordBatch, a: np.ndarray, b: np.ndarray, percent: int
) -> np.ndarray:
    values = sets["shingles"].values.to_numpy().view(np.uint64)
    offsets = sets["shingles"].offsets.to_numpy().astype(np.int64)
    overlaps = []
    for i, j in zip(a, b, strict=True):
        left = values[offsets[i] : offsets[i + 1]]
        right = values[offsets[j] : offsets[j + 1]]
        overlaps.append(
            np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
        )
    sizes = np.diff(offsets)
    return (100 + percent) * np.array(overlaps) >= percent * (sizes[a] + sizes[b])


def _assign_component_ids(sets: DataFrame) -> DataFrame:
    """Materialize the ``component_id`` of each set whose component has more than one row."""
    aggregates = F.min("first_id").alias("component_id"), F.sum("n_rows").alias("n")
    component_ids = materialize(
        sets.groupBy("group").agg(*aggregates).where("n > 1").drop("n")
    )
    labeled = materialize(
        join_materialized(sets, component_ids, "group").select(*_SET, "component_id")
    )
    release(component_ids)
    return labeled


def _register_matrix(sets: pa.RecordBatch) -> np.ndarray:
    return (
        flatten_bytes(sets["registers"])[0]
        .view(REGISTER_DTYPE)
        .reshape(sets.num_rows, -1)
    )
