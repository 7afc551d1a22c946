"""Cluster near-duplicate texts by edit distance, using embedding bands to generate candidates.

Any two texts that share a band and are within the edit threshold end up in the same cluster,
regardless of band size. Texts in a large band are first compared only with its most representative
text (the pivot), so large sets of near-duplicates merge in one pass. Bands that still span multiple
clusters are then searched exhaustively.

Candidate pairs are filtered by length and character counts before their texts are fetched. Every
edge is verified, so there are no false positives. An edge is missed only if the texts share no
band, which is likely when edits are spaced more closely than a band's window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.llm.arrays import flatten_bytes
from triplemill.llm.band_pairs import (
    SMALL_BAND,
    edit_distance_lower_bound,
    find_candidate_pairs,
    find_spanning_edges,
    find_tile_candidates,
)
from triplemill.llm.bucket_linking import ConnectedComponents
from triplemill.llm.corpus import (
    select_id_and_text,
    join_materialized,
    get_shuffle_partitions,
)
from triplemill.llm.edit_fingerprints import MAX_EDITS, sketch_of
from triplemill.llm.packed_text import rowwise_distances, packed
from triplemill.llm.sparse_join import join_sparse
from triplemill.scratch import materialize, release, limit_output_files

_SKETCH_BYTES = 1024


def edit_duplicate_groups(docs_df: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Return ``doc_id, fingerprint, class_id`` per row; ``class_id`` is the cluster's minimum id.

    Texts are linked if they share a band and are within ``max_edits``. Exact duplicates, including
    null or empty texts and duplicate rows, are merged first. Null ids are ignored when choosing
    ``class_id``. Texts are never truncated, extra columns are ignored, and empty input returns no
    rows.
    """
    texts = select_id_and_text(docs_df).withColumn("digest", F.unhex(F.md5("text")))
    sketched_df = texts.withColumns(
        {"size": F.length("text"), "sketch": sketch_of("text")}
    )
    indexed_df = sketched_df.withColumn("id", F.monotonically_increasing_id())
    sketches = materialize(
        indexed_df.select("doc_id", "digest", "id", "size", "sketch.*")
    )

    with limit_output_files(docs_df.sparkSession, _SKETCH_BYTES * sketches.count()):
        digest_counts_df = sketches.groupBy("digest").agg(
            F.min("id").alias("first"), F.count("*").alias("n")
        )
        rows_df = join_sparse(
            sketches,
            materialize(digest_counts_df.where("n > 1").drop("n")),
            "digest",
            "left",
        )
        deduped_df = rows_df.where("first IS NULL OR first = id")
        components = ConnectedComponents(
            docs_df.sparkSession,
            lambda pairs: _verified(pairs, deduped_df, texts, max_edits),
        )
        _link_duplicates(components, deduped_df, texts, max_edits)

        rows_df = rows_df.selectExpr(
            "doc_id", "fingerprint", "coalesce(first, id) AS id"
        )
        labeled_df = materialize(components.label(rows_df))
        class_ids_df = labeled_df.groupBy("group").agg(
            F.min("doc_id").alias("least"), F.count("*")
        )
        class_ids_df = materialize(
            class_ids_df.toDF("group", "least", "n").where("n > 1")
        )
    release(sketches)
    result_df = join_sparse(labeled_df, class_ids_df, "group", "left")
    return result_df.selectExpr(
        "doc_id", "fingerprint", "coalesce(least, doc_id) AS class_id"
    )


def _link_duplicates(
    components: ConnectedComponents,
    sketches: DataFrame,
    texts: DataFrame,
    max_edits: int,
) -> None:
    keyed_df = sketches.withColumn("reach", F.col("size") + max_edits)
    keyed_df = keyed_df.withColumn("key", F.explode(F.array_distinct("bands")))
    shared_bands_df = materialize(keyed_df.groupBy("key").count().where("count > 1"))
    members_df = join_sparse(
        keyed_df.select("key", "id", "digest", "size", "reach"), shared_bands_df, "key"
    )
    members_df = materialize(members_df)
    large_bands_df = members_df.where(f"count > {SMALL_BAND}")
    # Texts with fewer edits share more bands with their cluster, so as pivots they link more texts.
    weights_df = materialize(
        large_bands_df.groupBy("id").agg(F.sum("count").alias("weight"))
    )
    pivot = F.max_by(
        F.struct("id", "size", "reach"), F.struct("weight", "digest")
    ).alias("pivot")
    pivots_df = materialize(
        join_materialized(large_bands_df, weights_df, "id").groupBy("key").agg(pivot)
    )
    components.try_pairs(
        join_materialized(large_bands_df, pivots_df, "key")
        .where("id != pivot.id AND size <= pivot.reach AND pivot.size <= reach")
        .selectExpr("id AS a", "pivot.id AS b")
        .distinct()
    )
    unresolved_df = components.open_buckets(members_df)
    bands_df = materialize(
        unresolved_df.select("key", "n_members", "main_group").distinct()
    )
    if not bands_df.isEmpty():
        remaining_df = join_sparse(
            keyed_df.select("key", "id", "size", "counts", "bands"), bands_df, "key"
        )
        remaining_df = components.label(remaining_df)
        is_small_band = F.col("n_members") <= SMALL_BAND
        edges_df = _find_edges_in_large_bands(
            remaining_df.where(~is_small_band), sketches, texts, max_edits
        )
        components.try_pairs(
            find_candidate_pairs(remaining_df.where(is_small_band), max_edits), edges_df
        )
    for df in (
        shared_bands_df,
        members_df,
        weights_df,
        pivots_df,
        unresolved_df,
        bands_df,
    ):
        release(df)


def _find_edges_in_large_bands(
    members_df: DataFrame, sketches: DataFrame, texts: DataFrame, max_edits: int
) -> DataFrame | None:
    candidates_df = materialize(find_tile_candidates(members_df, max_edits))
    if candidates_df.isEmpty():
        return None
    packed_texts_df = _materialize_packed_texts(
        _filter_by_ids(sketches, candidates_df), texts
    )
    return find_spanning_edges(
        join_materialized(candidates_df, packed_texts_df, "id"), max_edits
    )


def _verified(
    pairs: DataFrame, sketches: DataFrame, texts: DataFrame, max_edits: int
) -> DataFrame:
    """Filter the materialized pairs ``a, b`` to those within ``max_edits``."""

    def passes_count_filter(left: pa.Array, right: pa.Array) -> np.ndarray:
        return (
            edit_distance_lower_bound(flatten_bytes(left)[0], flatten_bytes(right)[0])
            <= max_edits
        )

    def is_within_max_edits(left: pa.Array, right: pa.Array) -> np.ndarray:
        return rowwise_distances(left, right, max_edits) <= max_edits

    if pairs.isEmpty():
        return pairs
    char_counts_df = materialize(
        _filter_by_pairs(sketches, pairs).select("id", "counts")
    )
    candidates_df = materialize(
        _filter_pairs(pairs, char_counts_df, passes_count_filter)
    )
    repartitioned_df = candidates_df.repartition(
        get_shuffle_partitions(candidates_df), "a", "b"
    )
    return _filter_pairs(
        repartitioned_df,
        _materialize_packed_texts(_filter_by_pairs(sketches, candidates_df), texts),
        is_within_max_edits,
    )


def _materialize_packed_texts(sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialize the ``id`` and packed text (``frame``) of each sketch."""
    matched_df = join_sparse(
        texts, materialize(sketches.select("id", "digest")), "digest"
    )
    return materialize(
        matched_df.select("id", packed("text").alias("frame")).dropDuplicates(["id"])
    )


def _filter_by_pairs(sketches: DataFrame, pairs: DataFrame) -> DataFrame:
    return _filter_by_ids(sketches, pairs.selectExpr("explode(array(a, b)) AS id"))


def _filter_by_ids(sketches: DataFrame, ids_df: DataFrame) -> DataFrame:
    return join_sparse(
        sketches, materialize(ids_df.select("id").distinct()), "id", "left_semi"
    )


def _filter_pairs(
    pairs: DataFrame,
    lookup_df: DataFrame,
    predicate: Callable[[pa.Array, pa.Array], np.ndarray],
) -> DataFrame:
    """Keep the pairs ``a, b`` whose values in a materialized (id, value) table satisfy ``predicate``.

    Uses ``mapInArrow`` because one task may process many partitions. A UDF in a filter would hold
    one memory page per partition until the task ends, and Spark cannot spill those pages.
    """

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["a", "b"]).filter(predicate(batch["x"], batch["y"]))

    with_left_df = join_materialized(
        pairs.select("a", "b"), lookup_df.toDF("a", "x"), "a"
    )
    return join_materialized(with_left_df, lookup_df.toDF("b", "y"), "b").mapInArrow(
        filter_batches, "a long, b long"
    )
