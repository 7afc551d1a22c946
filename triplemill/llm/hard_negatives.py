"""Hard negative mining for contrastive training.

A hard negative has a different label from its anchor but scores close to a positive. Scores are
inner products of integer-scaled vectors, so results are exact and reproducible across machines.

Each row is stored with its ``bit_codes``. Rows and anchors are hash-partitioned into shards, and
each task processes a bounded-size tile: one row shard paired with one anchor shard. Within a tile,
popcounts give a score interval for every pair, and exact scores are computed only where it overlaps
the target range. Each tile returns only its top-k rows per anchor, and neither side is collected to
the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from triplemill.llm.bit_codes import (
    CODES_PER_VECTOR,
    Quantizer,
    QuantizedVectors,
    QuantizedQuery,
)
from triplemill.llm.vectors import (
    as_lists,
    as_matrix,
    most_common_dimension,
    finite_vector,
)
from triplemill.scratch import materialize
from triplemill.session import register_module_by_value

register_module_by_value(__name__)

# Approximate number of vector elements per tile, for indexed rows and for anchors.
ROW_ENTRIES_PER_TILE = 1 << 21
ANCHOR_ENTRIES_PER_TILE = 1 << 20

_MIN_PAIRS_PER_TILE = 1 << 20
_ANCHORS_AT_ONCE = 256
_MAX_SCORE = 2.0**62
_ROW = ("vec_id", "label", "vector")
_INDEX_SCHEMA = (
    "vec_id long, label string, vector array<int>,"
    " signs array<long>, alignments array<double>, residual double"
)
# A hash of the label and vector distinguishes anchors that share an id.
_ANCHOR = ("anchor_id", "anchor_digest")
_POSITIVE = ("positive_rank", "positive_id", "positive_score")


@dataclass(frozen=True)
class VectorIndex:
    """A materialized ``vec_id, label, vector`` table of integer vectors and their bit codes."""

    rows: DataFrame
    n_rows: int
    coder: Quantizer
    scale: float


def index_embeddings(
    embeddings: DataFrame, scale: float = 256, codes_per_vector: int = CODES_PER_VECTOR
) -> VectorIndex:
    """Index ``vec_id, label, embedding`` rows, converting each element x to ``floor(scale * x)``.

    A row is dropped if its id, label or vector is null, if an element is null, non-finite or too
    large for scores to fit a long, or if its vector is empty or not of the most common dimension.
    Rows are deduplicated, other columns are ignored, and empty input produces an empty index.
    """
    dimension = most_common_dimension(_scale_embeddings(embeddings, scale))
    quantizer = Quantizer(max(dimension, 1), codes_per_vector)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs, alignments, residuals = quantizer.encode(
                as_matrix(batch["vector"], dimension)
            )
            sign_words = signs.reshape(-1, batch.num_rows).T.view(np.int64)
            codes = as_lists(sign_words), as_lists(alignments.T), residuals
            yield pa.record_batch(
                [*batch, *codes], [*_ROW, "signs", "alignments", "residual"]
            )

    deduped_df = (
        _scale_embeddings(embeddings, scale)
        .where(F.size("vector") == dimension)
        .distinct()
    )
    index_df = materialize(deduped_df.mapInArrow(encode_batches, _INDEX_SCHEMA))
    return VectorIndex(index_df, index_df.count(), quantizer, scale)


def mine_hard_negatives(
    index: VectorIndex,
    anchors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 5,
    min_percent: int = 80,
    max_percent: int = 100,
) -> DataFrame:
    """Return ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` rows.

    ``anchors`` are embedding rows, preprocessed like the index. An anchor's positives are the
    top-scoring rows with its label. Each positive's negatives are the top rows with other labels
    that score from ``min_percent`` to ``max_percent`` of the positive's score, ranked from 1. The
    upper limit filters out likely false negatives.

    Ranking is by descending score, then ascending id, and excludes rows with the anchor's id.
    Anchors without positives and positives without negatives produce no rows.
    """
    valid_df = _scale_embeddings(anchors, index.scale).where(
        F.size("vector") == index.coder.dimension
    )
    deduped_df = valid_df.distinct().withColumnRenamed("vec_id", "anchor_id")
    anchors = materialize(
        deduped_df.withColumn("anchor_digest", F.xxhash64("label", "vector"))
    )
    search = partial(_search, index, n_anchors=anchors.count())

    positives_df = search(
        anchors, partial(_find_positives, count=n_positives), _ANCHOR, n_positives
    )
    positives_by_anchor_df = positives_df.groupBy(*_ANCHOR).agg(
        F.collect_list(F.array("rank", "vec_id", "score")).alias("positives")
    )
    find_negatives = partial(
        _find_negatives, count=n_negatives, percents=(min_percent, max_percent)
    )
    queries_df = anchors.join(positives_by_anchor_df, list(_ANCHOR))
    return search(
        queries_df, find_negatives, (*_ANCHOR, *_POSITIVE), n_negatives
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


class _Shard:
    """The indexed rows of one tile, sorted by label."""

    def __init__(self, rows: pa.Table, quantizer: Quantizer) -> None:
        rows = rows.sort_by("label")
        self.ids = rows["vec_id"].to_numpy()
        self._vectors = as_matrix(rows["vector"], quantizer.dimension).astype(np.int64)
        signs = as_matrix(rows["signs"], quantizer.n_codes * quantizer.n_words).view(
            np.uint64
        )
        self.codes = QuantizedVectors(
            np.ascontiguousarray(signs.T).reshape(
                quantizer.n_codes, quantizer.n_words, -1
            ),
            np.ascontiguousarray(as_matrix(rows["alignments"], quantizer.n_codes).T),
            rows["residual"].to_numpy(),
        )
        self.spans, start = {}, 0
        for group in rows["label"].value_counts().to_pylist():
            self.spans[group["values"]] = slice(start, start := start + group["counts"])

    def ranked(
        self, indices: np.ndarray, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the given rows, by descending score and then id."""
        ids = self.ids[indices]
        scores = self._vectors[indices] @ query
        order = np.lexsort((ids, -scores))
        return ids[order], scores[order]


Finder = Callable[[_Shard, dict[str, Any], QuantizedQuery], Iterator[tuple[int, ...]]]


def _find_positives(
    shard: _Shard, anchor: dict[str, Any], probe: QuantizedQuery, count: int
) -> Iterator[tuple[int, ...]]:
    """Return ``(id, score)`` for the top ``count`` rows with the anchor's label.

    Rows with the highest upper bounds are scored first to set a pruning threshold for the rest.
    """
    span = shard.spans.get(anchor["label"], slice(0, 0))
    candidates = np.flatnonzero(shard.ids[span] != anchor["anchor_id"])
    if len(candidates) > count:
        upper = probe.intervals(shard.codes.take(span))[1][candidates]
        top_k = candidates[np.argpartition(upper, -count)[-count:]]
        candidates = candidates[
            upper >= shard.ranked(span.start + top_k, anchor["vector"])[1][-1]
        ]
    ids, scores = shard.ranked(span.start + candidates, anchor["vector"])
    return zip(ids[:count].tolist(), scores[:count].tolist(), strict=True)


def _find_negatives(
    shard: _Shard,
    anchor: dict[str, Any],
    probe: QuantizedQuery,
    count: int,
    percents: tuple[int, int],
) -> Iterator[tuple[int, ...]]:
    score_ranges = {
        (rank, vec_id, score): (
            -(-percents[0] * score // 100),
            percents[1] * score // 100,
        )
        for rank, vec_id, score in anchor["positives"]
    }
    min_scores, max_scores = zip(*score_ranges.values(), strict=True)
    lower, upper = probe.intervals(shard.codes)
    is_candidate = (upper >= min(min_scores)) & (lower <= max(max_scores))
    is_candidate[shard.spans.get(anchor["label"], slice(0, 0))] = False
    candidates = np.flatnonzero(is_candidate & (shard.ids != anchor["anchor_id"]))
    ids, scores = shard.ranked(candidates, anchor["vector"])
    for positive, (min_score, max_score) in score_ranges.items():
        for idx in np.flatnonzero((min_score <= scores) & (scores <= max_score))[
            :count
        ]:
            yield *positive, ids[idx], scores[idx]


def _search(
    index: VectorIndex,
    anchors: DataFrame,
    find: Finder,
    keys: tuple[str, ...],
    count: int,
    n_anchors: int,
) -> DataFrame:
    """Run ``find`` on every tile and return the top ``vec_id, score, rank`` rows per key."""
    quantizer = index.coder
    columns = (*keys, "vec_id", "score")

    def search_tile(tile_rows: pa.Table, tile_anchors: pa.Table) -> pa.Table:
        results = [np.empty((0, len(columns)), np.int64)]
        if tile_rows.num_rows and tile_anchors.num_rows:
            shard = _Shard(tile_rows, quantizer)
            for batch in tile_anchors.to_batches(_ANCHORS_AT_ONCE):
                probes = quantizer.probes(
                    as_matrix(batch["vector"], quantizer.dimension)
                )
                hits = [
                    (anchor["anchor_id"], anchor["anchor_digest"], *hit)
                    for anchor, probe in zip(batch.to_pylist(), probes, strict=True)
                    for hit in find(shard, anchor, probe)
                ]
                results.append(np.array(hits, np.int64).reshape(-1, len(columns)))
        return pa.table(list(np.concatenate(results).T), list(columns))

    n_anchor_shards = n_anchors * quantizer.dimension // ANCHOR_ENTRIES_PER_TILE + 1
    parallelism = anchors.sparkSession.sparkContext.defaultParallelism
    n_row_shards = max(
        index.n_rows * quantizer.dimension // ROW_ENTRIES_PER_TILE + 1,
        min(parallelism, index.n_rows * n_anchors // _MIN_PAIRS_PER_TILE)
        // n_anchor_shards,
    )
    row_tiles = _group_by_tile(
        index.rows, _ROW, n_row_shards, 1, n_anchor_shards, n_row_shards
    )
    anchor_tiles = _group_by_tile(
        anchors, _ANCHOR, n_anchor_shards, n_row_shards, n_row_shards, 1
    )
    schema = ", ".join(f"{name} long" for name in columns)
    hits_df = row_tiles.cogroup(anchor_tiles).applyInArrow(search_tile, schema)
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.withColumn("rank", rank).where(F.col("rank") <= count)


def _group_by_tile(
    side: DataFrame,
    keys: tuple[str, ...],
    n_shards: int,
    step: int,
    n_copies: int,
    stride: int,
) -> GroupedData:
    """Hash rows into shards, replicate to tiles ``shard * step + i * stride`` and group by tile."""
    first_tile = F.pmod(F.xxhash64(*keys), F.lit(n_shards)) * step
    tiles = F.sequence(first_tile, first_tile + (n_copies - 1) * stride, F.lit(stride))
    replicated_df = side.withColumn("tile", F.explode(tiles.cast("array<int>")))
    return replicated_df.repartitionById(n_shards * n_copies, "tile").groupBy("tile")


def _scale_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    """Return valid rows as ``vec_id, label, vector``, with string labels and scaled int vectors."""
    vector = F.col("embedding").cast("array<double>")
    max_abs = scale * F.greatest(F.array_max(vector), -F.array_min(vector)) + 1
    valid_vector = F.when(
        max_abs * max_abs * F.size(vector) < _MAX_SCORE, finite_vector()
    )
    int_vector = F.transform(
        valid_vector, lambda x: F.floor(x * float(scale)).cast("int")
    )
    ids = F.col("vec_id").cast("long")
    labels = F.col("label").cast("string")
    return embeddings.select(ids, labels, int_vector).toDF(*_ROW).dropna()
