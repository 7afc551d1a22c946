"""Transitive closure and reachability over a table of directed edges, with cycles allowed.

Small edge tables are broadcast, and the start nodes are distributed across tasks that run a
breadth-first search. Larger tables are traversed with iterative joins, materializing only the new
paths in each iteration. Transitive closure doubles the path length every iteration. Traversal from
given nodes starts with a few single hops and then adds increasingly long jumps (shortcut edges), so
it also takes a logarithmic number of iterations.

Known paths are bucketed by node pair and by start node and are never reshuffled. Each iteration
shuffles only its frontier and the candidate paths it generates.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.bucket_files import BucketSpec
from triplemill.operators.graph import union_all
from triplemill.operators.joins import join_on
from triplemill.operators.keyed_table import (
    KeyedTable,
    choose_bucket_count,
    count_rows_per_cell,
)
from triplemill.scratch import BucketedTable, materialize, release
from triplemill.session import register_module_by_value
from triplemill.sizing import collect_if_small, create_small_df

register_module_by_value(__name__)

MAX_BROADCAST_EDGES = 100_000

_OUTSIDE = " "  # Sentinel for a virtual root; no real node has this name.
_PLAIN_PASSES = 2
_HUB_DEGREE = 5
_EDGES_PER_BUCKET = 1_000  # Paths can far outnumber the edges.
_EDGES_PER_WALK_BUCKET = (
    25_000  # Each traversal iteration costs one task and one file per bucket.
)
_EDGES_PER_SEARCH_TASK = 2_000
_ROWS_PER_BATCH = 20_000
_PAIR = ["source", "target"]
_ONWARD = ("via", "target", "more")
_JOINED = (*_PAIR, "hops + more AS hops")
_PATHS = pa.schema(
    [("source", pa.string()), ("target", pa.string()), ("hops", pa.int32())]
)

_end_counts_cache: WeakKeyDictionary[DataFrame, dict[int, int]] = WeakKeyDictionary()


def closure(edges: DataFrame) -> DataFrame:
    """Return the transitive closure as a materialized table of ``source, target, hops``.

    ``edges`` has two string columns, source and target. ``hops`` is the shortest path length. A
    node reaches itself only through a cycle.
    """
    edges = edges.toDF("source", "target").distinct()
    local_edges = collect_if_small(edges, MAX_BROADCAST_EDGES)
    if local_edges is None:
        return closure_by_joins(edges)
    sources = edges.sparkSession.createDataFrame(
        pa.table({"source": local_edges["source"].unique()})
    )
    return _search_paths(sources, local_edges, min_hops=1)


def find_reachable_paths(
    sources: DataFrame, edges: DataFrame, with_self: bool = True
) -> DataFrame:
    """Return paths from ``sources`` in the ``closure`` schema; ``with_self`` adds zero-hop paths.

    Only paths from the source nodes are kept, so the output for a long chain with one source is
    linear rather than quadratic in the number of nodes.
    """
    sources = sources.toDF("source").distinct()
    edges = edges.toDF("source", "target").distinct()
    local_edges = collect_if_small(edges, MAX_BROADCAST_EDGES)
    if local_edges is not None:
        return _search_paths(sources, local_edges, min_hops=0 if with_self else 1)
    one_hop = materialize(edges.withColumn("hops", F.lit(1)))
    if with_self:
        return _extend_to_fixpoint(
            sources.selectExpr("source", "source AS target", "0 AS hops"), one_hop
        )
    return _extend_to_fixpoint(
        join_on(one_hop, sources, "source", "left_semi"), one_hop
    )


def find_reachable_nodes(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each distinct ``node`` reachable from ``sources``, including the sources themselves.

    For large edge tables, the first hops are plain joins that also prune edges into visited nodes.
    In shallow graphs this leaves little to traverse.
    """
    sources = sources.toDF("target").distinct()
    edges = edges.toDF(*_PAIR)
    root = create_small_df(sources.sparkSession, [(_OUTSIDE,)], "source string")
    visited = []
    if edges.limit(MAX_BROADCAST_EDGES + 1).count() > MAX_BROADCAST_EDGES:
        for _ in range(_PLAIN_PASSES):
            visited.append(materialize(sources))
            edges = materialize(
                join_on(edges, visited[-1], "target", "left_anti").select(*_PAIR)
            )
            outgoing = join_on(edges, visited[-1].toDF("source"), "source", "left_semi")
            sources = outgoing.select("target").distinct()
    root_edges = sources.select(F.lit(_OUTSIDE), "target")
    remaining = find_reachable_paths(
        root, root_edges.union(edges), with_self=False
    ).select("target")
    return union_all(*visited, remaining).toDF("node")


def closure_by_joins(edges: DataFrame) -> DataFrame:
    """Compute ``closure`` for an edge table known to be large, such as links between instances.

    Any shortest path longer than ``span`` has an already known prefix of exactly that length.
    """
    edges = edges.toDF(*_PAIR).distinct()
    span = 1
    one_hop = materialize(edges.withColumn("hops", F.lit(1)))
    spark = one_hop.sparkSession
    known, outgoing = _tables_for(
        spark, choose_bucket_count(spark, one_hop.count(), _EDGES_PER_BUCKET)
    )
    new_paths = known.add(one_hop)
    release(one_hop)
    while not (frontier := new_paths.where(F.col("hops") == span)).isEmpty():
        outgoing.add(new_paths.toDF(*_ONWARD))
        new_paths = _upsert_shortest_paths(_follow(frontier, outgoing), known)
        span *= 2
    outgoing.release()
    return union_all(*known.parts)


def _extend_to_fixpoint(initial_paths: DataFrame, jumps: DataFrame) -> DataFrame:
    """Extend paths until an iteration finds no new path and shortens none found by a jump.

    ``jumps`` starts as a materialized edge table, which this function releases.
    """
    spark, n_edges = jumps.sparkSession, jumps.count()
    max_buckets = max(
        spark.sparkContext.defaultParallelism, n_edges // _EDGES_PER_WALK_BUCKET
    )
    n_buckets = min(max_buckets, choose_bucket_count(spark, n_edges, _EDGES_PER_BUCKET))
    known, outgoing = _tables_for(spark, n_buckets)
    outgoing.add(jumps.toDF(*_ONWARD))
    frontier = known.add(initial_paths)
    can_double = True
    # The row counts used to detect hubs also serve as emptiness checks.
    while _count_end_cells(frontier):
        if len(known.parts) > _PLAIN_PASSES and can_double:
            jumps, previous_jumps = materialize(_double_jumps(jumps)), jumps
            release(previous_jumps)
            source_counts = count_rows_per_cell(jumps, "source")
            if can_double := bool(source_counts):
                outgoing.add(jumps.toDF(*_ONWARD), source_counts)
        frontier = _upsert_shortest_paths(_follow(frontier, outgoing), known)

    paths = materialize(known.read().groupBy(_PAIR).agg(F.min("hops").alias("hops")))
    release(jumps)
    known.release()
    outgoing.release()
    return paths


def _tables_for(
    spark: SparkSession, n_buckets: int
) -> tuple[BucketedTable, KeyedTable]:
    """Create two empty path tables, one bucketed by node pair and one by start node."""
    return BucketedTable(spark, BucketSpec(_PAIR, n_buckets)), KeyedTable(
        spark, "via", n_buckets
    )


def _upsert_shortest_paths(paths: DataFrame, known: BucketedTable) -> DataFrame:
    """Store and return each pair's shortest path if it is new or shorter than the known one."""
    shortest = paths.groupBy(_PAIR).agg(F.min("hops").alias("hops"))
    is_redundant = F.expr("source = start AND target = end AND hops >= fewest")
    existing = known.read().toDF("start", "end", "fewest")
    return known.add(known.buckets.without(shortest, existing, is_redundant))


def _count_end_cells(paths: DataFrame) -> dict[int, int]:
    """Count paths per ``target`` cell and cache the result for ``_follow`` to reuse."""
    _end_counts_cache[paths] = count_rows_per_cell(paths, "target")
    return _end_counts_cache[paths]


def _follow(paths: DataFrame, onward: KeyedTable) -> DataFrame:
    probes = paths.withColumnRenamed("target", "via")
    return onward.join(probes, _end_counts_cache.get(paths)).selectExpr(*_JOINED)


def _double_jumps(jumps: DataFrame) -> DataFrame:
    """Join consecutive jumps, skipping nodes with high in- and out-degree to limit fan-out."""
    endpoints = jumps.selectExpr(
        "stack(2, source, 0, 1, target, 1, 0) AS (source, n_in, n_out)"
    )
    degrees = endpoints.groupBy("source").agg(
        F.expr("least(sum(n_in), sum(n_out)) AS narrowest")
    )
    outgoing = join_on(
        jumps, degrees.where(F.col("narrowest") < _HUB_DEGREE), "source", "left_semi"
    )
    joined = join_on(
        jumps.withColumnRenamed("target", "via"), outgoing.toDF(*_ONWARD), "via"
    )
    return joined.selectExpr(*_JOINED).where("source != target").distinct()


def _search_paths(sources: DataFrame, edges: pa.Table, min_hops: int) -> DataFrame:
    successors = defaultdict(list)
    for source, target in zip(*edges.to_pydict().values(), strict=True):
        successors[source].append(target)
    sc = sources.sparkSession.sparkContext
    successors_bc = sc.broadcast(dict(successors))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (
            (source, target, hops)
            for batch in batches
            for source in batch.column(0).to_pylist()
            for target, hops in _breadth_first_search(
                source, successors_bc.value, min_hops
            )
        )
        while rows := list(islice(paths, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=_PATHS)

    # Work per source node grows with the edge count, which the size of the input does not reflect.
    if edges.num_rows > _EDGES_PER_SEARCH_TASK:
        sources = sources.repartition(sc.defaultParallelism, "source")
    paths = materialize(
        sources.mapInArrow(search_partition, "source string, target string, hops int")
    )
    successors_bc.unpersist()
    return paths


def _breadth_first_search(
    start: str, successors: Mapping[str, Sequence[str]], min_hops: int
) -> Iterator[tuple[str, int]]:
    frontier = set(successors.get(start, ())) if min_hops else {start}
    visited, hops = set(frontier), min_hops
    while frontier:
        yield from ((node, hops) for node in frontier)
        frontier = {
            target for node in frontier for target in successors.get(node, ())
        } - visited
        visited |= frontier
        hops += 1
