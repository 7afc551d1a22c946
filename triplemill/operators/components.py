"""Connected components by randomised contraction (based on Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns new pseudo-random ranks and merges every node into the lowest-ranked node it
is connected to within any single batch of edges. This removes at least a constant fraction of the
nodes regardless of graph topology, so chains take a logarithmic number of iterations over a
shrinking table. Tasks hold at most one batch in memory, and high-degree nodes are only aggregated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.operators.joins import join_on
from triplemill.scratch import materialize, release
from triplemill.session import register_module_by_value

register_module_by_value(__name__)

RankedNode = tuple[int, str]

_LEADER_SCHEMA = pa.schema(
    [("node", pa.string()), ("rank", pa.int64()), ("leader", pa.string())]
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component, size`` for each node in ``edges``.

    A component's ID is its minimum node. ``edges`` must have two string columns. Edge direction
    and duplicates are ignored.
    """
    remaining_edges = materialize(_normalize_edges(edges.toDF("a", "b")))
    leader_mappings: list[DataFrame] = []
    while not (leader_mappings and remaining_edges.isEmpty()):
        leader_mappings.append(
            materialize(_choose_leaders(remaining_edges, seed=len(leader_mappings)))
        )
        remaining_edges, previous_edges = (
            materialize(_contract_edges(remaining_edges, leader_mappings[-1])),
            remaining_edges,
        )
        release(previous_edges)

    leaders = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        composed = join_on(mapping, leaders.toDF("leader", "final"), "leader", "left")
        leaders = materialize(
            composed.selectExpr("node", "coalesce(final, leader) AS leader")
        )

    summary = leaders.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_on(leaders, summary, "leader").select("node", "component", "size")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.least("a", "b"), F.greatest("a", "b")).toDF("a", "b").distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    ranked = edges.selectExpr(f"xxhash64({seed}, a)", "a", f"xxhash64({seed}, b)", "b")
    candidates = ranked.mapInArrow(
        _choose_leaders_per_batch, "node string, rank bigint, leader string"
    )
    return candidates.groupBy("node").agg(
        F.min(F.struct("rank", "leader"))["leader"].alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = join_on(edges, leaders.toDF(endpoint, "leader"), endpoint)
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return _normalize_edges(edges.where("a != b"))


def _choose_leaders_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*batch.to_pydict().values(), strict=True)
        roots = _union_find_roots((row[:2], row[2:]) for row in rows)
        candidates = [(node, *leader) for (_, node), leader in roots.items()]
        yield pa.record_batch(
            list(zip(*candidates, strict=True)), schema=_LEADER_SCHEMA
        )


def _union_find_roots(
    edges: Iterable[tuple[RankedNode, RankedNode]],
) -> dict[RankedNode, RankedNode]:
    """Map each node to the minimum node in its set using union-find."""
    parent: dict[RankedNode, RankedNode] = {}

    def find_root(node: RankedNode) -> RankedNode:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
