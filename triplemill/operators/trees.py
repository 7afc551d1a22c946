"""Find the strict subtrees of a hierarchy and compute their sizes without a transitive closure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.operators.graph import union_all
from triplemill.operators.joins import join_on
from triplemill.scratch import materialize, release


def find_tree_edges(edges: DataFrame) -> DataFrame:
    """Materialize ``child, parent, n_below`` for edges whose child is the root of a strict subtree.

    ``edges`` must be a materialized table of distinct ``child, parent`` rows without self-loops. An
    edge qualifies if its child is not on a cycle, and the child and its ``n_below`` descendants
    each have exactly one parent. Pointer jumping doubles the height covered in each iteration while
    keeping one row per node.
    """
    multi_parent_nodes = (
        edges.groupBy("child").count().where("count > 1").select("child")
    )
    single_parent = materialize(
        join_on(edges, multi_parent_nodes, "child", "left_anti")
    )
    multi_parent = join_on(edges, multi_parent_nodes, "child", "left_semi")
    nodes = _aggregate_per_node(
        single_parent.selectExpr(
            "child AS node", "parent AS jump", "1L AS size", "false AS is_reached"
        ),
        multi_parent.selectExpr("parent AS node", "true AS has_fork"),
    )
    previous_n_reached = None
    while True:
        n_jumps, n_reached = nodes.selectExpr(
            "count(jump)", "count_if(is_reached)"
        ).first()
        # If doubling the jump length reaches the same number of nodes, those nodes are on cycles.
        if n_jumps == 0 or n_reached == previous_n_reached:
            break
        nodes, previous_nodes, previous_n_reached = (
            _double_jumps(nodes),
            nodes,
            n_reached,
        )
        release(previous_nodes)

    subtree_roots = nodes.where(
        "NOT has_fork AND NOT (is_reached AND jump IS NOT NULL)"
    )
    descendant_counts = subtree_roots.selectExpr("node AS child", "size - 1 AS n_below")
    tree_edges = materialize(join_on(single_parent, descendant_counts, "child"))
    release(single_parent)
    release(nodes)
    return tree_edges


def _double_jumps(nodes: DataFrame) -> DataFrame:
    """Propagate each node's totals to its jump target, then advance to that target's pointer."""
    active = nodes.where("jump IS NOT NULL")
    next_jumps = active.selectExpr("node AS jump", "jump AS further")
    return _aggregate_per_node(
        nodes.select("node", "size", "has_fork"),
        active.selectExpr("jump AS node", "size", "has_fork", "true AS is_reached"),
        join_on(active, next_jumps, "jump").selectExpr("node", "further AS jump"),
    )


def _aggregate_per_node(*dfs: DataFrame) -> DataFrame:
    grouped = union_all(*dfs).groupBy("node")
    flags = ((F.count_if(name) > 0).alias(name) for name in ("has_fork", "is_reached"))
    agg_exprs = F.max("jump").alias("jump"), F.sum("size").alias("size")
    return materialize(grouped.agg(*agg_exprs, *flags))
