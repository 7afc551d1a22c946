"""Split a graph into self-contained resource descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.functions.terms import (
    BNODE,
    TRIPLE_COLUMNS,
    is_blank_node,
    object_kind_is,
)
from triplemill.operators.joins import join_on
from triplemill.operators.paths import find_reachable_paths
from triplemill.operators.patterns import match


def describe_resources(graph: DataFrame, is_root: Column) -> DataFrame:
    """Return each root's description as rows of ``root``, the six triple columns and ``depth``.

    ``is_root`` selects named subjects. A description contains the root's own triples at depth 0,
    plus those of every blank node reachable through blank nodes only. A blank node reachable from
    multiple roots is included in each of their descriptions.
    """
    blank_object_triples = graph.where(object_kind_is(BNODE))
    root_edges = (
        blank_object_triples.where(is_root)
        .select("s", "o")
        .toDF("root", "source")
        .distinct()
    )
    reachable = find_reachable_paths(
        root_edges.select("source"),
        blank_object_triples.where(is_blank_node("s")).select("s", "o"),
    )
    members = (
        join_on(root_edges, reachable, "source")
        .groupBy("root", F.col("target").alias("s"))
        .agg((F.min("hops") + 1).alias("depth"))
    )
    nested_triples = join_on(members, match(graph, is_blank_node("s")), "s")
    return (
        match(graph, is_root)
        .selectExpr("s AS root", *TRIPLE_COLUMNS, "0 AS depth")
        .unionByName(nested_triples)
    )
