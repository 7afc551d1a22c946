"""Extract the subgraph that passes validation, so releases need not wait for every fix."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.functions.terms import (
    BNODE,
    TRIPLE_COLUMNS,
    object_is_node,
    object_kind_is,
)
from triplemill.operators.graph import (
    cluster_by_predicate,
    merge,
    statements,
    union_all,
)
from triplemill.operators.hierarchy import ClassHierarchy
from triplemill.operators.joins import join_selective_lookup
from triplemill.operators.key_filter import split_by_bloom_filter
from triplemill.operators.paths import find_reachable_nodes
from triplemill.operators.patterns import (
    left_join_details,
    exists,
    matches_pattern,
    not_exists,
)
from triplemill.scratch import materialize, release
from triplemill.validation.constraints import BROKEN, CLASSES, lookups
from triplemill.validation.shapes import Shapes
from triplemill.validation.validator import Validator
from triplemill.vocabulary import RDF, RDFS, REGISTER, SH, Vocabulary

PUBLISHED = "published"
REJECTED = "rejected"
ORPHANED = "orphaned"

_AFTER_ALL_ROUNDS = 2**31 - 1  # Sentinel round number for orphan removal.


class ConformanceResult(NamedTuple):
    """All triples with ``outcome`` and ``round_no``, and the violations that caused rejections."""

    triples: DataFrame
    violations: DataFrame


def filter_conforming(
    data: DataFrame,
    ontology: DataFrame,
    shapes: Shapes,
    vocabulary: Vocabulary = REGISTER,
) -> ConformanceResult:
    """Iteratively reject violating nodes until the graph conforms, then mark orphaned children.

    Rejecting a node removes every triple that references it, which can cascade to its referrers in
    the next round. Warnings never cause rejection, and ontology nodes are exempt. A child is a
    blank node or an indication owned by another node. It is orphaned once no chain of parents
    connects it to a node that is not a child.

    After the first round, only nodes that a removal could have affected are revalidated. A full
    revalidation runs only if an edge was removed from the class hierarchy.
    """
    graph = materialize(cluster_by_predicate(merge(data)))
    violations = union_all(*_violations_by_round(graph, statements(ontology), shapes))
    rejected = materialize(violations.select("focus", "round_no").distinct())
    orphans = _find_orphans(graph, rejected, vocabulary).withColumn(
        "round_no", F.lit(_AFTER_ALL_ROUNDS)
    )
    removed = materialize(
        rejected.union(orphans).groupBy("focus").agg(F.min("round_no"))
    )
    outcome = (
        F.when(F.isnull("round_no"), PUBLISHED)
        .when(F.col("round_no") == _AFTER_ALL_ROUNDS, ORPHANED)
        .otherwise(REJECTED)
    )
    round_no = F.nullif("round_no", F.lit(_AFTER_ALL_ROUNDS)).alias("round_no")
    flagged = _flag_node_references(graph, removed, "round_no")
    return ConformanceResult(
        flagged.select(*TRIPLE_COLUMNS, outcome.alias("outcome"), round_no), violations
    )


def _violations_by_round(
    graph: DataFrame, ontology: DataFrame, shapes: Shapes
) -> Iterator[DataFrame]:
    """Yield a materialized DataFrame of the violations that reject nodes in each round."""
    is_relevant = F.col("p").isin(
        RDF.type, *sorted({c.path for c in shapes.constraints if c.path})
    )
    relevant = graph.where(is_relevant)
    combined = statements(graph, ontology).where(is_relevant)
    exempt = ontology.selectExpr("s AS focus").distinct()
    steps = _dependency_paths_by_depth(shapes)
    axioms = materialize(graph.where(matches_pattern(p=RDFS.subClassOf)))
    hierarchy = ClassHierarchy(statements(axioms, ontology))
    n_axioms = axioms.count()
    to_validate = relevant
    affected = None
    rejections = []
    for round_no in count(1):
        validator = Validator(
            statements(to_validate, ontology), shapes, hierarchy=hierarchy
        )
        errors = not_exists(
            validator.violations.where(F.col("severity") == SH.Violation), exempt
        )
        errors = errors if affected is None else exists(errors, affected.toDF("focus"))
        yield (
            violations := materialize(errors.withColumn("round_no", F.lit(round_no)))
        )
        validator.release()
        if to_validate is not relevant:
            release(to_validate)
        if violations.isEmpty():
            return

        rejections.append(materialize(violations.selectExpr("focus AS s").distinct()))
        rejected = union_all(*rejections)
        if (
            n_axioms
            and (n_remaining := (remaining := _exclude_nodes(axioms, rejected)).count())
            < n_axioms
        ):
            hierarchy = ClassHierarchy(statements(remaining, ontology))
            n_axioms = n_remaining
            subgraph, affected = relevant, None
        else:
            affected = _find_affected_nodes(rejections[-1], rejected, combined, steps)
            required = affected
            for paths in steps:
                required = _with_neighbours(
                    required, _filter_links_by_path(combined, paths).select("s", "o")
                )
            subgraph = _prefilter_by_nodes(relevant, required, "s")
        to_validate = materialize(_exclude_nodes(subgraph, rejected))


def _dependency_paths_by_depth(shapes: Shapes) -> list[set[str]]:
    """Return, per hop from a focus node, the paths to values whose triples affect validation."""
    level = {
        constraint
        for constraint in shapes.constraints
        if shapes.targets(constraint.shape)
    }
    level |= {
        inner for outer in level if not outer.path for inner in shapes.nested_in(outer)
    }
    steps = []
    while level := {
        c for c in level if c.path and lookups(c, shapes) & {CLASSES, BROKEN}
    }:
        steps.append({constraint.path for constraint in level})
        level = {inner for outer in level for inner in shapes.nested_in(outer)}
    return steps


def _find_affected_nodes(
    newly_rejected: DataFrame,
    rejected: DataFrame,
    graph: DataFrame,
    steps: list[set[str]],
) -> DataFrame:
    """Find the referrers of newly rejected nodes, and the nodes whose shapes depend on them."""
    edges = graph.where(object_is_node()).select("s", "o")
    referrers = _prefilter_by_nodes(edges, newly_rejected, "o").select("s").distinct()
    affected = materialize(not_exists(referrers, rejected))
    for paths in reversed(steps):
        affected = _with_neighbours(
            affected, _filter_links_by_path(graph, paths).select("o", "s")
        )
    return affected


def _filter_links_by_path(graph: DataFrame, paths: set[str]) -> DataFrame:
    return graph.where(F.col("p").isin(*sorted(paths)) & object_is_node())


def _with_neighbours(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Expand the materialized nodes in column ``s`` by one hop and materialize the result."""
    neighbours = _prefilter_by_nodes(edges.toDF("s", "next"), nodes, "s").select("next")
    return materialize(nodes.union(neighbours).distinct())


def _prefilter_by_nodes(df: DataFrame, nodes: DataFrame, key: str) -> DataFrame:
    """Select the rows of the materialized nodes with a Bloom filter, avoiding a shuffle.

    False positives are harmless: they only cause a few extra nodes to be validated.
    """
    return split_by_bloom_filter(df, nodes.toDF(key), [key])[0]


def _find_orphans(
    graph: DataFrame, rejected: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Find the child nodes that become unreachable once the rejected nodes are removed."""
    is_child_edge = object_kind_is(BNODE) | (
        matches_pattern(p=vocabulary.base.indication) & object_is_node()
    )
    edges = graph.where(is_child_edge).select("s", "o", "o_kind")
    children = materialize(edges.selectExpr("o AS s").distinct())
    remaining = _exclude_nodes(edges, rejected.select("focus")).select("s", "o")
    flagged = materialize(
        left_join_details(remaining, children.withColumn("is_part", F.lit(True)))
    )
    root_children = flagged.where("is_part IS NULL").select("o")
    reachable = find_reachable_nodes(
        root_children, flagged.where("is_part").select("s", "o")
    )
    return not_exists(children, reachable.toDF("s"))


def _exclude_nodes(triples: DataFrame, nodes: DataFrame) -> DataFrame:
    """Drop triples whose subject or object is in the materialized ``nodes``."""
    df = _with_end_node(triples)
    for key in ("s", "end"):
        df = join_selective_lookup(df, nodes.toDF(key), key, "left_anti")
    return df.select(*triples.columns)


def _flag_node_references(triples: DataFrame, nodes: DataFrame, name: str) -> DataFrame:
    """Look up both endpoints in the materialized ``nodes``; add the minimum value as ``name``."""
    df = _with_end_node(triples)
    for key in ("s", "end"):
        df = join_selective_lookup(df, nodes.toDF(key, f"of_{key}"), key, "left")
    return df.select(*triples.columns, F.least("of_s", "of_end").alias(name))


def _with_end_node(triples: DataFrame) -> DataFrame:
    # Literals reuse the subject as their join key, which gives the same result without a hot key.
    return triples.withColumn(
        "end", F.when(object_is_node(), F.col("o")).otherwise(F.col("s"))
    )
