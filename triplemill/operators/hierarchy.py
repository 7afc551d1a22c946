"""Class hierarchy operators: instance classification and hierarchy audits.

The class graph is traversed from the relevant classes, and the result is joined to the type
statements. The much larger instance data is never part of the iterative traversal.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.functions.terms import (
    IRI,
    OBJECT_COLUMNS,
    TERM_TYPE,
    Term,
    is_blank_node,
    object_is_node,
    object_kind_is,
    node,
    object_is,
    object_term,
    spread,
)
from triplemill.operators.fan_out import skew_join
from triplemill.operators.graph import statements, union_all
from triplemill.operators.joins import join_lookup, join_on
from triplemill.operators.paths import closure, find_reachable_paths
from triplemill.operators.patterns import matches_pattern, match_links, subjects
from triplemill.operators.trees import find_tree_edges
from triplemill.scratch import materialize
from triplemill.sizing import is_broadcastable, create_small_df
from triplemill.vocabulary import OWL, RDF, RDFS


class ClassHierarchy:
    """The ``rdfs:subClassOf`` links of a graph, of which only the needed part is walked.

    A ``closed`` hierarchy finds the ancestors of all classes once, which suits a stream of batches.
    """

    def __init__(self, graph: DataFrame, closed: bool = False) -> None:
        self._axioms = graph.where(matches_pattern(p=RDFS.subClassOf))
        self._below: dict[frozenset[str], DataFrame] = {}
        self._closed = self._ancestors() if closed else None

    def below(self, classes: Collection[str] | DataFrame) -> DataFrame:
        """Return ``class, subclass, hops`` for a collection or single-column DataFrame of classes.

        A class is its own subclass at 0 hops. The closure is computed only for the given classes.
        """
        if isinstance(classes, DataFrame):
            child_edges = self._axioms.where(object_is_node()).select("o", "s")
            return find_reachable_paths(classes, child_edges).toDF(
                "class", "subclass", "hops"
            )
        if (class_set := frozenset(classes)) not in self._below:
            classes_df = create_small_df(
                self._axioms.sparkSession, zip(sorted(class_set)), "class string"
            )
            self._below[class_set] = self.below(classes_df)
        return self._below[class_set]

    def inherited_types(self, triples: DataFrame) -> DataFrame:
        """Infer a type statement for each ancestor of each stated type, keeping other columns."""
        typed = (
            _type_statements(triples)
            .withColumn("subclass", F.col("o"))
            .drop(*OBJECT_COLUMNS)
        )
        ancestors = self._closed or self._ancestors(typed.select("subclass"))
        return _join_classes(typed, ancestors).select(*triples.columns)

    def classify(
        self, triples: DataFrame, classes: Collection[str] | DataFrame | None = None
    ) -> DataFrame:
        """Return ``node, class, stated`` for each stated or inherited class membership.

        The result may contain duplicates. If ``classes`` is omitted, all classes are included.
        """
        types = _type_statements(triples)
        if classes is None:
            stated = statements(types).withColumn("stated", F.lit(True))
            inherited = self.inherited_types(stated).withColumn("stated", F.lit(False))
            classified = stated.union(inherited.where(object_is_node()))
            return classified.selectExpr("s AS node", "o AS class", "stated")
        direct_types = types.selectExpr("s AS node", "o AS subclass")
        classified = _join_classes(direct_types, self.below(classes))
        return classified.selectExpr("node", "class", "hops = 0 AS stated")

    def memberships(
        self, triples: DataFrame, classes: Collection[str] | DataFrame | None = None
    ) -> DataFrame:
        """Like ``classify``, but deduplicated to one row per node and class."""
        classified = self.classify(triples, classes)
        return classified.groupBy("node", "class").agg(
            F.bool_or("stated").alias("stated")
        )

    def instances(self, triples: DataFrame, class_iri: str, name: str) -> DataFrame:
        """Return the distinct instances of a class and its subclasses, aliased as ``name``."""
        return self.classify(triples, [class_iri]).select("node").toDF(name).distinct()

    def _ancestors(self, classes: DataFrame | None = None) -> DataFrame:
        """Pair each ``subclass`` with every ancestor term, given as the four object columns."""
        # Encode literal parents as JSON, which matches no node and so ends the traversal.
        parent = F.when(object_is_node(), F.col("o")).otherwise(
            F.to_json(object_term())
        )
        edges = self._axioms.select("s", parent)
        target = F.col("target")
        paths = (
            closure(edges)
            if classes is None
            else find_reachable_paths(classes, edges, with_self=False)
        )
        ancestor = F.when(
            target.startswith("{"), F.from_json(target, TERM_TYPE)
        ).otherwise(node(target))
        return paths.select(F.col("source").alias("subclass"), *spread(ancestor))


def instances_per_class(graph: DataFrame, root: str) -> DataFrame:
    """Count the instances of ``root`` per named class, as ``class_iri, n_instances, n_direct``."""
    hierarchy = ClassHierarchy(graph)
    instances = materialize(hierarchy.instances(graph, root, "s"))
    types = join_lookup(_type_statements(graph), instances, "s", "left_semi")
    members = hierarchy.memberships(types).where(~is_blank_node("class"))
    return members.groupBy(F.col("class").alias("class_iri")).agg(
        F.count("*").alias("n_instances"), F.count_if("stated").alias("n_direct")
    )


def audit_hierarchy(graph: DataFrame) -> DataFrame:
    """Return parent, ancestor and descendant counts, depth and a cycle flag per named class.

    Trees and chains are collapsed into the class they are attached to, their anchor. The transitive
    closure is computed only among anchors: roots, and classes at or above a cycle or a class with
    multiple parents.
    """
    is_named = ~is_blank_node("s")
    edges = materialize(
        match_links(
            graph, RDFS.subClassOf, "child", "parent", is_named & object_kind_is(IRI)
        )
    )
    declared = subjects(
        graph, RDF.type, "class_iri", is_named & object_is(Term(OWL.Class))
    )
    class_refs = union_all(
        edges.selectExpr("child AS class_iri", "child != parent AS has_parent"),
        edges.selectExpr("parent AS class_iri"),
        declared,
    )
    non_self_edges = edges.where("child != parent")
    tree_edges = find_tree_edges(non_self_edges)
    classes = materialize(
        union_all(class_refs, tree_edges.selectExpr("child AS class_iri", "n_below"))
        .groupBy("class_iri")
        .agg(
            F.count_if("has_parent").alias("n_parents"),
            (F.count_if(~F.col("has_parent")) > 0).alias("links_itself"),
            F.max("n_below").alias("n_below"),
        )
    )
    anchors = classes.where("n_below IS NULL").select("class_iri")
    class_anchors = find_reachable_paths(
        anchors, tree_edges.select("parent", "child")
    ).toDF("anchor", "class_iri", "hops")
    anchor_stats = _compute_anchor_stats(
        closure(join_on(non_self_edges, tree_edges, "child", "left_anti")),
        weights=materialize(
            class_anchors.groupBy("anchor").agg(F.count("*").alias("weight"))
        ),
        roots=classes.where("n_parents = 0").select("class_iri"),
    )
    return join_on(
        classes, join_on(class_anchors, anchor_stats, "anchor"), "class_iri"
    ).selectExpr(
        "class_iri",
        "n_parents",
        "n_ancestors + hops AS n_ancestors",
        "coalesce(n_below, n_descendants) AS n_descendants",
        "depth + hops AS depth",
        "links_itself OR (on_cycle AND hops = 0) AS on_cycle",
    )


def _compute_anchor_stats(
    paths: DataFrame, weights: DataFrame, roots: DataFrame
) -> DataFrame:
    """Compute audit metrics per anchor. A weight counts the anchor and its collapsed classes."""
    root_targets = roots.selectExpr("class_iri AS target", "true AS is_root")
    ancestor_paths = join_lookup(paths, root_targets, "target", "left").selectExpr(
        "source AS anchor",
        "source != target AS is_ancestor",
        "IF(is_root, hops, NULL) AS depth",
    )
    weighted_paths = join_lookup(
        paths.where("source != target"), weights.toDF("source", "weight"), "source"
    )
    descendant_weights = weighted_paths.selectExpr("target AS anchor", "weight")
    return (
        union_all(
            weights,
            roots.selectExpr("class_iri AS anchor", "0 AS depth"),
            ancestor_paths,
            descendant_weights,
        )
        .groupBy("anchor")
        .agg(
            F.count_if("is_ancestor").alias("n_ancestors"),
            (F.sum("weight") - 1).alias("n_descendants"),
            F.min("depth").alias("depth"),
            (F.count_if(~F.col("is_ancestor")) > 0).alias("on_cycle"),
        )
    )


def _join_classes(typed: DataFrame, classes: DataFrame) -> DataFrame:
    """Join type statements to a materialized table that may have many rows per ``subclass``."""
    if is_broadcastable(classes):
        return typed.join(F.broadcast(classes), "subclass")
    return skew_join(typed, classes, "subclass")


def _type_statements(triples: DataFrame) -> DataFrame:
    return triples.where(matches_pattern(p=RDF.type) & object_is_node())
