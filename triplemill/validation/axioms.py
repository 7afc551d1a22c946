"""Validate a graph against its own ontology to catch errors that shapes do not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.functions.iris import in_namespace
from triplemill.functions.terms import (
    BNODE,
    IRI,
    is_blank_node,
    object_is_node,
    object_kind_is,
)
from triplemill.functions.text import look_up
from triplemill.operators.graph import merge, statements
from triplemill.operators.hierarchy import ClassHierarchy
from triplemill.operators.joins import join_lookup, join_on, join_selective_lookup
from triplemill.operators.patterns import matches_pattern, not_exists, subjects
from triplemill.scratch import materialize
from triplemill.sizing import broadcast_if_small
from triplemill.vocabulary import OWL, RDF, RDFS, XSD, Namespace


def audit_domains_and_ranges(graph: DataFrame) -> DataFrame:
    """Return the triple count, violation count and an example for each domain or range axiom.

    A datatype range requires a literal of exactly that datatype. Other axioms require an instance
    of the class or a subclass; nothing else is inferred, so an untyped node fails.
    """
    sides = {RDFS.domain: "domain", RDFS.range: "range"}
    declared = graph.where(F.col("p").isin(*sides) & object_kind_is(IRI))
    declared = declared.select("s", look_up("p", sides), "o").toDF(
        "property", "side", "expected"
    )
    axioms = materialize(declared.distinct())
    in_scope = join_lookup(
        statements(graph), axioms.selectExpr("property AS p"), "p", "left_semi"
    )

    # Pre-aggregate by endpoint so each is validated once, without rescanning the triples.
    object_node = F.when(object_is_node(), F.col("o")).otherwise("")
    domain_cols = F.lit("domain"), "s", F.lit(""), F.lit(None).cast("string")
    range_cols = F.lit("range"), object_node, "o_dt", "s"
    keys = ["property", "side", "node", "datatype"]
    endpoints = F.stack(F.lit(2), *domain_cols, *range_cols).alias(
        *keys[1:], "referrer"
    )
    usages = merge(in_scope).select(F.col("p").alias("property"), endpoints)
    counts = usages.groupBy(keys).agg(
        F.count("*").alias("n"), F.min("referrer").alias("referrer")
    )
    checks = counts.join(broadcast_if_small(axioms), ["property", "side"])

    members = ClassHierarchy(graph).memberships(graph, axioms.select("expected"))
    members = members.withColumnRenamed("class", "expected")
    joined = join_on(checks, members, ["node", "expected"], "left")
    expects_literal = (F.col("side") == "range") & in_namespace("expected", XSD)
    fails = F.when(expects_literal, F.expr("datatype != expected")).otherwise(
        F.isnull("stated")
    )
    stats = joined.groupBy(*axioms.columns).agg(
        F.sum("n").alias("n_triples"),
        F.sum(F.when(fails, F.col("n"))).alias("n_failing"),
        F.min(F.when(fails, F.coalesce("referrer", "node"))).alias("example"),
    )
    return axioms.join(stats, axioms.columns, "left").fillna(0)


def find_disjointness_conflicts(graph: DataFrame) -> DataFrame:
    """Return ``node, class_a, class_b, both_stated`` for each node in two disjoint classes."""
    is_named_pair = object_kind_is(IRI) & ~is_blank_node("s") & F.expr("s != o")
    declared = graph.where(matches_pattern(p=OWL.disjointWith) & is_named_pair)
    pairs = declared.selectExpr(
        "least(s, o) AS class_a", "greatest(s, o) AS class_b"
    ).distinct()
    pair_classes = materialize(
        pairs.withColumn("class", F.explode(F.array("class_a", "class_b")))
    )
    members = materialize(
        ClassHierarchy(graph).memberships(graph, pair_classes.select("class"))
    )

    # Probe only the members of each pair's smaller class, so a large class adds no extra cost.
    class_sizes = join_on(
        pair_classes, members.groupBy("class").count(), "class", "left"
    ).fillna(0)
    smaller_classes = class_sizes.groupBy("class_a", "class_b").agg(
        F.min(F.struct("count", "class"))["class"].alias("class")
    )
    candidates = join_lookup(members, materialize(smaller_classes), "class").withColumn(
        "class", F.expr("IF(class = class_a, class_b, class_a)")
    )
    conflicts = join_on(
        candidates, members.toDF("node", "class", "also_stated"), ["node", "class"]
    )
    return conflicts.selectExpr(
        "node", "class_a", "class_b", "stated AND also_stated AS both_stated"
    )


def find_dangling_references(graph: DataFrame, namespace: Namespace) -> DataFrame:
    """Find referenced blank nodes and in-namespace IRIs that are never a subject, per predicate."""
    is_internal = object_kind_is(BNODE) | (
        object_kind_is(IRI) & in_namespace("o", namespace)
    )
    references = graph.where(is_internal).selectExpr(
        "o AS target", "p AS predicate", "s"
    )
    targets = references.selectExpr("target", "false AS is_described")
    nodes = targets.union(graph.selectExpr("s", "true")).groupBy("target")
    missing = nodes.agg(F.bool_or("is_described").alias("is_described")).where(
        "NOT is_described"
    )
    dangling = join_lookup(references, materialize(missing), "target").distinct()
    return dangling.groupBy("target", "predicate").agg(
        F.count("*").alias("n_referrers"), F.min("s").alias("first_referrer")
    )


def find_undeclared_terms(
    data: DataFrame, ontology: DataFrame, namespace: Namespace
) -> DataFrame:
    """Return ``term, role, n_triples`` for undeclared classes and properties in the namespace.

    A term is undeclared if the ontology gives it no type. Rules and shapes never match a
    misspelled class or property, so no other check would report it.
    """
    is_type_triple = matches_pattern(p=RDF.type) & object_kind_is(IRI)
    term = F.when(is_type_triple, F.col("o")).otherwise(F.col("p"))
    role = F.when(is_type_triple, "class").otherwise("property")
    usages = (
        statements(data)
        .where(in_namespace(term, namespace))
        .withColumns({"term": term, "role": role})
    )
    # Triples are skewed towards a few terms, so look up distinct terms instead of every triple.
    terms = materialize(usages.select("term").distinct())
    missing = materialize(not_exists(terms, subjects(ontology, RDF.type, "term")))
    undeclared = join_selective_lookup(usages, missing, "term", "left_semi").distinct()
    return undeclared.groupBy("term", "role").agg(F.count("*").alias("n_triples"))
