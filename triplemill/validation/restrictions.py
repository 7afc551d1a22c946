"""Validate instances against their classes' OWL restrictions under a closed-world assumption."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.functions.iris import in_namespace
from triplemill.functions.terms import (
    BNODE,
    IRI,
    LITERAL,
    is_blank_node,
    object_is_node,
    object_kind_is,
)
from triplemill.functions.text import full_match, look_up
from triplemill.operators.graph import merge, statements
from triplemill.operators.hierarchy import ClassHierarchy
from triplemill.operators.joins import join_lookup
from triplemill.operators.patterns import (
    left_join_details,
    exists,
    matches_pattern,
    join,
    match,
)
from triplemill.scratch import materialize
from triplemill.vocabulary import OWL, RDFS, XSD

# SQL condition per restriction kind. ``n`` is an instance's value count, and ``n_fitting`` is the
# number of those values that match the argument.
_CARDINALITY_CHECKS = {
    "minCardinality": "n >= try_cast(argument AS bigint)",
    "maxCardinality": "n <= try_cast(argument AS bigint)",
    "cardinality": "n = try_cast(argument AS bigint)",
}
_RANGE_CHECKS = {"allValuesFrom": "n_fitting = n", "someValuesFrom": "n_fitting > 0"}


def audit_restrictions(graph: DataFrame) -> DataFrame:
    """Return the instance count, failure count and an example failure for each restriction.

    Restrictions are keyed by class, property, kind and argument, and also apply to instances of
    subclasses. A value matches a datatype if it is a literal of exactly that datatype, and matches
    a class if it is an instance of that class.
    """
    restrictions = materialize(extract_restrictions(graph))
    range_restrictions = restrictions.where(F.col("kind").isin(*_RANGE_CHECKS))
    classes = restrictions.select("class_iri").union(
        range_restrictions.select("argument")
    )
    instances = ClassHierarchy(graph).memberships(graph, classes)
    instances = materialize(instances.selectExpr("node AS s", "class AS class_iri"))
    properties = restrictions.selectExpr("property AS p").distinct()
    restricted_triples = join_lookup(statements(graph), properties, "p", "left_semi")
    values = materialize(merge(restricted_triples).withColumnRenamed("p", "property"))

    required_ranges = join_lookup(instances, range_restrictions, "class_iri").select(
        "s", "property", "argument"
    )
    candidates = join(values, required_ranges.distinct())
    is_datatype_range = in_namespace("argument", XSD)
    matches = candidates.where(
        is_datatype_range & F.expr("o_dt = argument")
    ).unionByName(
        exists(
            candidates.where(~is_datatype_range & object_is_node()),
            instances.toDF("o", "argument"),
        )
    )
    value_counts = values.groupBy("s", "property").agg(F.count("*").alias("n"))
    match_counts = matches.groupBy(*required_ranges.columns).agg(
        F.count("*").alias("n_fitting")
    )

    instance_stats = left_join_details(
        left_join_details(join(instances, restrictions), value_counts), match_counts
    ).fillna(0)
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN {condition}"
        for kind, condition in (_CARDINALITY_CHECKS | _RANGE_CHECKS).items()
    )
    failing_subject = F.when(~F.expr(f"CASE kind {when_clauses} END"), F.col("s"))
    summary = instance_stats.groupBy(*restrictions.columns).agg(
        F.count("*").alias("n_instances"),
        F.count(failing_subject).alias("n_failing"),
        F.min(failing_subject).alias("example"),
    )
    return left_join_details(restrictions, summary).fillna(0)


def extract_restrictions(graph: DataFrame) -> DataFrame:
    """Return ``class_iri, property, kind, argument`` per supported restriction on a named class."""
    is_class_axiom = F.col("p").isin(
        RDFS.subClassOf, OWL.equivalentClass
    ) & ~is_blank_node("s")
    class_links = graph.where(is_class_axiom & object_kind_is(BNODE)).selectExpr(
        "s AS class_iri", "o AS s"
    )
    single_iri = F.when(
        F.count("*") == 1, F.min(F.when(object_kind_is(IRI), F.col("o")))
    )
    properties = (
        match(graph, matches_pattern(p=OWL.onProperty))
        .groupBy("s")
        .agg(single_iri.alias("property"))
    )

    cardinality_kinds, range_kinds = (
        {OWL[kind]: kind for kind in kinds}
        for kinds in (_CARDINALITY_CHECKS, _RANGE_CHECKS)
    )
    is_count = object_kind_is(LITERAL) & full_match("o", "[0-9]{1,9}")
    kind = F.when(is_count, look_up("p", cardinality_kinds)).when(
        object_kind_is(IRI), look_up("p", range_kinds)
    )
    constraint_triples = graph.where(F.col("p").isin(*cardinality_kinds, *range_kinds))
    constraints = constraint_triples.select(
        "s", kind.alias("kind"), F.col("o").alias("argument")
    )
    valid_restrictions = join(
        class_links.distinct(), properties, constraints.distinct()
    ).dropna()
    return valid_restrictions.select(
        "class_iri", "property", "kind", "argument"
    ).distinct()
