"""Inference rules and graph rewrites.

A rule is any function from a graph to a ``GraphUpdate``. Axioms apply regardless of where they
appear in the graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.functions.terms import (
    IRI,
    OBJECT_COLUMNS,
    is_blank_node,
    object_is_node,
    object_kind_is,
    node,
    spread,
)
from triplemill.functions.text import look_up
from triplemill.operators.graph import GraphUpdate, find_new_triples, statements
from triplemill.operators.hierarchy import ClassHierarchy
from triplemill.operators.joins import join_lookup
from triplemill.operators.paths import closure
from triplemill.operators.patterns import (
    exists,
    matches_pattern,
    match_links,
    match,
    subjects,
)
from triplemill.scratch import materialize
from triplemill.sizing import collect_if_small
from triplemill.vocabulary import OWL, RDF, RDFS, REGISTER, Vocabulary

AXIOM_PREDICATES = (OWL.inverseOf, RDFS.subPropertyOf, RDFS.subClassOf)

MAX_LISTED_PROPERTY_PAIRS = 1_000

# Propagation modes along property axioms: forward link, reversed link, or literal-valued statement.
_FORWARD, _BACKWARD, _WITH_LITERAL = ">", "<", "="


class PropertyPairs:
    """A lookup table from properties to the properties they imply, for joining to triples.

    A small table is broadcast, and its properties become filters pushed down to the Parquet scan.
    ``scope`` is a condition that all implied triples satisfy.
    """

    def __init__(self, pairs: DataFrame) -> None:
        pairs = pairs.toDF("p", "implied")
        collected_pairs = collect_if_small(pairs, MAX_LISTED_PROPERTY_PAIRS)
        if collected_pairs is None:
            self._pairs = materialize(pairs)
            self._listed = None
            self.scope = F.lit(True)
        else:
            self._pairs = F.broadcast(
                pairs.sparkSession.createDataFrame(collected_pairs)
            )
            self._listed = collected_pairs["p"].unique().to_pylist()
            self.scope = F.col("p").isin(
                *collected_pairs["implied"].unique().to_pylist()
            )

    def restate(self, triples: DataFrame) -> DataFrame:
        """Emit each triple under every property its predicate implies, keeping other columns."""
        if self._listed is None:
            matched = join_lookup(triples, self._pairs, "p")
        else:
            matched = triples.where(F.col("p").isin(*self._listed)).join(
                self._pairs, "p"
            )
        return matched.withColumn("p", F.col("implied")).select(*triples.columns)

    def reverse(self, triples: DataFrame) -> DataFrame:
        """Like ``restate``, but swap subject and object. Skip literals, which can't be subjects."""
        swapped = {
            "s": F.col("o"),
            **dict(zip(OBJECT_COLUMNS, spread(node(F.col("s"))), strict=True)),
        }
        return self.restate(triples.where(object_is_node())).withColumns(swapped)


def find_inverse_pairs(graph: DataFrame) -> PropertyPairs:
    """The ``owl:inverseOf`` axioms of a graph, each in its stated direction only."""
    return PropertyPairs(
        match_links(graph, OWL.inverseOf, "p", "inverse", object_kind_is(IRI))
    )


def inverse_rule(graph: DataFrame) -> GraphUpdate:
    """From ``p owl:inverseOf q`` and ``x p y``, infer ``y q x``."""
    pairs = find_inverse_pairs(graph)
    return GraphUpdate(pairs.reverse(statements(graph)), scope=pairs.scope)


def subproperty_rule(graph: DataFrame) -> GraphUpdate:
    """Copy every statement to all named super-properties of its predicate, at any depth."""
    superproperties = closure(match_links(graph, RDFS.subPropertyOf, "p", "parent"))
    pairs = PropertyPairs(
        superproperties.where(~is_blank_node("target")).select("source", "target")
    )
    return GraphUpdate(pairs.restate(statements(graph)), scope=pairs.scope)


def subclass_rule(graph: DataFrame) -> GraphUpdate:
    """Give every instance all ancestors of its types. No ``rdfs:subClassOf`` triple is added."""
    inherited = ClassHierarchy(graph).inherited_types(statements(graph))
    return GraphUpdate(inherited, scope=matches_pattern(p=RDF.type))


def annotation_rule(graph: DataFrame, vocabulary: Vocabulary = REGISTER) -> GraphUpdate:
    """Move names to ``rdfs:label`` and descriptions to ``rdfs:comment``, for ontology viewers.

    A description moves only if its subject has a name, unless the graph has no names at all.
    """
    name = vocabulary.schema.name
    description = vocabulary.schema.description
    names = graph.where(matches_pattern(p=name))
    descriptions = match(graph, matches_pattern(p=description))
    if not names.isEmpty():
        descriptions = exists(descriptions, subjects(graph, name, "s"))
    original_triples = statements(names, descriptions)
    predicate_map = {name: RDFS.label, description: RDFS.comment}
    return GraphUpdate(
        insert=original_triples.withColumn("p", look_up("p", predicate_map)),
        delete=original_triples,
        scope=F.col("p").isin(*predicate_map, *predicate_map.values()),
    )


def infer_triples(graph: DataFrame) -> DataFrame:
    """Return all new triples implied by combined inverse, sub-property and subclass reasoning.

    The closure of the axioms is computed first, so one pass over the data is normally enough.
    Another runs only if a pass inferred new axioms, or new types that further axioms apply to.
    """
    graph = statements(graph)
    inferred = graph.limit(0)
    while True:
        known = statements(graph, inferred)
        chains = _build_property_chains(known)
        implied, scope = _apply_property_chains(known, chains)
        types = ClassHierarchy(known).inherited_types(statements(known, implied))
        update = GraphUpdate(
            statements(implied, types), scope=scope | matches_pattern(p=RDF.type)
        )
        new_triples = materialize(find_new_triples(known, update))
        inferred = statements(inferred, new_triples)

        rerun_predicates = list(AXIOM_PREDICATES)
        if not chains.where(matches_pattern(p=RDF.type)).isEmpty():
            rerun_predicates.append(RDF.type)
        if new_triples.where(F.col("p").isin(*rerun_predicates)).isEmpty():
            return inferred


def _build_property_chains(graph: DataFrame) -> DataFrame:
    """Return ``p, implied, way`` for every property implied through a chain of axioms.

    Chains are paths in a graph with one node per property and propagation mode (``way``). A
    sub-property axiom preserves the mode. An inverse axiom reverses a link and does not propagate
    literals.
    """

    def build_edges(axiom: str, *transitions: tuple[str, str]) -> DataFrame:
        endpoints = []
        for source_mode, target_mode in transitions:
            endpoints += [
                F.concat(F.lit(source_mode), "s"),
                F.concat(F.lit(target_mode), "o"),
            ]
        axioms = graph.where(matches_pattern(p=axiom) & object_kind_is(IRI))
        return axioms.select(F.stack(F.lit(len(transitions)), *endpoints))

    subproperty_edges = build_edges(
        RDFS.subPropertyOf,
        *((mode, mode) for mode in (_FORWARD, _BACKWARD, _WITH_LITERAL)),
    )
    inverse_edges = build_edges(
        OWL.inverseOf, (_FORWARD, _BACKWARD), (_BACKWARD, _FORWARD)
    )
    paths = closure(subproperty_edges.union(inverse_edges))
    return paths.where(
        ~F.col("source").startswith(_BACKWARD) & F.expr("source != target")
    ).select(
        F.substr("source", F.lit(2)).alias("p"),
        F.substr("target", F.lit(2)).alias("implied"),
        F.left("target", F.lit(1)).alias("way"),
    )


def _apply_property_chains(
    graph: DataFrame, chains: DataFrame
) -> tuple[DataFrame, Column]:
    forward, backward, with_literal = (
        PropertyPairs(chains.where(F.col("way") == mode).drop("way"))
        for mode in (_FORWARD, _BACKWARD, _WITH_LITERAL)
    )
    implied = statements(
        forward.restate(graph.where(object_is_node())),
        backward.reverse(graph),
        with_literal.restate(graph.where(~object_is_node())),
    )
    return implied, forward.scope | backward.scope | with_literal.scope
