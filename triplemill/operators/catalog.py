"""Flatten an ontology into a human-readable catalogue with one row per class."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.functions.terms import (
    BNODE,
    LITERAL,
    Term,
    display_text,
    is_blank_node,
    object_kind_is,
    object_is,
    object_term,
)
from triplemill.functions.text import look_up, null_if_empty
from triplemill.operators.graph import union_all
from triplemill.operators.lists import unroll_lists
from triplemill.operators.patterns import left_join_details, matches_pattern, match
from triplemill.operators.pivot import (
    min_object_per_predicate,
    language_column,
    language_columns,
    pivot_cells,
)
from triplemill.scratch import materialize
from triplemill.vocabulary import LANGUAGES, OWL, RDF, RDFS, SKOS

# OWL properties that describe an anonymous class, in display or precedence order.
RESTRICTION_PARTS = (
    "onProperty",
    "cardinality",
    "minCardinality",
    "maxCardinality",
    "allValuesFrom",
    "someValuesFrom",
)
LIST_CONSTRUCTORS = ("unionOf", "oneOf", "intersectionOf")

# Property layouts: one column per language, a single column, or named and anonymous columns.
_TEXT = "text"
_LINK = "link"
_RELATION = "relation"

# The catalogue's properties in column order.
_PROPERTIES = {
    "label": (RDFS.label, _TEXT),
    "comment": (RDFS.comment, _TEXT),
    "scopeNote": (SKOS.scopeNote, _TEXT),
    "seeAlso": (RDFS.seeAlso, _LINK),
    "isDefinedBy": (RDFS.isDefinedBy, _LINK),
    "subClassOf": (RDFS.subClassOf, _RELATION),
    "disjointWith": (OWL.disjointWith, _RELATION),
    "equivalentClass": (OWL.equivalentClass, _RELATION),
    "altLabel": (SKOS.altLabel, _TEXT),
    "definition": (SKOS.definition, _TEXT),
}
CLASS_RELATIONS = tuple(
    iri for iri, layout in _PROPERTIES.values() if layout == _RELATION
)


@dataclass(frozen=True)
class CatalogSettings:
    """Settings that select the classes and columns of a catalogue.

    An empty ``namespace`` selects all named classes. ``predicates`` overrides a column's source
    property, for example ``{"scopeNote": RDFS.scopeNote}``.
    """

    namespace: str = ""
    languages: Sequence[str] = LANGUAGES
    labels: bool = True
    anonymous: bool = True
    predicates: Mapping[str, str] = field(default_factory=dict)

    def properties(self, layout: str) -> dict[str, str]:
        """Map each predicate with the given layout to its column name prefix."""
        return {
            self.predicates.get(prefix, default): prefix
            for prefix, (default, property_layout) in _PROPERTIES.items()
            if property_layout == layout and (self.labels or prefix != "label")
        }

    def columns(self) -> list[str]:
        names = []
        for prefix, (_, layout) in _PROPERTIES.items():
            if layout == _LINK:
                names.append(prefix)
            elif layout == _RELATION:
                names += _relation_columns(prefix, self.anonymous)
            elif prefix in self.properties(_TEXT).values():
                names += language_columns(prefix, self.languages)
        return names


def class_catalog(graph: DataFrame, settings: CatalogSettings) -> DataFrame:
    """Return one row per named OWL class, reading classes and plain-text values in a single scan."""
    namespace_triples = graph.where(
        F.col("s").startswith(settings.namespace) & ~is_blank_node("s")
    )
    text_props, link_props, relation_props = (
        settings.properties(layout) for layout in (_TEXT, _LINK, _RELATION)
    )
    is_class = matches_pattern(p=RDF.type, o=Term(OWL.Class))
    column = F.coalesce(
        F.when(is_class, "is_class"),
        language_column(look_up("p", text_props), settings.languages),
        look_up("p", link_props),
        _named_column(relation_props),
    )
    object_text = display_text(object_term())
    text = F.when(F.col("p").isin(*text_props), null_if_empty(object_text)).otherwise(
        object_text
    )
    is_catalog_property = F.col("p").isin(*text_props, *link_props, *relation_props)
    cells = _select_cells(
        namespace_triples.where(is_class | is_catalog_property), column, text
    )
    if settings.anonymous:
        cells = cells.union(_anonymous_cells(graph, namespace_triples, relation_props))
    pivoted = pivot_cells(cells, ["is_class", *settings.columns()]).where(
        "is_class != ''"
    )
    return pivoted.drop("is_class").withColumnRenamed("s", "class_iri")


def split_named_and_anonymous(
    graph: DataFrame, predicate: str, column_prefix: str, include_anonymous: bool = True
) -> DataFrame:
    """Return a property's named values per subject and, optionally, its blank node descriptions."""
    column_prefixes = {predicate: column_prefix}
    cells = _select_cells(
        _filter_by_predicates(graph, column_prefixes),
        _named_column(column_prefixes),
        display_text(object_term()),
    )
    if include_anonymous:
        cells = cells.union(_anonymous_cells(graph, graph, column_prefixes))
    return pivot_cells(cells, _relation_columns(column_prefix, include_anonymous))


def describe_anonymous(
    graph: DataFrame, relations: Sequence[str] = CLASS_RELATIONS
) -> DataFrame:
    """Return ``node, description`` for each blank node that is the object of any of ``relations``.

    Restrictions are formatted as ``Restriction(onProperty p; cardinality 1)``, lists as
    ``unionOf(a, b)`` and anything else as ``AnonymousClassExpression``. Nested blank nodes appear
    as their labels.
    """
    relation_triples = graph.where(F.col("p").isin(*relations) & object_kind_is(BNODE))
    nodes = relation_triples.select(F.col("o").alias("s")).distinct()
    predicates = {name: OWL[name] for name in (*RESTRICTION_PARTS, *LIST_CONSTRUCTORS)}
    is_relevant = ~matches_pattern(p=RDF.type) | object_is(Term(OWL.Restriction))
    node_properties = min_object_per_predicate(
        graph.where(is_blank_node("s") & is_relevant), predicates | {"type": RDF.type}
    )
    constructor = F.coalesce(
        *(F.when(F.isnotnull(name), name) for name in LIST_CONSTRUCTORS)
    )
    expressions = materialize(
        left_join_details(nodes, node_properties).select(
            F.col("s").alias("node"),
            F.when(F.isnotnull("type"), _restriction_text()).alias("restriction"),
            F.when(F.isnull("type"), constructor).alias("constructor"),
            F.coalesce(*LIST_CONSTRUCTORS).alias("operand"),
        )
    )
    has_list = F.isnotnull("constructor") & (F.col("operand.kind") != LITERAL)
    list_expressions = expressions.where(has_list).withColumn(
        "head", F.col("operand.text")
    )
    list_expressions = left_join_details(
        list_expressions, _format_list_members(graph, list_expressions.select("head"))
    )
    list_text = F.concat(
        "constructor", F.lit("("), F.coalesce("members", F.lit("")), F.lit(")")
    )
    description = F.coalesce(
        "restriction", list_text, F.lit("AnonymousClassExpression")
    )
    all_expressions = union_all(list_expressions, expressions.where(~has_list))
    return all_expressions.select("node", description.alias("description"))


def _restriction_text() -> Column:
    formatted_parts = [
        F.concat(F.lit(f"{name} "), display_text(F.col(name)))
        for name in RESTRICTION_PARTS
    ]
    details = F.concat(
        F.lit("("), null_if_empty(F.concat_ws("; ", *formatted_parts)), F.lit(")")
    )
    return F.concat_ws("", F.lit("Restriction"), details)


def _format_list_members(graph: DataFrame, heads: DataFrame) -> DataFrame:
    member = F.struct("position", display_text(F.col("item")).alias("text"))
    sorted_texts = F.sort_array(F.collect_list(member))["text"]
    members = unroll_lists(graph, heads).groupBy("head")
    return members.agg(F.array_join(sorted_texts, ", ").alias("members"))


def _relation_columns(column_prefix: str, include_anonymous: bool) -> list[str]:
    return (
        [f"{column_prefix}_named", f"{column_prefix}_anonymous"]
        if include_anonymous
        else [f"{column_prefix}_named"]
    )


def _named_column(column_prefixes: Mapping[str, str]) -> Column:
    return F.when(
        ~object_kind_is(BNODE), F.concat(look_up("p", column_prefixes), F.lit("_named"))
    )


def _anonymous_cells(
    graph: DataFrame, triples: DataFrame, column_prefixes: Mapping[str, str]
) -> DataFrame:
    descriptions = describe_anonymous(graph, list(column_prefixes)).toDF(
        "o", "description"
    )
    with_descriptions = left_join_details(
        match(_filter_by_predicates(triples, column_prefixes), object_kind_is(BNODE)),
        descriptions,
    )
    column = F.concat(look_up("p", column_prefixes), F.lit("_anonymous"))
    return _select_cells(with_descriptions, column, F.col("description"))


def _filter_by_predicates(
    triples: DataFrame, column_prefixes: Mapping[str, str]
) -> DataFrame:
    return triples.where(F.col("p").isin(*column_prefixes))


def _select_cells(triples: DataFrame, column: Column, text: Column) -> DataFrame:
    return triples.select("s", column.alias("column"), text.alias("text"))
