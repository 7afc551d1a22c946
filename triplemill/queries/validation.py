"""Queries that validate the register against its SHACL shapes and ontology."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplemill.plans import publication
from triplemill.plans.quality import validate_graph, write_draft_shapes
from triplemill.plans.runs import store_table
from triplemill.queries.tables import (
    DATA,
    MODEL,
    ONTOLOGY,
    SHAPES,
    Tables,
    resolve_output_dir,
)
from triplemill.sources.graph_store import GraphStore
from triplemill.validation import axioms, reports, restrictions
from triplemill.validation.shapes import Shapes, build_constraint_table
from triplemill.validation.validator import Validator
from triplemill.vocabulary import REGISTER


def shape_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return SHACL violations with severity and message; write them with the conformance result."""
    tables = Tables(spark, data_dir)
    graph_df = tables.triples(DATA, ONTOLOGY)
    return validate_graph(
        graph_df, tables[SHAPES], resolve_output_dir(spark, output)
    ).result


def shape_report_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conformance result and all violations as W3C validation report triples."""
    return reports.build_report_graph(
        Validator(*_load_graph_and_shapes(spark, data_dir))
    )


def quality_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize checked nodes, violations, affected nodes and pass rate per constraint."""
    summary_df = reports.build_quality_summary(
        Validator(*_load_graph_and_shapes(spark, data_dir))
    )
    return store_table(
        summary_df, resolve_output_dir(spark, output), "constraints"
    ).result


def publish_conforming(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish only conforming data and label each triple as published, rejected or orphaned."""
    tables = Tables(spark, data_dir)
    output = resolve_output_dir(spark, output)
    source_dfs = tables[DATA], tables[ONTOLOGY], tables[SHAPES]
    store = GraphStore(spark, f"{output}/store")
    return publication.publish_conforming(*source_dfs, store, "register", output).result


def shape_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the shapes graph into a table of constraints."""
    return build_constraint_table(Tables(spark, data_dir)[SHAPES])


def shape_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nodes targeted by each node shape."""
    return reports.compute_target_coverage(*_load_graph_and_shapes(spark, data_dir))


def shape_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus nodes and values checked by each property shape."""
    return reports.get_checked_values(*_load_graph_and_shapes(spark, data_dir))


def shape_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes with too few or too many values for a property."""
    return reports.find_cardinality_violations(
        *_load_graph_and_shapes(spark, data_dir), ["minCount", "maxCount"]
    )


def shape_min_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes with too few values for a property."""
    return reports.find_cardinality_violations(
        *_load_graph_and_shapes(spark, data_dir), ["minCount"]
    )


def shape_max_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes with too many values for a property, or with a forbidden property."""
    return reports.find_cardinality_violations(
        *_load_graph_and_shapes(spark, data_dir), ["maxCount"]
    )


def shape_datatype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that are not well-formed literals of the required datatype, with the reason."""
    return reports.find_datatype_violations(*_load_graph_and_shapes(spark, data_dir))


def shape_value_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that violate a pattern, minimum length or exclusive minimum constraint."""
    components = ["pattern", "minLength", "minExclusive"]
    return reports.find_value_violations(
        *_load_graph_and_shapes(spark, data_dir), components
    )


def shape_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that contain no match for the required regex pattern."""
    return reports.find_value_violations(
        *_load_graph_and_shapes(spark, data_dir), ["pattern"]
    )


def shape_min_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values shorter than the minimum length."""
    return reports.find_value_violations(
        *_load_graph_and_shapes(spark, data_dir), ["minLength"]
    )


def shape_min_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that are non-numeric or not greater than the exclusive minimum."""
    return reports.find_value_violations(
        *_load_graph_and_shapes(spark, data_dir), ["minExclusive"]
    )


def shape_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values outside the required class or the list of allowed terms."""
    return reports.find_value_violations(
        *_load_graph_and_shapes(spark, data_dir), ["class", "in"]
    )


def shape_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that are not instances of the required class."""
    return reports.find_value_violations(
        *_load_graph_and_shapes(spark, data_dir), ["class"]
    )


def shape_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that are not in the list of allowed terms."""
    return reports.find_value_violations(
        *_load_graph_and_shapes(spark, data_dir), ["in"]
    )


def shape_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or disallowed language tags, and nodes missing a required language."""
    components = ["uniqueLang", "languageIn", "qualifiedMinCount"]
    return reports.find_language_violations(
        *_load_graph_and_shapes(spark, data_dir), components
    )


def shape_unique_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes with multiple literals in the same language."""
    return reports.find_language_violations(
        *_load_graph_and_shapes(spark, data_dir), ["uniqueLang"]
    )


def shape_language_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes with literals in a disallowed language."""
    return reports.find_language_violations(
        *_load_graph_and_shapes(spark, data_dir), ["languageIn"]
    )


def shape_qualified_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes with too few values matching a qualified shape, such as a required language."""
    return reports.find_language_violations(
        *_load_graph_and_shapes(spark, data_dir), ["qualifiedMinCount"]
    )


def shape_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that violate a referenced node shape, at any nesting depth."""
    return reports.find_nested_violations(*_load_graph_and_shapes(spark, data_dir))


def domain_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triples that violate each domain and range declaration."""
    return axioms.audit_domains_and_ranges(
        Tables(spark, data_dir).triples(DATA, ONTOLOGY)
    )


def restriction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the instances that violate each OWL restriction on their classes."""
    return restrictions.audit_restrictions(
        Tables(spark, data_dir).triples(DATA, ONTOLOGY, MODEL)
    )


def draft_shapes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile property usage per class and write draft SHACL shapes the data conforms to."""
    tables = Tables(spark, data_dir)
    graph_df = tables.triples(DATA, ONTOLOGY)
    output = resolve_output_dir(spark, output)
    return write_draft_shapes(graph_df, output, tables.vocabulary).result.drop(
        "well_formed"
    )


def disjoint_class_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes that are instances of two classes declared disjoint."""
    return axioms.find_disjointness_conflicts(
        Tables(spark, data_dir).triples(DATA, ONTOLOGY, MODEL)
    )


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references to resources in the register namespace that no triple describes."""
    graph_df = Tables(spark, data_dir).triples(DATA, ONTOLOGY, MODEL)
    return axioms.find_dangling_references(graph_df, REGISTER.base)


def undeclared_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find register classes and properties used in the data but not declared in any ontology."""
    tables = Tables(spark, data_dir)
    return axioms.find_undeclared_terms(
        tables[DATA], tables.triples(ONTOLOGY, MODEL), REGISTER.base
    )


def _load_graph_and_shapes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Shapes]:
    tables = Tables(spark, data_dir)
    return tables.triples(DATA, ONTOLOGY), Shapes(tables[SHAPES])
