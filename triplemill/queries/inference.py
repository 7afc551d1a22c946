"""Inference queries over the register and its ontologies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.operators.graph import apply_update, find_new_triples, union_all
from triplemill.operators.inference import (
    annotation_rule,
    inverse_rule,
    subclass_rule,
    subproperty_rule,
)
from triplemill.operators.rules import (
    FULL_GRAPH_RULES,
    ONTOLOGY_VIEW_RULES,
    Rule,
    apply_rules,
)
from triplemill.plans import reasoning
from triplemill.plans.runs import store_table
from triplemill.queries.graphs import CORRECTION_FILES
from triplemill.queries.tables import (
    DATA,
    MODEL,
    ONTOLOGY,
    SHAPES,
    Tables,
    resolve_output_dir,
)


def infer_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new triples inferred from ``owl:inverseOf`` axioms."""
    graph_df = Tables(spark, data_dir).triples(DATA, ONTOLOGY)
    return find_new_triples(graph_df, inverse_rule(graph_df))


def infer_subclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new type triples inferred from ``rdfs:subClassOf`` axioms."""
    graph_df = Tables(spark, data_dir).triples(DATA, ONTOLOGY, MODEL)
    return find_new_triples(graph_df, subclass_rule(graph_df))


def infer_subproperty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new triples inferred from ``rdfs:subPropertyOf`` axioms."""
    graph_df = Tables(spark, data_dir).triples(DATA, ONTOLOGY)
    return find_new_triples(graph_df, subproperty_rule(graph_df))


def infer_fixpoint(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the closure under inverse, subproperty and subclass rules; return the new triples."""
    graph_df = Tables(spark, data_dir).triples(DATA, ONTOLOGY)
    return reasoning.close_graph(graph_df, resolve_output_dir(spark, output)).result


def infer_retract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_prefix: str = CORRECTION_FILES,
) -> DataFrame:
    """Materialize the graph, retract files matching ``file_prefix`` and return removed triples."""
    tables = Tables(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    reasoning.store_reasoned_graph(
        union_all(tables[DATA], tables.triples(ONTOLOGY)), output_dir
    )
    return reasoning.withdraw_files(
        spark, output_dir, F.col("source_file").startswith(file_prefix)
    ).result


def rewrite_annotations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite names and descriptions to RDFS, store the graph and return the net changes."""
    triples_df = Tables(spark, data_dir).triples(DATA, MODEL)
    update_result = apply_update(
        triples_df, annotation_rule(triples_df), has_repeats=True
    )
    counts = {"added": update_result.n_added, "removed": update_result.n_removed}
    store_table(
        update_result.graph, resolve_output_dir(spark, output), "triples", **counts
    )
    return update_result.changes


def rule_chain(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Sequence[str | Rule] = (
        "inverse",
        "absent",
        "subproperty",
        "annotations",
        "subclass",
    ),
) -> DataFrame:
    """Apply rules in order, skipping unknown ones; store the graph and report per-rule changes."""
    inference_result = apply_rules(
        Tables(spark, data_dir).triples(DATA, ONTOLOGY, MODEL), rules
    )
    store_table(inference_result.graph, resolve_output_dir(spark, output), "triples")
    return inference_result.report()


def build_ontology_view(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the ontology viewer graph with inferences and RDFS labels, and write it as Turtle."""
    tables = Tables(spark, data_dir)
    source_df = tables.triples(ONTOLOGY, MODEL)
    output = resolve_output_dir(spark, output)
    return reasoning.build_graph(
        source_df, ONTOLOGY_VIEW_RULES, output, tables.vocabulary
    ).check()


def build_full_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge ontology, data and shapes, apply inverse and subclass rules, and write as Turtle."""
    tables = Tables(spark, data_dir)
    source_df = tables.triples(ONTOLOGY, DATA, SHAPES)
    output = resolve_output_dir(spark, output)
    return reasoning.build_graph(
        source_df, FULL_GRAPH_RULES, output, tables.vocabulary
    ).check()
