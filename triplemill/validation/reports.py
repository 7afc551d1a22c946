"""Validation outputs: the full report, violation tables per constraint type, and summaries."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.functions.terms import (
    BLANK_PREFIX,
    LITERAL,
    TRIPLE_SCHEMA,
    Term,
    iri,
    literal,
    node,
    spread,
)
from triplemill.functions.text import look_up
from triplemill.operators.hierarchy import ClassHierarchy
from triplemill.operators.patterns import instantiate_templates, match, optional
from triplemill.scratch import materialize
from triplemill.sizing import create_small_df
from triplemill.validation.shapes import COMPONENTS, Shapes
from triplemill.validation.validator import Validator
from triplemill.vocabulary import RDF, SH, XSD

_VALUE_COLUMNS = ("value", "value_kind", "value_dt", "value_lang")
_CHECKED_DATATYPES = (XSD.integer, XSD.decimal, XSD.double, XSD.boolean, XSD.date)


def build_validation_report(validator: Validator) -> DataFrame:
    """Return all results with severity and message. The graph conforms only if there are none."""
    local_name = F.regexp_extract("severity", "[^#/]*$", 0)
    results = validator.violations.withColumn("severity", local_name)
    return results.selectExpr(
        "focus",
        "path",
        "value.text AS value",
        "shape",
        "component",
        "severity",
        "message",
    )


def build_report_graph(validator: Validator) -> DataFrame:
    """Return the results as a W3C validation report graph that other SHACL tools can read."""
    results = materialize(validator.violations)
    report_id = f"{BLANK_PREFIX}report"
    result_id = F.concat(
        F.lit(f"{BLANK_PREFIX}result-"), F.md5(F.to_json(F.struct("*")))
    )
    component_iris = {
        c: SH[f"{c[0].upper()}{c[1:]}ConstraintComponent"] for c in COMPONENTS
    }
    result_triples = instantiate_templates(
        results.withColumn("result", result_id),
        (F.lit(report_id), SH.result, node(F.col("result"))),
        ("result", RDF.type, iri(SH.ValidationResult)),
        ("result", SH.focusNode, node(F.col("focus"))),
        ("result", SH.resultPath, iri(F.col("path"))),
        ("result", SH.value, F.col("value")),
        ("result", SH.sourceShape, node(F.col("shape"))),
        (
            "result",
            SH.sourceConstraintComponent,
            iri(look_up("component", component_iris)),
        ),
        ("result", SH.resultSeverity, iri(F.col("severity"))),
        ("result", SH.resultMessage, literal(F.col("message"))),
    )
    conforms = Term(str(results.isEmpty()).lower(), LITERAL, XSD.boolean)
    header_rows = [
        (report_id, RDF.type, *Term(SH.ValidationReport)),
        (report_id, SH.conforms, *conforms),
    ]
    return result_triples.union(
        create_small_df(results.sparkSession, header_rows, TRIPLE_SCHEMA)
    )


def find_cardinality_violations(
    graph: DataFrame, shapes: Shapes, components: Collection[str]
) -> DataFrame:
    """Return nodes that violate the given cardinality components, with ``bound, n_values``."""
    return Validator(graph, shapes, components).violations.selectExpr(
        "focus", "shape", "component", "path", "bigint(argument) AS bound", "n_values"
    )


def find_value_violations(
    graph: DataFrame, shapes: Shapes, components: Collection[str]
) -> DataFrame:
    """Return values that violate the given value components, flattened into four term columns."""
    violations = Validator(graph, shapes, components).violations
    term_columns = spread("value", _VALUE_COLUMNS)
    return violations.select(
        "focus", "shape", "component", *term_columns, "path"
    ).distinct()


def find_datatype_violations(graph: DataFrame, shapes: Shapes) -> DataFrame:
    """Return values that violate ``sh:datatype``, with the first matching ``reason``.

    Ill-formed literals are only reported for the register's five main datatypes. The full report
    covers additional datatypes.
    """
    reason = (
        F.when(F.col("value.kind") != LITERAL, "not_literal")
        .when(F.col("value.datatype") != F.col("argument"), "wrong_datatype")
        .when(F.col("argument").isin(*_CHECKED_DATATYPES), "ill_formed")
    )
    violations = Validator(graph, shapes, ["datatype"]).violations.where(
        reason.isNotNull()
    )
    return violations.select(
        "focus",
        "shape",
        *spread("value", _VALUE_COLUMNS),
        "path",
        reason.alias("reason"),
    )


def find_language_violations(
    graph: DataFrame, shapes: Shapes, components: Collection[str]
) -> DataFrame:
    """Aggregate violations of the given language components by tag (``''`` if untagged)."""
    violations = Validator(graph, shapes, components).violations
    language_tag = F.coalesce("lang", "value.lang", F.lit("")).alias("lang")
    by_language = violations.groupBy(
        "focus", "shape", "component", language_tag, "path"
    )
    return by_language.agg(
        F.coalesce(F.max("n_values"), F.count("*")).alias("n_values")
    )


def find_nested_violations(graph: DataFrame, shapes: Shapes) -> DataFrame:
    """Return values that do not conform to the ``inner_shape`` referenced by ``sh:node``."""
    return Validator(graph, shapes, ["node"]).violations.selectExpr(
        "focus",
        "shape",
        "path",
        "value.text AS value",
        "value.kind AS value_kind",
        "argument AS inner_shape",
    )


def focus_nodes(graph: DataFrame, shapes: Shapes, labels: Collection[str]) -> DataFrame:
    """Return ``shape, focus, is_direct`` for each instance of the given shapes' target classes."""
    target_classes = set().union(*(shapes.targets(label) for label in labels))
    instances = ClassHierarchy(graph).classify(graph, target_classes)
    targeted = instances.join(
        _build_target_table(graph.sparkSession, shapes, labels), "class"
    )
    by_node = targeted.groupBy("shape", F.col("node").alias("focus"))
    return by_node.agg(F.bool_or("stated").alias("is_direct"))


def compute_target_coverage(graph: DataFrame, shapes: Shapes) -> DataFrame:
    """Count focus nodes per node shape, to detect shapes that silently validate nothing."""
    declared_shapes = create_small_df(
        graph.sparkSession,
        [(label, len(shapes.targets(label))) for label in shapes.node_shapes],
        "shape string, n_targets bigint",
    )
    counts = (
        focus_nodes(graph, shapes, shapes.node_shapes)
        .groupBy("shape")
        .agg(F.count("*").alias("n_focus"), F.count_if("is_direct").alias("n_direct"))
    )
    return (
        declared_shapes.join(counts, "shape", "left")
        .fillna(0)
        .withColumnRenamed("shape", "node_shape")
    )


def get_checked_values(graph: DataFrame, shapes: Shapes) -> DataFrame:
    """Return each property shape's focus nodes with their values, or nulls if they have none."""
    paths = {c.shape: c.path for c in shapes.constraints if c.path}
    focus_paths = focus_nodes(graph, shapes, paths).withColumn(
        "path", look_up("shape", paths)
    )
    triples = match(graph, F.col("p").isin(*set(paths.values())))
    values = triples.toDF("focus", "path", *_VALUE_COLUMNS)
    return optional(focus_paths, values).select(
        "focus", "shape", "path", *_VALUE_COLUMNS
    )


def build_quality_summary(validator: Validator) -> DataFrame:
    """Summarize nodes checked, violations, nodes affected and pass rate per targeted constraint."""
    spark = validator.graph.sparkSession
    keys = ["shape", "component"]
    constraints = create_small_df(
        spark,
        {(c.shape, c.component, c.path) for c in validator.reported},
        "shape string, component string, path string",
    )
    targets = _build_target_table(
        spark, validator.shapes, {c.shape for c in validator.reported}
    )
    tag_set_counts = validator.nodes.groupBy(F.sort_array("tags").alias("tags")).count()
    targeted = (
        tag_set_counts.withColumn("class", F.explode("tags"))
        .join(targets, "class")
        .drop("class")
    )
    focus_counts = (
        targeted.distinct().groupBy("shape").agg(F.sum("count").alias("n_focus"))
    )
    violations_per_node = validator.violations.groupBy(*keys, "focus").count()
    violation_counts = violations_per_node.groupBy(*keys).agg(
        F.sum("count").alias("n_violations"), F.count("*").alias("n_affected")
    )
    summary = (
        constraints.join(focus_counts, "shape", "left")
        .join(violation_counts, keys, "left")
        .fillna(0)
    )
    return summary.withColumn("pass_rate", 1 - F.try_divide("n_affected", "n_focus"))


def _build_target_table(
    spark: SparkSession, shapes: Shapes, labels: Iterable[str]
) -> DataFrame:
    """Build a broadcast lookup table of shapes and their target classes.

    Broadcasting is safe because the size of the shapes graph was checked on load.
    """
    pairs = [(label, target) for label in labels for target in shapes.targets(label)]
    return F.broadcast(create_small_df(spark, pairs, "shape string, class string"))
