"""Validate a graph against SHACL shapes, or infer draft shapes for a graph that has none."""

from __future__ import annotations

from pyspark.sql import DataFrame

from triplemill.plans.runs import JobResult, new_run
from triplemill.scratch import scratch_scope
from triplemill.sources.turtle_writer import write_turtle
from triplemill.validation.drafts import profile_properties, infer_shapes
from triplemill.validation.reports import build_validation_report
from triplemill.validation.shapes import Shapes
from triplemill.validation.validator import Validator
from triplemill.vocabulary import REGISTER, Vocabulary


@scratch_scope()
def validate_graph(graph: DataFrame, shapes_graph: DataFrame, output: str) -> JobResult:
    """Run SHACL validation and write all ``results``. ``ok`` is true only if there are none."""
    shapes = Shapes(shapes_graph)
    with new_run(graph.sparkSession, output, "validate_graph") as run:
        results = run.write_table(
            "results", build_validation_report(Validator(graph, shapes))
        )
        n_results = results.count()
        run.notes.update(
            n_results=n_results, undefined_shapes=shapes.undefined, ok=n_results == 0
        )
    return JobResult(results, run)


@scratch_scope()
def write_draft_shapes(
    graph: DataFrame, output: str, vocabulary: Vocabulary = REGISTER
) -> JobResult:
    """Write per-class property statistics to ``profile`` and the inferred shapes to ``turtle``."""
    with new_run(graph.sparkSession, output, "write_draft_shapes") as run:
        profile = run.write_table("profile", profile_properties(graph))
        write_turtle(infer_shapes(profile), run.path("turtle"), vocabulary.prefixes)
        run.notes["n_property_shapes"] = profile.count()
    return JobResult(profile, run)
