"""Build a release from a directory tree of Turtle files and compare it with the previous one."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.functions.terms import BLANK_PREFIX, BNODE, is_blank_node
from triplemill.functions.text import full_match
from triplemill.operators.graph import merge_selections, union_all
from triplemill.operators.rules import (
    FULL_GRAPH_RULES,
    ONTOLOGY_VIEW_RULES,
    ReasoningResult,
    apply_rules,
    apply_rules_to_materialized,
)
from triplemill.plans.quality import validate_graph
from triplemill.plans.runs import JobFailed, JobResult, new_run, quarantine
from triplemill.plans.turtle import TURTLE_FILES
from triplemill.scratch import scratch_scope
from triplemill.sizing import create_small_df
from triplemill.sources.files import FileSet
from triplemill.sources.turtle_reader import read_turtle
from triplemill.sources.turtle_writer import write_turtle_partitioned
from triplemill.sources.versions import Version
from triplemill.validation.shapes import Shapes
from triplemill.validation.validator import Validator
from triplemill.vocabulary import REGISTER, Vocabulary

# Source folders (non-recursive) and rules for each build.
BUILDS = {
    "ontology": (("ontology",), ONTOLOGY_VIEW_RULES),
    "graph": (("ontology", "data", "shapes"), FULL_GRAPH_RULES),
    "shapes": (("shapes",), ()),
}
STAGES = ("syntax", *BUILDS, "validate")


@scratch_scope()
def build_release(
    spark: SparkSession, folder: str, output: str, vocabulary: Vocabulary = REGISTER
) -> JobResult:
    """Check Turtle syntax, build the ontology view, full graph and shapes, then validate.

    The result has one row per stage with its ``status`` and ``n``, the count of invalid files,
    triples or validation results. The first failed stage stops the build and sets ``ok`` to false.
    Each file is parsed once, the three builds share one deduplication and one sort, and each stage
    writes to a subfolder named after it.
    """
    with new_run(spark, output, "build_release") as run:
        stage_results = dict.fromkeys(STAGES, ("skipped", None))
        for stage, passed, count in _run_stages(
            FileSet(spark, folder, TURTLE_FILES), run, vocabulary
        ):
            stage_results[stage] = ("ok" if passed else "failed", count)
            if not passed:
                break
        run.notes.update(stages=stage_results, ok=passed)
    rows = [
        (step, stage, *stage_results[stage])
        for step, stage in enumerate(STAGES, start=1)
    ]
    return JobResult(
        create_small_df(spark, rows, "step int, stage string, status string, n bigint"),
        run,
    )


@scratch_scope()
def compare_releases(
    spark: SparkSession,
    current: str,
    proposed: str,
    output: str,
    vocabulary: Vocabulary = REGISTER,
) -> JobResult:
    """Build and validate two releases, and write their counts per violation to ``comparison``.

    All blank nodes are treated as equal, so relabelling them has no effect. Invalid files are
    skipped and reported. ``ok`` is false if the count of any violation increased, or if the
    proposed release contains an invalid file.
    """
    with new_run(spark, output, "compare_releases") as run:
        old_violations, new_violations = (
            _find_violations(
                FileSet(spark, folder, TURTLE_FILES), edition, run, vocabulary
            )
            for edition, folder in (("old", current), ("new", proposed))
        )
        grouped = old_violations.union(new_violations).groupBy(
            "focus", "path", "component", "value"
        )
        counts = grouped.agg(
            *(F.expr(f"count_if(edition = '{e}') n_{e}") for e in ("old", "new"))
        )
        status = F.expr(
            "if(n_new > n_old, 'worse', if(n_new < n_old, 'better', 'same'))"
        )
        comparison = run.write_table("comparison", counts.withColumn("status", status))
        n_worse, n_better = comparison.selectExpr(
            "count_if(status = 'worse')", "count_if(status = 'better')"
        ).first()
        passed = n_worse == 0 and run.notes["n_invalid_new_files"] == 0
        run.notes.update(n_worse=n_worse, n_better=n_better, ok=passed)
    return JobResult(comparison, run)


def _find_violations(
    files: FileSet, edition: str, run: Version, vocabulary: Vocabulary
) -> DataFrame:
    read_result, (folders, rules) = read_turtle(files), BUILDS["graph"]
    quarantine(
        run,
        f"invalid_{edition}_files",
        read_result.errors.where(_is_in_folders(folders)),
    )
    build_result = apply_rules(
        read_result.statements.where(_is_in_folders(folders)), rules, vocabulary
    )
    if errors := [step.error for step in build_result.steps if not step.ok]:
        raise JobFailed(f"A rule failed on the {edition} release: {errors[0]}")
    shapes = Shapes(read_result.statements.where(_is_in_folders(BUILDS["shapes"][0])))
    value = F.when(F.col("value.kind") == BNODE, BLANK_PREFIX).otherwise(
        F.col("value.text")
    )
    return Validator(build_result.graph, shapes).violations.select(
        F.when(is_blank_node("focus"), BLANK_PREFIX)
        .otherwise(F.col("focus"))
        .alias("focus"),
        "path",
        "component",
        value.alias("value"),
        F.lit(edition).alias("edition"),
    )


def _is_in_folders(folders: Sequence[str]) -> Column:
    return full_match("source_file", f"({'|'.join(folders)})/[^/]+")


def _run_stages(
    files: FileSet, run: Version, vocabulary: Vocabulary
) -> Iterator[tuple[str, bool, int]]:
    read_result = read_turtle(files)
    n_invalid = quarantine(run, "invalid_files", read_result.errors)
    yield "syntax", n_invalid == 0, n_invalid

    sources = merge_selections(
        read_result.statements,
        [_is_in_folders(folders) for folders, _ in BUILDS.values()],
    )
    results: dict[str, ReasoningResult] = {}
    for (stage, (_, rules)), (graph, n_triples) in zip(
        BUILDS.items(), sources, strict=True
    ):
        results[stage] = apply_rules_to_materialized(
            graph, n_triples, rules, vocabulary
        )
        if not results[stage].ok:
            break
    stage_graphs = (
        result.graph.withColumn("stage", F.lit(stage))
        for stage, result in results.items()
    )
    write_turtle_partitioned(
        union_all(*stage_graphs),
        "stage",
        run.folder,
        vocabulary.prefixes,
        list(results),
    )
    run.notes["steps"] = {
        stage: [step._asdict() for step in results[stage].steps] for stage in results
    }
    yield from (
        (stage, result.ok, result.n_triples) for stage, result in results.items()
    )

    validation = validate_graph(
        results["graph"].graph, results["shapes"].graph, run.path("validate")
    )
    yield "validate", validation.ok, validation.figures["n_results"]
