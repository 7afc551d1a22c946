"""Jobs that merge graphs, run inference and maintain the results incrementally."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.functions.terms import TRIPLE_COLUMNS
from triplemill.operators.graph import merge
from triplemill.operators.inference import infer_triples
from triplemill.operators.maintenance import (
    keep_latest_values,
    single_valued_properties,
    trace_provenance,
    find_unsupported_triples,
    retract_sources,
)
from triplemill.operators.modules import extract_model_module
from triplemill.operators.rules import Rule, apply_rules
from triplemill.plans.runs import JobFailed, JobResult, new_run
from triplemill.plans.turtle import TURTLE_FILES, load_turtle_strict
from triplemill.scratch import scratch_scope
from triplemill.sources.files import FileSet
from triplemill.sources.merge_table import MergeTable
from triplemill.sources.turtle_writer import write_turtle
from triplemill.sources.versions import VersionStore
from triplemill.vocabulary import REGISTER, Vocabulary


def build_graph(
    triples: DataFrame,
    rules: Sequence[str | Rule],
    output: str,
    vocabulary: Vocabulary = REGISTER,
) -> JobResult:
    """Deduplicate triples, apply each rule once and write sorted Turtle under ``turtle``.

    A skipped rule does not stop the build, but sets ``ok`` to false.
    """
    result = apply_rules(triples, rules, vocabulary)
    with new_run(triples.sparkSession, output, "build_graph") as run:
        write_turtle(result.graph, run.path("turtle"), vocabulary.prefixes)
        run.notes.update(
            n_triples=result.n_triples,
            steps=[step._asdict() for step in result.steps],
            ok=result.ok,
        )
    return JobResult(result.graph, run)


def reason_over_files(
    spark: SparkSession,
    input_paths: str | Sequence[str],
    output: str,
    rules: Sequence[str | Rule] = (),
    vocabulary: Vocabulary = REGISTER,
) -> JobResult:
    """Run ``build_graph`` on ``.ttl`` files, folders or globs, failing fast on an invalid file."""
    read_result = load_turtle_strict(FileSet(spark, input_paths, TURTLE_FILES))
    return build_graph(read_result.statements, rules, output, vocabulary)


@scratch_scope()
def extract_module(
    model: DataFrame,
    data: DataFrame,
    ontology: DataFrame,
    output: str,
    vocabulary: Vocabulary = REGISTER,
) -> JobResult:
    """Write the subset of a class model required by the data to ``triples`` and ``turtle``."""
    with new_run(model.sparkSession, output, "extract_module") as run:
        module = run.write_table(
            "triples", extract_model_module(model, data, ontology, vocabulary)
        )
        write_turtle(module, run.path("turtle"), vocabulary.prefixes)
        run.notes.update(
            n_model_triples=merge(model).count(), n_module_triples=module.count()
        )
    return JobResult(module, run)


def close_graph(triples: DataFrame, output: str) -> JobResult:
    """Write the graph's deductive closure to ``triples`` and return the newly inferred triples."""
    inferred_triples = infer_triples(triples)
    with new_run(triples.sparkSession, output, "close_graph") as run:
        run.notes["n_triples"] = run.write_table(
            "triples", merge(triples).union(inferred_triples)
        ).count()
    return JobResult(inferred_triples, run)


@scratch_scope()
def store_reasoned_graph(sourced: DataFrame, store: str) -> JobResult:
    """Store a graph with its inverse links, inherited types and provenance.

    Provenance allows source files to be retracted later. Rows with a null ``source_file`` are
    never retracted.
    """
    with new_run(sourced.sparkSession, store, "store_reasoned_graph") as run:
        provenance = run.write_table("support", trace_provenance(sourced))
    return JobResult(merge(provenance), run)


@scratch_scope()
def withdraw_files(spark: SparkSession, store: str, withdrawn: Column) -> JobResult:
    """Retract the files matching a condition on ``source_file`` from a stored reasoned graph.

    The result lists the triples that no remaining source supports. The updated store is equivalent
    to a full rebuild.
    """
    latest_version = VersionStore(spark, store).latest()
    if latest_version is None:
        raise JobFailed(f"There is no reasoned graph in {store}")
    provenance, removal_candidates = retract_sources(
        latest_version.read_table("support"), withdrawn
    )
    with new_run(spark, store, "withdraw_files") as run:
        provenance = run.write_table("support", provenance)
        removed_triples = run.write_table(
            "lost", find_unsupported_triples(removal_candidates, provenance)
        )
        run.notes["n_lost"] = removed_triples.count()
    return JobResult(removed_triples, run)


class LoadedGraph:
    """A stored graph with idempotent, order-independent batch upserts.

    For properties that the ontology declares functional, only the latest loaded value is kept.
    """

    def __init__(self, ontology: DataFrame, store: str) -> None:
        merge_fn = partial(
            keep_latest_values, single_valued=single_valued_properties(ontology)
        )
        self.table = MergeTable(ontology.sparkSession, store, merge_fn)

    def upsert(self, batch: DataFrame) -> None:
        """Upsert a batch of triples with a ``loaded_at`` timestamp column."""
        self.table.merge(
            batch.select(*TRIPLE_COLUMNS, F.col("loaded_at").alias("last_loaded_at"))
        )

    def read(self) -> DataFrame:
        """Return the current triples with their ``last_loaded_at`` timestamps."""
        return self.table.read()
