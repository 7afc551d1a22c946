"""Jobs that validate, ingest, export, reformat and compare folders of Turtle files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.functions.terms import TRIPLE_COLUMNS
from triplemill.operators.canonical import canonical_diff
from triplemill.operators.graph import ADDED, REMOVED, merge
from triplemill.operators.isomorphism import diff_by_component
from triplemill.plans.runs import JobFailed, JobResult, new_run, quarantine
from triplemill.scratch import materialize, scratch_scope
from triplemill.sources.files import FileSet
from triplemill.sources.turtle_reader import (
    TurtleReadResult,
    read_turtle,
    find_syntax_errors,
)
from triplemill.sources.turtle_writer import (
    write_canonical_files,
    write_turtle_deduplicated,
)
from triplemill.sources.versions import Version
from triplemill.vocabulary import REGISTER, Vocabulary

TURTLE_FILES = "*.ttl"


@scratch_scope()
def audit_syntax(
    spark: SparkSession, folder: str, output: str, recursive: bool = True
) -> JobResult:
    """Check each ``.ttl`` file's syntax, continuing on error. Passes if there are no files."""
    files = FileSet(spark, folder, TURTLE_FILES, recursive)
    file_status = _build_file_status(files, find_syntax_errors(files))
    with new_run(spark, output, "audit_syntax") as run:
        report = run.write_table("files", file_status)
        n_invalid = report.where("NOT ok").count()
        run.notes.update(n_invalid_files=n_invalid, ok=n_invalid == 0)
    return JobResult(report.withColumn("all_ok", F.lit(n_invalid == 0)), run)


@scratch_scope()
def ingest_turtle(
    spark: SparkSession, folder: str, output: str, strict: bool = False
) -> JobResult:
    """Recursively load ``.ttl`` files into ``triples``, keeping each triple's first source file.

    Invalid files are skipped and listed in ``invalid_files``. In strict mode they also raise
    ``JobFailed``, and the run is not committed.
    """
    read_result = read_turtle(FileSet(spark, folder, TURTLE_FILES))
    with new_run(spark, output, "ingest_turtle") as run:
        if quarantine(run, "invalid_files", read_result.errors) and strict:
            raise JobFailed(
                f"Some files are not valid Turtle; see {run.path('invalid_files')}"
            )
        distinct_triples = read_result.statements.groupBy(*TRIPLE_COLUMNS).agg(
            F.min("source_file").alias("source_file")
        )
        graph = run.write_table("triples", distinct_triples)
        run.notes["n_triples"] = graph.count()
    return JobResult(graph, run)


def load_turtle_strict(files: FileSet, shared_labels: bool = False) -> TurtleReadResult:
    """Parse Turtle files, raising ``JobFailed`` if any file is invalid."""
    read_result = read_turtle(files, shared_labels)
    if failure := read_result.errors.orderBy("source_file").first():
        raise JobFailed(f"{failure.source_file} is not valid Turtle: {failure.error}")
    return read_result


def export_turtle(
    triples: DataFrame, output: str, vocabulary: Vocabulary = REGISTER
) -> JobResult:
    """Write the distinct triples as sorted Turtle under ``turtle``."""
    with new_run(triples.sparkSession, output, "export_turtle") as run:
        write_turtle_deduplicated(triples, run.path("turtle"), vocabulary.prefixes)
    return JobResult(merge(triples), run)


def read_export(run: Version) -> TurtleReadResult:
    """Read a run's Turtle output, preserving blank node labels."""
    return load_turtle_strict(
        FileSet(run.spark, run.path("turtle"), TURTLE_FILES), shared_labels=True
    )


@scratch_scope()
def format_folder(
    spark: SparkSession, folder: str, output: str, vocabulary: Vocabulary = REGISTER
) -> JobResult:
    """Recursively reformat valid ``.ttl`` files into ``formatted``, preserving relative paths.

    All files use the same layout, sort order and prefixes. Equal graphs serialize identically,
    except for the numbering of indistinguishable blank nodes in cycles, and small edits produce
    small diffs. Comments are dropped. Invalid files are reported and set ``ok`` to false.
    """
    files = FileSet(spark, folder, TURTLE_FILES)
    read_result = read_turtle(files)
    graphs = materialize(
        read_result.statements.withColumnRenamed("source_file", "file_path").distinct()
    )
    triple_counts = graphs.groupBy("file_path").agg(F.count("*").alias("n_triples"))
    file_status = (
        _build_file_status(files, read_result.errors)
        .join(triple_counts, "file_path", "left")
        .fillna(0)
    )
    with new_run(spark, output, "format_folder") as run:
        report = run.write_table("files", file_status)
        valid_paths = report.where("ok").select("file_path")
        target_dir = run.path("formatted")
        write_canonical_files(
            graphs, "file_path", valid_paths, target_dir, vocabulary.prefixes
        )
        n_valid, n_invalid = report.agg(F.count_if("ok"), F.count("error")).first()
        run.notes.update(
            n_formatted=n_valid, n_invalid_files=n_invalid, ok=n_invalid == 0
        )
    return JobResult(report, run)


@scratch_scope()
def compare_editions(
    before: TurtleReadResult,
    after: TurtleReadResult,
    output: str,
    with_edits: bool = False,
) -> JobResult:
    """Diff two versions of a Turtle dataset into ``changes``, ignoring blank node labels.

    Each connected component of blank nodes is compared as a unit, so the diff is empty if and only
    if the graphs are isomorphic. ``with_edits`` also writes a triple-level diff to ``edits``.

    Invalid files are listed in ``invalid_files`` and set ``ok`` to false, because all their triples
    would appear to be added or removed.
    """
    errors = before.errors.withColumn("edition", F.lit("before"))
    errors = errors.union(after.errors.withColumn("edition", F.lit("after")))
    with new_run(errors.sparkSession, output, "compare_editions") as run:
        n_invalid = quarantine(run, "invalid_files", errors)
        changes = run.write_table(
            "changes", diff_by_component(before.statements, after.statements)
        )
        if with_edits:
            edits = run.write_table(
                "edits", canonical_diff(before.statements, after.statements)
            )
            run.notes["n_edits"] = edits.count()
        totals = dict(changes.groupBy("change").sum("n").collect())
        run.notes.update({ADDED: 0, REMOVED: 0} | totals, ok=n_invalid == 0)
    return JobResult(changes, run)


def _build_file_status(files: FileSet, errors: DataFrame) -> DataFrame:
    listing = files.listing().withColumnRenamed("file_name", "source_file")
    return listing.join(errors, "source_file", "left").selectExpr(
        "source_file AS file_path", "error IS NULL AS ok", "error"
    )
