"""Jobs that ingest and export N-Triples dumps and extract vocabularies from them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.functions.terms import TRIPLE_COLUMNS
from triplemill.operators.graph import count_changes, merge
from triplemill.plans.runs import JobResult, new_run, quarantine
from triplemill.register.hazards import (
    HAZARD_STATEMENTS,
    PICTOGRAMS,
    PRECAUTIONARY_STATEMENTS,
    CodeFamily,
    extract_codes,
    reconcile_codes,
    split_combined_codes,
)
from triplemill.scratch import materialize, scratch_scope
from triplemill.sources.files import FileSet
from triplemill.sources.ntriples import (
    invalid_lines,
    parse_lines,
    select_valid_triples,
    write_ntriples,
)
from triplemill.sources.turtle_writer import write_turtle
from triplemill.vocabulary import REGISTER, Vocabulary

Dump = FileSet | DataFrame
"""Text files, or a DataFrame of their lines with columns ``file_name, line_no, line_text``."""


@scratch_scope()
def ingest_ntriples(dump: Dump, output: str) -> JobResult:
    """Load a dump into ``triples``, with an occurrence count for each distinct triple.

    Invalid lines are quarantined in ``invalid_lines`` with their file name and line number.
    """
    parsed_lines = _parse_dump(dump)
    triple_counts = (
        select_valid_triples(parsed_lines)
        .groupBy(*TRIPLE_COLUMNS)
        .agg(F.count("*").alias("n_lines"))
    )
    with new_run(parsed_lines.sparkSession, output, "ingest_ntriples") as run:
        quarantine(run, "invalid_lines", invalid_lines(parsed_lines))
        graph = run.write_table("triples", triple_counts)
        run.notes["n_triples"] = graph.count()
    return JobResult(graph, run)


def export_ntriples(
    triples: DataFrame, output: str, compress: bool = False
) -> JobResult:
    """Write the distinct triples as canonical N-Triples under ``ntriples``; return the lines."""
    spark = triples.sparkSession
    with new_run(spark, output, "export_ntriples") as run:
        write_ntriples(merge(triples), run.path("ntriples"), compress)
    return JobResult(spark.read.text(run.path("ntriples")).toDF("line"), run)


@scratch_scope()
def extract_vocabulary(
    dump: Dump,
    families: Sequence[CodeFamily],
    output: str,
    vocabulary: Vocabulary = REGISTER,
    split_combined: bool = False,
) -> JobResult:
    """Extract hazard code families from a knowledge base into ``triples`` and ``turtle``."""
    parsed_lines = _parse_dump(dump)
    valid_triples = select_valid_triples(parsed_lines)
    codes = merge(
        *(extract_codes(valid_triples, family, vocabulary) for family in families)
    )
    if split_combined:
        codes = split_combined_codes(materialize(codes), vocabulary)
    with new_run(parsed_lines.sparkSession, output, "extract_vocabulary") as run:
        quarantine(run, "invalid_lines", invalid_lines(parsed_lines))
        graph = run.write_table("triples", codes)
        write_turtle(graph, run.path("turtle"), vocabulary.prefixes)
        run.notes["n_triples"] = graph.count()
    return JobResult(graph, run)


@scratch_scope()
def refresh_vocabulary(
    dump: Dump,
    ontology: DataFrame,
    products: DataFrame,
    output: str,
    vocabulary: Vocabulary = REGISTER,
) -> JobResult:
    """Rebuild all hazard codes as ``turtle`` and diff them against the published codes.

    The diff is written to ``changes``. Codes that are still referenced by products but missing
    from the dump are quarantined in ``orphaned_codes``.
    """
    parsed_lines = _parse_dump(dump)
    pictograms, *phrases = (
        extract_codes(select_valid_triples(parsed_lines), family, vocabulary)
        for family in (PICTOGRAMS, HAZARD_STATEMENTS, PRECAUTIONARY_STATEMENTS)
    )
    codes = merge(
        pictograms, split_combined_codes(materialize(merge(*phrases)), vocabulary)
    )
    with new_run(parsed_lines.sparkSession, output, "refresh_vocabulary") as run:
        quarantine(run, "invalid_lines", invalid_lines(parsed_lines))
        graph = run.write_table("triples", codes)
        write_turtle(graph, run.path("turtle"), vocabulary.prefixes)
        reconciled_codes = reconcile_codes(graph, ontology, products, vocabulary)
        changes, counts = count_changes(
            reconciled_codes, store=partial(run.write_table, "changes")
        )
        orphaned_codes = (
            changes.where("orphaned").selectExpr("s AS code", "n_products").distinct()
        )
        quarantine(run, "orphaned_codes", orphaned_codes)
        run.notes.update(counts)
    return JobResult(changes, run)


def _parse_dump(dump: Dump) -> DataFrame:
    return materialize(parse_lines(dump.lines() if isinstance(dump, FileSet) else dump))
