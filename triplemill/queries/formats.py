"""Queries that read and write N-Triples and Turtle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplemill.functions.terms import TRIPLE_COLUMNS
from triplemill.operators.graph import merge
from triplemill.plans import dumps, turtle
from triplemill.plans.runs import new_run
from triplemill.queries.tables import DATA, MODEL, ONTOLOGY, Tables, resolve_output_dir
from triplemill.register.hazards import (
    HAZARD_STATEMENTS,
    PICTOGRAMS,
    PRECAUTIONARY_STATEMENTS,
    CodeFamily,
)
from triplemill.sources.files import FileSet
from triplemill.sources.ntriples import parse_lines, select_valid_triples
from triplemill.sources.turtle_writer import write_turtle_unordered


def ntriples_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the knowledge-base dump into a triple table, quarantining invalid lines."""
    lines_df = Tables(spark, data_dir)["dump_lines"]
    return dumps.ingest_ntriples(lines_df, resolve_output_dir(spark, output)).result


def ntriples_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the register graph as canonical N-Triples and return the written lines."""
    return dumps.export_ntriples(
        Tables(spark, data_dir)[DATA], resolve_output_dir(spark, output)
    ).result


def ntriples_io(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Round-trip the class model through N-Triples files."""
    run = dumps.export_ntriples(
        Tables(spark, data_dir)[MODEL], resolve_output_dir(spark, output)
    ).run
    lines_df = FileSet(spark, run.path("ntriples"), "*.nt").lines()
    return select_valid_triples(parse_lines(lines_df, shared_labels=True))


def ntriples_bzip2_io(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Round-trip the register graph through a splittable bzip2 N-Triples dump."""
    graph_df = Tables(spark, data_dir)[DATA]
    output_dir = resolve_output_dir(spark, output)
    dump_path = dumps.export_ntriples(graph_df, output_dir, compress=True).run.path(
        "ntriples"
    )
    return select_valid_triples(
        parse_lines(FileSet(spark, dump_path).lines(), shared_labels=True)
    )


def turtle_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Round-trip the class model through Turtle without a global sort."""
    tables = Tables(spark, data_dir)
    with new_run(
        spark, resolve_output_dir(spark, output), "write_turtle_unordered"
    ) as run:
        write_turtle_unordered(
            merge(tables[MODEL]), run.path("turtle"), tables.vocabulary.prefixes
        )
    return turtle.read_export(run).statements.select(*TRIPLE_COLUMNS)


def turtle_export_sorted(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Round-trip the register graph through sorted Turtle, adding each triple's position."""
    tables = Tables(spark, data_dir)
    export = turtle.export_turtle(
        tables[DATA], resolve_output_dir(spark, output), tables.vocabulary
    )
    return turtle.read_export(export.run).in_order()


def extract_pictograms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract hazard pictograms with their images and names from the dump."""
    return _extract_vocabulary(spark, data_dir, output, PICTOGRAMS)


def extract_hazard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract hazard statements with a well-formed code from the dump."""
    return _extract_vocabulary(spark, data_dir, output, HAZARD_STATEMENTS)


def extract_precautionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract precautionary statements with a well-formed code from the dump."""
    return _extract_vocabulary(spark, data_dir, output, PRECAUTIONARY_STATEMENTS)


def split_combined_codes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract hazard and precautionary statements, linking combined codes to their components."""
    families = (HAZARD_STATEMENTS, PRECAUTIONARY_STATEMENTS)
    return _extract_vocabulary(spark, data_dir, output, *families, split_combined=True)


def refresh_hazard_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the dump's hazard codes with the published codes and report affected products."""
    tables = Tables(spark, data_dir)
    source_dfs = tables["dump_lines"], tables[ONTOLOGY], tables[DATA]
    return dumps.refresh_vocabulary(
        *source_dfs, resolve_output_dir(spark, output), tables.vocabulary
    ).result


def _extract_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    *families: CodeFamily,
    split_combined: bool = False,
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return dumps.extract_vocabulary(
        tables["dump_lines"],
        families,
        resolve_output_dir(spark, output),
        tables.vocabulary,
        split_combined,
    ).result
