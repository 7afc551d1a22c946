"""Jobs that audit and clean the CSV exports, map them to triples and track their changes."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.operators.cleaning import (
    MISSING_TOKENS,
    CleaningRules,
    nullify_missing_values,
    recode_values,
)
from triplemill.operators.graph import ADDED, REMOVED
from triplemill.operators.mapping import map_fields, read_field_rules
from triplemill.operators.snapshots import (
    build_export_calendar,
    diff_consecutive_snapshots,
)
from triplemill.plans.runs import JobResult, new_run, preview_rows, quarantine
from triplemill.register.exports import (
    CODE_COLUMNS,
    CODE_FILES,
    EXPECTED_WIDTHS,
    PRODUCT_COLUMNS,
    PRODUCT_FILES,
    product_mapping,
    typed_properties,
)
from triplemill.scratch import scratch_scope
from triplemill.sizing import collect_config_rows
from triplemill.sources.csv import audit_widths, read_csv, read_exports, write_csv
from triplemill.sources.files import FileSet
from triplemill.sources.turtle_writer import write_turtle
from triplemill.vocabulary import REGISTER, Vocabulary


@scratch_scope()
def audit_landing(spark: SparkSession, folder: str, output: str) -> JobResult:
    """Check that every ``.csv`` file is non-empty. A folder with no CSV files passes."""
    listing = FileSet(spark, folder, "*.csv").listing()
    with new_run(spark, output, "audit_landing") as run:
        files = run.write_table(
            "files", listing.withColumn("ok", F.col("size_bytes") > 0)
        )
        n_ok, n_total = files.agg(F.count_if("ok"), F.count("*")).first()
        run.notes.update(files_ok=n_ok, files_total=n_total, ok=n_ok == n_total)
    summary_exprs = (
        f"{n_ok}L AS files_ok",
        f"{n_total}L AS files_total",
        f"{n_ok == n_total} AS batch_ok",
    )
    return JobResult(files.selectExpr("*", *summary_exprs), run)


@scratch_scope()
def audit_line_widths(
    spark: SparkSession,
    folder: str,
    output: str,
    expected: Mapping[str, int] = EXPECTED_WIDTHS,
) -> JobResult:
    """Report the ``lines`` with an unexpected field count for their file name pattern."""
    mismatched_lines = audit_widths(
        FileSet(spark, folder, f"{{{','.join(expected)}}}"), expected
    )
    with new_run(spark, output, "audit_line_widths") as run:
        lines = run.write_table("lines", mismatched_lines)
        n_lines = lines.count()
        run.notes.update(n_lines=n_lines, ok=n_lines == 0)
    return JobResult(lines, run)


@scratch_scope()
def clean_files(
    files: FileSet,
    rules: CleaningRules,
    output: str,
    columns: Sequence[str] | None = None,
    preview: int = 0,
) -> JobResult:
    """Clean raw semicolon-delimited exports and write comma-delimited CSV under ``cleaned``.

    ``columns`` selects the columns to keep after renaming (default: all). Records with more fields
    than their header are quarantined in ``overlong_records``. The result is read back from the
    written CSV.
    """
    valid_records, overlong_records = read_exports(files, columns, rules.renames)
    nullified_records = nullify_missing_values(
        valid_records, rules.missing_tokens, valid_records.drop("file_name").columns
    )
    cleaned_records = recode_values(nullified_records, rules.recodes)
    with new_run(files.spark, output, "clean_files") as run:
        quarantine(run, "overlong_records", overlong_records)
        output_df = write_csv(cleaned_records, run.path("cleaned"))
        run.notes["n_records"] = valid_records.count()
        if preview:
            run.notes["preview"] = preview_rows(cleaned_records, preview)
    return JobResult(output_df, run)


def clean_product_exports(
    spark: SparkSession, folder: str, rules: CleaningRules, output: str
) -> JobResult:
    """Clean all product exports in a landing folder, keeping the 16 product columns."""
    return clean_files(
        FileSet(spark, folder, PRODUCT_FILES), rules, output, PRODUCT_COLUMNS
    )


def convert_code_exports(
    spark: SparkSession,
    folder: str,
    output: str,
    missing_tokens: Collection[str] = MISSING_TOKENS,
) -> JobResult:
    """Convert and preview a landing folder's code exports, mapping ``missing_tokens`` to null."""
    rules = CleaningRules(missing_tokens, renames=CODE_COLUMNS)
    files = FileSet(spark, folder, CODE_FILES)
    return clean_files(files, rules, output, list(CODE_COLUMNS.values()), preview=10)


@scratch_scope()
def map_products(
    spark: SparkSession,
    cleaned: DataFrame | str,
    output: str,
    vocabulary: Vocabulary = REGISTER,
) -> JobResult:
    """Build the product graph from cleaned products, given as a DataFrame or a CSV path.

    Writes the graph to ``triples`` and ``turtle``, and invalid rows to ``rejected_rows``.
    """
    products = read_csv(spark, cleaned) if isinstance(cleaned, str) else cleaned
    mapping = product_mapping(vocabulary)
    with new_run(spark, output, "map_products") as run:
        quarantine(run, "rejected_rows", mapping.rejected(products))
        graph = run.write_table("triples", mapping.graph(products))
        write_turtle(graph, run.path("turtle"), vocabulary.prefixes)
        run.notes.update(n_triples=graph.count(), preview=preview_rows(graph, 3))
    return JobResult(graph, run)


def map_products_by_table(
    products: DataFrame,
    field_rules: DataFrame,
    output: str,
    vocabulary: Vocabulary = REGISTER,
) -> JobResult:
    """Map products to triples using a table of field rules, and report any skipped rules."""
    columns = set(PRODUCT_COLUMNS) & set(products.columns)
    prefixes = vocabulary.abbreviations or vocabulary.prefixes
    rules, skipped_rules = read_field_rules(field_rules, prefixes, columns)
    with new_run(products.sparkSession, output, "map_products_by_table") as run:
        subject = product_mapping(vocabulary).subject
        graph = run.write_table("triples", map_fields(products, subject, rules))
        run.notes.update(n_rules=len(rules), skipped_rules=skipped_rules)
    return JobResult(graph, run)


def map_typed_properties(
    products: DataFrame,
    code_entries: DataFrame,
    output: str,
    vocabulary: Vocabulary = REGISTER,
) -> JobResult:
    """Map dates, flags and countries to ``triples``; write invalid values to ``failing_cells``."""
    graph, invalid_cells = typed_properties(products, code_entries, vocabulary)
    with new_run(products.sparkSession, output, "map_typed_properties") as run:
        quarantine(run, "failing_cells", invalid_cells)
        output_df = run.write_table("triples", graph)
    return JobResult(output_df, run)


def compare_exports(
    products: DataFrame, output: str, vocabulary: Vocabulary = REGISTER
) -> JobResult:
    """Diff the product graphs of consecutive exports into ``changes``, with counts per export."""
    triples = product_mapping(vocabulary).statements(products, keep=["export_date"])
    diff = diff_consecutive_snapshots(
        triples, build_export_calendar(products, "export_date"), "export_date"
    )
    with new_run(products.sparkSession, output, "compare_exports") as run:
        changes = run.write_table("changes", diff)
        counts = (
            changes.groupBy("export_date")
            .pivot("change", [ADDED, REMOVED])
            .count()
            .fillna(0)
        )
        counts_by_export = collect_config_rows(counts, "The calendar")
        run.notes["exports"] = sorted(
            counts_by_export, key=lambda row: row["export_date"]
        )
    return JobResult(changes, run)
