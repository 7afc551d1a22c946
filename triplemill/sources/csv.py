"""CSV I/O for raw exports with per-file headers and for the cleaned interchange format."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.functions.text import nested_literal, full_match, look_up
from triplemill.scratch import materialize
from triplemill.session import register_module_by_value
from triplemill.sizing import collect_config_rows
from triplemill.sources.files import FileSet, glob_to_regex, add_line_numbers
from triplemill.sources.pieces import RecordSyntax, read_pieces

register_module_by_value(__name__)

_QUOTED = r'"(?:[^"]++|"")*+"'


def read_exports(
    files: FileSet,
    columns: Sequence[str] | None = None,
    renames: Mapping[str, str] | None = None,
    separator: str = ";",
) -> tuple[DataFrame, DataFrame]:
    """Read CSV exports into valid records (``file_name`` plus untrimmed strings) and rejects.

    Spark's CSV source applies one header to all files and silently truncates long records. This
    reader resolves columns from each file's own header, after applying ``renames``. Missing columns
    and the missing fields of short records are null. Records with more fields than their header go
    to the second DataFrame as ``file_name, overlong_record``. Empty lines are skipped, and an
    unclosed quote is treated as a literal character.

    If ``columns`` is omitted, the union of all header columns is read.
    """
    parsed, columns = _read_records(
        files, columns, renames or {}, separator, _unquote_cell
    )
    materialized = materialize(parsed.toDF("file_name", *columns, "overlong_record"))
    valid_records = materialized.where(F.isnull("overlong_record")).drop(
        "overlong_record"
    )
    return valid_records, materialized.select("file_name", "overlong_record").dropna()


def audit_widths(
    files: FileSet, expected: Mapping[str, int], separator: str = ";"
) -> DataFrame:
    """Report field count mismatches as ``file_name, line_no, n_fields, expected_fields``.

    ``expected`` maps file name globs, with ``*`` as the wildcard, to field counts.
    Quoting is deliberately ignored to expose lines that would break a naive parser.
    """
    base_name = F.substring_index("file_name", "/", -1)
    n_expected = F.coalesce(
        *(
            F.when(full_match(base_name, glob_to_regex(glob)), n)
            for glob, n in expected.items()
        )
    )
    n_fields = (
        F.length("line_text") - F.length(F.replace("line_text", F.lit(separator))) + 1
    )
    field_counts = materialize(
        files.lines().withColumn("n_fields", n_fields).drop("line_text")
    )
    invalid = add_line_numbers(field_counts, F.col("n_fields") != n_expected)
    return invalid.select(
        "file_name", "line_no", "n_fields", n_expected.alias("expected_fields")
    )


def write_csv(table: DataFrame, path: str) -> DataFrame:
    """Write comma-separated UTF-8 with a header and return a scan of it with string columns.

    Whitespace, line breaks and empty strings are preserved. Each task writes one file, and each
    file is read back by a single task.
    """
    dialect = {"header": True, "escape": '"'}
    table.write.csv(
        path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **dialect
    )
    schema = ", ".join(f"c{index} string" for index in range(len(table.columns)))
    # Spark reads a quoted empty field as null unless nullValue is a sentinel absent from the data.
    reader = table.sparkSession.read.options(
        multiLine=True, nullValue=uuid4().hex, **dialect
    )
    return reader.csv(path, schema=schema).toDF(*table.columns)


def read_csv(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a comma-separated file of any size, or a directory of them, as string columns.

    Unquoted empty fields are null. If ``columns`` is omitted, column names come from the headers.
    """

    def parse_cell(cell: Column) -> Column:
        return F.when(cell != "", _unquote_cell(cell))

    files = FileSet(spark, path, "*.csv", required=True)
    parsed, columns = _read_records(files, columns, {}, ",", parse_cell)
    return parsed.drop("file_name", "overlong_record").toDF(*columns)


def _read_records(
    files: FileSet,
    columns: Sequence[str] | None,
    renames: Mapping[str, str],
    separator: str,
    parse_cell: Callable[[Column], Column],
) -> tuple[DataFrame, Sequence[str]]:
    """Return parsed rows (``file_name``, data columns, ``overlong_record``) and column names."""
    syntax = _build_record_syntax(separator)
    record_pattern = f'(?:{syntax.token}|")++'
    records = F.regexp_extract_all(
        F.concat("preamble", "text"), F.lit(record_pattern), 0
    )
    chunks = read_pieces(files, syntax).select("file_name", records.alias("records"))
    header = F.transform(
        F.transform(_split_record(F.get("records", 0), separator), _unquote_cell),
        lambda name: F.coalesce(look_up(name, renames), name),
    )
    chunks = chunks.withColumn("header", header)
    if columns is None:
        columns = _collect_header_columns(chunks)

    column_names = nested_literal(list(columns), "array<string>")
    indices = F.transform(
        column_names, lambda name: (F.array_position("header", name) - 1).cast("int")
    )
    layouts = chunks.select(
        "file_name", "records", F.size("header").alias("width"), indices.alias("places")
    )
    # With a non-outer explode, Spark would split the text twice more just to check for empty arrays.
    rows = layouts.select("*", F.posexplode_outer("records").alias("i", "raw")).drop(
        "records"
    )
    cells = F.transform(_split_record(F.col("raw"), separator), parse_cell)
    rows = rows.where("i > 0").withColumn("cells", cells)
    parsed = rows.selectExpr(
        "file_name",
        *(f"get(cells, places[{index}]) AS c{index}" for index in range(len(columns))),
        "IF(size(cells) > width, raw, NULL) AS overlong_record",
    )
    return parsed, columns


def _build_record_syntax(separator: str) -> RecordSyntax:
    """Build the CSV syntax. Quoting begins only at the start of a field; other quotes are literal."""
    cell_char = rf"[^{re.escape(separator)}\n]"
    token_pattern = rf'[^"\r\n]++|(?<={cell_char})"|{_QUOTED}|\r(?!\n)'
    header_pattern = rf"\A[\r\n]*+(?:{token_pattern})*+\r?\n"
    return RecordSyntax(
        quotes=('"',),
        closing=r'(?<!")(?:"")*+"',
        token=token_pattern,
        end=r"\r?\n",
        declared=lambda: F.regexp_extract("text", header_pattern, 0),
        accumulate=lambda acc, first_record: acc or first_record,
    )


def _collect_header_columns(chunks: DataFrame) -> list[str]:
    names = chunks.select(F.posexplode("header").alias("place", "name"))
    ordered = sorted(
        tuple(row.values()) for row in collect_config_rows(names, "The set of headers")
    )
    return list(dict.fromkeys(name for _, name in ordered))


def _split_record(record: Column, separator: str) -> Column:
    separator_pattern = re.escape(separator)
    cell_pattern = rf"((?:{_QUOTED})?+[^{separator_pattern}]*+){separator_pattern}"
    raw_cells = F.regexp_extract_all(
        F.concat(record, F.lit(separator)), F.lit(cell_pattern), 1
    )
    return F.when(record.contains('"'), raw_cells).otherwise(
        F.split(record, separator_pattern)
    )


def _unquote_cell(cell: Column) -> Column:
    inner = F.substr(cell, F.lit(2), F.length(cell) - 2)
    is_quoted = cell.startswith('"') & full_match(cell, _QUOTED)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)
