"""N-Triples 1.1, parsed and formatted line by line with built-in expressions only."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.functions.iris import bracket_iri
from triplemill.functions.terms import BLANK_PREFIX, BNODE, IRI, LITERAL, TRIPLE_COLUMNS
from triplemill.functions.text import full_match, look_up, null_if_empty
from triplemill.sources.files import add_line_numbers
from triplemill.sources.rdf_syntax import (
    BLANK_LABEL,
    ECHAR_MEANINGS,
    IRI_BODY,
    LANGUAGE_TAG,
    string_body,
    format_object,
    format_subject,
)
from triplemill.sources.text_sink import write_parts
from triplemill.vocabulary import RDF, XSD

STATEMENT = "statement"
EMPTY = "empty"
INVALID = "invalid"

_WHITESPACE = r"[ \t]*+"
_IRI_REF = rf"<(?=[A-Za-z][A-Za-z0-9+.-]*+:)({IRI_BODY})>"
_BLANK_NODE = rf"_:({BLANK_LABEL})"
_STRING = string_body('"')
_LITERAL = rf'"({_STRING})"(?:{_WHITESPACE}\^\^{_WHITESPACE}{_IRI_REF}|{_WHITESPACE}@({LANGUAGE_TAG}))?'
_LINE_END = rf"{_WHITESPACE}(?:#[^\r\n]*+)?[\r\n]*+"
_STATEMENT = rf"{_WHITESPACE}(?:{_IRI_REF}|{_BLANK_NODE}){_WHITESPACE}{_IRI_REF}{_WHITESPACE}(?:{_IRI_REF}|{_BLANK_NODE}|{_LITERAL}){_WHITESPACE}\.{_LINE_END}"

# The groups of the statement pattern, in order.
_GROUPS = ("s_iri", "s_label", "p", "o_iri", "o_label", "text", "datatype", "tag")


def parse_lines(lines: DataFrame, shared_labels: bool = False) -> DataFrame:
    """Add ``status`` and the six triple columns to rows with a ``file_name`` and a ``line_text``.

    A line is a statement, empty (or a comment) or invalid, and never affects another. The text is
    kept only for invalid lines. Blank-node labels are local to their file, so ``_:x`` in ``f``
    becomes ``_:f_x``, unless the files are parts of one export that has ``shared_labels``.
    """
    # One match per line yields all groups, joined by the line feed that none of them can hold.
    groups = "\n".join(f"${number}" for number in range(1, len(_GROUPS) + 1))
    parts = F.split(
        F.regexp_replace("line_text", rf"\A(?:{_STATEMENT}\z|(?s:.*))", groups), "\n"
    )
    has_escapes = F.col("line_text").contains("\\")
    decoded = F.when(has_escapes, F.transform("parts", _unescape)).otherwise(
        F.col("parts")
    )
    # A later filter would be pushed below a plain column, and match every line once more.
    matched = lines.withColumn("parts", parts).withColumn(
        "parts", F.explode(F.array(decoded))
    )
    matched = matched.selectExpr(
        "*", *(f"parts[{i}] AS {name}" for i, name in enumerate(_GROUPS))
    )

    scope = F.lit("") if shared_labels else F.concat("file_name", F.lit("_"))

    def node_text(iri: str, label: str) -> Column:
        return F.coalesce(
            null_if_empty(iri),
            F.concat(F.lit(BLANK_PREFIX), scope, null_if_empty(label)),
        )

    kind = (
        F.when(F.col("o_iri") != "", IRI)
        .when(F.col("o_label") != "", BNODE)
        .otherwise(LITERAL)
    )
    status = (
        F.when((F.col("p") != "") & F.is_valid_utf8("line_text"), STATEMENT)
        .when(full_match("line_text", _LINE_END), EMPTY)
        .otherwise(INVALID)
    )
    columns = {
        "status": status,
        "line_text": F.when(status == INVALID, F.make_valid_utf8("line_text")),
        "s": node_text("s_iri", "s_label"),
        "o": F.coalesce(node_text("o_iri", "o_label"), "text"),
        "o_kind": kind,
        "o_dt": F.when(kind != LITERAL, "")
        .when(F.col("tag") != "", RDF.langString)
        .otherwise(F.coalesce(null_if_empty("datatype"), F.lit(XSD.string))),
        "o_lang": F.lower("tag"),
    }
    return matched.withColumns(columns).select(
        *lines.columns, "status", *TRIPLE_COLUMNS
    )


def select_valid_triples(parsed: DataFrame) -> DataFrame:
    """The triples of parsed lines, one row per line."""
    return parsed.where(F.col("status") == STATEMENT).select(*TRIPLE_COLUMNS)


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """``file_name, line_no, line_text`` of the lines that are neither statements nor empty.

    Lines that come straight from files are numbered here, and must have been stored for that.
    """
    is_invalid = F.col("status") == INVALID
    is_numbered = "line_no" in parsed.columns
    invalid = (
        parsed.where(is_invalid)
        if is_numbered
        else add_line_numbers(parsed, is_invalid)
    )
    return invalid.select("file_name", "line_no", "line_text")


def format_lines(graph: DataFrame) -> DataFrame:
    """Each triple as a ``line`` of canonical N-Triples."""
    terms = (
        format_subject(bracket_iri),
        bracket_iri("p"),
        format_object(bracket_iri),
        F.lit("."),
    )
    return graph.select(F.concat_ws(" ", *terms).alias("line"))


def write_ntriples(graph: DataFrame, path: str, compress: bool = False) -> None:
    """Write a new folder of ``.nt`` files that share their blank-node labels.

    Compressed files are ``.nt.bz2``, the one common format that readers can still split.
    """

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
        return (("", batch["line"]) for batch in batches)

    write_parts(format_lines(graph), path, ".nt.bz2" if compress else ".nt", lines)


def _unescape(text: Column) -> Column:
    def decode(piece: Column) -> Column:
        letter = F.substring(piece, 2, 1)
        digits = F.substring(piece, 3, 8)
        marked_utf32 = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(digits, 8, "0")))
        return (
            F.when(~piece.startswith("\\"), piece)
            .when(digits != "", F.decode(marked_utf32, "UTF-32"))
            .otherwise(F.coalesce(look_up(letter, ECHAR_MEANINGS), letter))
        )

    pieces = F.regexp_extract_all(text, F.lit(r"[^\\]++|\\(?:u.{4}|U.{8}|.)"), 0)
    return F.array_join(F.transform(pieces, decode), "")
