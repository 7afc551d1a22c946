"""N-Triples parsing, formatting and dump ingestion."""

import hypothesis
from hypothesis import strategies

from tests.building import write_tree
from tests.comparing import assert_rows_equal, get_executed_plan, collect_rows
from triplemill.functions.terms import TRIPLE_SCHEMA
from triplemill.plans.dumps import ingest_ntriples
from triplemill.sizing import create_small_df
from triplemill.sources import ntriples
from triplemill.sources.files import FileSet
from triplemill.vocabulary import RDF, XSD

ESCAPE = "\\u"


def parse(spark, lines):
    rows = [("f", line_no, line) for line_no, line in enumerate(lines)]
    schema = "file_name string, line_no bigint, line_text string"
    return ntriples.parse_lines(create_small_df(spark, rows, schema))


def test_statements_are_decoded(spark):
    cases = {
        "<n:s><n:p><n:o>.": ("n:s", "n:p", "n:o", "iri", "", ""),
        ' _:a.b\t<n:p>\t_:1. # "x" .': ("_:f_a.b", "n:p", "_:f_1", "bnode", "", ""),
        '<n:s> <n:p> "" .': ("n:s", "n:p", "", "literal", XSD.string, ""),
        '<n:s> <n:p> " #$1 "@DE-ch .': (
            "n:s",
            "n:p",
            " #$1 ",
            "literal",
            RDF.langString,
            "de-ch",
        ),
        r'<n:s> <n:p> "\n\\n\"\'\b" .': (
            "n:s",
            "n:p",
            "\n\\n\"'\b",
            "literal",
            XSD.string,
            "",
        ),
        rf'<n:{ESCAPE}00fc> <n:p> "{ESCAPE}FEFF\U0001F33F1"^^<n:{ESCAPE}0041> .': (
            *("n:ü", "n:p", "\N{ZERO WIDTH NO-BREAK SPACE}\N{HERB}1"),
            *("literal", "n:A", ""),
        ),
        '<n:s> <n:p> "'
        + r"a\t" * 50_000
        + '" .': (
            *("n:s", "n:p", "a\t" * 50_000),
            *("literal", XSD.string, ""),
        ),
    }
    assert_rows_equal(
        ntriples.select_valid_triples(parse(spark, cases)), cases.values()
    )


def test_regex_is_evaluated_once_when_selecting_valid_triples(spark):
    line_expr = "concat('<n:', id, '> <n:p> <n:o> .') AS line_text"
    lines = spark.range(3).selectExpr("'f' AS file_name", line_expr)
    triples = ntriples.select_valid_triples(ntriples.parse_lines(lines))
    assert get_executed_plan(triples).count("regexp_replace(") == 1
    assert_rows_equal(
        triples, [(f"n:{n}", "n:p", "n:o", "iri", "", "") for n in range(3)]
    )


def test_skips_blank_and_comment_lines_and_reports_invalid_lines(spark):
    # These lines are synthetic and deliberately malformed.
    invalid = [
        "<n:s> <n:p> <n:o>",
        "<n:s> <n:p> <n:o> <n:g> .",
        "<n:s> <n:p> <n:o> . x",
        "<n:s> p:q <n:o> .",
        "<s> <n:p> <n:o> .",
        "<n:s> _:p <n:o> .",
        "<n:s> <n:p> <n:a b> .",
        "<n:s> <n:p> 3 .",
        '"s" <n:p> <n:o> .',
        '<n:s> <n:p> "cut',
        r'<n:s> <n:p> "a\qb" .',
        rf'<n:s> <n:p> "{ESCAPE}12" .',
        rf'<n:s> <n:p> "{ESCAPE}D800" .',
        '<n:s> <n:p> "a"@ .',
    ]
    parsed = parse(spark, ["", " \t", "# <n:s> <n:p> <n:o> .", *invalid])
    assert ntriples.select_valid_triples(parsed).isEmpty()
    expected = [("f", line_no, line) for line_no, line in enumerate(invalid, start=3)]
    assert_rows_equal(ntriples.invalid_lines(parsed), expected)


@hypothesis.settings(max_examples=5, deadline=None, database=None, derandomize=True)
@hypothesis.given(strategies.sets(strategies.text(), min_size=30, max_size=60))
def test_format_and_parse_round_trip_arbitrary_text(spark, texts):
    graph = [("n:s", "n:p", text, "literal", XSD.string, "") for text in texts]
    lines = collect_rows(
        ntriples.format_lines(create_small_df(spark, graph, TRIPLE_SCHEMA))
    )
    assert_rows_equal(
        ntriples.select_valid_triples(parse(spark, [line for (line,) in lines])), graph
    )


def test_ingest_preserves_line_numbers_across_file_splits(
    spark, tmp_path, output, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    # The malformed lines and the invalid UTF-8 byte are synthetic test data.
    lines = ["cut" if n % 50 == 0 else f'_:x <n:p> "{n % 3}" .' for n in range(1, 201)]
    files = {
        "a.nt": "\r\n".join(lines),
        "b.nt": b'_:x <n:p> "0" .\n<n:s> <n:p> "\xfc" .\n',
    }
    outcome = ingest_ntriples(
        FileSet(spark, write_tree(tmp_path / "in", files)), output
    )
    assert_rows_equal(
        outcome.result.select("s", "o", "n_lines"),
        [
            ("_:a.nt_x", "0", 65),
            ("_:a.nt_x", "1", 66),
            ("_:a.nt_x", "2", 65),
            ("_:b.nt_x", "0", 1),
        ],
    )
    assert_rows_equal(
        outcome.run.read_table("invalid_lines").select("file_name", "line_no"),
        [("b.nt", 2), *(("a.nt", n) for n in (50, 100, 150, 200))],
    )
