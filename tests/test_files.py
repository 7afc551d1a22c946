"""Tests for file discovery and splitting of large files. The malformed files are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F

from tests.building import PREFIX_HEADER, write_tree
from tests.comparing import assert_rows_equal, collect_rows
from triplemill.plans import exports, turtle
from triplemill.register.xml_graph import build_ingredient_graph
from triplemill.register.xml_tables import ParsedRegister
from triplemill.sources import csv, pieces, turtle_reader, xml
from triplemill.sources.files import BYTE_ORDER_MARK, FileSet


@pytest.fixture
def largest_pieces(monkeypatch):
    """Record the maximum chunk length of each subsequent ``read_pieces`` call."""

    def read_pieces_spy(files, syntax):
        chunks_df = pieces.read_pieces(files, syntax)
        max_lengths.append(chunks_df.agg(F.max(F.length("text"))).first()[0])
        return chunks_df

    max_lengths = []
    for reader in (csv, turtle_reader, xml):
        monkeypatch.setattr(reader, "read_pieces", read_pieces_spy)
    return max_lengths


def test_audits_include_hidden_files(spark, tmp_path, output):
    files = {
        "a.csv": "x",
        "_late.csv": "",
        ".b.csv": "y",
        "_draft/bad.ttl": ":a .",
        ".ok.ttl": "",
    }
    folder = write_tree(tmp_path / "_in", files)
    landing_df = exports.audit_landing(spark, folder, output).result.select(
        "file_name", "ok"
    )
    assert_rows_equal(
        landing_df, [("a.csv", True), ("_late.csv", False), (".b.csv", True)]
    )
    syntax_df = turtle.audit_syntax(spark, folder, output).result.select(
        "file_path", "ok"
    )
    assert_rows_equal(syntax_df, [("_draft/bad.ttl", False), (".ok.ttl", True)])


def test_supports_colon_in_file_name(spark, tmp_path, output):
    name = "products_2026-03-01T10:00.csv"
    outcome = exports.audit_line_widths(
        spark, write_tree(tmp_path / "in", {name: "a;b"}), output
    )
    assert_rows_equal(outcome.result, [(name, 1, 2, 16)])


def test_pattern_filters_folder_contents_but_not_explicit_files(spark, tmp_path):
    names = (
        "a.ttl",
        "b.turtle",
        "d1/c.ttl",
        "d1/c.txt",
        "d2/e/f.ttl",
        "d3/g.ttl",
        "[x].n3",
    )
    root = write_tree(tmp_path, dict.fromkeys(names, ""))
    paths = [f"{root}/{path}" for path in ("b.*", "d{1,2}", "d1/c.ttl", "[x].n3")]
    listing_df = FileSet(spark, paths, "*.ttl").listing().select("file_name")
    assert_rows_equal(listing_df, zip(["b.turtle", "d1/c.ttl", "d2/e/f.ttl", "[x].n3"]))


@pytest.mark.parametrize("block_bytes", [1, 4, 1000])
def test_lines_are_independent_of_block_size(spark, tmp_path, cut_files, block_bytes):
    text = f"{BYTE_ORDER_MARK}a\r\n\r\nbü\rc\n\nthe last"
    folder = write_tree(
        tmp_path, {"plain": text, "packed.gz": gzip.compress(text.encode())}
    )
    cut_files(block_bytes)
    lines = FileSet(spark, folder).lines().orderBy("file_name", "block", "sequence")
    assert [row.line_text for row in lines.collect()] == [
        "a",
        "",
        "bü",
        "c",
        "",
        "the last",
    ] * 2


def test_splits_csv_with_unclosed_quote(spark, tmp_path, cut_files, largest_pieces):
    text = 'a;b\n0;"open\n' + "".join(f'{n};""\n' for n in range(1, 2000))
    cut_files(500)
    records, _ = csv.read_exports(FileSet(spark, write_tree(tmp_path, {"x.csv": text})))
    expected = [("0", '"open'), *((str(n), "") for n in range(1, 2000))]
    assert_rows_equal(records.drop("file_name"), expected)
    assert largest_pieces[0] < 1100


def test_splits_single_cleaned_csv(spark, tmp_path, cut_files, largest_pieces):
    folder = write_tree(tmp_path, {"clean": "a,b,c\n" + '"x\ny",,""\n' * 1000})
    cut_files(500)
    assert_rows_equal(
        csv.read_csv(spark, f"{folder}/clean"), [("x\ny", None, "")] * 1000
    )
    assert largest_pieces[0] < 1100


def test_splits_large_turtle_statement(spark, tmp_path, cut_files, largest_pieces):
    objects = (
        ":o{}",
        '"a ,[ {}"',
        "[ :q {} ;\n :r (1\n 2) ]",
        '"""(,\n{};\n"""',
        "<a[;{}>",
    )
    separators = " ,\n", " , # [ ;\n", " ;\n a ", " ;;\n:p{} "
    body = "".join(
        (objects[n % 5] + separators[n // 7 % 4]).format(n, n) for n in range(300)
    )
    files = {
        "hubs.ttl": "".join(
            f"{s} :p {body} 0 .\n" for s in (":hub", "[ :v 1 ]", "(1 2)", "_:b")
        ),
        "unfinished.ttl": f":hub :p {body} 0 ,\n",
    }
    folder = write_tree(
        tmp_path, {name: PREFIX_HEADER + text for name, text in files.items()}
    )
    unsplit = turtle_reader.read_turtle(FileSet(spark, folder))
    cut_files(100)
    split = turtle_reader.read_turtle(FileSet(spark, folder))
    assert unsplit.statements.count() > 2000 and largest_pieces[1] < 1000
    assert_rows_equal(split.in_order(), collect_rows(unsplit.in_order()))
    assert_rows_equal(split.errors, collect_rows(unsplit.errors))
    assert_rows_equal(split.errors.select("source_file"), [("unfinished.ttl",)])


def test_parses_deeply_nested_turtle(spark, tmp_path, output):
    text = f"<a> {'<p> [ <q> ( [' * 2000} {'])]' * 2000} ."
    folder = write_tree(tmp_path / "in", {"a.ttl": text})
    assert (
        turtle.ingest_turtle(spark, folder, output, strict=True).figures["n_triples"]
        == 8000
    )


def test_splits_xml_file_and_preserves_record_numbers(
    spark, tmp_path, cut_files, largest_pieces
):
    template = (
        '<Product id="p{}" name="a>b"><!-- </Product><Product id="no"/> --><ProductInformation>'
        '<Ingredient inPercent="1"/><X><![CDATA[</Product>]]></X></ProductInformation></Product>'
        '<?note <Product id="no"/> ?><Parallelimport id="i"/>'
    )
    records = [
        *map(template.format, range(60)),
        '<Product id="unclosed">',
        template.format(60),
    ]
    folder = write_tree(tmp_path, {"a.xml": f"<Products>{''.join(records)}</Products>"})
    unsplit = ParsedRegister.from_files(spark, folder)
    cut_files(37)
    split = ParsedRegister.from_files(spark, folder)
    assert split.records.count() == 122 and largest_pieces[1] < 500
    assert_rows_equal(
        split.malformed.select("xml_text"), [('<Product id="unclosed">',)]
    )
    assert_rows_equal(
        build_ingredient_graph(split.records),
        collect_rows(build_ingredient_graph(unsplit.records)),
    )
