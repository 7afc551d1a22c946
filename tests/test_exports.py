"""Tests for auditing, cleaning, mapping and comparing CSV exports."""

import csv
import io
import random
from datetime import date

import pytest

from tests.brute_force import exports as by_hand
from tests.building import expand_iri, product_rows, parse_triples, write_tree
from tests.comparing import assert_rows_equal
from triplemill.operators import cleaning
from triplemill.operators.cleaning import CleaningRules
from triplemill.operators.snapshots import build_version_history
from triplemill.plans import exports
from triplemill.queries.tables import SCHEMAS
from triplemill.register.exports import product_mapping
from triplemill.sizing import create_small_df
from triplemill.sources.csv import read_csv, read_exports, write_csv
from triplemill.sources.files import BYTE_ORDER_MARK, FileSet


def test_landing_audit_fails_on_empty_file_and_passes_on_empty_folder(
    spark, tmp_path, output
):
    files = {
        "a.csv": BYTE_ORDER_MARK + "ü\r\n",
        "b c.csv": "",
        "d.CSV": "",
        "e.csv.tmp": "",
    }
    outcome = exports.audit_landing(spark, write_tree(tmp_path / "in", files), output)
    assert not outcome.ok
    summary = (1, 2, False)
    assert_rows_equal(
        outcome.result, [("a.csv", 7, True, *summary), ("b c.csv", 0, False, *summary)]
    )
    assert (
        exports.audit_landing(spark, write_tree(tmp_path / "none", {}), output)
        .check()
        .isEmpty()
    )


def test_width_audit_counts_physical_lines_and_ignores_quotes(spark, tmp_path, output):
    files = {
        "two_1.csv": 'a;b\r\n\n"x;y";z\rone\nc;d\n',
        "three.csv": ";;\n;",
        "other.csv": "x",
    }
    folder = write_tree(tmp_path / "in", files)
    outcome = exports.audit_line_widths(
        spark, folder, output, {"two_*.csv": 2, "three.csv": 3}
    )
    mismatches = [
        ("two_1.csv", 2, 1, 2),
        ("two_1.csv", 3, 3, 2),
        ("two_1.csv", 4, 1, 2),
    ]
    assert_rows_equal(outcome.result, [*mismatches, ("three.csv", 2, 2, 3)])


def test_clean_files_uses_per_file_headers(spark, tmp_path, output):
    files = {
        "1.csv": (
            f'{BYTE_ORDER_MARK}"ID";KIND;a.b\r\n007;P;" x;""y""\r\nz"\r\n\r\n8;"NULL"\r\n9;X;;'
        ),
        "2.csv": 'KIND;ID\nPI;5" disk\n;null\nX;""',
        "3.csv": 'ID;KIND\n1;"open\n2;next',
        "header.csv": "ID;KIND\n",
        "empty.csv": "",
    }
    rules = CleaningRules(
        missing_tokens=["NULL"],
        renames={"ID": "KIND", "KIND": "type"},
        recodes={"type": {"P": "PI", "PI": "IMPORT", "X": None}, "absent": {"1": "2"}},
    )
    outcome = exports.clean_files(
        FileSet(spark, write_tree(tmp_path / "in", files)), rules, output
    )
    assert_rows_equal(
        outcome.result.select("file_name", "KIND", "type", "`a.b`"),
        [
            ("1.csv", "007", "PI", ' x;"y"\r\nz'),
            ("1.csv", "8", None, None),
            ("2.csv", '5" disk', "IMPORT", None),
            ("2.csv", "null", "", None),
            ("2.csv", "", "X", None),
            ("3.csv", "1", '"open', None),
            ("3.csv", "2", "next", None),
        ],
    )
    assert_rows_equal(outcome.run.read_table("overlong_records"), [("1.csv", "9;X;;")])


def test_large_export_parses_when_split_inside_multiline_fields(
    spark, tmp_path, cut_files
):
    rng = random.Random(3)
    buffer = io.StringIO(newline="")
    cells = [
        "",
        "plain",
        "\N{HERB}",
        '"',
        'a;"b"',
        "x\ny",
        '\n";\n\n\n\n\n"\r\n',
        ';""\n',
    ]
    writer = csv.writer(buffer, delimiter=";")
    writer.writerow(["a", "b\nb", "c"])
    for _ in range(300):
        writer.writerow(rng.choices(cells, k=rng.choice([2, 3, 3, 3, 4])))
        buffer.write(rng.choice(["", "", "\n", 'stray";1;2\n']))
    files = {
        "large.csv": BYTE_ORDER_MARK + buffer.getvalue() + "last;line",
        "small.csv": "c;a\n1;2",
    }

    cut_files(9)
    columns = ["a", "b\nb", "c"]
    records, _ = read_exports(
        FileSet(spark, write_tree(tmp_path / "in", files)), columns
    )
    assert_rows_equal(records, by_hand.clean(files, "*", columns))


def test_csv_round_trip_preserves_values(spark, tmp_path):
    cells = [
        None,
        "",
        " padded ",
        "a\r\nb",
        "a\rb",
        'q"q',
        "back\\",
        "#first",
        "a,b",
        "NULL",
    ]
    rows = [(left, right) for left in cells for right in (*cells, chr(0xFFFF))]
    df = create_small_df(spark, rows, "file_name string, b string")
    assert_rows_equal(write_csv(df, str(tmp_path / "csv")), rows)
    assert_rows_equal(read_csv(spark, str(tmp_path / "csv")), rows)


def test_column_renames_apply_simultaneously(spark):
    df = create_small_df(spark, [], "a string, b string, d string")
    assert cleaning.rename_columns(df, {"a": "b", "b": "c", "x": "y"}).columns == [
        "b",
        "c",
        "d",
    ]


def test_recode_values_handles_large_dict(spark):
    df = create_small_df(
        spark, [("1", "1"), ("x", "2"), (None, "3")], "code string, other string"
    )
    recoded_df = cleaning.recode_values(
        df, {"code": {str(n): str(n + 1) for n in range(500)}}
    )
    assert_rows_equal(recoded_df, [("2", "1"), ("x", "2"), (None, "3")])


def test_recode_values_handles_large_lookup_table(spark):
    columns = (
        "'recode' rule_kind",
        "'code' field_name",
        "string(id) old_value",
        "hex(id) new_value",
    )
    rules = CleaningRules.from_table(spark.range(200_000).selectExpr(*columns))
    df = create_small_df(spark, [("199999",), ("200000",), (None,)], "code string")
    assert_rows_equal(
        cleaning.recode_values(df, rules.recodes), [("30D3F",), ("200000",), (None,)]
    )


def test_rows_are_mapped_or_rejected_with_first_failure_reason(spark):
    cases = [
        ((None, "A", None), "missing_id"),
        (("a b", "A", None), "missing_name"),
        (("\N{NO-BREAK SPACE}\n", "", "x"), "empty_id"),
        (("a|b", "", "x"), "illegal_id"),
        (("1", " A", "x"), "illegal_type"),
        (("1", "", "x"), "illegal_type"),
        ((" 007\t", "A", " x "), None),
        (("007", "B", "x"), None),
        (("7", None, " "), None),
    ]
    columns = ("product_id", "product_type", "product_name")
    df = product_rows(
        spark, [dict(zip(columns, cells, strict=True)) for cells, _ in cases]
    )
    rejected_df = product_mapping().rejected(df).select(*columns, "reason")
    assert_rows_equal(
        rejected_df, [(*cells, reason) for cells, reason in cases if reason]
    )
    assert_rows_equal(
        product_mapping().graph(df),
        parse_triples(
            'product:007 a :A, :B; schema:name "x"@de . product:7 schema:name ""@de .'
        ),
    )


def test_default_class_applies_only_when_type_column_is_missing(
    spark, tmp_path, output
):
    cleaned_csv = 'product_id,product_name\n007,"a,\nb"\n8,\n'
    folder = write_tree(tmp_path / "in", {"clean.csv": cleaned_csv})
    outcome = exports.map_products(spark, folder, output)
    expected = parse_triples(
        r'product:007 a :PlantProtectionProduct; schema:name "a,\nb"@de .'
    )
    assert_rows_equal(outcome.result, expected)
    assert (outcome.figures["n_triples"], outcome.figures["n_rejected_rows"]) == (2, 1)


def test_invalid_field_rules_are_skipped_and_reported(spark, output):
    rules = [
        ("product_name", ":A", "schema:name@de-CH"),
        ("w_number", ":B", ":number"),
        ("row_id", ":A", ":p"),
        (None, ":A", ":p"),
        ("w_number", None, ":p"),
        ("w_number", ":A", "unknown:p"),
    ]
    schema = "field_name string, target_class string, target_property string"
    rules_df = create_small_df(spark, rules, schema)
    products_df = product_rows(
        spark,
        [
            {"product_id": " 1", "product_name": " x ", "w_number": " "},
            {"product_id": "2", "w_number": "W"},
            {"product_id": "3 4", "w_number": "W"},
        ],
    )
    outcome = exports.map_products_by_table(products_df, rules_df, output)
    expected = 'product:1 a :A; schema:name "x"@de-ch . product:2 a :B; :number "W" .'
    assert_rows_equal(outcome.result, parse_triples(expected))
    assert len(outcome.figures["skipped_rules"]) == 4
    assert exports.map_products_by_table(
        products_df, rules_df.limit(0), output
    ).result.isEmpty()


def test_invalid_cell_drops_only_its_own_triple(spark, output):
    valid_cells = {"exhaustion_deadline": " 2028-02-29", "producing_country_id": "1 "}
    invalid_cells = {
        "sold_out_deadline": "2027-02-29",
        "sale_permission": "TRUE",
        "producing_country_id": "2",
    }
    products_df = product_rows(
        spark,
        [
            {"product_id": "a"} | valid_cells,
            {"product_id": "b", "w_number": "W"} | invalid_cells,
            {"product_id": "c d"},
        ],
    )
    codes = [("Country", "1", None, None)] * 2 + [("Pest", "2", None, None)]
    codes_df = create_small_df(spark, codes, SCHEMAS["code_entries"])
    outcome = exports.map_typed_properties(products_df, codes_df, output)
    expected = f"""
        product:a :exhaustionDeadline "2028-02-29"^^xsd:date;
            :producingCountry <{expand_iri("code:Country/1")}> .
        product:b :federalAdmissionNumber "W" .
    """
    assert_rows_equal(outcome.result, parse_triples(expected))
    expected_failures = [
        (3, "product_id", "c d"),
        *((2, *cell) for cell in invalid_cells.items()),
    ]
    assert_rows_equal(outcome.run.read_table("failing_cells"), expected_failures)


def test_compare_exports_includes_snapshots_without_valid_rows(spark, output):
    valid_row = {"product_id": "1", "product_name": "x"}
    df = product_rows(
        spark, [{"day": 4}, *(valid_row | {"day": day} for day in (2, 7, 7))]
    )
    outcome = exports.compare_exports(df, output)
    changes = [(date(2026, 3, 4), "removed", "x"), (date(2026, 3, 7), "added", "x")]
    assert_rows_equal(outcome.result.select("export_date", "change", "o"), changes)
    assert [(n["added"], n["removed"]) for n in outcome.figures["exports"]] == [
        (0, 1),
        (1, 0),
    ]


@pytest.mark.parametrize(
    ("names", "versions"),
    [
        ({1: "a", 2: "a", 4: "a", 5: "a"}, [(1, None, "a")]),
        ({1: "a", 2: "a", 5: "a"}, [(1, 4, "a"), (5, None, "a")]),
        (
            {1: None, 2: None, 4: "a", 5: None},
            [(1, 4, None), (4, 5, "a"), (5, None, None)],
        ),
    ],
    ids=["unchanged", "vanishes and returns", "null states"],
)
def test_version_history_uses_snapshot_dates_not_calendar_days(spark, names, versions):
    snapshot_rows = [{"day": day} for day in (1, 2, 4, 5)]
    superseded_rows = [{"day": 1, "record_id": "r", "product_name": "earlier row"}]
    latest_rows = [
        {"day": day, "record_id": "r", "product_name": name}
        for day, name in names.items()
    ]
    df = product_rows(spark, snapshot_rows + superseded_rows + latest_rows)
    history = build_version_history(
        df, "record_id", "export_date", ["product_name"], "row_id"
    )
    assert_rows_equal(
        history.selectExpr("day(valid_from)", "day(valid_to)", "product_name"), versions
    )
