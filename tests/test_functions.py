"""Tests for column expressions on text, IRIs, RDF terms and XML Schema values."""

import calendar
import sys
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.building import expand_iri
from tests.comparing import collect_rows
from triplemill.functions import iris, terms, text, xsd
from triplemill.functions.terms import Term
from triplemill.sizing import create_small_df
from triplemill.vocabulary import RDF, REGISTER, XSD, Namespace, Vocabulary


@pytest.fixture
def evaluate(spark):
    """Provide a helper that evaluates an expression on column ``x``, mapping inputs to results."""

    def evaluate_expression(expression, inputs):
        df = create_small_df(spark, [(value,) for value in inputs], "x string")
        return dict(collect_rows(df.select("x", expression.alias("result"))))

    return evaluate_expression


def test_strip_removes_exactly_unicode_whitespace(evaluate):
    spaces = [
        chr(codepoint)
        for codepoint in range(sys.maxunicode)
        if chr(codepoint).isspace()
    ]
    separators = "\x1c\x1d\x1e\x1f"
    assert set(text.WHITE_SPACE) == set(spaces) - set(separators)
    cases = {
        f"{text.WHITE_SPACE}a \n b{text.WHITE_SPACE}": "a \n b",
        "\N{NO-BREAK SPACE}\t": "",
        "\N{ZERO WIDTH SPACE}à": "\N{ZERO WIDTH SPACE}à",
        None: None,
    }
    assert evaluate(text.strip("x"), cases) == cases


def test_full_match_rejects_trailing_newline(evaluate):
    cases = {
        "12": True,
        "12\n": False,
        "x12": False,
        "\N{ARABIC-INDIC DIGIT ONE}": False,
    }
    assert evaluate(text.full_match("x", "[0-9]+|y"), cases) == cases


def test_mint_iri_returns_null_for_invalid_keys(evaluate):
    cases = {
        "Ab+ü%": "n:Ab+ü%",
        "": None,
        "a b": None,
        "a\n": None,
        "a\\b": None,
        None: None,
    }
    assert evaluate(iris.mint_iri(Namespace("n:"), "x"), cases) == cases


def test_compact_uses_only_longest_matching_namespace(evaluate):
    prefixes = {
        "": "http://e/",
        "z": "http://e/p_",
        "p": "http://e/p_",
        "q": "http://e?(x)#",
    }
    cases = {
        "http://e/a.b-c": ":a.b-c",
        "http://e/p_1": "p:1",
        "http://e/p_": "p:",
        "http://e/p_-1": "<http://e/p_-1>",
        "http://e/a.": "<http://e/a.>",
        "http://e/a+b": "<http://e/a+b>",
        "http://e/ü": "<http://e/ü>",
        "http://e?(x)#y": "q:y",
        "HTTP://e/a": "<HTTP://e/a>",
    }
    assert evaluate(iris.compact("x", prefixes), cases) == cases
    assert evaluate(iris.compact("x", {}), ["a"]) == {"a": "<a>"}


def test_compact_override_replaces_prefix_and_namespace_bindings(evaluate):
    compacted = iris.compact("x", {"a": "n:1/", "b": "n:2/"}, overrides={"b": "n:1/"})
    assert evaluate(compacted, ["n:1/x", "n:2/x"]) == {
        "n:1/x": "b:x",
        "n:2/x": "<n:2/x>",
    }


def test_expand_prefixed_name_requires_known_prefix():
    expanded = [
        iris.expand_prefixed_name(name, {"": "n:", "a": "m:"})
        for name in (":x", "a:b:c", "b:x", "a")
    ]
    assert expanded == ["n:x", "m:b:c", None, None]


def test_vocabulary_derives_namespaces_from_prefixes_and_always_binds_schema():
    vocab = Vocabulary.from_prefixes(
        {"base": "http://own/", "schema": "http://s/", "x": "http://x/"}
    )
    assert (vocab.base.Product, vocab.schema.name) == (
        "http://own/Product",
        "http://s/name",
    )
    assert (vocab.prefixes[""], vocab.prefixes["x"]) == ("http://own/", "http://x/")

    rebound = Vocabulary(
        abbreviations={"schema": "http://other/", "a1": REGISTER.schema.iri}
    )
    assert rebound.prefixes["schema"] == REGISTER.schema.iri
    assert "a1" not in rebound.prefixes


def test_lang_literal_lowercases_tag_and_falls_back_to_plain_string(evaluate):
    untagged = ("a", "literal", XSD.string, "")
    cases = {
        "de-CH": ("a", "literal", RDF.langString, "de-ch"),
        "": untagged,
        None: untagged,
    }
    assert evaluate(terms.lang_literal("a", F.col("x")), cases) == cases


def test_language_ranges_match_whole_subtags(evaluate):
    cases = {
        "de": True,
        "de-ch": True,
        "del": False,
        "en": False,
        "en-gb-x": True,
        "": False,
    }
    assert evaluate(terms.lang_matches("x", ["de", "en-GB"]), cases) == cases
    assert evaluate(terms.lang_matches("x", ["*"]), ["", "rm"]) == {
        "": False,
        "rm": True,
    }
    assert evaluate(terms.lang_matches("x", []), ["", "rm"]) == {"": False, "rm": False}


@pytest.mark.parametrize(
    ("datatype", "good", "bad"),
    [
        ("integer", ["0", "+07", "-3", "9" * 50], ["14.0", "", " 1", "3d", "1\n"]),
        ("decimal", ["1", "1.", ".5", "-0.00"], [".", "1,5", "1e3", "NaN"]),
        ("double", ["1.5E-2", "NaN", "-INF", "1"], ["nan", "Infinity", "1e", "1d"]),
        ("boolean", ["true", "false", "1", "0"], ["TRUE", "y", ""]),
        (
            "date",
            ["2028-02-29", "2027-01-31Z", "-0044-03-15+14:00"],
            ["2027", "2100-02-29"],
        ),
        ("byte", ["-128", "+127"], ["128", "1.0", "9" * 50]),
        ("nonNegativeInteger", ["0", "-0", "9" * 50], ["-1", "-" + "9" * 50]),
        ("anyURI", ["", "anything at all"], []),
    ],
)
def test_validates_lexical_forms(evaluate, datatype, good, bad):
    cases = dict.fromkeys(good, True) | dict.fromkeys(bad, False)
    assert evaluate(xsd.is_well_formed(F.col("x"), XSD[datatype]), cases) == cases


def test_parse_date_accepts_only_valid_calendar_dates(evaluate):
    cases = dict.fromkeys(
        ["2027-5-1", "2027-05-01 ", "2027-05-01Z", "0000-01-01", "2020", None]
    )
    for year in (4, 1900, 2000, 2024, 2026, 2400):
        for month in range(14):
            for day in range(33):
                is_valid = (
                    1 <= month <= 12 and 1 <= day <= calendar.monthrange(year, month)[1]
                )
                date_str = f"{year:04}-{month:02}-{day:02}"
                cases[date_str] = date(year, month, day) if is_valid else None
    assert evaluate(xsd.parse_date("x"), cases) == cases


@pytest.mark.parametrize(
    ("bound", "datatype", "above", "others"),
    [
        (
            "0",
            "decimal",
            ["+07.5", "0." + "0" * 400 + "1"],
            ["0", "-0.00", "1,5", "-1"],
        ),
        ("0", "double", ["1.5E-2", "INF"], ["NaN", "-INF", "0e0"]),
        ("0", "string", [], ["5"]),
        ("0", "unsignedByte", ["255"], ["256", "0"]),
        (
            "0.05",
            "decimal",
            ["0.05000000000000000000001"],
            ["0.050", "0.04999999999999999999999"],
        ),
        (
            "-10",
            "decimal",
            ["-9.99999999999999999999"],
            ["-010.0", "-10.00000000000000000001"],
        ),
    ],
)
def test_exceeds_compares_values_exactly(evaluate, bound, datatype, above, others):
    cases = dict.fromkeys(above, True) | dict.fromkeys(others, False)
    value = terms.literal(F.col("x"), expand_iri(f"xsd:{datatype}"))
    assert (
        evaluate(xsd.exceeds(value, Term(bound, "literal", XSD.decimal)), cases)
        == cases
    )


def test_parse_finite_number_returns_null_for_non_finite_values(evaluate):
    cases = {"-1.5E1": -15.0, "NaN": None, "INF": None, "1e999": None, "3d": None}
    assert (
        evaluate(xsd.parse_finite_number(terms.literal(F.col("x"), XSD.double)), cases)
        == cases
    )
