"""Tests for the class catalog and anonymous class descriptions."""

import csv
from pathlib import Path

from tests.building import expand_iri
from tests.comparing import assert_rows_equal
from triplemill.operators.catalog import (
    CatalogSettings,
    class_catalog,
    describe_anonymous,
)
from triplemill.plans.catalog import export_catalog
from triplemill.vocabulary import RDFS


def test_anonymous_expressions_use_first_matching_form(graph):
    triples_df = graph("""
        :C rdfs:subClassOf _:r, _:bare, _:u; owl:equivalentClass _:e, _:u;
            owl:disjointWith _:x, _:t .
        _:r a owl:Restriction; owl:someValuesFrom _:n; owl:cardinality 0, 1; owl:onProperty <n:p>;
            owl:unionOf (1) .
        _:bare a owl:Class, owl:Restriction .
        _:u owl:intersectionOf (1); owl:unionOf (<n:b> " a " <n:b> _:r); owl:onProperty <n:p> .
        _:e owl:oneOf () . _:t owl:oneOf "text" . _:unrelated owl:oneOf (1) .
    """)
    assert_rows_equal(
        describe_anonymous(triples_df),
        [
            ("_:r", "Restriction(onProperty n:p; cardinality 0; someValuesFrom _:n)"),
            ("_:bare", "Restriction"),
            ("_:u", "unionOf(n:b, a, n:b, _:r)"),
            ("_:e", "oneOf()"),
            ("_:t", "oneOf()"),
            ("_:x", "AnonymousClassExpression"),
        ],
    )


def test_settings_select_classes_columns_and_predicates(graph):
    triples_df = graph("""
        use:A a owl:Class; rdfs:label "a"@rm; rdfs:scopeNote " n "@rm; rdfs:subClassOf <n:B>, [] .
        kb:Foreign a owl:Class . use:Undeclared rdfs:comment "c" .
    """)
    settings = CatalogSettings(
        namespace=expand_iri("use:"),
        languages=["rm"],
        labels=False,
        anonymous=False,
        predicates={"scopeNote": RDFS.scopeNote},
    )
    (row,) = (row.asDict() for row in class_catalog(triples_df, settings).collect())
    assert len(row) == 14 and not any(
        "label_" in name or "anonymous" in name for name in row
    )
    non_empty = {name: value for name, value in row.items() if value}
    assert non_empty == {
        "class_iri": expand_iri("use:A"),
        "scopeNote_rm": "n",
        "subClassOf_named": "n:B",
    }


def test_csv_export_is_sorted_and_preserves_multiline_values(graph, output):
    triples_df = graph(r"""
        :B a owl:Class; rdfs:comment "two\r\n  \"lines\", really"@de, "Ärger"@de .
        :A a owl:Class . [] a owl:Class .
    """)
    outcome = export_catalog(triples_df, CatalogSettings(), output)
    rows = []
    for path in sorted(Path(outcome.run.path("catalog")).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    assert [(len(row), row["class_iri"], row["comment_de"]) for row in rows] == [
        (34, expand_iri(":A"), ""),
        (34, expand_iri(":B"), 'two\r\n  "lines", really\n---\nÄrger'),
    ]
    assert_rows_equal(outcome.result, [row.values() for row in rows])
