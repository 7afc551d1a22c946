"""Tests for SHACL validation and ontology-based audits."""

import logging
import random

import pytest

from tests.brute_force.shacl import ShaclValidator
from tests.building import expand_iri, parse_triples
from tests.comparing import assert_rows_equal, collect_rows
from triplemill.plans.quality import validate_graph
from triplemill.plans.runs import JobFailed
from triplemill.validation import axioms, reports
from triplemill.validation.shapes import COMPONENTS, ShapeError, Shapes
from triplemill.validation.validator import Validator
from triplemill.vocabulary import REGISTER

ALL_SHAPE_KINDS = """
:Outer sh:targetClass :A, :B; sh:pattern "[0-8]$"; sh:node :Named; sh:property :Shared,
    [ sh:path :part; sh:node :Middle; sh:minCount 1; sh:maxCount 2; sh:message "z", "a" ],
    [ sh:path :part; sh:class :A, :C; sh:severity sh:Warning ],
    [ sh:path :part; sh:qualifiedMinCount 1;
      sh:qualifiedValueShape [ sh:node :Inner; sh:class :A ] ],
    [ sh:path :part; sh:node :Lenient, :Undefined, :Shared ],
    [ sh:path :name; sh:uniqueLang true; sh:languageIn ("DE" "en"); sh:minLength 2 ],
    [ sh:path :size; sh:minExclusive 1; sh:nodeKind sh:IRIOrLiteral ],
    [ sh:path :name; sh:uniqueLang false; sh:datatype rdf:langString ],
    [ sh:path :name; sh:qualifiedValueShape [ sh:languageIn ("en") ]; sh:qualifiedMinCount 2 ] .
:Middle sh:targetClass :C; sh:property :Shared, [ sh:path :part; sh:node :Inner; sh:maxCount 2 ] .
:Inner sh:property [ sh:path :size; sh:minCount 1; sh:minExclusive 0 ] .
:Lenient sh:property [ sh:path :size; sh:maxCount 1 ] .
:Named sh:property [ sh:path :name; sh:minCount 1 ] .
:Shared sh:path :size; sh:in (1 2.5 "x" :n1 0); sh:datatype xsd:integer .
[] sh:targetClass :C; sh:path :name; sh:maxCount 1 .
"""


def random_data(seed):
    rng = random.Random(seed)
    nodes = [f":n{index}" for index in range(40)] + [
        f"_:b{index}" for index in range(20)
    ]
    objects_by_predicate = {
        "a": [":A", ":B", ":C", ":Sub", f'"{expand_iri(":A")}"'],
        ":part": [*nodes, ":undescribed", f'"{expand_iri(":n1")}"', "3"],
        ":size": [
            "1",
            "1",
            "1",
            "2.5",
            "0",
            '"x"',
            '"1.0"^^xsd:integer',
            ":n1",
            "_:b1",
        ],
        ":name": [
            '"ab"@de',
            '"cd"@de',
            '"e"@de-CH',
            '"fg"@en',
            '"hi"@en-GB',
            '"jk"@del',
            "_:b2",
        ],
    }
    statements = [
        f"{subject} {predicate} {rng.choice(objects)} ."
        for subject in nodes
        for predicate, objects in objects_by_predicate.items()
        for _ in range(rng.choice([0, 1, 1, 2, 3]))
    ]
    return " ".join(
        [":Sub rdfs:subClassOf [ rdfs:subClassOf :A, :Sub ] .", *statements]
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_all_constraint_components_match_brute_force_validator(graph, seed):
    data = random_data(seed)
    expected = ShaclValidator(
        set(parse_triples(data)), set(parse_triples(ALL_SHAPE_KINDS))
    ).report()
    assert {row[4] for row in expected} == set(COMPONENTS)
    validator = Validator(graph(data), Shapes(graph(ALL_SHAPE_KINDS)))
    assert_rows_equal(reports.build_validation_report(validator), expected)


@pytest.mark.parametrize(
    ("shapes", "complaint"),
    [
        (":S sh:property [ sh:path :p; sh:node :T ] . :T sh:node :S .", "recursive"),
        (
            ":S sh:path :p; sh:qualifiedValueShape :S; sh:qualifiedMinCount 1 .",
            "recursive",
        ),
        (":S sh:property [ sh:path :p; sh:lessThan :q ] .", "sh:lessThan"),
        (":S sh:property [ sh:path (:p :q); sh:minCount 1 ] .", "single predicate"),
        (':S sh:property [ sh:path :p; sh:minCount "many" ] .', "not a count"),
        (
            ':S sh:property [ sh:path :p; sh:minExclusive "2020-01-01"^^xsd:date ] .',
            "numbers",
        ),
        (":S sh:minCount 1 .", "no sh:path"),
    ],
)
def test_invalid_or_unsupported_shapes_are_rejected(graph, shapes, complaint):
    with pytest.raises(ShapeError, match=complaint):
        Shapes(graph(shapes))


def test_undefined_shape_accepts_all_values_and_logs_warning(graph, output, caplog):
    shapes_df = graph(
        ":S sh:targetClass :A; sh:property [ sh:path :p; sh:node :Missing ] ."
    )
    with caplog.at_level(logging.WARNING):
        job_result = validate_graph(graph(":x a :A; :p 1, :y ."), shapes_df, output)
    assert job_result.check().isEmpty()
    assert job_result.figures["undefined_shapes"] == [expand_iri(":Missing")]
    assert expand_iri(":Missing") in caplog.text


@pytest.mark.parametrize(
    "shapes",
    [
        "",
        ":S sh:property [ sh:path :p; sh:minCount 1 ] .",
        ":S sh:targetClass :A; sh:deactivated true; sh:property [ sh:path :p; sh:minCount 1 ] .",
    ],
    ids=["no shapes", "no target", "deactivated"],
)
def test_graph_conforms_when_shapes_select_no_focus_nodes(graph, output, shapes):
    assert validate_graph(graph(":x a :A ."), graph(shapes), output).ok


def test_result_of_any_severity_fails_validation(graph, output):
    shapes_df = graph(
        ":S sh:targetClass :A; sh:path :p; sh:maxCount 0; sh:severity sh:Info ."
    )
    job_result = validate_graph(graph(":x a :A; :p 1 ."), shapes_df, output)
    assert job_result.figures["n_results"] == 1
    with pytest.raises(JobFailed):
        job_result.check()


def test_summary_includes_constraints_without_results_or_focus_nodes(graph):
    shapes = Shapes(graph("""
            :S sh:targetClass :A, :B; sh:path :p; sh:datatype xsd:integer; sh:uniqueLang false .
            :T sh:targetClass :Empty; sh:path :p; sh:minCount 1 .
        """))
    data_df = graph(':x a :A, :B; :p "a", "b" . :y a :B .')
    summary_df = reports.build_quality_summary(Validator(data_df, shapes))
    assert_rows_equal(
        summary_df.drop("path"),
        [
            (expand_iri(":S"), "datatype", 2, 2, 1, 0.5),
            (expand_iri(":S"), "uniqueLang", 2, 0, 0, 1.0),
            (expand_iri(":T"), "minCount", 0, 0, 0, None),
        ],
    )


def test_domain_and_range_audit(graph):
    data_df = graph(f"""
        :p rdfs:domain :A; rdfs:range :A . :n rdfs:range xsd:integer . :unused rdfs:domain :A .
        :B rdfs:subClassOf :A . :x a :B; :p :x, :y, "{expand_iri(":x")}"; :n "bad"^^xsd:integer .
        :y :p :x; :n 1.0, :x .
    """)
    actual = {
        (row[0], row[1]): row[3:]
        for row in collect_rows(axioms.audit_domains_and_ranges(data_df))
    }
    assert actual == {
        (expand_iri(":p"), "domain"): (4, 1, expand_iri(":y")),
        (expand_iri(":p"), "range"): (4, 2, expand_iri(":x")),
        (expand_iri(":n"), "range"): (3, 2, expand_iri(":y")),
        (expand_iri(":unused"), "domain"): (0, 0, None),
    }


def test_disjointness_is_symmetric_and_inherited_by_subclasses(graph):
    data_df = graph("""
        :B owl:disjointWith :A, :B, :Empty . :A owl:disjointWith :B . :C rdfs:subClassOf :A .
        :x a :A, :B . :y a :C, :B . :z a :A, :C .
    """)
    class_pair = (expand_iri(":A"), expand_iri(":B"))
    expected = [
        (expand_iri(":x"), *class_pair, True),
        (expand_iri(":y"), *class_pair, False),
    ]
    assert_rows_equal(axioms.find_disjointness_conflicts(data_df), expected)


def test_dangling_references_include_only_base_namespace_iris_and_blank_nodes(graph):
    data_df = graph(
        f':b :p :gone, _:gone, kb:x, :a, "{expand_iri(":text")}" . :a :p :gone, :gone .'
    )
    assert_rows_equal(
        axioms.find_dangling_references(data_df, REGISTER.base),
        [
            (expand_iri(":gone"), expand_iri(":p"), 2, expand_iri(":a")),
            ("_:gone", expand_iri(":p"), 1, expand_iri(":b")),
        ],
    )


def test_pattern_end_anchor_rejects_trailing_newline(graph):
    shapes_df = graph(
        r':S sh:targetClass :A; sh:property [ sh:path :n; sh:pattern "^[$]\\$W$" ] .'
    )
    data_df = graph(r':a a :A; :n "$$W", "$$W\n", "W" .')
    violations_df = reports.find_value_violations(
        data_df, Shapes(shapes_df), ["pattern"]
    )
    assert_rows_equal(violations_df.select("value"), [("$$W\n",), ("W",)])


def test_only_the_five_main_datatypes_are_reported_as_ill_formed(graph):
    shapes_df = graph("""
        :S sh:targetClass :A; sh:property [ sh:path :i; sh:datatype xsd:int ],
            [ sh:path :f; sh:datatype xsd:float ], [ sh:path :n; sh:datatype xsd:integer ] .
    """)
    data_df = graph(
        ':a a :A; :i "a"^^xsd:int; :f "b"^^xsd:float; :n 1, "c"^^xsd:integer, "2", _:d .'
    )
    violations_df = reports.find_datatype_violations(data_df, Shapes(shapes_df)).select(
        "value", "reason"
    )
    assert_rows_equal(
        violations_df,
        [("c", "ill_formed"), ("2", "wrong_datatype"), ("_:d", "not_literal")],
    )
