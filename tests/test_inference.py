"""Tests for inference rules, rule chains and incremental maintenance of reasoned graphs."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.brute_force import rdf
from tests.building import expand_iri, parse_triples
from tests.comparing import assert_rows_equal
from triplemill.functions.terms import TRIPLE_COLUMNS, TRIPLE_SCHEMA
from triplemill.operators import inference
from triplemill.operators.graph import apply_update, merge, find_new_triples, union_all
from triplemill.operators.rules import apply_rules
from triplemill.plans import reasoning
from triplemill.sizing import create_small_df


@pytest.mark.parametrize("max_listed_pairs", [1_000, 0])
def test_inverse_rule_is_unidirectional_and_single_pass(
    graph, monkeypatch, max_listed_pairs
):
    monkeypatch.setattr(inference, "MAX_LISTED_PROPERTY_PAIRS", max_listed_pairs)
    data = graph(f"""
        :p owl:inverseOf :q, [], "text" . :q owl:inverseOf :r .
        _:a :p :b, "literal" . :c :r :d . :e :p :f . :g :p :h . :f :q :e . :h :q "{expand_iri(":g")}" .
    """)
    added = find_new_triples(data, inference.inverse_rule(data))
    assert_rows_equal(added, parse_triples(":b :q _:a . :h :q :g . :e :r :f ."))


def test_subclass_rule_traverses_blank_nodes_and_stops_at_literals(graph):
    data = graph(f"""
        :x a :A, :B . :y a "{expand_iri(":A")}" .
        :A rdfs:subClassOf :B . :B rdfs:subClassOf :A, _:r, "{expand_iri(":Hidden")}"@en .
        _:r rdfs:subClassOf :C . :Hidden rdfs:subClassOf :Never .
    """)
    added = find_new_triples(data, inference.subclass_rule(data))
    assert_rows_equal(
        added, parse_triples(f':x a _:r, :C, "{expand_iri(":Hidden")}"@en .')
    )


def test_subproperty_rule_traverses_blank_nodes_and_cycles(graph):
    data = graph("""
        :p rdfs:subPropertyOf [ rdfs:subPropertyOf :q ] . :q rdfs:subPropertyOf :p . :a :p "x"@de .
    """)
    assert_rows_equal(
        find_new_triples(data, inference.subproperty_rule(data)),
        parse_triples(':a :q "x"@de .'),
    )


@pytest.mark.parametrize(
    ("before", "after", "counts"),
    [
        (
            ':a schema:name "n"; rdfs:label "n"; schema:description 1 . :b schema:description 2 .',
            ':a rdfs:label "n"; rdfs:comment 1 . :b schema:description 2 .',
            (1, 2),
        ),
        (":b schema:description 2; :p 3 .", ":b rdfs:comment 2; :p 3 .", (1, 1)),
    ],
)
def test_description_is_rewritten_if_subject_has_name_or_graph_has_none(
    graph, before, after, counts
):
    updated = apply_update(graph(before), inference.annotation_rule(graph(before)))
    assert (updated.n_added, updated.n_removed) == counts
    assert_rows_equal(updated.graph, parse_triples(after))


def test_apply_rules_runs_custom_rules_and_continues_after_failures(graph):
    def copy(triples):
        return triples.withColumn("p", F.lit(expand_iri(":q")))

    def fails_when_run(triples):
        return triples.withColumn("o", F.col("o").cast("int").cast("string"))

    result = apply_rules(
        graph(':a :p "x", "x" .'), ["absent", fails_when_run, copy, copy]
    )
    assert [step[:-1] for step in result.steps] == [
        (1, "absent", 0, 0, 1, False),
        (2, "fails_when_run", 0, 0, 1, False),
        (3, "copy", 1, 0, 2, True),
        (4, "copy", 0, 0, 2, True),
    ]
    assert "CAST_INVALID_INPUT" in result.steps[1].error
    assert_rows_equal(result.graph, parse_triples(':a :p "x"; :q "x" .'))


@pytest.mark.parametrize(
    "text",
    [
        """:p owl:inverseOf :q . :q owl:inverseOf :r . :p rdfs:subPropertyOf :s, _:b .
           _:b rdfs:subPropertyOf :never . :s owl:inverseOf :s . :a :p :b, "literal" .""",
        """:kind rdfs:subPropertyOf rdf:type . :narrower owl:inverseOf rdfs:subClassOf .
           :x :kind :A . :B :narrower :A . :B rdfs:subClassOf :C .""",
        """rdf:type owl:inverseOf :member . :member rdfs:subPropertyOf :has .
           :x a :A . :A rdfs:subClassOf :B .""",
    ],
    ids=["chained properties", "inferred axioms", "types that feed back"],
)
def test_infer_triples_matches_brute_force_fixpoint(graph, text):
    asserted = set(parse_triples(text))
    assert_rows_equal(
        inference.infer_triples(graph(text)), rdf.infer_to_fixpoint(asserted) - asserted
    )


@pytest.mark.parametrize(
    "withdrawn",
    [
        ":a :p :b, :c . :d :q :a . :x a :A, :B . :y a :A .",
        ":B rdfs:subClassOf :C . :z a :A .",
    ],
    ids=["data", "an axiom"],
)
def test_file_retraction_matches_full_rebuild(spark, graph, output, withdrawn):
    ontology = ":p owl:inverseOf :q . :A rdfs:subClassOf :B ."
    retained = ":a :p :b, :d . :x a :A ."
    triples_df = union_all(
        graph(ontology),
        graph(retained).withColumn("source_file", F.lit("kept")),
        graph(withdrawn).withColumn("source_file", F.lit("withdrawn")),
    )
    reasoning.store_reasoned_graph(triples_df, output)
    outcome = reasoning.withdraw_files(
        spark, output, F.col("source_file") == "withdrawn"
    )

    before = rdf.subclass(
        rdf.inverse(set(parse_triples(f"{ontology} {retained} {withdrawn}")))
    )
    after = rdf.subclass(rdf.inverse(set(parse_triples(f"{ontology} {retained}"))))
    assert_rows_equal(
        outcome.result, [(*t, t in parse_triples(withdrawn)) for t in before - after]
    )
    assert_rows_equal(merge(outcome.run.read_table("support")), after)


def test_upsert_is_order_independent_and_idempotent(spark, graph, output):
    def make_batch(day, text):
        rows = [
            (*triple, datetime(2026, 3, day, tzinfo=UTC))
            for triple in parse_triples(text)
        ]
        return create_small_df(spark, rows, f"{TRIPLE_SCHEMA}, loaded_at timestamp")

    batches = [
        make_batch(1, ':a :status "old", "back"; :tag 1 . :b :status "only" .'),
        make_batch(2, ':a :status "between"; :tag 1, 2 .'),
        make_batch(3, ':a :status "back", "tied" .'),
    ]
    target = reasoning.LoadedGraph(graph(":status a owl:FunctionalProperty ."), output)
    for index in (2, 0, 1, 0):
        target.upsert(batches[index])
        if index == 1:
            target.table.compact()
    expected = {
        3: ':a :status "back", "tied" .',
        2: ":a :tag 1, 2 .",
        1: ':b :status "only" .',
    }
    assert_rows_equal(
        target.read().select(*TRIPLE_COLUMNS, F.day("last_loaded_at")),
        [
            (*triple, day)
            for day, text in expected.items()
            for triple in parse_triples(text)
        ],
    )
