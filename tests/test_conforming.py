"""Tests for publishing the subgraph that passes validation. The invalid data is synthetic."""

import pytest

from tests.brute_force import conforming as plain
from tests.building import parse_triples
from tests.comparing import assert_rows_equal
from tests.measuring import count_shuffled_rows
from triplemill import sizing
from triplemill.plans.publication import publish_conforming
from triplemill.sources.graph_store import GraphStore
from triplemill.validation import conforming
from triplemill.validation.shapes import Shapes
from triplemill.validation.validator import Validator

SHAPES = """
    :P sh:targetClass :Product; sh:property [ sh:path :substance; sh:minCount 1 ],
        [ sh:path :note; sh:maxCount 0; sh:severity sh:Warning ] .
    :S sh:targetClass :Substance; sh:path :name; sh:minCount 1 .
"""
ONTOLOGY = ":water a :Substance ."
CONFORMING_DATA = """
    :good a :Product; :substance :water; :note _:shared; :says "https://register.example/crop/bad" .
    _:shared :v 1 . _:free :v 2 .
"""
QUARANTINED_DATA = """
    :bad a :Substance . :user a :Product; :substance :bad; :note _:shared, _:r1; :indication :use .
    _:r1 :next _:r2 . _:r2 :next _:r1 . :use :crop :wheat . :register :lists :user, :use .
"""


def test_rejection_cascades_to_referrers_and_removes_orphans(
    spark, graph, tmp_path, output
):
    store = GraphStore(spark, str(tmp_path / "store"))
    texts = (CONFORMING_DATA + QUARANTINED_DATA, ONTOLOGY, SHAPES)
    outcome = publish_conforming(*map(graph, texts), store, "register", output)
    assert_rows_equal(
        outcome.result,
        plain.classify_triples(*(set(parse_triples(text)) for text in texts)),
    )
    assert_rows_equal(store.read("register"), parse_triples(CONFORMING_DATA))
    assert outcome.figures["n_triples"] == {
        "published": 6,
        "rejected": 7,
        "orphaned": 4,
    }
    assert outcome.figures["n_rejected_by_round"] == {1: 2, 2: 5}
    assert (outcome.figures["n_violations"], outcome.figures["n_withheld_triples"]) == (
        2,
        11,
    )


NESTED_SHAPES = """
    :P sh:targetClass :Product; sh:node [ sh:property [ sh:path :part; sh:node :Part ] ] .
    :Part sh:property [ sh:path :substance; sh:class :Substance; sh:minCount 1 ] .
    :K sh:targetClass :Kind; sh:path :name; sh:minCount 1 .
"""


@pytest.mark.parametrize(
    ("fault", "is_local"),
    [
        (":salt a :Mineral, :Kind .", True),
        (
            ":salt a :Salt . :Salt rdfs:subClassOf [ a :Kind; rdfs:subClassOf :Mineral ] .",
            False,
        ),
    ],
)
def test_later_rounds_revalidate_only_affected_triples(
    graph, monkeypatch, fault, is_local
):
    def validator_spy(triples, *args, **kwargs):
        row_counts.append(triples.count())
        return Validator(triples, *args, **kwargs)

    row_counts = []
    ontology = ":Mineral rdfs:subClassOf :Substance ."
    monkeypatch.setattr(conforming, "Validator", validator_spy)
    data = f"{fault} :user a :Product; :part [ :substance :salt ] . :oil a :Substance ."
    data += "".join(
        f" :p{n} a :Product; :part [ :substance :oil ] ." for n in range(30)
    )
    result = conforming.filter_conforming(
        graph(data), graph(ontology), Shapes(graph(NESTED_SHAPES))
    )
    expected = plain.classify_triples(
        *(set(parse_triples(text)) for text in (data, ontology, NESTED_SHAPES))
    )
    assert_rows_equal(result.triples, expected)
    assert [n_rows < 10 for n_rows in row_counts] == [False, is_local, True]


def test_flagging_many_nodes_shuffles_only_referencing_triples(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", -1)
    triples_df = spark.range(5000).selectExpr(
        "string(id) s", "string(id + 1) o", "'iri' o_kind"
    )
    nodes_df = spark.range(10, 20).selectExpr("string(id)", "id AS mark")
    flagged_df = conforming._flag_node_references(triples_df, nodes_df, "mark")
    assert count_shuffled_rows(flagged_df) < 100
    assert_rows_equal(
        flagged_df.dropna().select("s", "mark"),
        [(str(n), max(n, 10)) for n in range(9, 20)],
    )
