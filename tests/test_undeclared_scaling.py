"""Tests for finding undeclared terms when the ontology is too large to broadcast."""

from tests.building import expand_iri
from tests.comparing import assert_rows_equal
from tests.measuring import count_shuffled_rows
from triplemill import sizing
from triplemill.validation.axioms import find_undeclared_terms
from triplemill.vocabulary import REGISTER


def test_triples_with_declared_terms_are_not_shuffled(graph, monkeypatch, settings):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", -1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data_df = graph(
        ":s :typo 1, 1, 2 . " + " ".join(f":s :p {n} ." for n in range(2000))
    )
    undeclared_df = find_undeclared_terms(
        data_df, graph(":p a owl:DatatypeProperty ."), REGISTER.base
    )
    assert 0 < count_shuffled_rows(undeclared_df) < 20
    assert_rows_equal(undeclared_df, [(expand_iri(":typo"), "property", 2)])
