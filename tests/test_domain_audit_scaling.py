"""Tests for the domain and range audit when there are too many invalid nodes to broadcast."""

from tests.building import expand_iri
from tests.comparing import assert_rows_equal
from tests.measuring import count_shuffled_rows
from triplemill import sizing
from triplemill.validation.axioms import audit_domains_and_ranges


def test_each_triple_is_shuffled_once_regardless_of_violation_count(
    graph, monkeypatch, settings
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 1000)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    text = ":p rdfs:domain :A; rdfs:range :B . :s0 a :A . :o1 a :B . :o2 a :B . :s1 :p :o1 ."
    text += "".join(f" :s{n // 100} :p :o{n % 100} ." for n in range(10_000))
    audit_df = audit_domains_and_ranges(graph(text))
    assert 10_000 <= count_shuffled_rows(audit_df) < 20_000
    expected = [
        ("domain", 10_000, 9_900, expand_iri(":s1")),
        ("range", 10_000, 9_800, expand_iri(":s0")),
    ]
    assert_rows_equal(audit_df.drop("property", "expected"), expected)
