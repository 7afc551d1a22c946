"""Tests for the query plan and output of Turtle term formatting."""

from tests.comparing import assert_rows_equal, get_executed_plan
from triplemill.scratch import materialize
from triplemill.sources.turtle_terms import TurtleTermFormatter
from triplemill.vocabulary import REGISTER, XSD


def test_namespace_is_extracted_once_per_iri(graph):
    triples_df = materialize(graph(':a :p :b, "1/2"^^xsd:date, <n:x/y> ; a :C .'))
    formatter = TurtleTermFormatter({"": REGISTER.base.iri, "xsd": XSD.iri})
    formatted_df = formatter.spell(triples_df).select("subject", "predicate", "object")
    assert (
        get_executed_plan(formatted_df).count("substring_index(substring_index(") == 4
    )
    objects = (":b", '"1/2"^^xsd:date', "<n:x/y>")
    assert_rows_equal(
        formatted_df, [(":a", "a", ":C"), *((":a", ":p", text) for text in objects)]
    )
