"""Graph patterns and set operations on graphs."""

import pytest
from pyspark.sql import functions as F

from tests.building import expand_iri, parse_triples
from tests.comparing import assert_rows_equal
from triplemill.functions.terms import iri, literal
from triplemill.operators import patterns
from triplemill.operators.graph import GraphUpdate, apply_update, diff, merge
from triplemill.operators.patterns import matches_pattern, match_links, optional, values
from triplemill.operators.pivot import pivot_languages, property_table

P = expand_iri(":p")
Q = expand_iri(":q")
R = expand_iri(":r")


def test_terms_differ_by_lexical_form_kind_datatype_and_language_tag(graph):
    text = f':a :p 150, 150.0, "150", "150"@de, "150"@en, :b, "{expand_iri(":b")}" .'
    assert_rows_equal(merge(graph(text), graph(f"{text} {text}")), parse_triples(text))


def test_join_does_not_match_literals_to_nodes(graph):
    data = graph(f':a :p :b, :b . :c :p "{expand_iri(":b")}" . :b :q 1 .')
    joined = patterns.join(match_links(data, P, "x", "y"), values(data, Q, "y", "z"))
    assert_rows_equal(joined.select("x", "z.text"), [(expand_iri(":a"), "1")])


def test_join_without_shared_variable_raises(graph):
    data = graph(":a :p :b .")
    with pytest.raises(ValueError, match="No variable is shared"):
        patterns.join(match_links(data, P, "a", "b"), match_links(data, P, "c", "d"))


def test_optional_binds_unbound_variables_and_preserves_existing_bindings(graph):
    data = graph(
        ":a :p 0; :q 1; :r 2 . :b :p 0; :r 3, 4 . :c :p 0 . :d :p 0; :q 5; :r 5, 6 ."
    )
    solutions = optional(patterns.subjects(data, P, "x"), values(data, Q, "x", "v"))
    solutions = optional(solutions, values(data, R, "x", "v"), unbound=["v"])
    expected = [(":a", "1"), (":b", "3"), (":b", "4"), (":c", None), (":d", "5")]
    assert_rows_equal(
        solutions.select("x", "v.text"), [(expand_iri(x), v) for x, v in expected]
    )


def test_construct_skips_only_incomplete_or_invalid_triples(graph):
    data = graph(":a :p 0; :q _:n . :b :p 0 .")
    solutions = optional(
        patterns.subjects(data, P, "x"), match_links(data, Q, "x", "y")
    )
    result = patterns.construct(
        solutions,
        ("x", R, literal("seen")),
        ("y", R, iri(F.col("x"))),
        ("x", F.col("y"), literal("blank predicate")),
    )
    assert_rows_equal(
        result, parse_triples(':a :r "seen" . :b :r "seen" . _:n :r :a .')
    )


def test_applying_diff_produces_target_graph(graph):
    before = graph(":a :p 1, 2 . :b :q 3 .")
    after = graph(":a :p 2, 2, 2.0 . :b :q 3 .")
    changes = diff(before, after)
    update = GraphUpdate(
        changes.where("change = 'added'"), changes.where("change = 'removed'")
    )
    updated = apply_update(before, update)
    assert (updated.n_added, updated.n_removed) == (1, 1)
    assert_rows_equal(updated.graph, parse_triples(":a :p 2, 2.0 . :b :q 3 ."))


def test_insert_takes_precedence_over_delete(graph):
    update = GraphUpdate(
        graph(":a :p 1, 4 ."),
        delete=graph(":a :p 1, 2, 4, 5 ."),
        scope=matches_pattern(p=P),
    )
    updated = apply_update(graph(":a :p 1, 2, 3; :q 2 ."), update)
    assert (updated.n_added, updated.n_removed) == (1, 1)
    assert_rows_equal(updated.graph, parse_triples(":a :p 1, 3, 4; :q 2 ."))


def test_language_pivot_trims_sorts_and_keeps_empty_rows(graph):
    data = graph(
        ':a :p " x "@de, "x"@de, "X"@de, "y"@de-CH, "z", 7, " "@fr . :b :p :c, "w"@rm .'
    )
    assert_rows_equal(
        pivot_languages(data, P, "name"),
        [
            (expand_iri(":a"), "X\n---\nx", "", "", "", "7\n---\nz"),
            (expand_iri(":b"), "", "", "", "", ""),
        ],
    )


def test_property_table_is_ambiguous_only_for_distinct_lexical_forms(graph):
    data = graph(':a :p "1", 1; :q 5 . :b :p "2", "10" .')
    assert_rows_equal(
        property_table(
            data, {"p_text": matches_pattern(p=P), "q_text": matches_pattern(p=Q)}
        ),
        [(expand_iri(":a"), "1", "5", False), (expand_iri(":b"), "10", None, True)],
    )
