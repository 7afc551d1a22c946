"""Tests for the register reports on small graphs with edge cases."""

from datetime import date

import pytest

from tests.building import expand_iri, parse_triples
from tests.comparing import assert_rows_equal, collect_rows
from triplemill.operators.graph import apply_update
from triplemill.operators.naive_bayes import NaiveBayes
from triplemill.plans.categories import suggest_categories
from triplemill.register import compositions, hazards, products, uses
from triplemill.sizing import create_small_df


def contains(product, *amounts):
    """Return Turtle for a product with one ingredient per (substance, percentage) pair."""
    template = (
        "[ :substance {}; :share [ schema:value {}; schema:unitCode unit:PERCENT ] ]"
    )
    return f"{product} :ingredient {', '.join(template.format(*amount) for amount in amounts)} . "


def test_compositions_are_compared_as_sets_of_exact_terms(graph):
    triples = graph(
        contains(":b", (":x", 1), (":y", 2))
        + contains(":a", (":y", 2), (":x", 1), (":x", 1))
        + contains(":subset", (":x", 1))
        + contains(":respelt", (":x", "1.0"), (":y", 2))
        + contains(":swapped", (":x", 2), (":y", 1))
        + ":a :ingredient [ :substance :unmeasured ] ."
    )
    expected = [
        (expand_iri(":a"), expand_iri(":a"), 2),
        (expand_iri(":b"), expand_iri(":a"), 2),
    ]
    assert_rows_equal(compositions.same_composition_groups(triples), expected)


def test_mean_is_unaffected_by_multiple_holders_and_malformed_numbers(graph):
    triples = graph(
        contains(
            ":a", (":x", 10), (":x", '"1,5"^^xsd:decimal'), (":x", '"NaN"^^xsd:double')
        )
        + contains(":b", (":x", "-2.0"), (":y", '"5"'))
        + ":a :permissionHolder :h1, :h2, :h3 ."
    )
    expected = [
        (expand_iri(":x"), 2, 3, 2, -2.0, 4.0, 10.0),
        (expand_iri(":y"), 1, 0, 0, None, None, None),
    ]
    assert_rows_equal(compositions.substance_usage(triples), expected)


def test_indication_counts_once_for_crop_group_reachable_by_two_paths(graph):
    triples = graph("""
        :apple :parentCrop :pome, :tree . :fruit :childCrop :pome, :tree; :parentCrop :apple .
        :a :indication [ :cultivation :apple, :pome; :pest :moth ] .
    """)
    direct_counts = {":apple": 1, ":pome": 1, ":tree": 0, ":fruit": 0}
    assert_rows_equal(
        uses.crop_coverage(triples),
        [(expand_iri(c), 1, 1, 1, n) for c, n in direct_counts.items()],
    )


def test_expire_products_is_idempotent(graph):
    deadlines = """
        :past :exhaustionDeadline "2026-03-27"^^xsd:date, "2030-01-01"^^xsd:date .
        :today :exhaustionDeadline "2026-03-28"^^xsd:date; :status "active" .
        :unreal :exhaustionDeadline "2025-02-29"^^xsd:date, "2020-01-01"; :status "active" .
        :no_status :exhaustionDeadline "2020-01-01"^^xsd:date .
    """
    current = graph(deadlines + ':past :status "active", :odd .')
    counts = []
    for _ in range(2):
        updated = apply_update(
            current, products.expire_products(current, date(2026, 3, 28))
        )
        current = updated.graph
        counts.append((updated.n_added, updated.n_removed))
    assert counts == [(1, 2), (0, 0)]
    assert_rows_equal(current, parse_triples(deadlines + ':past :status "expired" .'))


def test_only_well_formed_hazard_codes_with_a_name_are_extracted(graph):
    valid = ["H301", "EUH066", "H360Fd", "H301+H311"]
    invalid = ["H30", "h301", "H301+ H3", r"H301\n"]
    codes = ", ".join(f'"{code}"@mul' for code in valid + invalid)
    triples = graph(f"""
        kb:1 kbp:instanceOf kb:HazardStatement; kbp:shortName {codes}, "H999"@en;
            kbp:officialName "giftig"@de .
        kb:2 kbp:instanceOf kb:HazardStatement; kbp:shortName "H400"@mul;
            kbp:officialName "x"@de-CH .
    """)
    extracted = hazards.extract_codes(triples, hazards.HAZARD_STATEMENTS)
    assert_rows_equal(
        extracted.groupBy("s").count(),
        [(expand_iri(f"ghs:{code}"), 3) for code in valid],
    )


def test_naive_bayes_matches_hand_computed_posterior(spark):
    labels = create_small_df(
        spark, [("1", "A"), ("2", "A"), ("3", "B.b")], "item string, label string"
    )
    feature_rows = [("1", "x"), ("2", "x"), ("3", "y"), ("new", "y"), ("new", "unseen")]
    features = create_small_df(spark, feature_rows, "item string, feature string")
    model = NaiveBayes.train(labels, features, smoothing=1)
    predictions = model.predict(
        create_small_df(spark, [("new",), ("bare",)], "item string"), features
    )
    score_a, score_b = 2 * (1 / 4), 1 * (2 / 3)
    assert_rows_equal(
        predictions,
        [("new", "B.b", score_b / (score_a + score_b)), ("bare", "A", 2 / 3)],
    )
    with pytest.raises(ValueError, match="no labelled items"):
        NaiveBayes.train(labels.limit(0), features)


def test_held_out_labels_do_not_leak_into_predictions(graph, output):
    ontology = graph(
        ":A rdfs:subClassOf :ChemicalProduct . :B rdfs:subClassOf :LivingProduct ."
    )
    ingredients = "".join(
        contains(f":p{n}", (":y" if n == 6 else ":x", 1)) for n in (0, 1, 2, 5, 6, 7)
    )
    labels = ":p5 a :A . :p6 a :B . :p7 a :A, :B . :p0 a :B . :p1 a :B . :p2 a :B ."
    outcome = suggest_categories(graph(ingredients + labels), ontology, output)
    expected = {
        expand_iri(f":p{n}"): (expand_iri(":B") if n < 3 else None, expand_iri(":A"))
        for n in (0, 1, 2, 7)
    }
    assert {row[0]: row[1:3] for row in collect_rows(outcome.result)} == expected
    assert (outcome.figures["accuracy"], outcome.figures["baseline"]) == (0.0, 1.0)
