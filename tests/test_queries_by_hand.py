"""Check built-in queries on small tables against hand-computed results."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.building import expand_iri, product_rows, parse_triples
from tests.comparing import assert_rows_equal
from triplemill.functions.terms import TRIPLE_COLUMNS
from triplemill.queries import exports, graphs, lookups, reports, validation


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that checks a query on tables given as Turtle; ``|`` separates files."""

    def expand(value):
        return (
            expand_iri(value)
            if isinstance(value, str) and value.startswith((":", "rdf:"))
            else value
        )

    def assert_query_result(query, expected, **tables):
        for name in ("data", "ontology", "model", "shape"):
            files = enumerate(tables.get(name, "").split("|"))
            rows = [
                (f"{name}{n}", *triple)
                for n, text in files
                for triple in parse_triples(text)
            ]
            columns = (
                pa.array([row[i] for row in rows], pa.string()) for i in range(7)
            )
            table = pa.table(list(columns), ["source_file", *TRIPLE_COLUMNS])
            pq.write_table(table, tmp_path / f"{name}_triples.parquet")
        assert_rows_equal(
            query(spark, str(tmp_path)), [map(expand, row) for row in expected]
        )

    return assert_query_result


def test_approved_uses_select_minimum_valid_waiting_period_and_first_product(check):
    data = """
        :b :status "active", "expired"; :indication :i1, :i2 .
        :a :status "active"; :indication :i3 .
        :off :status "active"@en; :indication [ :cultivation :rye; :pest :rust; :waitingPeriod 1 ] .
        :i1 :cultivation :rye, "oat"; :pest :rust; :waitingPeriod 10, 7 .
        :i2 :cultivation :rye; :pest :rust, :fly; :waitingPeriod -1, "2", 3.0 .
        :i3 :cultivation :rye; :pest :rust; :waitingPeriod 007 .
    """
    expected = [(":rye", ":rust", 2, 7, ":a"), (":rye", ":fly", 1, None, None)]
    check(reports.approved_uses, expected, data=data)


def test_use_expires_only_if_all_products_have_a_deadline(check):
    data = """
        :a :status "active"; :indication :i, :j;
            :exhaustionDeadline "2027-01-01"^^xsd:date, "2029-01-01"^^xsd:date .
        :b :status "active"; :indication :i; :exhaustionDeadline "2028-01-01"^^xsd:date .
        :c :status "active"; :indication :j; :exhaustionDeadline "2027-02-30"^^xsd:date .
        :i :cultivation :rye; :pest :rust . :j :cultivation :oat; :pest :rust .
    """
    check(reports.expiring_uses, [(":rye", ":rust", 2, date(2028, 1, 1))], data=data)


def test_holder_portfolio_deduplicates_forward_and_inverse_links(check):
    data = """
        :a :permissionHolder :h, :g, "text"; :status "active";
            :ingredient [ :substance :z ], [ :substance :z, "text" ] .
        :h :holdsPermission :a, :b; schema:legalName "b", "B"@de, :A .
        :b :ingredient [ :substance :y ] . :c :permissionHolder :bare .
    """
    expected = [
        (":h", "B", 2, 1, 2, ":y"),
        (":g", None, 1, 1, 1, ":z"),
        (":bare", None, 1, 0, 0, None),
    ]
    check(reports.holder_portfolio, expected, data=data)


def test_hazard_labels_expand_one_level_and_fall_back_to_english(check):
    ontology = """
        :both ghs:hasPart :one, :two . :one ghs:hasPart :deeper .
        :one schema:name "z"@de, " "@de, "fire"@en, "feu"@fr-ch .
    """
    expected = [(":p", ":one", "de", " ", "de")]
    expected += [(":p", ":one", lang, "fire", "en") for lang in ("en", "fr", "it")]
    expected += [(":p", ":two", lang, None, None) for lang in ("de", "en", "fr", "it")]
    data = ':p :ghs :both, :two, "text" .'
    check(reports.product_hazard_labels, expected, data=data, ontology=ontology)


def test_translations_count_regional_tags_but_not_blank_names(check):
    data = """
        :a a :C, "text", []; schema:name "x"@de-CH, "y"@de, " "@fr .
        :b a :C; schema:name "x"@del, "x"@en, "x" . :C rdfs:subClassOf :D .
    """
    counts_by_lang = {"de": 1, "en": 1, "fr": 0, "it": 0}
    expected = [(":C", lang, 2, n, n / 2) for lang, n in counts_by_lang.items()]
    check(reports.translation_coverage, expected, data=data)


def test_statistics_distinguish_terms_with_same_lexical_form(check):
    data = ':a :p 1, "1", "1"@de, :b, 1 . :b :p 1; :q 1, _:n .'
    expected = [(":p", 5, 2, 4, 1, 0, 4, 4), (":q", 2, 1, 2, 0, 1, 1, 2)]
    expected += [("*", 7, 2, 5, 1, 1, 5, 4)]
    check(graphs.graph_statistics, expected, data=data, model=":a :p 1 .")


def test_merge_reports_row_count_file_count_and_first_file(check):
    expected = [(":a", ":p", ":b", "iri", "", "", 4, 3, "data0")]
    expected += [(":a", ":p", "_:b", "bnode", "", "", 1, 1, "shape0")]
    check(
        graphs.graph_merge,
        expected,
        data=":a :p :b, :b . | :a :p :b .",
        shape=":a :p :b, _:b .",
    )


def test_hub_degree_counts_duplicates_and_object_nodes_but_not_literals(check):
    data = (
        "".join(f':n{n} :p "{expand_iri(":hub")}" . ' for n in range(4000))
        + ":hub :p :hub . " * 5
    )
    check(graphs.approx_hub_nodes, [(":hub", 10, 4010)], data=data)


def test_anti_join_finds_products_without_complete_indication_in_either_direction(
    check,
):
    data = (
        "".join(f':{name} :status "active"; :ingredient 1, 2 . ' for name in "abc")
        + """
        :a :indication :half, :other, "text" . :half :cultivation :rye; :product :a .
        :other :pest :rust . :whole :product :b; :cultivation "rye"; :pest :rust .
        :d :status "active" . :e :status "Active"; :ingredient 1 .
    """
    )
    check(lookups.join_not_exists, [(":a", 2), (":c", 0)], data=data)


def test_parallel_imports_mismatch_only_when_substances_differ(check):
    data = """
        :ref :ingredient [ :substance :x, :y ] . :bare :referenceProduct :ref .
        :same :referenceProduct :ref; :ingredient [ :substance :x ], [ :substance :x, :y ] .
        :other :referenceProduct :ref; :ingredient [ :substance :x, :z ] .
    """
    expected = [(":other", ":ref", 1, 1, 1), (":bare", ":ref", 0, 0, 2)]
    check(reports.parallel_import_mismatches, expected, data=data)


def test_only_untyped_terms_in_project_namespace_are_undeclared(check):
    data = ":a a :Known, :Typo, owl:Thing; :known 1; :typo 1, 1, 2; rdfs:label 1 ."
    ontology = ":Known a owl:Class . :known a rdf:Property . :typo rdfs:label 1 ."
    expected = [(":Typo", "class", 1), (":typo", "property", 2)]
    check(validation.undeclared_terms, expected, data=data, ontology=ontology)


TAXONOMY = (
    ':A rdfs:subClassOf :B, :Product, [], "text" . :B rdfs:subClassOf :A, :Product .'
)


def test_product_counts_once_per_class_across_multiple_subclass_paths(check):
    data = f':x a :A, :B . :y a :A, :Else . :z a :Else, "{expand_iri(":A")}" .'
    expected = [(":A", 2, 2), (":B", 2, 1), (":Product", 2, 0), (":Else", 1, 1)]
    check(reports.products_per_class, expected, data=data, ontology=TAXONOMY)


def test_shape_targets_include_shapes_without_focus_nodes(check):
    shape = """
        :S a sh:NodeShape; sh:targetClass :B, :Product; sh:node :Inner .
        :Inner a sh:NodeShape . :Unused a sh:NodeShape; sh:targetClass :Nothing .
    """
    expected = [(":S", 2, 2, 1), (":Inner", 0, 0, 0), (":Unused", 1, 0, 0)]
    data = ":x a :A, :B . :y a :A ."
    check(validation.shape_targets, expected, data=data, ontology=TAXONOMY, shape=shape)


def test_focus_node_without_values_is_listed_with_nulls(check):
    shape = ":S sh:targetClass :A; sh:property _:k . _:k sh:path :p; sh:minCount 1 ."
    expected = [
        (":x", "_:k", ":p", ":v", "iri", "", ""),
        (":y", "_:k", ":p", *[None] * 4),
    ]
    data = ":x a :A; :p :v, :v . :y a :A . :z :p :v ."
    check(validation.shape_values, expected, data=data, shape=shape)


def test_constraint_table_explodes_lists_and_selects_first_message(check):
    shape = """
        :S sh:property _:k, _:bare . _:bare sh:uniqueLang false .
        _:k sh:path :p; sh:in (:z "a"); sh:message "b", "a"; sh:name "no constraint" .
    """
    expected = [
        (":S", "_:k", ":p", "in", 1, ":z", "iri", "a"),
        (":S", "_:k", ":p", "in", 2, "a", "literal", "a"),
        (":S", "_:bare", None, "uniqueLang", 0, "false", "literal", None),
    ]
    check(validation.shape_table, expected, shape=shape)


def test_admission_families_group_by_base_admission_number(check):
    ingredient = (
        ":ingredient [ :substance :x; :share [ schema:value {}; schema:unitCode :g ] ]"
    )
    data = f"""
        :a :federalAdmissionNumber "W-1" . :b :federalAdmissionNumber "W-1"; {ingredient.format(5)} .
        :c :federalAdmissionNumber "W-1-2", " W-2", "W-3"@de; {ingredient.format(5)} .
        :d :federalAdmissionNumber "W-1-3", "W-01-1"; {ingredient.format(5.0)}; :isSameProductAs :a, :z .
    """
    expected = [
        (":a", "W-1", "W-1", 1, 2, ":a", None, 0),
        (":b", "W-1", "W-1", 1, 2, ":a", True, 0),
        (":c", "W-1-2", "W-1", 0, 2, ":a", True, 0),
        (":d", "W-1-3", "W-1", 0, 2, ":a", False, 0),
        (":d", "W-01-1", "W-01", 0, 0, None, None, 1),
    ]
    check(reports.admission_families, expected, data=data)


def test_column_profile_distinguishes_null_blank_and_padded_values(spark, tmp_path):
    names = [None, "", " \n", " a", "a", "a", "A", "\N{HERB}" * 3]
    products = product_rows(spark, [{"product_name": name} for name in names])
    products.write.parquet(f"{tmp_path}/product_rows.parquet")
    profile = exports.export_column_profile(spark, str(tmp_path)).drop("export_date")
    expected = [("product_name", 8, 1, 2, 1, 6, 3), ("product_id", 8, 8, 0, 0, 0, None)]
    assert_rows_equal(
        profile.where("column_name IN ('product_name', 'product_id')"), expected
    )
