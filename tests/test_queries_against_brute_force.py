"""Check built-in queries with no SQL equivalent against Python references and documented bounds."""

from collections import Counter, defaultdict

import pytest

from tests.brute_force import conforming, dumps, rdf, registry
from tests.brute_force import reports as plain
from tests.brute_force.shacl import ShaclValidator
from tests.building import expand_iri, read_graph, read_table
from tests.comparing import assert_rows_equal, collect_rows, run_sql
from triplemill.operators import overlap
from triplemill.operators.graph import merge
from triplemill.plans.turtle import read_export
from triplemill.queries import formats, graphs, inference, reports, validation
from triplemill.queries import registry as xml
from triplemill.queries.common_sql import TRIPLE, graph_sql, link, number, sql
from triplemill.sources.versions import VersionStore

HAZARD = (
    "HazardStatement",
    "HazardStatement",
    r"(EUH|H)[0-9]{3}[A-Za-z]{0,3}([+].+)?",
    False,
)
PRECAUTIONARY = (
    "PrecautionaryStatement",
    "PrecautionaryStatement",
    r"P[0-9]{3}([+].+)?",
    False,
)
PICTOGRAMS = ("Pictogram", "HazardPictogram", ".*", True)


@pytest.fixture(scope="module")
def dump(medium_tables):
    return dumps.count_statements(read_table(medium_tables, "dump_lines"))


@pytest.fixture(scope="module")
def records(medium_tables):
    return registry.parse(read_table(medium_tables, "registry_records"))


@pytest.fixture(scope="module")
def checker(medium_tables):
    data = read_graph(medium_tables, "data", "ontology")
    return ShaclValidator(data, read_graph(medium_tables, "shape"))


def test_ntriples_ingest(spark, medium_tables, dump):
    assert_rows_equal(
        formats.ntriples_ingest(spark, medium_tables),
        [(*t, n) for t, n in dump.items()],
    )


@pytest.mark.parametrize(
    ("query", "family"),
    [
        (formats.extract_hazard, HAZARD),
        (formats.extract_precautionary, PRECAUTIONARY),
        (formats.extract_pictograms, PICTOGRAMS),
    ],
)
def test_extraction(spark, medium_tables, dump, query, family):
    expected = dumps.extract(dump, *family)
    assert expected
    assert_rows_equal(query(spark, medium_tables), expected)


def test_split_combined_codes(spark, medium_tables, dump):
    extracted = dumps.extract(dump, *HAZARD) | dumps.extract(dump, *PRECAUTIONARY)
    expected = dumps.split_combined(extracted)
    assert expected != extracted
    assert_rows_equal(formats.split_combined_codes(spark, medium_tables), expected)


def test_refresh_hazard_vocabulary(spark, medium_tables, dump, output):
    phrases = dumps.extract(dump, *HAZARD) | dumps.extract(dump, *PRECAUTIONARY)
    refreshed = dumps.extract(dump, *PICTOGRAMS) | dumps.split_combined(phrases)
    published = (read_graph(medium_tables, name) for name in ("ontology", "data"))
    changes = formats.refresh_hazard_vocabulary(spark, medium_tables, output)
    assert_rows_equal(changes, plain.code_changes(refreshed, *published))
    assert_rows_equal(
        merge(read_export(VersionStore(spark, output).latest()).statements), refreshed
    )


@pytest.mark.parametrize("pairs_per_row", [0.5, overlap.PAIRS_PER_ROW, 10**6])
def test_substitute_products(spark, medium_tables, monkeypatch, pairs_per_row):
    monkeypatch.setattr(overlap, "PAIRS_PER_ROW", pairs_per_row)
    expected = plain.find_substitutes(read_graph(medium_tables, "data"))
    assert_rows_equal(reports.substitute_products(spark, medium_tables), expected)


def test_admission_families(spark, medium_tables):
    expected = plain.admission_families(read_graph(medium_tables, "data"))
    assert_rows_equal(reports.admission_families(spark, medium_tables), expected)


def test_restriction_audit(spark, medium_tables):
    expected = plain.restrictions(
        read_graph(medium_tables, "data", "ontology", "model")
    )
    assert_rows_equal(validation.restriction_audit(spark, medium_tables), expected)


def test_draft_shapes(spark, medium_tables):
    expected = plain.property_profiles(read_graph(medium_tables, "data", "ontology"))
    assert_rows_equal(validation.draft_shapes(spark, medium_tables), expected)


def test_xml_products(spark, medium_tables, records):
    assert_rows_equal(
        xml.xml_flatten_products(spark, medium_tables), registry.products(records)
    )


def test_xml_ingredients(spark, medium_tables, records):
    expected = registry.ingredients(records, read_table(medium_tables, "code_entries"))
    assert_rows_equal(xml.xml_flatten_ingredients(spark, medium_tables), expected)


def test_xml_indications(spark, medium_tables, records):
    assert_rows_equal(
        xml.xml_flatten_indications(spark, medium_tables), registry.indications(records)
    )


def test_xml_codes(spark, medium_tables, records):
    expected = list(
        registry.product_codes(records, read_table(medium_tables, "code_entries"))
    )
    assert_rows_equal(xml.xml_flatten_codes(spark, medium_tables), expected)
    row_counts = dict(collect_rows(xml.xml_flatten(spark, medium_tables)))
    assert (row_counts["products"], row_counts["product_codes"]) == (
        len(records),
        len(expected),
    )


def test_registry_to_graph_includes_all_records_and_round_trips(
    spark, medium_tables, records, output
):
    triples = {
        row[1:]
        for row in collect_rows(xml.registry_to_graph(spark, medium_tables, output))
    }
    classes = {
        "Product": rdf.iri(":Product"),
        "Parallelimport": rdf.iri(":ParallelImport"),
    }
    type_triples = {
        (expand_iri(f"product:{root.get('id')}"), rdf.TYPE, *classes[root.tag])
        for root in records.values()
        if rdf.is_iri_safe(root.get("id"))
    }
    assert type_triples == {
        triple for triple in triples if triple[2:] in classes.values()
    }
    assert registry.ingredient_graph(records) <= triples
    assert_rows_equal(
        merge(read_export(VersionStore(spark, output).latest()).statements), triples
    )


def test_nested_to_triples(spark, medium_tables, records):
    assert_rows_equal(
        xml.nested_to_triples(spark, medium_tables), registry.ingredient_graph(records)
    )


def test_registry_key_audit(spark, medium_tables, records):
    expected = registry.find_unknown_keys(
        records, read_table(medium_tables, "code_entries")
    )
    assert_rows_equal(xml.registry_key_audit(spark, medium_tables), expected)


def test_infer_fixpoint_stores_graph_closure(spark, small_tables, output):
    graph = read_graph(small_tables, "data", "ontology")
    closure = rdf.infer_to_fixpoint(graph)
    assert_rows_equal(
        inference.infer_fixpoint(spark, small_tables, output), closure - graph
    )
    assert_rows_equal(
        VersionStore(spark, output).latest().read_table("triples"), closure
    )


def test_rule_chain_counts_and_final_graph(spark, small_tables, output):
    graph = read_graph(small_tables, "data", "ontology", "model")
    expected = []
    rule_names = ("inverse", "absent", "subproperty", "annotations", "subclass")
    for step, name in enumerate(rule_names, start=1):
        before = graph
        graph = getattr(rdf, name, set)(graph)
        changes = len(graph - before), len(before - graph)
        expected.append(
            (step, name, *changes, len(graph), name != "absent", name == "absent")
        )
    report = inference.rule_chain(spark, small_tables, output)
    assert [(*row[:-1], bool(row[-1])) for row in collect_rows(report)] == expected
    assert_rows_equal(VersionStore(spark, output).latest().read_table("triples"), graph)


def test_shape_report(spark, medium_tables, checker):
    assert_rows_equal(validation.shape_report(spark, medium_tables), checker.report())


def test_shape_report_graph_includes_all_results(spark, medium_tables, checker):
    objects = rdf.index(
        collect_rows(validation.shape_report_graph(spark, medium_tables))
    )

    def get_value(result, name):
        return min(objects[result, expand_iri(f"sh:{name}")], default=[None])[0]

    names = (
        "focusNode",
        "resultPath",
        "value",
        "sourceShape",
        "sourceConstraintComponent",
    )
    results = [term[0] for term in objects["_:report", expand_iri("sh:result")]]
    assert get_value("_:report", "conforms") == "false"
    assert_rows_equal(
        [tuple(get_value(result, name) for name in names) for result in results],
        [
            (
                *row[:4],
                expand_iri(f"sh:{row[4][0].upper()}{row[4][1:]}ConstraintComponent"),
            )
            for row in checker.report()
        ],
    )


def test_shape_node(spark, medium_tables, checker):
    expected = [
        (
            focus,
            shape,
            checker.first(shape, "path"),
            *value[:2],
            checker.first(shape, "node"),
        )
        for shape, nodes in checker.focus_nodes().items()
        for focus in nodes
        for component, value in checker.results(shape, rdf.node(focus))
        if component == "node"
    ]
    assert expected
    assert_rows_equal(validation.shape_node(spark, medium_tables), expected)


def test_quality_summary(spark, medium_tables, checker):
    failures = defaultdict(list)
    nodes_by_shape = checker.focus_nodes()
    for focus, _, _, shape, component, *_ in checker.report():
        failures[shape, component].append(focus)
    components = (
        "minCount maxCount datatype pattern minLength class in minExclusive uniqueLang languageIn"
        " qualifiedMinCount node"
    )
    expected = []
    for shape, nodes in nodes_by_shape.items():
        for component in filter(
            lambda name: checker.texts(shape, name), components.split()
        ):
            counts = len(failures[shape, component]), len(
                set(failures[shape, component])
            )
            pass_rate = 1 - counts[1] / len(nodes) if nodes else None
            path = checker.first(shape, "path")
            expected.append((shape, component, path, len(nodes), *counts, pass_rate))
    assert_rows_equal(validation.quality_summary(spark, medium_tables), expected)


def test_estimated_statistics_are_within_five_percent(spark, medium_tables):
    exact_sql = f"""
        SELECT coalesce(predicate, '*'), count(*), count(DISTINCT s),
               count(DISTINCT (o, o_kind, o_dt, o_lang)), count(DISTINCT ({TRIPLE}))
        FROM (SELECT *, p AS predicate FROM data_triples) GROUP BY ROLLUP (predicate)
    """
    expected = sorted(collect_rows(run_sql(exact_sql, medium_tables)))
    estimates = sorted(
        collect_rows(graphs.approx_graph_statistics(spark, medium_tables))
    )
    assert [row[:2] for row in estimates] == [row[:2] for row in expected]
    for estimated, exact in zip(estimates, expected, strict=True):
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_estimated_quantiles_are_observed_values_within_rank_tolerance(
    spark, medium_tables
):
    observations_sql = f"""
        WITH g AS ({graph_sql("data")})
        SELECT DISTINCT substance, unit, {number("o", "o_dt")} AS amount, q, o, o_dt
        FROM {link(":substance", "i", "substance")} JOIN {link(":share", "i", "q")} USING (i)
        JOIN {link("schema:unitCode", "q", "unit")} USING (q) JOIN g ON s = q
        WHERE p = <schema:value> AND isfinite(amount)
          AND NOT starts_with(substance, '_:') AND NOT starts_with(unit, '_:')
    """
    amounts = defaultdict(list)
    for substance, unit, amount, *_ in collect_rows(
        run_sql(sql(observations_sql), medium_tables)
    ):
        amounts[substance, unit].append(amount)
    estimates = collect_rows(reports.approx_quantity_quantiles(spark, medium_tables))
    assert {row[:3] for row in estimates} == {
        (*key, len(group)) for key, group in amounts.items()
    }
    for substance, unit, n, *quantiles in estimates:
        ranked = list(enumerate(sorted(amounts[substance, unit]), start=1))
        for fraction, quantile in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            assert quantile in [
                value for r, value in ranked if abs(r - fraction * n) <= 0.01 * n + 1
            ]


def test_holdout_accuracy_exceeds_majority_class_baseline(spark, medium_tables, output):
    predictions = collect_rows(
        reports.predict_product_category(spark, medium_tables, output)
    )
    holdout = [row for row in predictions if row[1] is not None]
    accuracy = sum(actual == predicted for _, actual, predicted, _ in holdout) / len(
        holdout
    )
    baseline = max(Counter(row[1] for row in holdout).values()) / len(holdout)
    assert accuracy >= baseline + 0.25
    assert all(product.endswith(("0", "1", "2")) for product, *_ in holdout)
    assert all(
        predicted and 0 < confidence <= 1 for *_, predicted, confidence in predictions
    )
    metrics = VersionStore(spark, output).latest().notes
    assert (metrics["accuracy"], metrics["baseline"]) == pytest.approx(
        (accuracy, baseline)
    )


def test_publish_conforming(spark, small_tables):
    graphs = (read_graph(small_tables, name) for name in ("data", "ontology", "shape"))
    assert_rows_equal(
        validation.publish_conforming(spark, small_tables),
        conforming.classify_triples(*graphs),
    )
