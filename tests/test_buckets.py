"""Tests that bucketed data is not reshuffled and that hot keys are spread across buckets."""

import re

from pyspark.sql import functions as F

from tests.brute_force.rdf import shortest_path_lengths
from tests.brute_force.shacl import ShaclValidator
from tests.building import expand_iri, parse_triples
from tests.comparing import assert_rows_equal, get_executed_plan
from tests.test_validation import ALL_SHAPE_KINDS, random_data
from triplemill.functions.terms import literal
from triplemill.operators import keyed_table, paths
from triplemill.operators.graph import merge_selections
from triplemill.operators.lists import build_list
from triplemill.scratch import materialize
from triplemill.sizing import create_small_df
from triplemill.sources import graph_store
from triplemill.sources.graph_store import GraphStore
from triplemill.sources.versions import VersionStore
from triplemill.validation import reports, shapes, validator
from triplemill.validation.shapes import Shapes
from triplemill.validation.validator import Validator


def get_shuffle_keys(plan):
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


def test_hot_key_is_spread_across_buckets_and_joins_correctly(spark, monkeypatch):
    monkeypatch.setattr(keyed_table, "MIN_HUB_ROWS", 0)
    skewed_df = spark.range(3000).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS key", "id"
    )
    table = keyed_table.KeyedTable(spark, "key", 8)
    table.add(skewed_df)
    assert (
        table.read().groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
        < 500
    )
    probe_df = create_small_df(
        spark, [("0",), ("2",), ("3",), *[("1",)] * 30], "key string"
    )
    expected = [*(("0", n) for n in range(0, 3000, 3)), ("2", 2), *[("1", 1)] * 30]
    assert_rows_equal(table.join(probe_df), expected)
    assert not spark.sql("SHOW TABLES LIKE 'triplemill*'").count()


def test_closure_iteration_shuffles_only_frontier_and_candidates(
    spark, monkeypatch, written_plans, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(paths, "_EDGES_PER_BUCKET", 2)
    edges = [(str(n), str(n + 1)) for n in range(6)]
    closure_df = paths.closure_by_joins(
        create_small_df(spark, edges, "a string, b string")
    )
    assert_rows_equal(
        closure_df, [(str(a), str(b), b - a) for b in range(7) for a in range(b)]
    )
    iteration_plans = [plan for plan in written_plans if "LeftOuter" in plan]
    assert len(iteration_plans) == 3
    for plan in iteration_plans:
        assert plan.count("Bucketed: true") == 2
        assert get_shuffle_keys(plan).count(keyed_table.SLOT) == 1


def test_closure_handles_high_fan_in_and_fan_out(spark, monkeypatch):
    monkeypatch.setattr(paths, "_EDGES_PER_BUCKET", 20)
    monkeypatch.setattr(keyed_table, "MIN_HUB_ROWS", 0)
    edges = [
        edge for n in range(30) for edge in ((f"in{n}", "sink"), ("fan", f"out{n}"))
    ]
    edges += [("sink", "fan"), ("out1", "end")]
    expected = [
        (a, b, n)
        for a in dict(edges)
        for b, n in shortest_path_lengths(edges, a, 1).items()
    ]
    assert_rows_equal(
        paths.closure_by_joins(create_small_df(spark, edges, "a string, b string")),
        expected,
    )


def test_validation_scans_values_once_despite_hot_key(
    graph, monkeypatch, written_plans
):
    monkeypatch.setattr(validator, "ROWS_PER_BUCKET", 150)
    monkeypatch.setattr(keyed_table, "MIN_HUB_ROWS", 0)
    monkeypatch.setattr(shapes, "MAX_INLINE_MEMBERS", 1)
    text = f"{random_data(3)} :n1 a :A; :size {', '.join(str(n % 80) for n in range(200))} ."
    triples_df = materialize(graph(text))
    source_dir = triples_df.inputFiles()[0].split("/")[-2]
    spark_validator = Validator(triples_df, Shapes(graph(ALL_SHAPE_KINDS)))
    report_df = materialize(reports.build_validation_report(spark_validator))
    reference = ShaclValidator(
        set(parse_triples(text)), set(parse_triples(ALL_SHAPE_KINDS))
    )
    assert_rows_equal(report_df, reference.report())
    assert (
        len(spark_validator._parts) == 2
        and "".join(written_plans).count(source_dir) == 1
    )


def test_per_subject_constraints_do_not_shuffle(graph, monkeypatch, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(validator, "ROWS_PER_BUCKET", 50)
    constraints = "sh:maxCount 1; sh:minLength 2; sh:uniqueLang true"
    shape_df = graph(f":S sh:targetClass :A; sh:path :name; {constraints} .")
    violations_df = Validator(graph(random_data(4)), Shapes(shape_df)).violations
    assert "Exchange" not in get_executed_plan(violations_df)


def test_validates_against_list_of_200_000_terms(spark, graph):
    terms_df = spark.range(200_000).select(literal(F.col("id").cast("string")))
    head, list_df = build_list(terms_df, "codes")
    shape_df = graph(
        f":S sh:targetClass :A; sh:path :p; sh:in {head.text}; sh:languageIn ('de') ."
    )
    triples_df = graph(':x a :A; :p "0", "99999", "199999", "200000", "5"@de, 5 .')
    report_df = reports.build_validation_report(
        Validator(triples_df, Shapes(shape_df.union(list_df)))
    )
    expected = [("in", text) for text in ("200000", "5", "5")]
    expected += [
        ("languageIn", text) for text in ("0", "99999", "199999", "200000", "5")
    ]
    assert_rows_equal(report_df.select("component", "value"), expected)
    assert len(get_executed_plan(report_df)) < 50_000


def test_incremental_graph_shuffles_only_appended_rows_and_reads_without_shuffle(
    spark, graph, output, monkeypatch, written_plans, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(graph_store, "_MAX_PARTS", 3)
    store = GraphStore(spark, output)
    name = "https://graphs.example/it's"
    store.replace(name, graph(":a :p 1, 2 ."), growing=True)
    for values in ("2, 3", "2, 3", "1, 3, 4"):
        store.extend(name, graph(f":a :p {values} ."), day=7)
        settings({"spark.sql.shuffle.partitions": "11"})
    assert [len(get_shuffle_keys(plan)) for plan in written_plans[1:3]] == [1, 1]
    assert written_plans[-1].count("Bucketed: true") == 3
    assert "Exchange" not in get_executed_plan(store.read(name))
    assert_rows_equal(store.read(name), parse_triples(":a :p 1, 2, 3, 4 ."))
    assert store.notes(name) == {"day": 7}


def test_overlapping_parts_are_deduplicated_on_read(spark, graph, output):
    versions = VersionStore(spark, f"{output}/graph-g")
    store = GraphStore(spark, output)
    for _ in range(2):
        with versions.create(versions.current()) as version:
            version.write_table("triples", graph(":a :p 1 ."))
    assert_rows_equal(store.read("g"), parse_triples(":a :p 1 ."))
    store.extend("g", graph(":a :p 2 ."))
    assert_rows_equal(store.read("g"), parse_triples(":a :p 1, 2 ."))


def test_overlapping_selections_share_one_shuffle(graph, written_plans):
    texts = {"a": ":x :p 1, 1, 2 .", "b": ":x :p 2, 3 .", "c": ":x :p 4 ."}
    a_df, b_df, c_df = (
        graph(text).withColumn("file", F.lit(f)) for f, text in texts.items()
    )
    selections = [F.col("file").isin(*files) for files in ("a", "ab", "b", "z")]
    merged = merge_selections(a_df.union(b_df).union(c_df), selections)
    assert len(get_shuffle_keys("".join(written_plans))) == 1
    for (selected_df, n_rows), values in zip(
        merged, ("12", "123", "23", ""), strict=True
    ):
        assert_rows_equal(
            selected_df.select("p", "o"),
            [(expand_iri(":p"), value) for value in values],
        )
        assert n_rows == len(values) and "Exchange" not in get_executed_plan(
            selected_df
        )
