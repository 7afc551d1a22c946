"""End-to-end tests that run jobs through the CLI."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.building import (
    PREFIX_HEADER,
    expand_iri,
    product_rows,
    parse_triples,
    write_tree,
)
from tests.comparing import assert_rows_equal, collect_rows
from triplemill.cli import main
from triplemill.configuration import read_mapping
from triplemill.operators import rules
from triplemill.sources.graph_store import GraphStore

RELEASE = {
    "ontology/classes.ttl": ':A a owl:Class; schema:name "a"@en; rdfs:subClassOf :B .',
    "ontology/properties.ttl": ":p owl:inverseOf :q .",
    "data/one.ttl": ":x a :A; :p _:n .",
    "data/two.ttl": ":x :p _:n .",
    "data/archive/old.ttl": ":old a :A .",
    "shapes/shapes.ttl": ":S sh:targetClass :B; sh:property [ sh:path :p; sh:minCount 1 ] .",
}

# Synthetic statement with an intentional syntax error.
INVALID_TURTLE = ":x :p ."


@pytest.fixture
def run(spark, output, capsys):
    """Provide a helper that runs a CLI command and returns its exit status and printed metrics."""

    def run_command(*args):
        status = main([*map(str, args), "--output", output])
        return status, json.loads(capsys.readouterr().out or "{}")

    return run_command


def write_turtle_tree(root, files):
    return write_tree(
        root, {name: PREFIX_HEADER + text for name, text in files.items()}
    )


def read_turtle_tree(folder):
    return "".join(path.read_text() for path in sorted(Path(folder).rglob("*.ttl")))


def mark_everything(graph):
    return graph.withColumn("p", F.lit(expand_iri(":marked")))


def test_release_builds_three_distinct_graphs_and_validates(run, tmp_path):
    status, metrics = run("release", write_turtle_tree(tmp_path / "rdf", RELEASE))
    counts = {"syntax": 0, "ontology": 4, "graph": 14, "shapes": 4, "validate": 0}
    assert (status, metrics["stages"]) == (
        0,
        {stage: ["ok", n] for stage, n in counts.items()},
    )
    ontology_ttl = read_turtle_tree(f"{metrics['folder']}/ontology")
    graph_ttl = read_turtle_tree(f"{metrics['folder']}/graph")
    assert "rdfs:label" in ontology_ttl and "schema:name" not in ontology_ttl
    assert "schema:name" in graph_ttl and "rdfs:label" not in graph_ttl


def test_release_aborts_on_syntax_error_in_any_file(run, tmp_path):
    status, metrics = run(
        "release",
        write_turtle_tree(tmp_path / "rdf", RELEASE | {"x/y/z.ttl": INVALID_TURTLE}),
    )
    assert status == 1
    assert list(metrics["stages"].values()) == [["failed", 1]] + [["skipped", None]] * 4
    assert read_turtle_tree(metrics["folder"]) == ""


def test_candidate_release_fails_on_new_violations_or_its_own_invalid_files(
    run, tmp_path
):
    def compare_releases(name, old, new):
        trees = (
            write_turtle_tree(tmp_path / name / subdir, RELEASE | files)
            for subdir, files in (("a", old), ("b", new))
        )
        status, metrics = run("compare-releases", *trees)
        return status, metrics["n_worse"], metrics["n_better"]

    invalid_files = {
        "data/y.ttl": ":y a :A . _:one a :A .",
        "data/broken.ttl": INVALID_TURTLE,
    }
    assert compare_releases("cured", invalid_files, {"data/_y.ttl": "[] a :B ."}) == (
        0,
        0,
        1,
    )
    assert compare_releases("worse", {}, {"data/.y.ttl": ":y a :A ."}) == (1, 1, 0)
    assert compare_releases("broken", {}, {"shapes/new.ttl": INVALID_TURTLE}) == (
        1,
        0,
        0,
    )


def test_drafted_shapes_accept_source_data_and_reject_nonconforming_data(run, tmp_path):
    data = ':a a :A; :n 1, "x"^^xsd:integer; :name "a"@de, "a"@en; :to :b . :b a :A; :name "b"@de .'
    nonconforming = ':c a :A; :to "text" . :d a :A; :name "a"@de, "b"@de, "c" .'
    root = write_turtle_tree(
        tmp_path / "in", {"data.ttl": data, "departing.ttl": nonconforming}
    )
    shapes_path = f"{run('draft-shapes', f'{root}/data.ttl')[1]['folder']}/turtle"
    for name, n_results in (("data", 0), ("departing", 5)):
        _, metrics = run(
            "validate", f"{root}/{name}.ttl", "--shapes", shapes_path, "--shared-labels"
        )
        assert metrics["n_results"] == n_results


def test_reason_accepts_files_globs_and_custom_rules(run, tmp_path):
    files = {"a.ttl": ":x :p 1 .", "d/b.ttl": ":y :p 2 .", "c.ttl": INVALID_TURTLE}
    root = write_turtle_tree(tmp_path / "rdf", files)
    rule = f"{__name__}:mark_everything"
    status, metrics = run("reason", f"{root}/a.ttl", f"{root}/d/*.ttl", "--rules", rule)
    assert (status, metrics["steps"][0]["added"]) == (0, 2)
    expected = ":x :p 1; :marked 1 . :y :p 2; :marked 2 ."
    assert_rows_equal(
        parse_triples(read_turtle_tree(metrics["folder"])), parse_triples(expected)
    )


def test_reason_fails_on_invalid_input_without_writing_output(run, tmp_path, output):
    assert run(
        "reason", write_turtle_tree(tmp_path / "rdf", {"a.ttl": INVALID_TURTLE})
    ) == (1, {})
    assert run("reason", tmp_path / "nowhere") == (1, {})
    assert not Path(output).exists()


def test_failed_audits_return_nonzero_exit_status(run, tmp_path):
    files = {
        "products_1.csv": "",
        "codes_1.csv": "a;b",
        "deep/a.ttl": PREFIX_HEADER + INVALID_TURTLE,
    }
    folder = write_tree(tmp_path / "in", files)
    assert [run(name, folder)[0] for name in ("audit-landing", "audit-widths")] == [
        1,
        1,
    ]
    assert [
        run("check-syntax", folder, *flag)[0] for flag in ([], ["--no-recursive"])
    ] == [1, 0]

    root = write_turtle_tree(tmp_path / "rdf", RELEASE)
    status, metrics = run("validate", root, "--shapes", f"{root}/shapes")
    assert (status, metrics["n_results"]) == (1, 1)


def test_clean_map_replace_pipeline_uses_custom_namespaces(spark, run, tmp_path):
    folder = write_tree(
        tmp_path / "in",
        {
            "export.csv": "KEY;NAME;TYPE\n007; Ä ;R\n8;NULL;R\n",
            "renames.json": '{"KEY": "product_id", "NAME": "product_name", "TYPE": "product_type"}',
            "recodes.json": '{"product_type": {"R": "Regular"}}',
            "prefixes.json": '{"base": "n:base/", "product": "n:item/", "schema": "n:schema/"}',
        },
    )
    rule_args = (
        "--renames",
        f"{folder}/renames.json",
        "--recodes",
        f"{folder}/recodes.json",
    )
    _, cleaned = run("clean", folder, "--pattern", "*.csv", *rule_args)
    _, mapped = run(
        "map", f"{cleaned['folder']}/cleaned", "--prefixes", f"{folder}/prefixes.json"
    )
    assert (
        run("replace", f"{mapped['folder']}/turtle", "--store", tmp_path / "store")[0]
        == 0
    )
    assert_rows_equal(
        GraphStore(spark, str(tmp_path / "store"))
        .read("register")
        .select("s", "p", "o"),
        [
            ("n:item/007", expand_iri("rdf:type"), "n:base/Regular"),
            ("n:item/007", "n:schema/name", "Ä"),
        ],
    )


def test_violations_block_publish_in_strict_mode(spark, run, tmp_path):
    root = write_turtle_tree(tmp_path / "rdf", RELEASE)
    store_path = tmp_path / "store"
    export = {"products_1.csv": "product_id;product_name;product_type\n1;One;A\n"}
    args = (
        "--ontology",
        f"{root}/ontology",
        "--shapes",
        f"{root}/shapes",
        "--store",
        store_path,
    )
    graph_store = GraphStore(spark, str(store_path))

    assert run("publish", write_tree(tmp_path / "valid", export), *args)[0] == 1
    landing = write_tree(tmp_path / "landing", export | {"products_2.csv": ""})
    assert run("publish", landing, *args)[0] == 1
    assert graph_store.names() == []

    status, metrics = run("publish", landing, *args, "--report-only")
    assert (status, metrics["validate_graph"]["n_results"]) == (0, 1)
    assert set(parse_triples("product:1 a :A, :B .")) <= set(
        collect_rows(graph_store.read("register"))
    )


def test_rule_failure_blocks_publish_even_in_report_only_mode(
    spark, run, tmp_path, monkeypatch
):
    monkeypatch.setattr(rules, "subclass_rule", lambda graph: 1 / 0)
    root = write_turtle_tree(tmp_path / "rdf", RELEASE)
    store_path = str(tmp_path / "store")
    args = "--ontology", f"{root}/ontology", "--shapes", f"{root}/shapes"
    landing = write_tree(tmp_path / "landing", {})
    assert (
        run("publish", landing, *args, "--store", store_path, "--report-only")[0] == 1
    )
    assert GraphStore(spark, store_path).names() == []


def test_replace_loads_explicit_file_of_any_suffix_and_aborts_without_input(
    spark, run, tmp_path
):
    root = write_turtle_tree(tmp_path / "in", {"b.turtle": ":y :p 2 ."})
    store_path = str(tmp_path / "store")
    assert run("replace", f"{root}/b.turtle", "--store", store_path)[0] == 0
    for unmatched_path in (root, f"{root}/*.ttl", f"{root}/absent.ttl"):
        assert run("replace", unmatched_path, "--store", store_path)[0] == 1
    assert_rows_equal(
        GraphStore(spark, store_path).read("register"), parse_triples(":y :p 2 .")
    )


def test_remaining_commands_dispatch_to_their_jobs(run, tmp_path, small_tables):
    triple_prefix = f"<{expand_iri('kb:1')}> <{expand_iri('kbp:')}"
    dump_lines = [
        f"{triple_prefix}instanceOf> <{expand_iri('kb:PrecautionaryStatement')}> .",
        f'{triple_prefix}shortName> "P301+P310"@mul .',
        f'{triple_prefix}officialName> "text"@en .',
    ]
    files = {
        "dump/a.nt": "\n".join(dump_lines),
        "register.xml": '<Register><Product id="1"/><Parallelimport id="2"/></Register>',
        "rows.csv": "product_id,w_number\n1,W\n",
        "fields.csv": "field_name,target_class,target_property\nw_number,:A,:p\n",
    }
    folder = write_tree(tmp_path / "in", files)
    root = write_turtle_tree(tmp_path / "rdf", RELEASE)
    row_counts = {"products": 2, "ingredients": 0, "indications": 0, "product_codes": 0}
    code_args = ("--codes", f"{small_tables}/code_entries.parquet")
    cases = {
        ("flatten-register", folder, *code_args): {"n_rows": row_counts},
        ("convert-register", folder, *code_args): {"n_malformed_records": 0},
        ("load-turtle", root): {"n_triples": 12},
        ("load-ntriples", f"{folder}/dump"): {"n_triples": 3},
        ("extract", f"{folder}/dump", "--split-combined"): {"n_triples": 5},
        ("map-fields", f"{folder}/rows.csv", "--fields", f"{folder}/fields.csv"): {
            "n_rules": 1
        },
        ("catalog", f"{root}/ontology", "--no-anonymous"): {"n_classes": 1},
        ("diff", f"{root}/data/one.ttl", f"{root}/data/two.ttl"): {
            "added": 0,
            "removed": 1,
        },
    }
    for command, expected in cases.items():
        status, metrics = run(*command)
        assert (status, {name: metrics[name] for name in expected}) == (
            0,
            expected,
        ), command


def test_dump_extract_module_diff_edits_and_publish_conforming_commands(
    spark, run, tmp_path
):
    root = write_turtle_tree(tmp_path / "rdf", RELEASE)
    store_path = tmp_path / "store"
    data_path = f"{root}/data"
    ontology_args = ("--ontology", f"{root}/ontology")
    dump_path = f"{run('dump', data_path, '--bzip2')[1]['folder']}/ntriples"
    assert run("load-ntriples", dump_path)[1]["n_triples"] == 4
    assert (
        run("extract-module", data_path, "--model", root, *ontology_args)[1][
            "n_module_triples"
        ]
        == 3
    )
    assert (
        run("diff", f"{data_path}/one.ttl", f"{data_path}/two.ttl", "--edits")[1][
            "n_edits"
        ]
        == 1
    )
    run(
        "publish-conforming",
        data_path,
        *ontology_args,
        "--shapes",
        f"{root}/shapes",
        "--store",
        store_path,
    )
    assert_rows_equal(
        GraphStore(spark, str(store_path)).read("register").select("s"),
        [(expand_iri(":x"),)] * 3,
    )


def test_refresh_processes_new_files_incrementally(spark, run, tmp_path):
    input_path = str(tmp_path / "arrivals")
    for day, keys in ((3, "ab"), (4, "c")):
        rows = [{"day": day, "product_id": key, "product_name": key} for key in keys]
        product_rows(spark, rows).write.mode("append").parquet(input_path)
        _, metrics = run("refresh", input_path, "--store", tmp_path / "store")
        assert (metrics["export_date"], metrics["n_triples"]) == (
            f"2026-03-0{day}",
            len(keys),
        )


def test_builtin_query_runs_by_name(run, small_tables):
    status, metrics = run("query", "graph_count", small_tables)
    assert (status, metrics["n_rows"]) == (0, 1)


def test_read_mapping_does_not_coerce_yaml_scalars(spark, tmp_path):
    pytest.importorskip("yaml")
    folder = write_tree(
        tmp_path, {"a.yaml": "flag:\n  Y: true\n  NO: 007\n  X:\n  null: 'null'\n"}
    )
    expected = {"flag": {"Y": "true", "NO": "007", "X": None, "null": "null"}}
    assert read_mapping(spark, f"{folder}/a.yaml") == expected
