"""Tests for reading, writing, formatting and diffing directories of Turtle files."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.building import PREFIX_HEADER, expand_iri, write_tree
from tests.comparing import assert_rows_equal, collect_rows
from triplemill.functions.terms import TRIPLE_SCHEMA
from triplemill.operators import canonical
from triplemill.operators.canonical import canonical_diff, mask_blank_nodes
from triplemill.plans import turtle
from triplemill.plans.runs import JobFailed
from triplemill.sizing import create_small_df
from triplemill.sources.files import FileSet
from triplemill.sources.turtle_decoder import Decoder
from triplemill.sources.turtle_reader import read_turtle
from triplemill.sources.turtle_writer import write_turtle
from triplemill.sources.versions import VersionStore
from triplemill.vocabulary import RDF, REGISTER, XSD

# The malformed files here are synthetic test data.
MIXED_TREE = {
    "top.ttl": PREFIX_HEADER + ":a :p _:n . _:n :q 1 . :a :p :b .",
    "sub dir/x=1/100%+ü.ttl": PREFIX_HEADER + ":a :p _:n . _:n :q 1 . :a :p :b .",
    "sub dir/empty.ttl": "",
    "sub dir/broken.ttl": PREFIX_HEADER + ":early :p 1 .\n:a :p .",
    "sub dir/latin1.ttl": b'<n:a> <n:p> "\xfc" .',
    "marked.ttl": "\N{ZERO WIDTH NO-BREAK SPACE}# nothing but a comment",
    "other.TTL": "not Turtle",
    "other.ttl.bak": "not Turtle",
}


def test_syntax_audit_lists_all_files_and_continues_after_errors(
    spark, tmp_path, output
):
    job_result = turtle.audit_syntax(
        spark, write_tree(tmp_path / "in", MIXED_TREE), output
    )
    invalid = {"sub dir/broken.ttl", "sub dir/latin1.ttl"}
    assert not job_result.ok
    assert_rows_equal(
        job_result.result.selectExpr("file_path", "ok", "error IS NULL", "all_ok"),
        [
            (n, n not in invalid, n not in invalid, False)
            for n in MIXED_TREE
            if n.endswith(".ttl")
        ],
    )


def test_syntax_audit_supports_non_recursive_scan_and_empty_input(
    spark, tmp_path, output
):
    input_dir = write_tree(tmp_path / "in", MIXED_TREE)
    top_level_df = turtle.audit_syntax(
        spark, input_dir, output, recursive=False
    ).check()
    assert_rows_equal(top_level_df.select("file_path"), [("top.ttl",), ("marked.ttl",)])
    assert (
        turtle.audit_syntax(spark, write_tree(tmp_path / "none", {}), output)
        .check()
        .isEmpty()
    )


def test_blank_node_labels_are_file_scoped_and_independent_of_root_path(
    spark, tmp_path, output
):
    first = turtle.ingest_turtle(
        spark, write_tree(tmp_path / "here", MIXED_TREE), output
    )
    second = turtle.ingest_turtle(
        spark, write_tree(tmp_path / "there", MIXED_TREE), output
    )
    assert (first.figures["n_triples"], first.figures["n_invalid_files"]) == (5, 2)
    assert_rows_equal(second.result, collect_rows(first.result))


def test_strict_ingest_fails_without_committing_a_run(spark, tmp_path, output):
    with pytest.raises(JobFailed):
        turtle.ingest_turtle(
            spark, write_tree(tmp_path / "in", MIXED_TREE), output, strict=True
        )
    assert VersionStore(spark, output).latest() is None


def make_hard_to_split_turtle(seed, n_statements):
    """Generate Turtle with dots, quotes and directives embedded in strings, comments and names."""
    rng = random.Random(seed)
    objects = [
        '"""one .\n@prefix x: <n:wrong> .\n\'\'\' two "" .\n"""',
        "'''\n\"\"\" . \\'''\n\n\n\n\n\n\n . '''",
        "\"a . # ''' b\"",
        '<http://e/a#b.> # it\'s . """\n',
        "[ x:q 1.5 ;\n x:r ( 1\n 2 ) ]",
        r"x:a\.b\#c\'",
        "<relative>",
        "_:shared",
        '"\N{HERB}"@de',
    ]
    lines = ["@prefix x: <n:0/> ."]
    for index in range(n_statements):
        lines.append(
            f"x:s{index} x:p {rng.choice(objects)} ,\r\n  {rng.choice(objects)} ."
        )
        directives = [f"PREFIX x: <n:{index}/>"], [f"@base <http://b/{index}/> ."]
        lines += rng.choice([[], [], *directives])
    return "\n".join(lines)


def test_splitting_large_files_preserves_triples_and_errors(spark, tmp_path, cut_files):
    malformed = (
        make_hard_to_split_turtle(2, 40)
        + "\nx:a x:b 'open .\n"
        + make_hard_to_split_turtle(3, 40)
        + " x:late"
    )
    files = {
        "large.ttl": make_hard_to_split_turtle(1, 120),
        "broken.ttl": malformed,
        "small.ttl": "<n:a> a <n:b> .",
    }
    input_dir = write_tree(tmp_path / "in", files)
    unsplit = read_turtle(FileSet(spark, input_dir))

    cut_files(30)
    split = read_turtle(FileSet(spark, input_dir))

    assert split.decoded.select("offset").distinct().count() > 100
    assert unsplit.statements.count() > 240
    assert_rows_equal(split.in_order(), collect_rows(unsplit.in_order()))
    assert [row[0] for row in collect_rows(unsplit.errors)] == ["broken.ttl"]
    assert_rows_equal(split.errors, collect_rows(unsplit.errors))


def make_edge_case_graph():
    texts = ["", ' "q" \\n ', "a\r\nb\tc\x00", '"""', "a ;"]
    texts += ["\N{HERB}\N{LINE SEPARATOR}", "x" * 9000]
    objects = [
        *((text, "literal", XSD.string, "") for text in texts),
        ("+07.5", "literal", XSD.decimal, ""),
        ("no number", "literal", XSD.integer, ""),
        ("x", "literal", "http://own.example/type", ""),
        ("x", "literal", RDF.langString, "de-ch"),
        ("http://own.example/a b>\\\n\N{HERB}", "iri", "", ""),
        *(
            (expand_iri(name), "iri", "", "")
            for name in (":", ":a.", "ghs:H1+H2", ":-", "rdf:type")
        ),
        *(
            (label, "bnode", "", "")
            for label in ("_:a.b-1", "_:in/a folder.", "_:hex--41")
        ),
    ]
    subjects = [
        "_:in/a folder.",
        expand_iri(":a"),
        expand_iri(":\N{HERB}"),
        expand_iri(":\N{FULLWIDTH TILDE}"),
    ]
    graph = {
        (s, p, *o)
        for s in subjects
        for p in (expand_iri("schema:name"), RDF.type)
        for o in objects
    }
    return graph | {
        (expand_iri(":hub"), expand_iri(":p"), expand_iri(f":o{n}"), "iri", "", "")
        for n in range(400)
    }


def test_sorted_write_is_lossless_and_splits_skewed_subject(spark, tmp_path, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    graph = make_edge_case_graph()
    output_dir = tmp_path / "turtle"
    triples_df = create_small_df(spark, graph, TRIPLE_SCHEMA)
    write_turtle(triples_df, str(output_dir), REGISTER.prefixes, n_files=5)

    texts = [path.read_bytes().decode() for path in sorted(output_dir.glob("*.ttl"))]
    assert len(texts) == 5 and sum(":hub :p" in text for text in texts) >= 3
    assert sum(len(Decoder().read(text).triples) for text in texts) == len(graph)
    sorted_triples = sorted(
        graph, key=lambda triple: (triple[0], triple[1] != RDF.type, triple[1:])
    )
    assert_rows_equal(
        read_turtle(FileSet(spark, str(output_dir)), shared_labels=True).in_order(),
        [
            (*triple, position)
            for position, triple in enumerate(sorted_triples, start=1)
        ],
    )


def test_writer_groups_by_subject_and_predicate(graph, tmp_path):
    data_df = graph(':b :p "x"@de . :a :p 2, +01; a :C .')
    write_turtle(
        data_df,
        str(tmp_path / "out"),
        {"": REGISTER.base.iri, "xsd": XSD.iri},
        n_files=1,
    )
    assert (tmp_path / "out" / "part-0000000.ttl").read_text() == (
        f"@prefix : <{REGISTER.base.iri}> .\n"
        f"@prefix xsd: <{XSD.iri}> .\n"
        "\n"
        ":a a :C ;\n"
        '    :p "+01"^^xsd:integer ,\n'
        "        2 .\n"
        "\n"
        ':b :p "x"@de .\n'
    )


def test_empty_graph_round_trips(graph, output):
    assert (
        turtle.read_export(turtle.export_turtle(graph(""), output).run)
        .in_order()
        .isEmpty()
    )


@pytest.fixture
def formatted(spark, output):
    """Provide a function that formats a directory and returns the output path and file contents."""

    def format_directory(input_dir):
        root = Path(
            turtle.format_folder(spark, input_dir, output).run.path("formatted")
        )
        return str(root), {
            str(p.relative_to(root)): p.read_text() for p in root.rglob("*.ttl")
        }

    return format_directory


def test_formatting_is_canonical_and_idempotent(graph, tmp_path, formatted, settings):
    original = """
        :a :p [ :q [ :v 1 ] ], [ :q [ :v 2 ] ], [], []; :list (1 1 1 1 1 1 1) .
        _:r1 :next _:r2; :tag _:shared . _:r2 :next _:r1 . :b :tag _:shared . [ :v 1 ] . [ :v 1 ] .
    """
    isomorphic = """
        _:z :v 2 . :a :list (1 1 1 1 1 1 1); :p _:k, _:y, [], [ :q [ :v 1 ] ] . _:y :q _:z, _:z .
        _:t1 :v 1 . _:t2 :v 1 . :b :tag _:r1 . _:a :next [ :next _:a; :tag _:r1 ] .
    """
    files = {
        "one.ttl": original,
        "deep/same.ttl": isomorphic,
        "empty.ttl": "",
        "broken.ttl": ":a .",
    }
    root, texts = formatted(
        write_tree(tmp_path / "in", {n: PREFIX_HEADER + t for n, t in files.items()})
    )

    assert set(texts) == set(files) - {"broken.ttl"}
    assert texts["one.ttl"] == texts["deep/same.ttl"]
    assert canonical_diff(graph(original), graph(texts["one.ttl"])).isEmpty()
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert formatted(root)[1] == texts


def test_formatting_inlines_blank_nodes_and_short_lists(tmp_path, formatted):
    text = ':a :p _:x, [ :in ("b" 1.5) ] . _:x :q [ :v true ]; a :C .'
    _, texts = formatted(write_tree(tmp_path / "in", {"a.ttl": PREFIX_HEADER + text}))
    assert texts["a.ttl"].partition("\n\n")[2] == (
        ":a :p [\n"
        '        :in ( "b" 1.5 )\n'
        "    ] ;\n"
        "    :p [\n"
        "        a :C ;\n"
        "        :q [\n"
        "            :v true\n"
        "        ]\n"
        "    ] .\n"
    )


def test_formatting_handles_deep_nesting_and_long_or_irregular_lists(
    graph, tmp_path, formatted
):
    files = {
        "long.ttl": f":a :p ({' 1' * 200} ) .",
        "deep.ttl": f":a {':p [ ' * 12}:v {'9' * 30_000}{' ]' * 12} .",
        "odd.ttl": """
            :a :p (() (1 [ :v 2 ]) []), _:broken, _:tail, [ rdf:first 0; rdf:rest _:tail ] .
            _:broken rdf:first 1; rdf:rest (2); :v 3 . _:tail rdf:first 4; rdf:rest () .
            _:own rdf:first [ :in _:own ]; rdf:rest ([ :v 5 ]) .
        """,
    }
    _, texts = formatted(
        write_tree(tmp_path / "in", {n: PREFIX_HEADER + t for n, t in files.items()})
    )
    bodies = {name: text.partition("\n\n")[2] for name, text in texts.items()}
    for name in ("long.ttl", "deep.ttl"):
        assert bodies[name].split() == files[name].split()
    assert max(map(len, bodies["long.ttl"].splitlines())) <= 100
    assert canonical_diff(graph(files["odd.ttl"]), graph(bodies["odd.ttl"])).isEmpty()


def test_masking_counts_triples_that_differ_only_in_blank_nodes(graph):
    masked_df = mask_blank_nodes(graph(':a :p [], [], "_:text" .'), F.lit("_:"))
    assert_rows_equal(masked_df.select("o", "n"), [("_:", 2), ("_:text", 1)])


def test_diff_ignores_blank_node_relabeling(graph):
    before_df = graph(
        ":a :p [ :v 1 ], [ :v 1 ], (1 1 2) . _:x :next _:y . _:y :next _:x; :v 3 ."
    )
    after_df = graph(
        "_:y :next _:x . _:x :next _:y; :v 3 . :a :p (1 1 2), _:k, [ :v 1 ] . _:k :v 1 ."
    )
    assert canonical_diff(before_df, after_df).isEmpty()


def test_diff_reports_only_changed_triples(graph):
    unchanged = ":kept :p [ :q [ :v 1 ] ] . "
    before_df = graph(unchanged + ":a :name 1 . :b :p [ :w 5 ], [ :w 5 ], [ :w 5 ] .")
    after_df = graph(unchanged + ":a :name 2 . :b :p [ :w 5 ] .")
    diff_df = canonical_diff(before_df, after_df).select("change", "p", "n")
    expected = [("removed", ":name", 1), ("added", ":name", 1), ("removed", ":p", 2)]
    assert_rows_equal(
        diff_df,
        [(c, expand_iri(p), n) for c, p, n in [*expected, ("removed", ":w", 2)]],
    )


def test_diff_detects_swapped_leaves_in_deeply_nested_structures(graph):
    template = (
        ":a :p [ :q [ :q [ :q [ :v {} ] ] ] ] . :b :p [ :q [ :q [ :q [ :v {} ] ] ] ] ."
    )
    assert not canonical_diff(
        graph(template.format(1, 2)), graph(template.format(2, 1))
    ).isEmpty()


def test_diff_reports_blank_node_value_edit_as_two_rows(graph):
    template = ":a :p [ :k 1; :share [ :v {}; :unit :g; :w 3; :x 4 ] ], [ :k 2; :share [ :v 7 ] ] ."
    diff_df = canonical_diff(graph(template.format(5)), graph(template.format(6)))
    assert_rows_equal(diff_df.select("change", "o"), [("removed", "5"), ("added", "6")])
    assert diff_df.select("s").distinct().count() == 1


def test_diff_converges_quickly_for_one_edit_in_long_list_of_duplicates(
    graph, monkeypatch
):
    calls, original_split = [], canonical._split
    monkeypatch.setattr(
        canonical, "_split", lambda *dfs: calls.append(1) or original_split(*dfs)
    )
    before_df, after_df = (
        graph(f":a :p ({' 1' * 120} {item} {' 1' * 79}) .") for item in (1, 2)
    )
    diff_df = canonical_diff(before_df, after_df)
    assert_rows_equal(diff_df.select("change", "o"), [("removed", "1"), ("added", "2")])
    assert len(calls) <= 10


def make_blank_node_cycles(*sizes):
    edges = (
        (cycle, n, (n + 1) % size)
        for cycle, size in enumerate(sizes)
        for n in range(size)
    )
    return "".join(
        f"_:r{cycle}n{src} :next _:r{cycle}n{dst} . " for cycle, src, dst in edges
    )


def test_diff_distinguishes_one_cycle_from_two_half_length_cycles(graph):
    diff_df = canonical_diff(
        graph(make_blank_node_cycles(6, 4)), graph(make_blank_node_cycles(4, 3, 3))
    )
    assert_rows_equal(diff_df.select("change", "n"), [("removed", 6), ("added", 6)])


def test_diff_flags_edges_as_uncertain_when_refinement_is_inconclusive(graph):
    def make_cycle_with_chords(step):
        edges = (f"_:r0n{n} :see _:r0n{(n + step) % 7} . " for n in range(7))
        return graph(make_blank_node_cycles(7) + "".join(edges))

    diff_df = canonical_diff(
        make_cycle_with_chords(2), make_cycle_with_chords(3)
    ).select("change", "p", "n")
    assert_rows_equal(
        diff_df,
        [("uncertain", expand_iri(":next"), 7), ("uncertain", expand_iri(":see"), 7)],
    )
