"""Paths, components, RDF lists and descriptions, using broadcast and join-based traversal."""

import random

import pytest
from pyspark.sql import functions as F

from tests.brute_force.rdf import shortest_path_lengths
from tests.building import expand_iri, parse_triples
from tests.comparing import assert_rows_equal
from triplemill.operators import components, hierarchy, paths
from triplemill.operators.descriptions import describe_resources
from triplemill.operators.hierarchy import audit_hierarchy
from triplemill.operators.lists import list_members, unroll_lists
from triplemill.scratch import materialize
from triplemill.sizing import create_small_df


@pytest.fixture(params=["broadcast", "joins"])
def strategy(request, monkeypatch):
    if request.param == "joins":
        monkeypatch.setattr(paths, "MAX_BROADCAST_EDGES", 0)


def make_pathological_edges():
    """Build a long chain, a cycle, a hub, a self-loop, duplicate edges and a random subgraph."""
    rng = random.Random(7)
    return [
        *((f"chain{i}", f"chain{i + 1}") for i in range(16)),
        *((f"ring{i}", f"ring{(i + 1) % 7}") for i in range(7)),
        *((f"leaf{i}", "hub") for i in range(30)),
        *((f"n{rng.randrange(25)}", f"n{rng.randrange(25)}") for _ in range(40)),
        *[("self", "self"), ("hub", "ring3"), ("hub", "ring3"), ("Hub", "x")],
    ]


def test_closure_finds_all_pairs_shortest_paths(spark, strategy):
    edges = make_pathological_edges()
    expected = [
        (a, b, n)
        for a in dict(edges)
        for b, n in shortest_path_lengths(edges, a, 1).items()
    ]
    assert_rows_equal(
        paths.closure(create_small_df(spark, edges, "a string, b string")), expected
    )


def test_reachable_paths_start_only_from_given_nodes(spark, strategy):
    edges = make_pathological_edges()
    starts = ["chain0", "leaf1", "leaf1", "self", "n3", "nowhere"]
    result = paths.find_reachable_paths(
        create_small_df(spark, zip(starts), "a string"),
        create_small_df(spark, edges, "a string, b string"),
    )
    assert_rows_equal(
        result,
        [
            (a, b, n)
            for a in set(starts)
            for b, n in shortest_path_lengths(edges, a, 0).items()
        ],
    )


def test_hub_traversal_avoids_cross_product_of_neighbours(spark, monkeypatch):
    def materialize_spy(df):
        materialized = materialize(df)
        row_counts.append(materialized.count())
        return materialized

    row_counts = []
    monkeypatch.setattr(paths, "MAX_BROADCAST_EDGES", 0)
    monkeypatch.setattr(paths, "materialize", materialize_spy)
    edges = [
        edge for n in range(100) for edge in ((f"in{n}", "hub"), ("hub", f"out{n}"))
    ]
    edges += [("out1", "beyond"), ("beyond", "in2")]
    result = paths.find_reachable_paths(
        create_small_df(spark, [("in1",)], "a string"),
        create_small_df(spark, edges, "a string, b string"),
    )
    assert_rows_equal(
        result,
        [
            ("in1", *reached)
            for reached in shortest_path_lengths(edges, "in1", 0).items()
        ],
    )
    assert max(row_counts) == len(edges)


def test_long_chain_with_unrelated_hub_takes_few_iterations_without_revisits(
    spark, monkeypatch
):
    def follow_spy(frontier, shortcuts):
        frontier_sizes.append(frontier.count())
        return original_follow(frontier, shortcuts)

    frontier_sizes = []
    original_follow = paths._follow
    monkeypatch.setattr(paths, "MAX_BROADCAST_EDGES", 0)
    monkeypatch.setattr(paths, "_follow", follow_spy)
    edges = [
        edge for n in range(200) for edge in ((f"in{n}", "hub"), ("hub", f"out{n}"))
    ]
    edges += [(str(n), str(n + 1)) for n in range(1000)]
    result = paths.find_reachable_paths(
        create_small_df(spark, [("0",)], "a string"),
        create_small_df(spark, edges, "a string, b string"),
    )
    assert_rows_equal(result, [("0", str(n), n) for n in range(1001)])
    assert len(frontier_sizes) <= 20 and sum(frontier_sizes) == 1001


@pytest.mark.parametrize("edges_per_batch", ["10000", "2"])
def test_component_id_is_minimum_node_id(spark, settings, edges_per_batch):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch})
    edges = make_pathological_edges()
    undirected_edges = edges + [(b, a) for a, b in edges]
    members = {
        a: shortest_path_lengths(undirected_edges, a, 0) for a in dict(undirected_edges)
    }
    result = components.connected_components(
        create_small_df(spark, edges, "a string, b string")
    )
    assert_rows_equal(
        result, [(a, min(group), len(group)) for a, group in members.items()]
    )


def test_empty_edge_list_has_no_paths_or_components(spark):
    edges = create_small_df(spark, [], "a string, b string")
    assert paths.closure(edges).isEmpty()
    assert components.connected_components(edges).isEmpty()


def test_unroll_lists_handles_cycles_branches_gaps_and_shared_tails(
    spark, graph, strategy
):
    data = graph("""
        _:cycle rdf:first 1; rdf:rest _:c2 . _:c2 rdf:first 1; rdf:rest _:c3 .
        _:c3 rdf:first 3; rdf:rest _:c2 .
        _:fork rdf:first "b", "a"; rdf:rest _:z, _:end . _:z rdf:first "wrong" .
        _:end rdf:first "last" .
        _:shared rdf:first "s"; rdf:rest _:end .
        _:gap rdf:first "g"; rdf:rest [ rdf:rest _:end ] .
        _:text rdf:first "t"; rdf:rest "_:end" .
        rdf:nil rdf:first "never" .
    """)
    expected = {
        "_:cycle": ["1", "1", "3"],
        "_:fork": ["a", "last"],
        "_:shared": ["s", "last"],
        "_:gap": ["g"],
        "_:text": ["t"],
        expand_iri("rdf:nil"): [],
    }
    members = unroll_lists(data, create_small_df(spark, zip(expected), "head string"))
    assert_rows_equal(
        members.select("head", "position", "item.text"),
        [
            (head, n, item)
            for head, items in expected.items()
            for n, item in enumerate(items, 1)
        ],
    )


def test_list_members_match_reference_for_randomly_linked_cells(spark, graph):
    rng = random.Random(1)
    successors = {
        n: n + 1 if rng.random() < 0.8 else rng.randrange(130) for n in range(120)
    }
    data = graph(
        " ".join(
            f"_:{n} rdf:first {n}; rdf:rest _:{successors[n]} ." for n in successors
        )
    )
    heads = range(0, 130, 7)
    result = list_members(
        data, create_small_df(spark, [(f"_:{n}",) for n in heads], "head string")
    )
    visited = (
        (head, cell)
        for head in heads
        for cell in shortest_path_lengths(successors.items(), head, 0)
    )
    expected = [
        (f"_:{head}", str(cell)) for head, cell in visited if cell in successors
    ]
    assert_rows_equal(result.select("head", "item.text"), expected)


def test_descriptions_follow_blank_nodes_only(graph):
    data = graph("""
        :r1 :p _:a, :other, "_:c" . :r2 :p _:b . :other :p _:c . _:c :p 0 .
        _:a :q _:b . _:b :q _:a .
    """)
    turtle_by_root_depth = {
        (":r1", 0): ':r1 :p _:a, :other, "_:c" .',
        (":r1", 1): "_:a :q _:b .",
        (":r1", 2): "_:b :q _:a .",
        (":r2", 0): ":r2 :p _:b .",
        (":r2", 1): "_:b :q _:a .",
        (":r2", 2): "_:a :q _:b .",
    }
    expected = [
        (expand_iri(root), *triple, depth)
        for (root, depth), text in turtle_by_root_depth.items()
        for triple in parse_triples(text)
    ]
    assert_rows_equal(
        describe_resources(data, F.col("s").startswith(expand_iri(":r"))), expected
    )


def test_hierarchy_audit_detects_cycles_and_rootless_classes(graph):
    data = graph("""
        :Root rdfs:subClassOf :Root . :A rdfs:subClassOf :Root, [], "text" .
        :X rdfs:subClassOf :Y . :Y rdfs:subClassOf :X . :Alone a owl:Class . [] a owl:Class .
    """)
    expected = [
        (":Root", 0, 0, 1, 0, True),
        (":A", 1, 1, 0, 1, False),
        (":X", 1, 1, 1, None, True),
        (":Y", 1, 1, 1, None, True),
        (":Alone", 0, 0, 0, 0, False),
    ]
    assert_rows_equal(
        audit_hierarchy(data), [(expand_iri(name), *rest) for name, *rest in expected]
    )


def to_subclass_turtle(edges):
    return " ".join(f":{child} rdfs:subClassOf :{parent} ." for child, parent in edges)


def test_hierarchy_audit_matches_brute_force_search(graph):
    rng = random.Random(3)
    edges = [
        *make_pathological_edges(),
        ("fork", "chain4"),
        ("fork", "chain9"),
        ("chain2", "chain2"),
    ]
    names = sorted({name for edge in edges for name in edge})
    for i in range(120):
        edges.append((f"twig{i}", rng.choice(names)))
        names.append(f"twig{i}")

    parents = {name: {b for a, b in edges if a == name != b} for name in names}
    distances = {name: shortest_path_lengths(edges, name, 0) for name in names}
    expected = [
        (
            expand_iri(f":{name}"),
            len(parents[name]),
            len(distances[name]) - 1,
            sum(name in ancestors for ancestors in distances.values()) - 1,
            min(
                (n for node, n in distances[name].items() if not parents[node]),
                default=None,
            ),
            name in shortest_path_lengths(edges, name, 1),
        )
        for name in names
    ]
    assert_rows_equal(audit_hierarchy(graph(to_subclass_turtle(edges))), expected)


def test_hierarchy_audit_computes_no_closure_pairs_for_chain(graph, monkeypatch):
    closures = []

    def closure_spy(edges):
        closures.append(paths.closure(edges))
        return closures[-1]

    monkeypatch.setattr(hierarchy, "closure", closure_spy)
    chain = graph(to_subclass_turtle((f"c{i + 1}", f"c{i}") for i in range(500)))
    expected = [
        (expand_iri(f":c{i}"), min(i, 1), i, 500 - i, i, False) for i in range(501)
    ]
    assert_rows_equal(audit_hierarchy(chain), expected)
    assert [pairs.count() for pairs in closures] == [0]


def test_hierarchy_audit_is_empty_for_graph_without_classes(graph):
    assert_rows_equal(audit_hierarchy(graph(":a :p :b .")), [])


def test_reachable_nodes_are_deduplicated_across_start_nodes(spark, strategy):
    edges = make_pathological_edges()
    starts = ["chain11", "chain12", "leaf1", "leaf1", "self", "nowhere"]
    result = paths.find_reachable_nodes(
        create_small_df(spark, zip(starts), "a string"),
        create_small_df(spark, edges, "a string, b string"),
    )
    assert_rows_equal(
        result,
        {
            (node,)
            for start in starts
            for node in shortest_path_lengths(edges, start, 0)
        },
    )


def test_small_graph_traversal_caps_buckets_at_core_count(spark, monkeypatch, settings):
    def tables_for_spy(session, n_buckets):
        bucket_counts.append(n_buckets)
        return tables_for(session, n_buckets)

    bucket_counts = []
    tables_for = paths._tables_for
    cores = spark.sparkContext.defaultParallelism
    settings({"spark.sql.shuffle.partitions": str(10 * cores)})
    monkeypatch.setattr(paths, "MAX_BROADCAST_EDGES", 0)
    monkeypatch.setattr(paths, "_tables_for", tables_for_spy)
    edges = spark.range(3000 * cores).selectExpr("'a' || id", "'b' || id")
    result = paths.find_reachable_paths(
        create_small_df(spark, [("a7",)], "a string"), edges, with_self=False
    )
    assert_rows_equal(result, [("a7", "b7", 1)])
    assert bucket_counts == [cores]
