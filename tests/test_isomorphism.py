"""Tests for exact comparison of blank node graphs, checked against brute-force isomorphism."""

import random
from itertools import combinations, permutations, product

import pytest

from tests.brute_force import isomorphism as plain
from tests.building import expand_iri, parse_triples
from tests.comparing import assert_rows_equal
from triplemill.operators import isomorphism
from triplemill.operators.canonical_form import structure_digest


def compute_digest(edges, seed=0):
    labels = [f"n{node_id}" for node_id in range(max(map(max, edges)) + 1)]
    random.Random(seed).shuffle(labels)
    return structure_digest(sorted((labels[a], "link", labels[b]) for a, b in edges))


def test_digest_distinguishes_all_non_isomorphic_five_node_graphs():
    pairs = list(combinations(range(5), 2))
    digests = set()
    for seed, mask in enumerate(product([False, True], repeat=len(pairs))):
        edges = [
            edge
            for pair, is_edge in zip(pairs, mask)
            if is_edge
            for edge in permutations(pair)
        ]
        digests.add(compute_digest([*edges, *((n, n) for n in range(5))], seed))
    assert len(digests) == 34


def test_digest_distinguishes_strongly_regular_graphs():
    def build_torus_edges(offsets):
        cells = product(range(4), range(4), offsets)
        return [
            (4 * x + y, (x + dx) % 4 * 4 + (y + dy) % 4) for x, y, (dx, dy) in cells
        ]

    rook = build_torus_edges([(0, 1), (0, 2), (0, 3), (1, 0), (2, 0), (3, 0)])
    shrikhande = build_torus_edges([(0, 1), (0, 3), (1, 0), (3, 0), (1, 1), (3, 3)])
    assert (
        compute_digest(rook, 1)
        == compute_digest(rook, 2)
        != compute_digest(shrikhande, 3)
        == compute_digest(shrikhande)
    )


@pytest.mark.parametrize(
    "edges",
    [
        list(permutations(range(30), 2)),
        [(n, (n + 1) % 150) for n in range(150)],
        [
            (a, b)
            for n in range(1, 120, 3)
            for a, b in permutations((0, n, n + 1, n + 2), 2)
        ],
    ],
    ids=["clique", "ring", "equal siblings"],
)
def test_digest_handles_symmetric_graphs_without_exhaustive_search(edges):
    assert (
        compute_digest(edges, 1)
        == compute_digest(edges, 2)
        != compute_digest(edges[1:])
    )


def ring(label, size, chord_offset):
    offsets = ((":next", 1), (":see", chord_offset))
    edges = (
        f"_:{label}{n} {p} _:{label}{(n + offset) % size} ."
        for n in range(size)
        for p, offset in offsets
    )
    return " ".join(edges) + "".join(
        f" _:{label} :has _:{label}{n} ." for n in range(size)
    )


@pytest.mark.parametrize("max_small_piece", [2_000, 12])
def test_diff_matches_isomorphic_components_one_to_one(
    graph, monkeypatch, max_small_piece
):
    monkeypatch.setattr(isomorphism, "MAX_SMALL_PIECE", max_small_piece)
    before = f"""
        {ring("a", 7, 2)} {ring("b", 8, 3)} :x :p 1, 1, 2, "_:a" ; :q [ :v 1 ], [ :v 1 ], [ :v 1 ] .
        :y :list (1 1 2 1); :swap [ :k [ :v 1 ]; :l [ :v 2 ] ] . _:loop :p _:loop .
    """
    after = f"""
        {ring("b", 7, 3)} {ring("a", 8, 3)} :x :p 1, 3, "_:b" ; :q [ :v 1 ] . _:u :p _:w .
        :y :list (1 1 2 1); :swap [ :k [ :v 2 ]; :l [ :v 1 ] ] .
    """
    expected = plain.diff_components(
        set(parse_triples(before)), set(parse_triples(after))
    )
    assert ("added", "_:", expand_iri(":see"), "_:", "bnode", "", "", 7) in expected
    assert_rows_equal(
        isomorphism.diff_by_component(graph(before), graph(after)), expected
    )


def test_diff_of_empty_graphs_is_empty(graph):
    assert_rows_equal(isomorphism.diff_by_component(graph(""), graph("")), [])
