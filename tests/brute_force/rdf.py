"""RDF term constructors, inference rules and graph traversal over Python sets."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable

from tests.building import expand_iri

TYPE = expand_iri("rdf:type")
NAME = expand_iri("schema:name")
DESCRIPTION = expand_iri("schema:description")


def iri(name: str) -> tuple:
    return expand_iri(name), "iri", "", ""


def node(text: str) -> tuple:
    return text, "bnode" if text.startswith("_:") else "iri", "", ""


def text(value: str, datatype: str = "xsd:string", lang: str = "") -> tuple:
    return value, "literal", expand_iri("rdf:langString" if lang else datatype), lang


def is_iri_safe(key: str | None) -> bool:
    return bool(key) and all(char > " " and char not in '<>"{}|^`\\' for char in key)


def index(graph: Iterable[tuple]) -> dict[tuple[str, str], set[tuple]]:
    """Index object terms by ``(subject, predicate)``."""
    objects = defaultdict(set)
    for s, p, *term in graph:
        objects[s, p].add(tuple(term))
    return objects


def above(objects: dict, start: str, predicate: str) -> set[tuple]:
    """Return all terms reachable from ``start`` through one or more ``predicate`` edges."""
    visited, stack = set(), [start]
    while stack:
        for term in objects[stack.pop(), expand_iri(predicate)] - visited:
            visited.add(term)
            if term[1] != "literal":
                stack.append(term[0])
    return visited


def inverse(graph: set) -> set:
    objects = index(graph)
    return graph | {
        (o, q[0], *node(s))
        for s, p, o, kind, *_ in graph
        for q in objects[p, expand_iri("owl:inverseOf")]
        if kind != "literal" and q[1] == "iri"
    }


def subproperty(graph: set, one_step: bool = False) -> set:
    objects = index(graph)
    parents = {
        p: (
            objects[p, expand_iri("rdfs:subPropertyOf")]
            if one_step
            else above(objects, p, "rdfs:subPropertyOf")
        )
        for p in {triple[1] for triple in graph}
    }
    return graph | {
        (s, q[0], *o) for s, p, *o in graph for q in parents[p] if q[1] == "iri"
    }


def subclass(graph: set) -> set:
    objects = index(graph)
    type_assertions = [
        (s, o) for s, p, o, kind, *_ in graph if p == TYPE and kind != "literal"
    ]
    return graph | {
        (s, TYPE, *superclass)
        for s, o in type_assertions
        for superclass in above(objects, o, "rdfs:subClassOf")
    }


def annotations(graph: set) -> set:
    named_subjects = {s for s, p, *_ in graph if p == NAME}

    def map_predicate(s: str, p: str) -> str:
        if p == DESCRIPTION and (s in named_subjects or not named_subjects):
            return expand_iri("rdfs:comment")
        return expand_iri("rdfs:label") if p == NAME else p

    return {(s, map_predicate(s, p), *o) for s, p, *o in graph}


def infer_to_fixpoint(graph: set) -> set:
    while (expanded := subclass(subproperty(inverse(graph), one_step=True))) != graph:
        graph = expanded
    return graph


def shortest_path_lengths(
    edges: Iterable[tuple[str, str]], start: str, min_hops: int
) -> dict[str, int]:
    """Return the length of the shortest path of at least ``min_hops`` edges to each node."""
    edges = list(edges)
    queue = deque(
        [(dst, 1) for src, dst in edges if src == start] if min_hops else [(start, 0)]
    )
    distances = {}
    while queue:
        current, hops = queue.popleft()
        if current not in distances:
            distances[current] = hops
            queue.extend((dst, hops + 1) for src, dst in edges if src == current)
    return distances
