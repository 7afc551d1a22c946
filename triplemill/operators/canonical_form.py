"""Compute the canonical digest of a small blank node subgraph within a single task.

Two subgraphs have the same digest if and only if they are isomorphic. Colour refinement resolves
most cases. Uniquely coloured nodes are removed, and the remaining connected components are
canonicalized independently. If all nodes remain tied, each node of one colour class is
individualized in turn and the minimum result is used (based on McKay and Piperno, 2014).
Automorphisms found during the search prune most branches.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

from triplemill.session import register_module_by_value

register_module_by_value(__name__)

Colours = dict[str, str]
Links = dict[str, list[tuple[str, str]]]


def structure_digest(triples: Iterable[tuple[str | None, str, str | None]]) -> str:
    """Return the canonical digest of a subgraph.

    Each triple is ``(blank subject or None, remaining terms as a string, blank object or None)``.
    """
    incident_labels = defaultdict(list)
    adjacency = defaultdict(list)
    for subject, label, target in triples:
        for node, direction, neighbour in (
            (subject, ">", target),
            (target, "<", subject),
        ):
            if node:
                incident_labels[node].append((direction, label, node == neighbour))
                adjacency[node].append((direction + label, neighbour))
    return _canonicalize(
        {node: _digest(sorted(labels)) for node, labels in incident_labels.items()},
        adjacency,
    )[0]


def _canonicalize(colours: Colours, adjacency: Links) -> tuple[str, list[str]]:
    """Return a subgraph's digest and canonical node order. Equal digests have corresponding orders."""
    adjacency = {
        node: [edge for edge in adjacency[node] if edge[1] in colours]
        for node in colours
    }
    colours = _refine_colours(colours, adjacency)
    class_sizes = Counter(colours.values())
    tied_nodes = {node for node, colour in colours.items() if class_sizes[colour] > 1}
    if len(tied_nodes) < len(colours):
        forms = [(colours[node], [node]) for node in colours.keys() - tied_nodes]
        forms += (
            _canonicalize({n: colours[n] for n in component}, adjacency)
            for component in _parts(tied_nodes, adjacency)
        )
        digests, orders = zip(*sorted(forms), strict=True)
        return _digest(digests), [node for order in orders for node in order]

    rarest_colour = min(class_sizes, key=lambda colour: (class_sizes[colour], colour))
    orbits, order_by_digest, visited = {node: {node} for node in colours}, {}, []
    for node in (node for node, colour in colours.items() if colour == rarest_colour):
        if any(
            other in orbits[node] or _are_interchangeable(node, other, adjacency)
            for other in visited
        ):
            continue
        visited.append(node)
        digest, order = _canonicalize(
            colours | {node: _digest(rarest_colour)}, adjacency
        )
        for node_a, node_b in zip(
            order, order_by_digest.setdefault(digest, order), strict=True
        ):
            if node_b not in orbits[node_a]:
                orbits |= dict.fromkeys(
                    merged_orbit := orbits[node_a] | orbits[node_b], merged_orbit
                )
    return min(order_by_digest.items())


def _refine_colours(colours: Colours, adjacency: Links) -> Colours:
    """Hash each node's colour with its neighbours' until an iteration splits no colour class."""
    while True:
        refined = {
            node: _digest(
                (
                    colour,
                    sorted(
                        (label, colours[neighbour])
                        for label, neighbour in adjacency[node]
                    ),
                )
            )
            for node, colour in colours.items()
        }
        if len(set(refined.values())) == len(set(colours.values())):
            return refined
        colours = refined


def _parts(nodes: set[str], adjacency: Links) -> Iterator[list[str]]:
    unvisited = set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = unvisited.intersection(
                neighbour for _, neighbour in adjacency[node]
            )
            unvisited -= neighbours
            component += neighbours
        yield component


def _are_interchangeable(node_a: str, node_b: str, adjacency: Links) -> bool:
    swapped = (
        (label, {node_a: node_b, node_b: node_a}.get(neighbour, neighbour))
        for label, neighbour in adjacency[node_a]
    )
    return sorted(swapped) == sorted(adjacency[node_b])


def _digest(content: object) -> str:
    return hashlib.blake2b(repr(content).encode(), digest_size=16).hexdigest()
