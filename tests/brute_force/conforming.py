"""Reference filtering of invalid triples that revalidates the whole graph after each round."""

from __future__ import annotations

from itertools import count

from tests.brute_force.rdf import shortest_path_lengths
from tests.brute_force.shacl import ShaclValidator
from tests.building import expand_iri


def classify_triples(data: set, ontology: set, shapes: set) -> list[tuple]:
    def find_incident_triples(nodes: set) -> set:
        return {
            t
            for t in remaining
            if t[0] in nodes or (t[3] != "literal" and t[2] in nodes)
        }

    def get_ownership_edges(triples: set) -> list[tuple[str, str]]:
        links = (t for t in triples if t[3] != "literal")
        return [(t[0], t[2]) for t in links if t[3] == "bnode" or t[1] == indication]

    remaining, rows, indication = set(data), [], expand_iri(":indication")
    for round_no in count(1):
        report = ShaclValidator(remaining | ontology, shapes).report()
        excluded = find_incident_triples(
            {r[0] for r in report if r[5] == "Violation"} - {t[0] for t in ontology}
        )
        if not excluded:
            break
        rows += [(*triple, "rejected", round_no) for triple in excluded]
        remaining -= excluded
    owned_nodes = {child for _, child in get_ownership_edges(data)}
    reachable = shortest_path_lengths(
        [(s if s in owned_nodes else "", o) for s, o in get_ownership_edges(remaining)],
        "",
        0,
    )
    excluded = find_incident_triples(owned_nodes - reachable.keys())
    return rows + [
        (*t, "orphaned" if t in excluded else "published", None) for t in remaining
    ]
