"""Reference implementations of the reports, written as plain loops over sets of triples."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

from tests.brute_force.rdf import TYPE, index, subclass, text
from tests.building import expand_iri


class _Graph:
    def __init__(self, triples: set) -> None:
        self.objects = index(triples)
        self.subjects = {triple[0] for triple in triples}
        self.instances = defaultdict(set)
        for s, p, o, kind, *_ in subclass(triples):
            if p == TYPE and kind == "iri":
                self.instances[o].add(s)

    def terms(self, subject: str, predicate: str) -> set[tuple]:
        return self.objects.get((subject, expand_iri(predicate)), set())

    def nodes(self, subject: str, predicate: str, kinds: str = "iri bnode") -> set[str]:
        return {term[0] for term in self.terms(subject, predicate) if term[1] in kinds}


def find_substitutes(triples: set) -> Iterator[tuple]:
    graph, inactive, active = _Graph(triples), {}, {}
    for product in graph.subjects:
        uses = {
            (crop, pest)
            for indication in graph.nodes(product, ":indication")
            for crop in graph.nodes(indication, ":cultivation")
            for pest in graph.nodes(indication, ":pest")
        }
        if graph.terms(product, ":status") & set(
            map(text, ("expired", "suspended", "withdrawn"))
        ):
            inactive[product] = uses
        elif text("active") in graph.terms(product, ":status"):
            active[product] = uses
    for product, uses in inactive.items():
        negated_overlap, best_match = min(
            (-len(uses & candidate_uses), candidate)
            for candidate, candidate_uses in active.items()
        )
        if uses:
            uncovered = uses.difference(*active.values())
            yield product, len(uses), len(uncovered), (
                best_match if negated_overlap else None
            ), -negated_overlap


def admission_families(triples: set) -> Iterator[tuple]:
    graph = _Graph(triples)
    products_by_number = defaultdict(set)
    bases_by_product = defaultdict(set)
    for product in graph.subjects:
        for number, _, datatype, _ in graph.terms(product, ":federalAdmissionNumber"):
            if datatype == expand_iri("xsd:string") and re.fullmatch(
                "[A-Z](-[0-9]+){1,2}", number
            ):
                products_by_number[number].add(product)
                bases_by_product[product].add("-".join(number.split("-")[:2]))

    def get_composition(product: str) -> set[tuple]:
        return {
            (substance, value, unit)
            for ingredient in graph.nodes(product, ":ingredient")
            for substance in graph.nodes(ingredient, ":substance", "iri")
            for share in graph.nodes(ingredient, ":share")
            for unit in graph.nodes(share, "schema:unitCode", "iri")
            for value in graph.terms(share, "schema:value")
            if value[1] == "literal"
        }

    same_product_links = {
        (s, o) for s in graph.subjects for o in graph.nodes(s, ":isSameProductAs")
    }
    for number, products in products_by_number.items():
        base = "-".join(number.split("-")[:2])
        originals = products_by_number.get(base, ())
        for product in products:
            composition = get_composition(product)
            has_same_composition = (
                composition in map(get_composition, originals)
                if composition and originals
                else None
            )
            linked_products = {
                a if b == product else b
                for a, b in same_product_links
                if product in (a, b)
            }
            n_conflicts = sum(
                base not in bases_by_product.get(linked, [base])
                for linked in linked_products
            )
            originals_summary = len(originals), min(originals, default=None)
            yield product, number, base, len(
                products
            ) - 1, *originals_summary, has_same_composition, n_conflicts


def restrictions(triples: set) -> Iterator[tuple]:
    graph = _Graph(triples)

    def has_type(value: tuple, type_iri: str) -> bool:
        if type_iri.startswith(expand_iri("xsd:")):
            return value[2] == type_iri
        return value[1] != "literal" and value[0] in graph.instances[type_iri]

    checks = {
        "minCardinality": lambda values, bound: len(values) >= int(bound),
        "maxCardinality": lambda values, bound: len(values) <= int(bound),
        "cardinality": lambda values, bound: len(values) == int(bound),
        "allValuesFrom": lambda values, type_iri: all(
            has_type(value, type_iri) for value in values
        ),
        "someValuesFrom": lambda values, type_iri: any(
            has_type(value, type_iri) for value in values
        ),
    }
    declared_restrictions = {
        (class_iri, path, kind, argument)
        for class_iri in graph.subjects
        for relation in ("rdfs:subClassOf", "owl:equivalentClass")
        for node in graph.nodes(class_iri, relation, "bnode")
        if len(graph.terms(node, "owl:onProperty")) == 1
        and not class_iri.startswith("_:")
        for path in graph.nodes(node, "owl:onProperty", "iri")
        for kind in checks
        for argument in graph.nodes(
            node, f"owl:{kind}", "iri" if "From" in kind else "literal"
        )
        if "From" in kind or re.fullmatch("[0-9]{1,9}", argument)
    }
    for class_iri, path, kind, argument in declared_restrictions:
        instances = graph.instances[class_iri]
        failing = [
            node
            for node in instances
            if not checks[kind](graph.objects[node, path], argument)
        ]
        yield class_iri, path, kind, argument, len(instances), len(failing), min(
            failing, default=None
        )


def property_profiles(triples: set) -> Iterator[tuple]:
    graph = _Graph(triples)
    for class_iri, nodes in graph.instances.items():
        for path in {p for s, p in graph.objects if s in nodes and p != TYPE}:
            values_per_node = [graph.objects.get((node, path), ()) for node in nodes]
            counts, values = list(map(len, values_per_node)), [
                v for node_values in values_per_node for v in node_values
            ]
            kinds = {value[1] for value in values}
            datatypes = Counter(value[2] for value in values if value[2])
            top_datatype = max(sorted(datatypes), key=datatypes.get, default=None)
            tags = [
                [value[3] for value in node_values if value[3]]
                for node_values in values_per_node
            ]
            yield (
                *(
                    class_iri,
                    path,
                    len(nodes),
                    sum(map(bool, counts)),
                    min(counts),
                    max(counts),
                ),
                *(sum(counts), min(kinds) if len(kinds) == 1 else None, top_datatype),
                *(
                    datatypes[top_datatype],
                    all(len(node_tags) == len(set(node_tags)) for node_tags in tags),
                ),
            )


def code_changes(new: set, ontology: set, data: set) -> Iterator[tuple]:
    subjects_with_id = {
        s for s, p, *_ in ontology if p == expand_iri("schema:identifier")
    }
    old = {
        t
        for t in ontology
        if t[0] in subjects_with_id and t[0].startswith(expand_iri("ghs:"))
    }
    code_graph = _Graph(old | new)
    products_by_code = defaultdict(set)
    extracted_codes = {triple[0] for triple in new}
    for product, p, code, kind, *_ in data:
        if p == expand_iri(":ghs") and kind == "iri":
            for referenced_code in (
                code,
                *code_graph.nodes(code, "ghs:hasPart", "iri"),
            ):
                products_by_code[referenced_code].add(product)
    for triple in old | new:
        change = (
            "added" if triple not in old else "kept" if triple in new else "removed"
        )
        n_products = len(products_by_code[triple[0]])
        yield *triple, change, n_products, n_products > 0 and triple[
            0
        ] not in extracted_codes
