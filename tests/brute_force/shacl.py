"""Reference SHACL validator that checks one node at a time, following the W3C specification."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from datetime import date
from decimal import Decimal

from tests.brute_force.rdf import TYPE, above, index, node
from tests.building import expand_iri

_DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)"
_LEXICAL_FORMS = {
    expand_iri("xsd:integer"): r"[+-]?\d+",
    expand_iri("xsd:decimal"): _DECIMAL,
    expand_iri("xsd:double"): _DECIMAL + r"([eE][+-]?\d+)?|[+-]?INF|NaN",
    expand_iri("xsd:boolean"): "true|false|0|1",
    expand_iri("xsd:date"): r"\d{4}-\d\d-\d\d(Z|[+-]\d\d:\d\d)?",
}
_NUMERIC_DATATYPES = [
    expand_iri(f"xsd:{name}") for name in ("integer", "decimal", "double")
]


class ShaclValidator:
    def __init__(self, data: set, shapes: set) -> None:
        self.data = index(data)
        self.shapes = index(shapes)
        self.subjects = {triple[0] for triple in data}
        self.labels = {triple[0] for triple in shapes}

    def report(self) -> list[tuple]:
        """Return ``(focus, path, value, shape, component, severity, message)`` for each result."""
        return [
            (
                focus,
                self.first(shape, "path"),
                value and value[0],
                shape,
                component,
                *metadata,
            )
            for shape, nodes in self.focus_nodes().items()
            for metadata in [(self.severity(shape), self.first(shape, "message"))]
            for focus in nodes
            for component, value in self.results(shape, node(focus))
        ]

    def focus_nodes(self) -> dict[str, set[str]]:
        classes = {subject: self.classes(subject) for subject in self.subjects}
        nodes_by_shape = {}
        for parent_shape in self.labels:
            if targets := set(self.texts(parent_shape, "targetClass")):
                for shape in (parent_shape, *self.texts(parent_shape, "property")):
                    nodes = nodes_by_shape.setdefault(shape, set())
                    nodes.update(
                        subject for subject in classes if classes[subject] & targets
                    )
        return nodes_by_shape

    def results(self, shape: str, focus: tuple) -> Iterator[tuple[str, tuple | None]]:
        path = self.first(shape, "path")
        values = {focus}
        if path:
            values = set() if focus[1] == "literal" else self.data[focus[0], path]
        for bound in self.texts(shape, "minCount"):
            if len(values) < int(bound):
                yield "minCount", None
        for bound in self.texts(shape, "maxCount"):
            if len(values) > int(bound):
                yield "maxCount", None
        for bound in self.texts(shape, "qualifiedMinCount"):
            qualified_shape = self.first(shape, "qualifiedValueShape")
            if sum(self.conforms(qualified_shape, value) for value in values) < int(
                bound
            ):
                yield "qualifiedMinCount", None
        if self.first(shape, "uniqueLang") == "true":
            tags = Counter(value[3] for value in values if value[3])
            yield from (("uniqueLang", None) for n in tags.values() if n > 1)
        components = (
            "datatype nodeKind pattern minLength class in minExclusive languageIn node"
        )
        for component in components.split():
            for argument in self.texts(shape, component):
                failing = [
                    value
                    for value in values
                    if not self.meets(component, argument, value)
                ]
                yield from ((component, value) for value in failing)

    def meets(self, component: str, argument: str, value: tuple) -> bool:
        text, kind, datatype, lang = value
        match component:
            case "datatype":
                return datatype == argument and _is_well_formed(text, datatype)
            case "nodeKind":
                return {"bnode": "Blank", "iri": "IRI", "literal": "Literal"}[
                    kind
                ] in argument
            case "pattern":
                return kind != "bnode" and bool(
                    re.search(re.sub(r"\$$", r"\\Z", argument), text)
                )
            case "minLength":
                return kind != "bnode" and len(text) >= int(argument)
            case "class":
                return kind != "literal" and argument in self.classes(text)
            case "in":
                return value in self.members(argument)
            case "minExclusive":
                is_number = datatype in _NUMERIC_DATATYPES and _is_well_formed(
                    text, datatype
                )
                return is_number and text != "NaN" and Decimal(text) > Decimal(argument)
            case "languageIn":
                lang_ranges = [member[0].lower() for member in self.members(argument)]
                return any(
                    lang == lang_range or lang.startswith(f"{lang_range}-")
                    for lang_range in lang_ranges
                )
        return self.conforms(argument, value)

    def conforms(self, shape: str, value: tuple) -> bool:
        shape_ids = (shape, *self.texts(shape, "property"))
        return not any(list(self.results(shape_id, value)) for shape_id in shape_ids)

    def classes(self, subject: str) -> set[str]:
        asserted = {term for term in self.data[subject, TYPE] if term[1] != "literal"}
        inherited = {
            superclass
            for term in asserted
            for superclass in above(self.data, term[0], "rdfs:subClassOf")
        }
        return {term[0] for term in asserted | inherited if term[1] != "literal"}

    def members(self, list_node: str) -> list[tuple]:
        if list_node == expand_iri("rdf:nil"):
            return []
        (first,) = self.shapes[list_node, expand_iri("rdf:first")]
        (rest,) = self.shapes[list_node, expand_iri("rdf:rest")]
        return [first, *self.members(rest[0])]

    def severity(self, shape: str) -> str:
        return (self.first(shape, "severity") or "#Violation").rpartition("#")[2]

    def texts(self, shape: str, parameter: str) -> list[str]:
        return sorted(
            term[0] for term in self.shapes[shape, expand_iri(f"sh:{parameter}")]
        )

    def first(self, shape: str, parameter: str) -> str | None:
        return min(self.texts(shape, parameter), default=None)


def _is_well_formed(text: str, datatype: str) -> bool:
    if not re.fullmatch(_LEXICAL_FORMS.get(datatype, "(?s).*"), text, re.ASCII):
        return False
    try:
        return datatype != expand_iri("xsd:date") or bool(date.fromisoformat(text[:10]))
    except ValueError:
        return False
