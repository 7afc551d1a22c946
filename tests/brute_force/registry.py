"""Reference implementation of XML register flattening, using ElementTree."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import date
from xml.etree.ElementTree import Element, ParseError, fromstring

from tests.brute_force.rdf import TYPE, iri, is_iri_safe, node, text
from tests.building import expand_iri

_REFERENCES = {
    "": "ProductCategory FormulationCode DangerSymbol SignalWords CodeS CodeR PermissionHolderKey",
    "Ingredient/": "Substance",
    "Indication/": "Measure TimeMeasure ApplicationArea Culture Pest Obligation",
}


def parse(rows: Iterable[dict]) -> dict[int, Element]:
    records = {}
    for row in rows:
        try:
            records[row["record_no"]] = fromstring(row["xml_text"])
        except ParseError:
            continue
    return records


def products(records: dict[int, Element]) -> Iterator[tuple]:
    boolean_values = {"true": True, "1": True, "false": False, "0": False}
    for record_no, root in records.items():
        yield (
            record_no,
            root.tag,
            *(
                root.get(name) or None
                for name in ("id", "wNbr", "name", "admissionnumber")
            ),
            *(
                _parse_date(root.get(name, ""))
                for name in ("exhaustionDeadline", "soldoutDeadline")
            ),
            boolean_values.get(root.get("isSalePermission")),
            *(
                len(root.findall(f"ProductInformation/{tag}"))
                for tag in ("Ingredient", "Indication")
            ),
        )


def ingredients(records: dict[int, Element], entries: list[dict]) -> Iterator[tuple]:
    labels = _german_labels(entries)
    for record_no, position, product_id, child in _iter_children(records, "Ingredient"):
        amounts = [
            _parse_number(child.get(name)) for name in ("inPercent", "inGrammPerLitre")
        ]
        role = child.findtext("SubstanceType") or None
        for key in _primary_keys(child, "Substance") or [None]:
            yield record_no, position, product_id, role, key, labels.get(
                ("Substance", key)
            ), *amounts


def indications(records: dict[int, Element]) -> Iterator[tuple]:
    numeric_attributes = (
        "dosageFrom",
        "dosageTo",
        "expenditureForm",
        "expenditureTo",
        "waitingPeriod",
    )
    for record_no, position, product_id, child in _iter_children(records, "Indication"):
        shared_values = [
            *(_parse_number(child.get(name)) for name in numeric_attributes),
            ",".join(_primary_keys(child, "Obligation")),
        ]
        for crop in _primary_keys(child, "Culture") or [None]:
            for pest in _primary_keys(child, "Pest") or [None]:
                yield record_no, position, product_id, crop, pest, *shared_values


def product_codes(records: dict[int, Element], entries: list[dict]) -> Iterator[tuple]:
    labels = _german_labels(entries)
    for record_no, root in records.items():
        for name in _REFERENCES[""].split():
            for key in _primary_keys(root, f"ProductInformation/{name}"):
                yield record_no, root.get("id") or None, name, key, labels.get(
                    (name, key)
                )


def ingredient_graph(records: dict[int, Element]) -> set[tuple]:
    graph = set()
    amount_specs = (
        ("inPercent", "p", "unit:PERCENT"),
        ("inGrammPerLitre", "g", "unit:GM-PER-L"),
    )
    for record_no, position, product_id, child in _iter_children(records, "Ingredient"):
        if not is_iri_safe(product_id):
            continue
        label = f"_:r{record_no}_{position}"
        graph.add(
            (
                expand_iri(f"product:{product_id}"),
                expand_iri(":ingredient"),
                *node(label),
            )
        )
        graph.add((label, TYPE, *iri(":Ingredient")))
        for key in filter(is_iri_safe, _primary_keys(child, "Substance")):
            graph.add((label, expand_iri(":substance"), *iri(f"code:Substance/{key}")))
        for attribute, suffix, unit in amount_specs:
            if _parse_number(child.get(attribute)) is not None:
                share = f"{label}_{suffix}"
                graph.add((label, expand_iri(":share"), *node(share)))
                graph.add((share, TYPE, *iri("schema:QuantitativeValue")))
                graph.add(
                    (
                        share,
                        expand_iri("schema:value"),
                        *text(child.get(attribute), "xsd:decimal"),
                    )
                )
                graph.add((share, expand_iri("schema:unitCode"), *iri(unit)))
    return graph


def find_unknown_keys(
    records: dict[int, Element], entries: list[dict]
) -> Iterator[tuple]:
    record_nos_by_key = defaultdict(list)
    for record_no, root in records.items():
        for parent, names in _REFERENCES.items():
            for name in names.split():
                for element in root.findall(f"ProductInformation/{parent}{name}"):
                    record_nos_by_key[name, element.get("primaryKey")].append(record_no)
    known_keys = {(entry["list_name"], entry["entry_key"]) for entry in entries}
    for key, record_nos in record_nos_by_key.items():
        if key[1] and key not in known_keys:
            yield *key, len(record_nos), len(set(record_nos))


def _german_labels(entries: list[dict]) -> dict[tuple[str, str], str]:
    labels = defaultdict(list)
    for entry in entries:
        for description in filter(None, entry["descriptions"] or []):
            if description["lang"] == "de" and description["label"] is not None:
                labels[entry["list_name"], entry["entry_key"]].append(
                    description["label"]
                )
    return {key: min(texts) for key, texts in labels.items()}


def _iter_children(records: dict[int, Element], tag: str) -> Iterator[tuple]:
    for record_no, root in records.items():
        for position, child in enumerate(
            root.findall(f"ProductInformation/{tag}"), start=1
        ):
            yield record_no, position, root.get("id") or None, child


def _primary_keys(parent: Element, path: str) -> list[str]:
    return sorted(
        {key for child in parent.findall(path) if (key := child.get("primaryKey"))}
    )


def _parse_number(value: str | None) -> float | None:
    return float(value) if re.fullmatch(r"[0-9]+([.][0-9]+)?", value or "") else None


def _parse_date(value: str) -> date | None:
    try:
        return (
            date.fromisoformat(value)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", value)
            else None
        )
    except ValueError:
        return None
