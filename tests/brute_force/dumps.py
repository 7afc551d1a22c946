"""Reference implementations of N-Triples parsing and hazard code extraction."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

from tests.brute_force.rdf import NAME, TYPE, index, iri, is_iri_safe, text
from tests.building import expand_iri

_ESCAPES = dict(zip("tbnrf\"'\\", "\t\b\n\r\f\"'\\", strict=True))
_IDENTIFIER = expand_iri("schema:identifier")


def count_statements(lines: Iterable[dict]) -> Counter:
    """Count the occurrences of each triple, skipping invalid lines."""
    counts = Counter()
    for line in lines:
        try:
            counts[_statement(line["line_text"], line["file_name"])] += 1
        except (ValueError, KeyError, IndexError, TypeError):
            continue
    return counts


def extract(
    graph: Iterable[tuple],
    source_class: str,
    target_class: str,
    pattern: str,
    require_images: bool,
) -> set:
    objects, result = index(graph), set()
    for item in {subject for subject, _ in objects}:
        properties = {
            name: objects.get((item, expand_iri(f"kbp:{name}")), set())
            for name in ("instanceOf", "shortName", "officialName", "image")
        }
        names = [
            name
            for name in properties["officialName"]
            if name[3] in ("de", "en", "fr", "it")
        ]
        images = [
            image
            for image in properties["image"]
            if require_images and image[1] == "iri"
        ]
        if (
            iri(f"kb:{source_class}") not in properties["instanceOf"]
            or not names
            or require_images != bool(images)
        ):
            continue
        for code, _, _, tag in properties["shortName"]:
            if tag == "mul" and is_iri_safe(code) and re.fullmatch(pattern, code):
                code_iri = expand_iri(f"ghs:{code}")
                result |= {
                    (code_iri, TYPE, *iri(f"ghs:{target_class}")),
                    (code_iri, _IDENTIFIER, *text(code)),
                }
                result |= {(code_iri, NAME, *name) for name in names}
                result |= {
                    (code_iri, expand_iri("schema:image"), *image) for image in images
                }
    return result


def split_combined(graph: set) -> set:
    combined = {s: o for s, p, o, *_ in graph if p == _IDENTIFIER and "+" in o}
    result = {triple for triple in graph if triple[0] not in combined}
    for s, p, o, *rest in graph - result:
        code_iri = expand_iri("ghs:" + combined[s].replace("+", ""))
        result.add((code_iri, p, o + "Combination" if p == TYPE else o, *rest))
        parts = filter(None, combined[s].split("+"))
        result |= {
            (code_iri, expand_iri("ghs:hasPart"), *iri(f"ghs:{part}")) for part in parts
        }
    return result


def _statement(line: str, file_name: str) -> tuple:
    terms, rest = [], line
    for _ in range(3):
        term, rest = _parse_term(rest.lstrip(" \t"), file_name)
        terms.append(term)
    subject, predicate, obj = terms
    if (
        subject[1] == "literal"
        or predicate[1] != "iri"
        or rest.split("#")[0].strip(" \t") != "."
    ):
        raise ValueError(line)
    return subject[0], predicate[0], *obj


def _parse_term(rest: str, file_name: str) -> tuple[tuple, str]:
    if rest[0] == "<":
        if not is_iri_safe(rest[1 : rest.index(">")].replace("\\", "")):
            raise ValueError(rest)
        value, rest = _read_until(">", rest)
        return (value, "iri", "", ""), rest
    if rest[0] != '"':
        label = re.match(r"_:(\w+)", rest)
        return (f"_:{file_name}_{label[1]}", "bnode", "", ""), rest[label.end() :]
    value, rest = _read_until('"', rest)
    if tag := re.match(r"@([A-Za-z]+(-\w+)*)", rest):
        return text(value, lang=tag[1].lower()), rest[tag.end() :]
    if rest.startswith("^^<"):
        datatype, rest = _read_until(">", rest[2:])
        return (value, "literal", datatype, ""), rest
    return text(value), rest


def _read_until(delimiter: str, rest: str) -> tuple[str, str]:
    value, pos = "", 1
    while rest[pos] != delimiter:
        if rest[pos] != "\\":
            value, pos = value + rest[pos], pos + 1
        elif width := {"u": 4, "U": 8}.get(rest[pos + 1]):
            value += chr(int(rest[pos + 2 : pos + 2 + width], 16))
            pos += 2 + width
        else:
            value = value + _ESCAPES[rest[pos + 1]]
            pos = pos + 2
    return value, rest[pos + 1 :]
