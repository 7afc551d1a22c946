"""Reference implementations of CSV export cleaning and mapping, using the ``csv`` module."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from fnmatch import fnmatchcase

from tests.brute_force.rdf import NAME, TYPE, iri, is_iri_safe, text
from tests.building import expand_iri


def clean(
    files: Mapping[str, str],
    pattern: str,
    columns: Sequence[str],
    null_values: Iterable[str] = (),
    renames: Mapping[str, str] | None = None,
    recodes: Mapping[str, Mapping[str, str | None]] | None = None,
) -> list[tuple]:
    """Return each record's file name and cleaned values, skipping records with too many fields."""
    renames, recodes, rows = renames or {}, recodes or {}, []
    for name, content in files.items():
        lines = io.StringIO(content.encode().decode("utf-8-sig"), newline="")
        records = [record for record in csv.reader(lines, delimiter=";") if record]
        if not fnmatchcase(name, pattern) or not records:
            continue
        header = [renames.get(column, column) for column in records[0]]
        for record in records[1:]:
            cells = {
                column: recodes.get(column, {}).get(cell) or cell
                for column, cell in zip(header, record, strict=False)
                if cell not in null_values
            }
            if len(record) <= len(header):
                rows.append((name, *(cells.get(column) for column in columns)))
    return rows


def product_graph(
    rows: Iterable[tuple[str | None, str | None, str | None]],
) -> set[tuple]:
    """Build product triples from ``(id, type, name)`` rows."""
    graph = set()
    for product_id, product_type, name in rows:
        if (
            product_id
            and name is not None
            and is_iri_safe(product_id.strip())
            and (product_type is None or is_iri_safe(product_type))
        ):
            subject = expand_iri(f"product:{product_id.strip()}")
            graph.add((subject, NAME, *text(name.strip(), lang="de")))
            if product_type:
                graph.add((subject, TYPE, *iri(f":{product_type}")))
    return graph
