"""Helpers for building small test inputs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from triplemill.functions.terms import TRIPLE_COLUMNS
from triplemill.register.exports import LOADED_ROW_SCHEMA, PRODUCT_COLUMNS
from triplemill.sizing import create_small_df
from triplemill.sources.turtle_decoder import Decoder
from triplemill.vocabulary import REGISTER

PREFIX_HEADER = "".join(
    f"@prefix {name}: <{iri}> .\n" for name, iri in REGISTER.prefixes.items()
)


def expand_iri(name: str) -> str:
    """Expand a prefixed name to a full IRI."""
    prefix, _, local_name = name.partition(":")
    return REGISTER.prefixes[prefix] + local_name


def parse_triples(turtle: str) -> list[tuple[str, ...]]:
    """Parse Turtle text into triples, preserving blank node labels."""
    return Decoder(lambda label: f"_:{label}").read(PREFIX_HEADER + turtle).triples


def write_tree(root: Path, files: Mapping[str, str | bytes]) -> str:
    """Write files byte for byte under ``root`` and return its path."""
    root.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def product_rows(spark: SparkSession, rows: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Build a DataFrame of loaded product rows, with sequential row ids by default.

    A row's ``day`` key sets its export date within March 2026.
    """
    records = [
        (
            row.get("row_id", row_number),
            date(2026, 3, row.get("day", 2)),
            row.get("landed_at", datetime(2026, 3, 9, tzinfo=UTC)),
            *(row.get(name) for name in PRODUCT_COLUMNS),
        )
        for row_number, row in enumerate(rows, start=1)
    ]
    return create_small_df(spark, records, LOADED_ROW_SCHEMA)


def read_table(data_dir: str, name: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_graph(data_dir: str, *names: str) -> set[tuple[str, ...]]:
    """Return the distinct triples across the given ``<name>_triples`` tables."""
    rows = (row for name in names for row in read_table(data_dir, f"{name}_triples"))
    return {tuple(row[column] for column in TRIPLE_COLUMNS) for row in rows}


def read_files(data_dir: str, name: str) -> dict[str, str]:
    """Read a table of files into a dict of file contents, keyed by the first column."""
    return {
        next(iter(row.values())): row["file_text"] for row in read_table(data_dir, name)
    }
