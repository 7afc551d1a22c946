"""Read the register's Parquet tables with explicit schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from triplemill.filesystem import FileSystem
from triplemill.functions.terms import TRIPLE_SCHEMA
from triplemill.operators.graph import statements
from triplemill.register.exports import LOADED_ROW_SCHEMA
from triplemill.scratch import scratch_path
from triplemill.session import tune_parallelism, apply_runtime_defaults
from triplemill.sizing import collect_config_rows
from triplemill.vocabulary import Vocabulary

DATA = "data_triples"
MODEL = "model_triples"
ONTOLOGY = "ontology_triples"
SHAPES = "shape_triples"

SCHEMAS = {
    DATA: f"source_file string, {TRIPLE_SCHEMA}, loaded_at timestamp",
    MODEL: f"source_file string, {TRIPLE_SCHEMA}",
    ONTOLOGY: f"source_file string, {TRIPLE_SCHEMA}",
    SHAPES: f"source_file string, {TRIPLE_SCHEMA}",
    "turtle_files": "file_path string, file_text string",
    "turtle_editions": "file_path string, file_text string",
    "dump_lines": "file_name string, line_no bigint, line_text string",
    "landing_files": "file_name string, landed_at timestamp, file_text string",
    "product_rows": LOADED_ROW_SCHEMA,
    "registry_records": "record_no bigint, xml_text string",
    "code_entries": (
        "list_name string, entry_key string, parent_keys array<string>,"
        " descriptions array<struct<label string, lang string, short_code string>>"
    ),
    "mapping_rules": (
        "rule_kind string, field_name string, old_value string, new_value string,"
        " target_class string, target_property string"
    ),
    "iri_prefixes": "prefix_name string, namespace_iri string",
}


class Tables:
    """Reader for tables stored under ``data_dir`` as ``<name>.parquet`` files or directories.

    Tunes the session's parallelism to the total size of the triple tables opened so far.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = apply_runtime_defaults(spark)
        self._folder = data_dir
        self._triple_bytes: dict[str, int] = {}

    def __getitem__(self, name: str) -> DataFrame:
        path = f"{self._folder}/{name}.parquet"
        df = self._spark.read.schema(SCHEMAS[name]).parquet(path)
        if name in (DATA, MODEL, ONTOLOGY, SHAPES) and name not in self._triple_bytes:
            self._triple_bytes[name] = FileSystem(self._spark, path).size_of_matches(
                path
            )
            tune_parallelism(self._spark, sum(self._triple_bytes.values()))
        return df

    def triples(self, *names: str) -> DataFrame:
        """Union the given triple tables without deduplicating."""
        return statements(*(self[name] for name in names))

    @cached_property
    def prefixes(self) -> dict[str, str]:
        rows = collect_config_rows(self["iri_prefixes"], "The prefix table")
        return {row["prefix_name"]: row["namespace_iri"] for row in rows}

    @property
    def vocabulary(self) -> Vocabulary:
        """The register's namespaces, with abbreviations from the prefix table."""
        return Vocabulary(abbreviations=self.prefixes)


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, or a new temporary directory scoped to the application."""
    return output or scratch_path(spark, "output")
