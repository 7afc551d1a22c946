"""Storage for published named graphs, with one versioned Parquet table per graph.

A graph may consist of several parts. Parts are deduplicated against each other on write, so a read
is a plain scan that supports predicate pushdown and needs no deduplication.
"""

from __future__ import annotations

from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.bucket_files import BucketSpec, max_bucket_count
from triplemill.filesystem import FileSystem
from triplemill.functions.terms import TRIPLE_COLUMNS, TRIPLE_SCHEMA
from triplemill.operators.graph import (
    cluster_by_predicate,
    merge,
    statements,
    union_all,
)
from triplemill.sizing import create_small_df
from triplemill.sources.versions import Version, VersionStore

_FOLDER_PREFIX = "graph-"
_MAX_PARTS = 16

# Metadata key for a version's bucket count (0 if unbucketed). Parts written without it may overlap.
_N_BUCKETS = "n_buckets"


class GraphStore:
    """A directory of named graphs. Replacing a graph is atomic for readers."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root

    def replace(
        self, name: str, graph: DataFrame, growing: bool = False, **notes: Any
    ) -> None:
        """Overwrite a named graph with already deduplicated triples. Other graphs are unaffected.

        If ``growing`` is set, the graph is bucketed so that ``extend`` shuffles only incoming rows.
        """
        self._write(
            name, graph, [], max_bucket_count(self._spark) if growing else 0, notes
        )

    def extend(self, name: str, graph: DataFrame, **notes: Any) -> None:
        """Append the triples that are not yet stored as a new part. ``graph`` must be deduplicated.

        The operation is idempotent. At the part limit, the newest parts are compacted into one; an
        older part is included only once their combined size is comparable to its own. A graph that
        was not stored as ``growing`` is rewritten once with bucketing.
        """
        parts = self._versions(name).current()
        if not (n_buckets := parts and parts[0].notes.get(_N_BUCKETS)):
            self.replace(name, merge(graph, self.read(name)), growing=True, **notes)
            return
        bucket_spec = BucketSpec(TRIPLE_COLUMNS, n_buckets)
        new_df = statements(graph)
        for part in parts:
            new_df = bucket_spec.without(
                new_df, part.read_table("triples", bucket_spec), list(TRIPLE_COLUMNS)
            )
        n_to_compact = _count_parts_to_compact(parts)
        compacted_df = statements(
            new_df, *(part.read_table("triples") for part in parts[:n_to_compact])
        )
        self._write(name, compacted_df, parts[n_to_compact:], n_buckets, notes)

    def clear(self, name: str) -> None:
        self.replace(name, create_small_df(self._spark, [], TRIPLE_SCHEMA))

    def read(self, name: str) -> DataFrame:
        """Return a graph's current triples, or an empty DataFrame if it was never published."""
        parts = self._versions(name).current()
        if not parts:
            return create_small_df(self._spark, [], TRIPLE_SCHEMA)
        triples = statements(*(part.read_table("triples") for part in parts))
        return (
            triples
            if len(parts) == 1 or _N_BUCKETS in parts[0].notes
            else triples.distinct()
        )

    def notes(self, name: str) -> dict[str, Any]:
        """Return the user-supplied metadata of a graph's latest version."""
        version = self._versions(name).latest()
        notes = {} if version is None else version.notes
        return {key: value for key, value in notes.items() if key != _N_BUCKETS}

    def names(self) -> list[str]:
        folders = FileSystem(self._spark, self._root).children(self._root)
        graph_folders = [
            folder for folder in folders if folder.startswith(_FOLDER_PREFIX)
        ]
        return [
            unquote(folder.removeprefix(_FOLDER_PREFIX)) for folder in graph_folders
        ]

    def read_all(self) -> DataFrame:
        """Return the current triples of all graphs, with the graph name in column ``g``."""
        graphs = [
            self.read(name).select(F.lit(name).alias("g"), *TRIPLE_COLUMNS)
            for name in self.names()
        ]
        return union_all(
            create_small_df(self._spark, [], f"g string, {TRIPLE_SCHEMA}"), *graphs
        )

    def _write(
        self,
        name: str,
        graph: DataFrame,
        base: list[Version],
        n_buckets: int,
        notes: dict,
    ) -> None:
        with self._versions(name).create(
            base, **notes, **{_N_BUCKETS: n_buckets}
        ) as version:
            if n_buckets:
                version.write_table(
                    "triples",
                    statements(graph),
                    BucketSpec(TRIPLE_COLUMNS, n_buckets),
                    ["p"],
                )
            else:
                version.write_table("triples", cluster_by_predicate(statements(graph)))

    def _versions(self, name: str) -> VersionStore:
        return VersionStore(
            self._spark, f"{self._root}/{_FOLDER_PREFIX}{quote(name, safe='')}"
        )


def _count_parts_to_compact(parts: list[Version]) -> int:
    """Return how many of the newest parts to compact into the next part."""
    if len(parts) < _MAX_PARTS:
        return 0
    sizes = [part.size_in_bytes() for part in parts]
    count = 1
    while count < len(parts) - 1 and sizes[count] <= 2 * sum(sizes[:count]):
        count += 1
    return count
