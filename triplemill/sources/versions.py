"""Versioned directories that become visible to readers only once committed.

Overwriting a directory deletes the old data before the new data is durable. Instead, every write
goes to a new directory and commits by adding a manifest. Readers use the latest directory with a
manifest, so an interrupted write is never visible and a retry supersedes it. Nothing is deleted.
"""

from __future__ import annotations

import json
import posixpath
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from triplemill.bucket_files import BucketSpec
from triplemill.filesystem import FileSystem

MANIFEST = "_manifest.json"

_VERSION_NAME = re.compile(r"v([0-9]{10})-[0-9a-f]{8}")


@dataclass(frozen=True)
class Version:
    """A version directory. Its manifest records notes, base versions and table schemas."""

    spark: SparkSession
    folder: str
    notes: dict[str, Any]
    builds_on: list[str]
    schemas: dict[str, Any]

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def size_in_bytes(self) -> int:
        return FileSystem(self.spark, self.folder).size_in_bytes(self.folder)

    def write_table(
        self,
        name: str,
        df: DataFrame,
        buckets: BucketSpec | None = None,
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write Parquet, optionally bucketed and sorted, and return an unbucketed scan of it."""
        if buckets:
            buckets.write(df, self.path(name), sort_by)
        else:
            df.write.parquet(self.path(name))
        self.schemas[name] = df.schema.jsonValue()
        return self.read_table(name)

    def read_table(self, name: str, buckets: BucketSpec | None = None) -> DataFrame:
        """Read a table. Pass the bucket spec it was written with to enable a bucketed scan."""
        schema = StructType.fromJson(self.schemas[name])
        if buckets:
            return buckets.read(self.spark, self.path(name), schema)
        return self.spark.read.schema(schema).parquet(self.path(name))


class VersionStore:
    """Manages the versions under a root directory. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root.rstrip("/")
        self._files = FileSystem(spark, root)

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        for name in reversed(self._names()):
            if self._files.exists(f"{self._root}/{name}/{MANIFEST}"):
                return self._load(name)
        return None

    def current(self) -> list[Version]:
        """Return the latest version, followed by its base versions."""
        latest = self.latest()
        return [] if latest is None else [latest, *map(self._load, latest.builds_on)]

    def superseded(self) -> list[str]:
        """List the directories, committed or not, that no new reader needs and can be expired."""
        active = [version.folder for version in self.current()]
        folders = (f"{self._root}/{name}" for name in self._names())
        return [f for f in folders if f < max(active, default="") and f not in active]

    @contextmanager
    def create(
        self, builds_on: Sequence[Version] = (), **notes: Any
    ) -> Iterator[Version]:
        """Create the next version and commit it if the block exits without an exception."""
        version_numbers = [
            int(_VERSION_NAME.fullmatch(name)[1]) for name in self._names()
        ]
        name = f"v{max(version_numbers, default=0) + 1:010d}-{uuid4().hex[:8]}"
        base_versions = [posixpath.basename(version.folder) for version in builds_on]
        manifest = {"notes": notes, "builds_on": base_versions, "schemas": {}}
        version = Version(self._spark, f"{self._root}/{name}", **manifest)
        yield version
        self._files.create_text(
            version.path(MANIFEST), json.dumps(manifest, indent=2, default=str)
        )

    def _load(self, name: str) -> Version:
        manifest = json.loads(self._files.read_text(f"{self._root}/{name}/{MANIFEST}"))
        return Version(self._spark, f"{self._root}/{name}", **manifest)

    def _names(self) -> list[str]:
        return [
            name
            for name in self._files.children(self._root)
            if _VERSION_NAME.fullmatch(name)
        ]
