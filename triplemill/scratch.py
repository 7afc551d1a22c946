"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage and protects against executor loss. Unlike an RDD
checkpoint, it also supports column pruning and filter pushdown and provides accurate size
statistics to the optimizer.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from triplemill.bucket_files import BucketSpec
from triplemill.filesystem import TemporaryFolder

_TARGET_FILE_BYTES = 64 << 20

_materialized_tables: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = (
    WeakKeyDictionary()
)
_temp_folders: dict[str, TemporaryFolder] = {}
_scoped_tables: ContextVar[list[tuple[TemporaryFolder, str]]] = ContextVar(
    "scoped_tables"
)
_file_limit: ContextVar[int] = ContextVar("file_limit", default=0)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, valid for the lifetime of the application."""
    return f"{_get_app_temp_folder(spark).path}/{prefix}-{uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and return a scan of that table."""
    spark = frame.sparkSession
    folder, name = _allocate_table(spark)
    max_files = _file_limit.get()
    (frame.coalesce(max_files) if max_files else frame).write.parquet(
        f"{folder.path}/{name}"
    )
    table = spark.read.schema(frame.schema).parquet(f"{folder.path}/{name}")
    _materialized_tables[table] = (folder, name)
    return table


def release(table: DataFrame) -> None:
    """Delete the files of a table returned by ``materialize``. It must not be read afterwards."""
    folder, name = _materialized_tables.pop(table)
    folder.remove(name)


class BucketedTable:
    """An append-only bucketed scratch table. Existing data is never reshuffled or rewritten."""

    def __init__(self, spark: SparkSession, buckets: BucketSpec) -> None:
        self.buckets = buckets
        self._folder, self._name = _allocate_table(spark)
        self._path = f"{self._folder.path}/{self._name}"
        self._whole: DataFrame | None = None
        self.parts: list[DataFrame] = []

    def add(self, df: DataFrame, order: Sequence[str] = ()) -> DataFrame:
        """Append a new part and return it. Entries in ``parts`` are read without bucketing."""
        path = f"{self._path}/part-{len(self.parts)}"
        self.buckets.write(df, path, order)
        self.parts.append(df.sparkSession.read.schema(df.schema).parquet(path))
        self._whole = None
        return self.parts[-1]

    def read(self) -> DataFrame:
        """Return a single bucketed scan of all parts written so far."""
        if self._whole is None:
            first_part = self.parts[0]
            self._whole = self.buckets.read(
                first_part.sparkSession, self._path, first_part.schema
            )
        return self._whole

    def release(self) -> None:
        self._folder.remove(self._name)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all scratch tables created in a block or decorated job on exit.

    The result of the block or job must not depend on any of these tables.
    """
    token = _scoped_tables.set([])
    try:
        yield
    finally:
        for folder, name in _scoped_tables.get():
            folder.remove(name)
        _scoped_tables.reset(token)


@contextmanager
def limit_output_files(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Cap write tasks and files per table materialized in a block, based on an estimated size.

    Otherwise, a session tuned for a large input writes thousands of files for each small table
    in a loop.
    """
    cores = spark.sparkContext.defaultParallelism
    token = _file_limit.set(
        max(n_bytes // _TARGET_FILE_BYTES + 1, min(cores, n_bytes >> 20))
    )
    try:
        yield
    finally:
        _file_limit.reset(token)


def _allocate_table(spark: SparkSession) -> tuple[TemporaryFolder, str]:
    location = _get_app_temp_folder(spark), f"table-{uuid4().hex}"
    _scoped_tables.get([]).append(location)
    return location


def _get_app_temp_folder(spark: SparkSession) -> TemporaryFolder:
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _temp_folders:
        _temp_folders[checkpoint_dir] = TemporaryFolder(spark, checkpoint_dir)
    return _temp_folders[checkpoint_dir]
