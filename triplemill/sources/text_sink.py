"""Write folders of text part files directly from tasks and commit them with a manifest.

Spark's own writer renames every part file, and on an object store a rename is a copy. Here a task
writes directly to ``part-0000007.ttl``, so two runs can be compared file by file. Later attempts at
the same partition use a unique file name that sorts to the same position. Spark reports one
successful attempt per partition, and the manifest lists those files with their sizes. Readers use
the manifest, so they never see output from failed or still-running attempts.
"""

from __future__ import annotations

import bz2
import json
import posixpath
import zlib
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any, BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from triplemill.filesystem import FileSystem
from triplemill.session import register_module_by_value
from triplemill.sources.task_files import PART_NAME, PARTS_MANIFEST, open_file_system

register_module_by_value(__name__)

Renderer = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[str, pa.Array]]]
"""Renders a partition as ``(subfolder, lines)`` chunks. A folder's chunks must be consecutive."""

_WRITTEN = "folder string, name string, size_bytes bigint, text_crc32 bigint"


def write_parts(
    rows: DataFrame,
    path: str,
    suffix: str,
    render: Renderer,
    folders: Collection[str] = ("",),
) -> None:
    """Write one part file per partition and folder, compressed if ``suffix`` ends in ``.bz2``.

    ``folders`` lists the subfolders that get a part file even if they have no rows; ``''`` means
    ``path`` itself. They must not already exist. If ``folders`` is empty, ``path`` must not exist.
    """
    file_system = FileSystem(rows.sparkSession, path)
    root = file_system.qualified(path)
    for folder in folders or [""]:
        if file_system.exists(posixpath.join(root, folder)):
            raise FileExistsError(posixpath.join(root, folder))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder, chunks in groupby(render(batches), itemgetter(0)):
            part = _write_part(
                posixpath.join(root, folder), suffix, map(itemgetter(1), chunks)
            )
            yield pa.RecordBatch.from_pylist([{"folder": folder} | part])

    manifests: dict[str, dict[str, Any]] = {folder: {} for folder in folders}
    for folder, name, size, checksum in rows.mapInArrow(
        write_partition, _WRITTEN
    ).collect():
        manifests.setdefault(folder, {})[name] = {
            "size_bytes": size,
            "text_crc32": checksum,
        }
    for folder, parts in manifests.items():
        _commit(file_system, posixpath.join(root, folder), parts, suffix)


def _write_part(folder: str, suffix: str, chunks: Iterable[pa.Array]) -> dict[str, Any]:
    task, (arrow_fs, path) = TaskContext.get(), open_file_system(folder)
    name = f"part-{task.partitionId():07d}{suffix}"
    checksum = 0
    arrow_fs.create_dir(path)
    # Attempt numbers restart at 0 when a stage is retried, so the file name must be reserved too.
    file_exists = (
        arrow_fs.get_file_info(posixpath.join(path, name)).type != fs.FileType.NotFound
    )
    if task.attemptNumber() or file_exists:
        name = f"part-{task.partitionId():07d}-{task.taskAttemptId()}{suffix}"
    path = posixpath.join(path, name)
    arrow_fs.open_output_stream(path, compression=None).close()

    with arrow_fs.open_output_stream(path, compression=None) as file:
        with _wrap_with_compression(file, name) as stream:
            for lines in chunks:
                terminated = pc.binary_join_element_wise(lines, "", "\n")
                (text,) = pc.binary_join(
                    pa.ListArray.from_arrays([0, len(terminated)], terminated), ""
                )
                stream.write(text.as_buffer())
                checksum = zlib.crc32(text.as_buffer(), checksum)
    return {
        "name": name,
        "size_bytes": arrow_fs.get_file_info(path).size,
        "text_crc32": checksum,
    }


def _wrap_with_compression(file: pa.NativeFile, name: str) -> BinaryIO:
    return bz2.open(file, "wb") if name.endswith(".bz2") else file


def _commit(
    file_system: FileSystem, folder: str, parts: dict[str, Any], suffix: str
) -> None:
    if not parts:
        parts = {
            f"part-{0:07d}{suffix.removesuffix('.bz2')}": {
                "size_bytes": 0,
                "text_crc32": 0,
            }
        }
        file_system.create_text(posixpath.join(folder, *parts), "")
    file_system.create_text(
        posixpath.join(folder, PARTS_MANIFEST), json.dumps(parts, indent=1)
    )
    # The folder is new, so any unlisted part file is from an uncommitted attempt of this write.
    for name in file_system.children(folder):
        if PART_NAME.fullmatch(name) and name not in parts:
            file_system.remove_file(posixpath.join(folder, name))
