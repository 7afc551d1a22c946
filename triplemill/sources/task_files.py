"""File I/O for Python tasks, which cannot access Spark's Hadoop file systems."""

from __future__ import annotations

import io
import json
import posixpath
import re
from collections.abc import Iterable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

from triplemill.session import register_module_by_value

register_module_by_value(__name__)

COMPRESSED_SUFFIX_PATTERN = r"\.(?:gz|bz2|lz4|zst)$"
PARTS_MANIFEST = "_parts.json"
PART_NAME = re.compile(r"part-[0-9]{7}(?:-[0-9]+)?\..+")

_SEARCH_BYTES = 1 << 16


def open_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location to an Arrow file system and a path within it."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    if not rest.startswith("//"):
        return fs.LocalFileSystem(), location
    authority, _, path = rest.removeprefix("//").partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{path}"


def list_folder(location: str) -> list[tuple[str, int | None]]:
    """List a directory's immediate children as ``(location, size)``; subdirectories have size None.

    If the directory has an export manifest, unlisted part files are skipped, and every listed part
    must exist with its recorded size.
    """
    filesystem, path = open_file_system(location)
    entries = filesystem.get_file_info(fs.FileSelector(path))
    sizes = {
        entry.base_name: entry.size
        for entry in entries
        if entry.type != fs.FileType.NotFound
    }
    if sizes.pop(PARTS_MANIFEST, None):
        with filesystem.open_input_stream(
            posixpath.join(path, PARTS_MANIFEST)
        ) as stream:
            manifest = json.loads(stream.read())
        for name, metadata in manifest.items():
            if sizes.get(name) != metadata["size_bytes"]:
                raise OSError(
                    f"{name} is not as {PARTS_MANIFEST} in {location} lists it"
                )
        sizes = {
            n: size
            for n, size in sizes.items()
            if n in manifest or not PART_NAME.fullmatch(n)
        }
    return [(posixpath.join(location, name), size) for name, size in sizes.items()]


def read_blocks(
    location: str, start: int, size: int, delimiter: bytes
) -> Iterator[tuple[int, bytes]]:
    """Yield the lines that start within a byte range as a ``(sort key, data)`` block.

    ``delimiter`` is a regex matching the last byte of a line. Compressed files are not seekable, so
    all their blocks are read sequentially.
    """
    filesystem, path = open_file_system(location)
    if re.search(COMPRESSED_SUFFIX_PATTERN, path):
        with io.BufferedReader(filesystem.open_input_stream(path)) as stream:
            yield from enumerate(_split_stream(stream, size, re.compile(delimiter)))
        return
    with filesystem.open_input_file(path) as file:
        stop = min(start + size, file.size())
        block_start = (
            _find_line_start(file, start, stop, re.compile(delimiter)) if start else 0
        )
        if block_start < stop:
            block_end = _find_line_start(file, stop, file.size(), re.compile(delimiter))
            yield start, file.read_at(block_end - block_start, block_start)


def write_file(location: str, chunks: Iterable[str]) -> None:
    """Write a file atomically via a temporary path, so that task retries are safe."""
    filesystem, path = open_file_system(location)
    filesystem.create_dir(posixpath.dirname(path))
    temp_path = f"{path}.{uuid4().hex}.pending"
    with filesystem.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
        for chunk in chunks:
            stream.write(chunk.encode())
    filesystem.move(temp_path, path)


def _split_stream(
    stream: io.BufferedReader, size: int, delimiter: re.Pattern[bytes]
) -> Iterator[bytes]:
    buffer = bytearray()
    while chunk := stream.read(size):
        search_start = max(len(buffer), size) - 1
        buffer += chunk
        # The pattern may use a one-byte lookahead, so defer a match at the end of the buffer.
        if (match := delimiter.search(buffer, search_start)) and match.end() < len(
            buffer
        ):
            yield bytes(buffer[: match.end()])
            del buffer[: match.end()]
    if buffer:
        yield bytes(buffer)


def _find_line_start(
    file: pa.NativeFile, position: int, limit: int, delimiter: re.Pattern[bytes]
) -> int:
    """Return the offset of the first line starting at or after ``position``, capped at ``limit``."""
    for offset in range(position - 1, limit, _SEARCH_BYTES):
        match = delimiter.search(file.read_at(_SEARCH_BYTES + 1, offset))
        if match and match.end() <= _SEARCH_BYTES:
            return min(offset + match.end(), limit)
    return limit
