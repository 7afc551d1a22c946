"""Read directories of text files as DataFrames of file listings, lines or whole-file contents.

Spark's built-in readers skip file names that start with ``_`` or ``.``, and fail on names that
contain a colon. An audit must cover every file, so Python tasks list the directories and read the
files, except for large files with names that Spark supports. The listing is materialized as a
distributed table and is never collected on a single machine.

Directory trees are listed breadth-first. Each task lists a bounded number of directories and prunes
those that cannot match the path globs. Unvisited directories are repartitioned for the next round.
"""

from __future__ import annotations

import codecs
import posixpath
import re
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplemill.filesystem import FileSystem
from triplemill.functions.text import full_match
from triplemill.scratch import materialize, release
from triplemill.session import register_module_by_value
from triplemill.sizing import create_small_df
from triplemill.sources.line_scan import is_scannable, scan_lines
from triplemill.sources.task_files import (
    COMPRESSED_SUFFIX_PATTERN,
    list_folder,
    open_file_system,
    read_blocks,
)

register_module_by_value(__name__)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
BLOCK_BYTES = 2 << 20
FOLDERS_PER_TASK = 200
MIN_SCANNED_BYTES = 256 << 10
MAX_SCANNED_FILES = (
    10_000  # Python tasks read files beyond this limit, with identical results.
)

FileEntry = tuple[str, int | None]  # (location, size); size is None for directories.

_TASK_BYTES = 32 << 20
_ENTRIES_PER_BATCH = 10_000
_ENTRIES = "location string, size_bytes bigint"
_GLOB_PART = re.compile(r"/[^/]*[*?\[{].*", re.DOTALL)
_GLOB_SIGNS = {"*": "[^/]*", "?": "[^/]", "{": "(?:", "}": ")"}
# Matches the checksum sidecar files that Hadoop writes next to local files.
_CHECKSUM_FILE = r".*/\.[^/]+\.crc"


class FileSet:
    """A set of files selected by path, by glob, or by matching ``pattern`` within directories.

    Each file is identified by a ``file_name`` relative to the deepest common directory of the input
    paths, so names and anything derived from them do not depend on where the tree is mounted.
    A missing path or unmatched glob raises an error, as does a directory with no matching files if
    ``required`` is set. ``block_bytes`` splits every larger file into blocks of about that size.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: str | Sequence[str],
        pattern: str = "*",
        recursive: bool = True,
        required: bool = False,
        block_bytes: int | None = None,
    ) -> None:
        self.spark, self.block_bytes = spark, block_bytes
        paths = [paths] if isinstance(paths, str) else list(paths)
        locations = [FileSystem(spark, path).qualified(path) for path in paths]
        starts = [_resolve_listing_root(location) for location in locations]
        folders = [
            start if size is None else posixpath.dirname(start)
            for start, size in starts
        ]
        root = "/".join(
            posixpath.commonprefix([folder.split("/") for folder in folders])
        )
        relative_path = F.substr("location", F.lit(len(root.rstrip("/")) + 2))

        suffix_regex = (
            f"(?:{'(?:/.*)?' if recursive else ''}/{glob_to_regex(pattern)})?"
        )
        is_selected = [
            full_match(
                "location",
                (re.escape if location == start else glob_to_regex)(location)
                + suffix_regex,
            )
            for location, (start, _) in zip(locations, starts, strict=True)
        ]
        folder_regex = "|".join(
            _build_folder_regex(location, start, recursive)
            for location, (start, _) in zip(locations, starts, strict=True)
        )
        files, stats = _list_files(spark, starts, folder_regex, is_selected)
        self._files = files.withColumn("file_name", relative_path)
        max_size, total_size, self._n_with_text, *match_counts = stats
        self.largest_bytes = max_size or 0
        self.total_bytes = total_size or 0
        for location, (start, _), count in zip(
            locations, starts, match_counts, strict=True
        ):
            if not count and (required or location != start):
                raise FileNotFoundError(f"No file of {location} matches {pattern}")

    def listing(self) -> DataFrame:
        """Return ``file_name, size_bytes`` for every file, including empty files."""
        return self._files.select("file_name", "size_bytes")

    def contents(self, max_bytes: int) -> DataFrame:
        """Return ``file_name, text`` for non-empty files up to ``max_bytes``, stripping any BOM."""
        small_files = self._files.where(
            _estimate_uncompressed_bytes().between(1, max_bytes)
        )
        return self._read(
            small_files.withColumn("start", F.lit(0)), max_bytes, b"\n"
        ).drop("block")

    def blocks(self, end: bytes, above_bytes: int) -> DataFrame:
        """Return ``file_name, block, text`` for files larger than ``above_bytes``.

        Blocks are split after a match of the delimiter pattern ``end``.
        """
        return self._read(self._ranges(above_bytes), self._block_size(), end)

    def lines(self) -> DataFrame:
        """Return ``file_name, block, sequence, line_text`` per line, splitting on LF, CRLF or CR.

        ``sequence`` orders lines within a block; ``add_line_numbers`` converts it to line numbers.
        """
        scanned_files = self._scanned_files()
        ranges = self._ranges(0)
        line_dfs = [scan_lines(self.spark, scanned_files)] if scanned_files else []
        if not scanned_files or len(scanned_files) < self._n_with_text:
            remaining_ranges = ranges.where(~F.col("location").isin(*scanned_files))
            lines = self._read(
                remaining_ranges, self._block_size(), rb"\n|\r(?!\n)", by_line=True
            )
            line_dfs.append(lines.withColumnRenamed("text", "line_text"))
        return reduce(DataFrame.unionByName, line_dfs)

    def _scanned_files(self) -> dict[str, str]:
        """Map location to file name for the largest files that Spark's text reader supports."""
        if self.largest_bytes < MIN_SCANNED_BYTES:
            return {}
        large_files = self._files.where(
            _estimate_uncompressed_bytes() >= MIN_SCANNED_BYTES
        )
        sorted_files = large_files.where(is_scannable("location")).orderBy(
            F.desc("size_bytes")
        )
        return dict(
            sorted_files.select("location", "file_name").take(MAX_SCANNED_FILES)
        )

    def _block_size(self) -> int:
        return self.block_bytes or BLOCK_BYTES

    def _ranges(self, above_bytes: int) -> DataFrame:
        max_offset = F.when(_is_compressed(), 0).otherwise(
            F.greatest("size_bytes", F.lit(1)) - 1
        )
        offsets = F.explode(F.sequence(F.lit(0), max_offset, F.lit(self._block_size())))
        return self._files.where(
            _estimate_uncompressed_bytes() > above_bytes
        ).withColumn("start", offsets)

    def _read(
        self, ranges: DataFrame, size: int, end: bytes, by_line: bool = False
    ) -> DataFrame:
        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (_to_line_batches if by_line else _to_block_batches)(
                _iter_file_blocks(batches, size, end)
            )

        parallelism = self.spark.sparkContext.defaultParallelism
        n_tasks = max(
            min(parallelism, (self.total_bytes >> 18) + 1),
            self.total_bytes // _TASK_BYTES,
        )
        partitioned_df = ranges.select("file_name", "location", "start").repartition(
            n_tasks
        )
        schema = f"file_name string, block bigint, {'sequence bigint, ' * by_line}text binary"
        return partitioned_df.mapInArrow(read_partition, schema).withColumn(
            "text", F.col("text").cast("string")
        )


def glob_to_regex(glob: str) -> str:
    """Convert a glob to a regex, supporting ``*``, ``?``, ``[a-z]`` and ``{a,b}``."""

    def translate_token(match: re.Match) -> str:
        if match[1]:
            return match[1].replace("[!", "[^")
        return "|" if match[2] else _GLOB_SIGNS.get(match[0], re.escape(match[0][-1]))

    return re.sub(r"(?s)(\[[^\]]+\])|(,(?=[^{]*\}))|\\?.", translate_token, glob)


def add_line_numbers(lines: DataFrame, wanted: Column) -> DataFrame:
    """Filter by ``wanted`` and replace ``block`` and ``sequence`` with a per-file ``line_no``.

    Line numbers are 1-based. ``lines`` is read twice and must contain a row for every line. Only
    the matching rows and one count per block are shuffled.
    """
    block_stats = lines.groupBy("file_name", "block").agg(
        F.min("sequence").alias("first"), F.count("*").alias("n")
    )
    running_count = F.sum("n").over(Window.partitionBy("file_name").orderBy("block"))
    line_offset = running_count - F.col("n") - F.col("first") + 1
    joined_df = lines.where(wanted).join(
        block_stats.select("file_name", "block", line_offset.alias("shift")),
        ["file_name", "block"],
    )
    return joined_df.withColumn("line_no", F.expr("sequence + shift")).drop(
        "block", "sequence", "shift"
    )


def _is_compressed() -> Column:
    return F.col("location").rlike(COMPRESSED_SUFFIX_PATTERN) & (
        F.col("size_bytes") > 0
    )


def _estimate_uncompressed_bytes() -> Column:
    """Return the file size, or a huge value for compressed files, which can expand to any size."""
    return F.when(_is_compressed(), 1 << 62).otherwise(F.col("size_bytes"))


def _resolve_listing_root(location: str) -> tuple[str, int | None]:
    """Return the entry at ``location``, falling back to the directory above its first wildcard."""
    for candidate in (location, _GLOB_PART.sub("", location)):
        filesystem, path = open_file_system(candidate)
        if (entry := filesystem.get_file_info(path)).type != fs.FileType.NotFound:
            return candidate, entry.size
    raise FileNotFoundError(f"{location} does not exist")


def _build_folder_regex(location: str, start: str, recursive: bool) -> str:
    """Build a regex for directories at or below ``start`` that may contain matching files."""
    segments = location.removeprefix(start).split("/")[1:]
    suffix_regex = "(?:/.*)?" if recursive else ""
    for segment in reversed(segments):
        # Brace alternatives that span multiple path segments fall back to matching any subpath.
        is_balanced = segment.count("{") == segment.count("}")
        suffix_regex = (
            f"(?:/{glob_to_regex(segment)}{suffix_regex})?"
            if is_balanced
            else "(?:/.*)?"
        )
    return re.escape(start) + suffix_regex


def _list_files(
    spark: SparkSession,
    starts: Sequence[FileEntry],
    on_the_way: str,
    is_selected: Sequence[Column],
) -> tuple[DataFrame, Sequence[int | None]]:
    """Return a materialized ``location, size_bytes`` table of selected files, and its statistics.

    The statistics are the maximum estimated uncompressed size, the total size, the non-empty file
    count, and a match count for each condition in ``is_selected``.
    """
    is_folder = F.isnull("size_bytes")
    size = F.col("size_bytes")
    is_included = F.array_contains("selected_by", True) & ~full_match(
        "location", _CHECKSUM_FILE
    )
    match_counts = [
        F.count_if(F.col("selected_by")[i]) for i in range(len(is_selected))
    ]
    agg_exprs = (
        F.max(_estimate_uncompressed_bytes()),
        F.sum(size),
        F.count_if(size > 0),
        *match_counts,
    )
    walk = partial(_walk_folders, on_the_way=on_the_way, budget=FOLDERS_PER_TASK)

    levels = []
    pending_df = create_small_df(spark, starts, _ENTRIES)
    while True:
        entries = pending_df.mapInArrow(walk, _ENTRIES).withColumn(
            "selected_by", F.array(*is_selected)
        )
        levels.append(materialize(entries.where(is_folder | is_included)))
        n_pending, *stats = levels[-1].agg(F.count_if(is_folder), *agg_exprs).first()
        if not n_pending:
            break
        parallelism = spark.sparkContext.defaultParallelism
        n_tasks = max(min(n_pending, parallelism), 2 * n_pending // FOLDERS_PER_TASK)
        pending_df = (
            levels[-1]
            .where(is_folder)
            .drop("selected_by")
            .repartition(n_tasks, "location")
        )
    if len(levels) == len(starts) == 1:
        return levels[0], stats
    files = materialize(reduce(DataFrame.union, levels).where(~is_folder).distinct())
    for level in levels:
        release(level)
    return files, files.agg(*agg_exprs).first()


def _walk_folders(
    batches: Iterator[pa.RecordBatch], on_the_way: str, budget: int
) -> Iterator[pa.RecordBatch]:
    def walk(entries: Iterable[FileEntry]) -> Iterator[FileEntry]:
        queue, n_listed = deque(entries), 0
        while queue:
            location, size = entry = queue.popleft()
            if size is not None or n_listed == budget:
                yield entry
                continue
            n_listed += 1
            for child in list_folder(location):
                if child[1] is not None:
                    yield child
                elif re.fullmatch(on_the_way, child[0], re.DOTALL):
                    queue.append(child)

    input_entries = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for entries in batched(walk(input_entries), _ENTRIES_PER_BATCH):
        locations, sizes = zip(*entries, strict=True)
        yield pa.record_batch(
            {"location": locations, "size_bytes": pa.array(sizes, pa.int64())}
        )


def _iter_file_blocks(
    batches: Iterator[pa.RecordBatch], size: int, end: bytes
) -> Iterator[tuple[str, int, bytes]]:
    for batch in batches:
        for name, location, start in zip(*batch.to_pydict().values(), strict=True):
            for block, data in read_blocks(location, start, size, end):
                yield name, block, data if block else data.removeprefix(codecs.BOM_UTF8)


def _to_block_batches(
    blocks: Iterator[tuple[str, int, bytes]],
) -> Iterator[pa.RecordBatch]:
    for name, block, data in blocks:
        yield pa.record_batch({"file_name": [name], "block": [block], "text": [data]})


def _to_line_batches(
    blocks: Iterator[tuple[str, int, bytes]],
) -> Iterator[pa.RecordBatch]:
    for name, block, data in blocks:
        if lines := data.splitlines():
            key_columns = {
                "file_name": pa.repeat(name, len(lines)),
                "block": pa.repeat(block, len(lines)),
            }
            yield pa.record_batch(
                key_columns | {"sequence": range(len(lines)), "text": lines}
            )
