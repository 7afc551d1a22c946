"""Read lines from large files with Spark's built-in text reader, bypassing Python workers.

The reader splits both uncompressed and bzip2 files. Since bzip2 blocks can be located from any
offset, many tasks can decompress a single dump in parallel. However, the reader does not support
every file name and takes an explicit list of files. ``FileSet`` therefore uses it for large,
supported files and reads the rest itself.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.filesystem import FileSystem
from triplemill.sizing import create_small_df

# Spark skips hidden files, treats some paths as globs, and handles some compression codecs
# differently or not at all.
_HIDDEN_FILE_PATTERN = r"/[_.][^/]*\z|\._COPYING_\z"
_UNSAFE_PATH_PATTERN = r":[^/]*\z|[*?\[\]{}\\]"
_CODEC_MISMATCH_PATTERN = (
    r"(?i:\.(?:lz4|zstd?|gzip|snappy|deflate))\z|\.(?!gz\z|bz2\z)(?i:gz|bz2)\z"
)


def is_scannable(location_col: str) -> Column:
    """Check whether Spark's text reader would read a file the same way as a Python task."""
    return ~F.col(location_col).rlike(
        f"{_HIDDEN_FILE_PATTERN}|{_UNSAFE_PATH_PATTERN}|{_CODEC_MISMATCH_PATTERN}"
    )


def scan_lines(spark: SparkSession, file_names: Mapping[str, str]) -> DataFrame:
    """Read files into ``file_name, block, sequence, line_text`` rows.

    ``file_names`` maps the location of each file to its name.
    """
    filesystem = FileSystem(spark, next(iter(file_names)))
    lookup_df = create_small_df(
        spark,
        zip(map(filesystem.uri, file_names), file_names.values()),
        "uri string, n string",
    )
    lines = spark.read.text(list(file_names), recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("sequence"),
        F.col("value").alias("line_text"),
    )
    joined_df = lines.join(F.broadcast(lookup_df), "uri", "left")
    file_name = F.coalesce(
        "n", F.raise_error(F.concat(F.lit("An unlisted file was read: "), "uri"))
    )
    return joined_df.select(
        file_name.alias("file_name"), "block", "sequence", "line_text"
    )
