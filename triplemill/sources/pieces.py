"""Read files with multiline records in parallel, so that no task reads an entire large file.

Spark cannot split CSV, Turtle or XML, because a record delimiter may appear inside quotes, which can
only be detected by parsing from the start of the file. This module speculatively scans each chunk
for every possible initial quote state. A pass over these small per-chunk summaries then resolves
the actual states, and the chunks are re-split at record boundaries (based on Ge, Li, Eilebrecht,
Chandramouli and Kossmann, SIGMOD 2019).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplemill.scratch import materialize, release
from triplemill.session import register_module_by_value
from triplemill.sources.files import FileSet

register_module_by_value(__name__)

# Files large enough to cause straggler tasks are split. These values bound the size threshold.
MIN_CUT_FILE_BYTES = 16 << 20
MAX_WHOLE_FILE_BYTES = 64 << 20

_BLOCK = ["file_name", "block"]
_CHUNK = ["file_name", "offset"]


@dataclass(frozen=True)
class RecordSyntax:
    """Syntax rules for dividing a file format into self-contained splits.

    ``quotes`` are the quote delimiters that may enclose a ``chunk_end``. The ``closing`` pattern
    matches any delimiter that could close a quote, ``token`` matches any part of a record with
    balanced quotes, and ``end`` matches a record terminator. ``declared`` extracts the declarations
    that later splits depend on, such as a header, and ``accumulate`` adds them to the preamble.

    ``line_quotes`` are additional quotes that close implicitly at the end of the line or file.

    ``pause`` supports formats with very large records. It matches up to the first safe split point
    within a record, and is used for chunks that contain no record terminator.
    """

    quotes: tuple[str, ...]
    closing: str
    token: str
    end: str
    declared: Callable[[], Column] | None = None
    accumulate: Callable[[str, Any], str] | None = None
    line_quotes: tuple[str, ...] = ()
    pause: str | None = None
    chunk_end: bytes = b"\n"

    @property
    def states(self) -> tuple[str, ...]:
        """The possible quote states at the start of a chunk, with the unquoted state first."""
        return "", *self.quotes, *self.line_quotes


def read_pieces(files: FileSet, syntax: RecordSyntax) -> DataFrame:
    """Return ``file_name, offset, first_line, preamble, text, pauses`` for each file split.

    A small file is a single split. ``offset`` is the split's 0-based character offset. Splits hold
    complete records, unless ``pauses`` is true: then the last record continues in the next split.
    """
    bytes_per_core = files.total_bytes // files.spark.sparkContext.defaultParallelism
    threshold = files.block_bytes or min(
        max(2 * bytes_per_core, MIN_CUT_FILE_BYTES), MAX_WHOLE_FILE_BYTES
    )
    small_files = files.contents(threshold).selectExpr(
        "file_name",
        "0L AS offset",
        "1L AS first_line",
        "'' AS preamble",
        "text",
        "false AS pauses",
    )
    if files.largest_bytes <= threshold:
        return small_files
    chunks = materialize(
        _summarise_chunks(files.blocks(syntax.chunk_end, above_bytes=threshold), syntax)
    )
    positions = _place(chunks, syntax)
    split_points = _find_split_points(chunks, positions, syntax)
    splits = materialize(_split_chunks(chunks, split_points))
    for df in (chunks, positions, split_points):
        release(df)
    if syntax.declared is None:
        return small_files.unionByName(splits.withColumn("preamble", F.lit("")))
    preambles = _propagate_state(
        splits.select(*_CHUNK, syntax.declared()), syntax.accumulate, "preamble"
    )
    return small_files.unionByName(splits.join(preambles, _CHUNK))


def _summarise_chunks(chunks: DataFrame, syntax: RecordSyntax) -> DataFrame:
    """Add each chunk's size and its final quote state for every possible initial state."""
    quote_regex = "|".join(map(re.escape, syntax.states[1:]))
    unclosed_quote_regex = rf"\A(?:{syntax.token}|{syntax.end})*+({quote_regex})?"
    end_states = [
        F.regexp_extract(
            F.concat(_open_quote_prefix(F.lit(quote)), "text"), unclosed_quote_regex, 1
        )
        for quote in syntax.states
    ]
    return chunks.withColumns(
        {
            "n_characters": F.length("text"),
            "n_lines": F.regexp_count("text", F.lit("\n")),
            "outcomes": F.array(*end_states),
            "closes": F.col("text").rlike(syntax.closing),
        }
    )


def _place(chunks: DataFrame, syntax: RecordSyntax) -> DataFrame:
    """Materialize each chunk's ``offset``, ``first_line`` and initial ``quote`` state."""
    file_window = Window.partitionBy("file_name").orderBy("block")
    positions = chunks.select(
        *_BLOCK,
        "outcomes",
        (F.sum("n_characters").over(file_window) - F.col("n_characters")).alias(
            "offset"
        ),
        (F.sum("n_lines").over(file_window) - F.col("n_lines") + 1).alias("first_line"),
        F.bool_or("closes")
        .over(file_window.orderBy(F.desc("block")))
        .alias("will_close"),
    )
    states = syntax.states
    open_quotes = _propagate_state(
        positions.select(*_CHUNK, "outcomes"),
        lambda quote, end_states: end_states[states.index(quote)],
        "quote",
    )
    # Ignore an unterminated quote so that it does not consume the rest of the file.
    is_terminated = F.col("will_close") | F.col("quote").isin(*syntax.line_quotes)
    quote = F.when(is_terminated, F.col("quote")).otherwise("")
    resolved_df = positions.join(open_quotes, _CHUNK).withColumn("quote", quote)
    result_df = materialize(resolved_df.drop("outcomes", "will_close"))
    release(open_quotes)
    return result_df


def _find_split_points(
    chunks: DataFrame, positions: DataFrame, syntax: RecordSyntax
) -> DataFrame:
    """Materialize each chunk's split point (``cut``), which is null if the chunk has none.

    ``owner`` is the offset of the chunk where the preceding split starts.
    """
    quote_prefix = _open_quote_prefix(F.col("quote"))

    def find_match_end(pattern: str) -> Column:
        matched = F.regexp_extract(
            F.concat(quote_prefix, "text"), rf"\A(?:{pattern})", 0
        )
        return F.nullif(F.length(matched), F.lit(0)) - F.length(quote_prefix)

    record_end = find_match_end(f"(?:{syntax.token})*+(?:{syntax.end})")
    fallback_point = find_match_end(syntax.pause) if syntax.pause else F.lit(None)
    split_point = F.when(F.col("offset") == 0, 0).otherwise(
        F.coalesce("record_end", fallback_point)
    )
    joined_df = chunks.join(positions, _BLOCK).withColumn("record_end", record_end)
    split_points = joined_df.select(
        *positions.columns,
        split_point.alias("cut"),
        F.expr("record_end IS NULL resumes"),
    )
    file_window = Window.partitionBy("file_name").orderBy("block")
    owner_offset = F.max(F.when(F.isnotnull("cut"), F.col("offset")))
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return materialize(
        split_points.withColumn("owner", owner_offset.over(preceding_window))
    )


def _open_quote_prefix(quote: Column) -> Column:
    """Build a prefix that opens ``quote``, padded to separate it from any quote that follows."""
    return F.when(F.length(quote) > 0, F.concat(quote, F.lit("x"))).otherwise("")


def _split_chunks(chunks: DataFrame, split_points: DataFrame) -> DataFrame:
    """Build splits by appending the text before each chunk's split point to the preceding split."""
    joined_df = chunks.join(split_points, _BLOCK).withColumn(
        "head", F.coalesce(F.left("text", "cut"), "text")
    )
    sorted_heads = F.sort_array(F.collect_list(F.struct("block", "head")))
    ends_mid_record = F.bool_or(F.col("resumes") & F.isnotnull("cut"))
    tails = joined_df.groupBy("file_name", F.col("owner").alias("offset")).agg(
        F.array_join(sorted_heads["head"], "").alias("tail"),
        ends_mid_record.alias("pauses"),
    )
    return (
        joined_df.dropna(subset="cut")
        .join(materialize(tails), _CHUNK, "left")
        .select(
            "file_name",
            F.expr("offset + cut").alias("offset"),
            (F.col("first_line") + F.regexp_count("head", F.lit("\n"))).alias(
                "first_line"
            ),
            F.concat_ws("", F.expr("substr(text, cut + 1)"), "tail").alias("text"),
            F.coalesce("pauses", F.lit(False)).alias("pauses"),
        )
    )


def _propagate_state(
    summaries: DataFrame, step: Callable[[str, Any], str], name: str
) -> DataFrame:
    """Compute the state before each ``file_name, offset, summary`` row by applying ``step`` in order.

    This is the only sequential stage. It streams over each file's small per-chunk summaries and
    never reads the chunk data.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_file, state = None, ""
        for batch in batches:
            states = []
            for file_name, _, summary in zip(*batch.to_pydict().values(), strict=True):
                if file_name != current_file:
                    current_file, state = file_name, ""
                states.append(state)
                state = step(state, summary)
            yield batch.select(_CHUNK).append_column(
                name, pa.array(states, pa.string())
            )

    partitioned_df = summaries.toDF(*_CHUNK, "summary").repartition("file_name")
    schema = f"file_name string, offset bigint, {name} string"
    return materialize(
        partitioned_df.sortWithinPartitions(*_CHUNK).mapInArrow(scan_partition, schema)
    )
