"""Removes every line that repeats an earlier one of the corpus, exactly or within a few edits.

Near repeats are found by a deletion-neighbourhood join (after Bocek et al., "FastSS", 2007).
A variant of a line lacks some characters. Each either closes up, for an insertion in that line, or
leaves a gap, for a substitution. Two lines are within the bound exactly if they have an equal
variant whose gaps and closed deletions on both sides are no more than the bound. So a line need
only be verified against the earliest line of each variant, never against all lines that share it.

A line has about twice as many variants as characters for one edit, and the square of that for two.
Exact steps keep that affordable. Equal lines are merged first. And since ``k`` edits leave one
of ``k + 1`` segments intact, a line that shares no segment has no neighbour and emits no variants.
Lines filled into one template do share a segment. For one edit they are therefore sifted again, by
whether any other line equals them everywhere outside one of several short blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.llm.corpus import (
    document_key,
    join_materialized,
    pack_keyed_rows,
    get_shuffle_partitions,
    unpack_rows,
    sanitized_text,
)
from triplemill.llm.edit_distance import edit_distance
from triplemill.llm.sparse_join import join_sparse
from triplemill.scratch import materialize, release
from triplemill.session import register_module_by_value

register_module_by_value(__name__)

MAX_EDITS = 1
MIN_NEAR_CHARS = 12

_NOT_BLANK = r"[^\x20\x09-\x0D]"
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_GAP = 0x110001  # Characters count from 1, so this is none of them.
_VARIANTS = "line long, variant long, n_closed int, n_edits int"
_VARIANTS_PER_BATCH = 1 << 17
_BLOCKS = 8


def deduplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_near_chars: int = MIN_NEAR_CHARS
) -> DataFrame:
    """``doc_id, text, n_lines, removed_lines`` for every row, its text without the repeated lines.

    Lines end at line feeds and count from 0. A line goes if any earlier one, removed or not and in
    its own document too, is equal to it, or is within ``max_edits`` while both have
    ``min_near_chars`` characters. Blank lines stay, and so do null and empty texts.

    Documents are ordered by id, nulls first, and then by a hash of the text. Rows that are equal in
    both are one document listed twice: they get the same result and do not remove each other. Other
    columns are ignored, and an empty table gives no rows.
    """
    return _rewrite_documents(docs, max_edits, min_near_chars).select(
        "document.doc_id",
        "text",
        F.size("lines").cast("long").alias("n_lines"),
        "removed_lines",
    )


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_near_chars: int = MIN_NEAR_CHARS
) -> DataFrame:
    """The rows with their texts as in ``deduplicate_lines``, except those that lose every line."""
    rows = _rewrite_documents(docs, max_edits, min_near_chars)
    n_filled = F.size(F.filter("lines", lambda line: line.rlike(_NOT_BLANK)))
    n_removed = F.size("removed_lines")
    return unpack_rows(
        rows.where((n_removed == 0) | (n_removed < n_filled)), F.col("text")
    )


def variant_hashes(line: str, max_edits: int) -> Iterator[tuple[np.ndarray, int, int]]:
    """The hashes of all variants, in groups with their numbers of closed and of all deletions."""
    characters = np.frombuffer(line.encode("utf-32-le"), "<u4").astype(np.uint64) + 1
    powers = np.cumprod(np.full(len(characters), _BASE, np.uint64))

    def edit(
        codes: np.ndarray, first: int, n_closed: int, n_edits: int
    ) -> Iterator[tuple]:
        terms = codes * powers[: len(codes)]
        through = np.cumsum(terms)
        head = (through - terms)[first:]
        tail = (through[-1:] - through)[first:]
        starts_run = np.diff(codes[first:], prepend=np.uint64(0)) != 0
        yield (head + tail * _BASE_INVERSE)[starts_run], n_closed + 1, n_edits
        yield head + _GAP * powers[first : len(codes)] + tail, n_closed, n_edits
        for place in range(first, len(codes)) if n_edits < max_edits else ():
            gapped = codes.copy()
            gapped[place] = _GAP
            yield from edit(np.delete(codes, place), place, n_closed + 1, n_edits + 1)
            yield from edit(gapped, place + 1, n_closed, n_edits + 1)

    yield (characters * powers).sum(keepdims=True), 0, 0
    if max_edits:
        yield from edit(characters, 0, 0, 1)


def _rewrite_documents(
    docs: DataFrame, max_edits: int, min_near_chars: int
) -> DataFrame:
    """``document, row, lines, removed_lines, text`` for every row."""
    removed = _find_removed_lines(
        docs.select(document_key(), sanitized_text()), max_edits, min_near_chars
    )
    marked = join_sparse(pack_keyed_rows(docs), removed, "document", "left").select(
        "*", "row.text"
    )
    marked = marked.withColumn("lines", F.split(sanitized_text(), "\n"))
    staying = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines")

    def join_staying(lines: Column) -> Column:
        return F.array_join(
            F.transform(staying, lambda number: F.get(lines, number)), "\n"
        )

    # As the argument of a lambda, the lines cannot be inlined and split again for each number.
    shorter = F.transform(F.array("lines"), join_staying)[0]
    return marked.withColumns(
        {
            "text": F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(
                shorter
            ),
            "removed_lines": F.coalesce("removed_lines", F.array()),
        }
    )


def _find_removed_lines(
    texts: DataFrame, max_edits: int, min_near_chars: int
) -> DataFrame:
    """A stored table of ``document, removed_lines`` for the documents that lose any."""
    exploded = texts.select(
        "document", F.posexplode(F.split("text", "\n")).alias("number", "text")
    )
    placed = exploded.select(F.struct("document", "number").alias("place"), "text")
    measured = placed.where(F.col("text").rlike(_NOT_BLANK)).withColumn(
        "n", F.length("text")
    )
    lines = materialize(
        measured.select(
            "place",
            F.xxhash64("text").alias("low"),
            F.xxhash64("n", "text").alias("high"),
            F.when(F.col("n") >= min_near_chars, _segment_keys(max_edits)).alias(
                "segments"
            ),
        )
    )
    distinct = materialize(
        lines.groupBy("low", "high").agg(
            F.min("place").alias("first"),
            F.count("*").alias("n_copies"),
            F.any_value("segments").alias("segments"),
        )
    )
    copied = distinct.where("n_copies > 1").select("low", "high", "first")
    copies = join_sparse(lines.drop("segments"), copied, ["low", "high"]).where(
        "place != first"
    )
    suspects = _lines_sharing_a_segment(placed, distinct)
    if max_edits == 1:
        suspects, unsifted = _filter_single_edit_candidates(suspects), suspects
        release(unsifted)
    places = copies.select("place").unionByName(_near_repeats(suspects, max_edits))
    numbers = F.array_sort(F.collect_set("place.number")).alias("removed_lines")
    removed = materialize(places.groupBy("place.document").agg(numbers))
    for table in (lines, distinct, suspects):
        release(table)
    return removed


def _segment_keys(max_edits: int) -> Column:
    """Hashes of a line's segments, and of where those of a shorter neighbour could lie in it.

    The shifts are the fewest that miss nothing (Li et al., "Pass-Join", VLDB 2012).
    """
    keys = []
    for shorter in range(max_edits + 1):
        for part in range(max_edits + 1):
            start, end = (
                f"((n - {shorter}) * {i}L div {max_edits + 1})"
                for i in (part, part + 1)
            )
            later = max_edits - part
            for shift in range(
                max(-part, shorter - later), min(part, shorter + later) + 1
            ):
                segment = (
                    f"substr(text, int({start} + {shift + 1}), int({end} - {start}))"
                )
                keys.append(F.expr(f"xxhash64(n - {shorter}, {part}, {segment})"))
    return F.array_distinct(F.array(*keys))


def _lines_sharing_a_segment(placed: DataFrame, distinct: DataFrame) -> DataFrame:
    """A stored table of ``line, place, text``, in which earlier lines have smaller numbers."""
    segments = distinct.select(
        F.col("first").alias("place"), F.explode("segments").alias("key")
    )
    shared = materialize(
        segments.groupBy("key").count().where("count > 1").select("key")
    )
    places = (
        join_sparse(segments, shared, "key", "left_semi").select("place").distinct()
    )
    numbered = places.orderBy("place").withColumn(
        "line", F.monotonically_increasing_id()
    )
    wanted = materialize(numbered)
    suspects = materialize(
        join_sparse(placed, wanted, "place").dropDuplicates(["line"])
    )
    release(shared)
    release(wanted)
    return suspects


def _filter_single_edit_candidates(suspects: DataFrame) -> DataFrame:
    """A stored table of the suspects that could be one edit from another.

    The edit lies in one block of the shorter line, and both have the same text before and after it.
    """
    keys = []
    for n in ("n", "(n - 1)"):
        for block in range(_BLOCKS):
            start, end = (f"int({n} * {i}L div {_BLOCKS})" for i in (block, block + 1))
            keys.append(
                f"xxhash64({n}, {block}, left(text, {start}), right(text, {n} - {end}))"
            )
    measured = suspects.withColumn("n", F.length("text"))
    keyed = measured.selectExpr("line", f"explode(array({', '.join(keys)})) AS key")
    shared = materialize(keyed.groupBy("key").count().where("count > 1").select("key"))
    lines = materialize(
        join_sparse(keyed, shared, "key", "left_semi").select("line").distinct()
    )
    sifted = materialize(join_sparse(suspects, lines, "line", "left_semi"))
    release(shared)
    release(lines)
    return sifted


def _near_repeats(suspects: DataFrame, max_edits: int) -> DataFrame:
    """The ``place`` of each line that is within the bound of an earlier one."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            variants
            for batch in batches
            for variants in _variant_batches(batch, max_edits)
        )

    spread = suspects.select("line", "text").repartition(
        get_shuffle_partitions(suspects), "line"
    )
    variants = spread.mapInArrow(emit, _VARIANTS)
    # Element n is the earliest line that needs at most n closed deletions to reach the variant.
    firsts = [
        F.min(F.when(F.col("n_closed") <= n, F.col("line")))
        for n in range(max_edits + 1)
    ]
    # Lines are distinct, so few variants meet within a task and none is hot: shuffle them at once.
    groups = variants.repartition("variant").groupBy("variant")
    groups = groups.agg(F.array(*firsts).alias("firsts"), F.max("line").alias("last"))
    shared = materialize(groups.where(f"firsts[{max_edits}] < last").drop("last"))
    pairs = materialize(
        join_sparse(variants, shared, "variant")
        .selectExpr("line", f"firsts[{max_edits} - n_edits] AS earlier")
        .where("earlier < line")
        .distinct()
    )
    release(shared)
    earlier = suspects.selectExpr("line AS earlier", "text AS earlier_text")
    both = join_materialized(
        join_materialized(pairs, suspects, "line"), earlier, "earlier"
    )
    return both.where(
        edit_distance("text", "earlier_text", max_edits).isNotNull()
    ).select("place")


def _variant_batches(lines: pa.RecordBatch, max_edits: int) -> Iterator[pa.RecordBatch]:
    groups = (
        (line, *group)
        for line, text in zip(*lines.to_pydict().values(), strict=True)
        for group in variant_hashes(text, max_edits)
    )
    for first in groups:
        some, size = [first], len(first[1])
        while size < _VARIANTS_PER_BATCH and (group := next(groups, None)):
            some.append(group)
            size += len(group[1])
        line, hashes, n_closed, n_edits = zip(*some, strict=True)
        sizes = list(map(len, hashes))
        yield pa.record_batch(
            {
                "line": np.repeat(line, sizes),
                "variant": np.concatenate(hashes).view(np.int64),
                "n_closed": np.repeat(np.int32(n_closed), sizes),
                "n_edits": np.repeat(np.int32(n_edits), sizes),
            }
        )
