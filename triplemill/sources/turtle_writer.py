"""Write graphs as prefixed Turtle, grouped by subject and predicate.

Statements are never collected per subject. Triples are sorted and punctuation is derived from
adjacent rows, so a subject of any size can be streamed and may continue in the next file.

Each file is valid on its own. Files from the same export share blank-node labels: concatenate them,
or read them with ``shared_labels``, to reconstruct the graph.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from functools import partial, reduce
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.filesystem import FileSystem
from triplemill.functions.terms import OBJECT_COLUMNS, TRIPLE_COLUMNS
from triplemill.operators.canonical import canonicalize_blank_nodes
from triplemill.operators.graph import merge, union_all
from triplemill.scratch import materialize
from triplemill.session import register_module_by_value
from triplemill.sources.task_files import write_file
from triplemill.sources.text_sink import write_parts
from triplemill.sources.turtle_nesting import (
    LINE_COLUMNS,
    LINE_SORT_COLUMNS,
    build_nested_lines,
    render_lines,
)
from triplemill.sources.turtle_terms import TurtleTermFormatter
from triplemill.vocabulary import RDF

register_module_by_value(__name__)

MAX_SORTED_REPEATS = 100_000

_REPEAT_CELLS = 1 << 12
_ORDER = ("s", "is_not_type", "p", *OBJECT_COLUMNS)
_SPELT = ("document", "subject", "predicate", "object")


def write_turtle(
    graph: DataFrame, path: str, prefixes: Mapping[str, str], n_files: int | None = None
) -> None:
    """Write the graph to a new folder of ``.ttl`` files, globally sorted in file name order.

    Triples are sorted by subject, then predicate (``rdf:type`` first), then object. Unless
    ``n_files`` is given, the number of files depends on the size of the graph.
    """
    partition_args = _ORDER if n_files is None else (n_files, *_ORDER)
    partitioned = _with_sort_keys(graph, F.lit("")).repartitionByRange(*partition_args)
    _write(partitioned, path, prefixes)


def write_turtle_deduplicated(
    triples: DataFrame, path: str, prefixes: Mapping[str, str]
) -> None:
    """Write distinct triples like ``write_turtle``, sorting and deduplicating in one shuffle.

    All duplicates of a triple go to the same task, so to avoid skew the input is deduplicated first
    if any triple may have a very large number of them.
    """
    bucket_counts = triples.groupBy(
        F.pmod(F.xxhash64(*TRIPLE_COLUMNS), F.lit(_REPEAT_CELLS))
    ).count()
    skew = (
        bucket_counts.agg(F.max("count") - F.sum("count") / _REPEAT_CELLS).first()[0]
        or 0
    )
    rows = merge(triples) if skew > MAX_SORTED_REPEATS else triples
    sorted_rows = (
        _with_sort_keys(rows, F.lit(""))
        .repartitionByRange(*_ORDER)
        .sortWithinPartitions(*_ORDER)
    )
    formatter = TurtleTermFormatter(prefixes)
    formatted = formatter.spell(sorted_rows).select(
        *_SPELT, F.xxhash64(*OBJECT_COLUMNS).alias("term")
    )
    render = partial(_render_batches, header=formatter.header)
    write_parts(
        formatted, path, ".ttl", lambda batches: render(_deduplicate_sorted(batches))
    )


def write_turtle_unordered(
    graph: DataFrame, path: str, prefixes: Mapping[str, str]
) -> None:
    """Write the existing partitions without a shuffle. Triples are grouped only within a file."""
    _write(_with_sort_keys(graph, F.lit("")), path, prefixes)


def write_turtle_partitioned(
    graphs: DataFrame,
    graph_column: str,
    path: str,
    prefixes: Mapping[str, str],
    names: Collection[str] = (),
) -> None:
    """Write each graph like ``write_turtle`` to a folder named after it, using a single sort.

    If all ``names`` are given, empty graphs are written too, and ``path`` may contain other files.
    """
    partitioned = _with_sort_keys(graphs, F.col(graph_column)).repartitionByRange(
        "document", *_ORDER
    )
    _write(partitioned, path, prefixes, names)


def write_canonical_files(
    graphs: DataFrame,
    graph_column: str,
    names: DataFrame,
    path: str,
    prefixes: Mapping[str, str],
) -> None:
    """Write one file per relative name, in a canonical layout independent of source formatting.

    ``graph_column`` holds the file name for each triple in the materialized table. Blank nodes are
    inlined where possible and otherwise labelled by their content. A large file's triples are
    nested and formatted in parallel; a single task then sorts them and streams them to the file.
    """
    formatter = TurtleTermFormatter(prefixes)
    folder = FileSystem(graphs.sparkSession, path).qualified(path)
    header = formatter.header

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for name, file_rows in groupby(rows, itemgetter(0)):
            body = render_lines(row[1:] for row in file_rows if row[-1] is not None)
            first_chunk = next(body, "")
            write_file(
                f"{folder}/{name}", chain([first_chunk and header, first_chunk], body)
            )
            yield pa.record_batch({"name": [name]})

    lines = union_all(
        build_nested_lines(
            materialize(canonicalize_blank_nodes(graphs, graph_column)),
            graph_column,
            formatter,
        ),
        names,
    )
    sorted_lines = (
        lines.repartition(graph_column)
        .sortWithinPartitions(graph_column, *LINE_SORT_COLUMNS)
        .select(graph_column, *LINE_COLUMNS)
    )
    sorted_lines.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()


def _with_sort_keys(graph: DataFrame, document: Column) -> DataFrame:
    is_not_type = (F.col("p") != RDF.type).alias("is_not_type")
    return graph.select(document.alias("document"), is_not_type, *TRIPLE_COLUMNS)


def _write(
    triples: DataFrame,
    path: str,
    prefixes: Mapping[str, str],
    documents: Collection[str] = ("",),
) -> None:
    formatter = TurtleTermFormatter(prefixes)
    formatted = formatter.spell(
        triples.sortWithinPartitions("document", *_ORDER)
    ).select(*_SPELT)
    write_parts(
        formatted,
        path,
        ".ttl",
        partial(_render_batches, header=formatter.header),
        documents,
    )


def _deduplicate_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop consecutive duplicate rows and select the formatted columns."""
    last_row = None
    for batch in filter(len, batches):
        if last_row is None:
            last_row = batch.take(pa.nulls(1, pa.int32()))
        previous_rows = pa.concat_batches([last_row, batch[:-1]])
        last_row = batch[-1:]
        is_duplicate = reduce(
            pc.and_, map(pc.equal, batch.columns, previous_rows.columns)
        ).fill_null(False)
        yield batch.select(_SPELT).filter(pc.invert(is_duplicate))


def _render_batches(
    batches: Iterator[pa.RecordBatch], header: str
) -> Iterator[tuple[str, pa.Array]]:
    """Render sorted rows using a sliding window with one row of context on each side."""
    sentinel = pa.record_batch({name: pa.nulls(1, pa.string()) for name in _SPELT})
    context = sentinel
    for batch in chain(batches, [sentinel]):
        window = pa.concat_batches([context, batch.cast(sentinel.schema)])
        context, rows = window[-2:], window[1:-1]
        if rows.num_rows:
            lines = _format_rows(window[:-2], rows, window[2:], header)
            runs = pc.run_end_encode(rows["document"])
            bounds = pairwise([0, *runs.run_ends.to_pylist()])
            for document, (start, stop) in zip(
                runs.values.to_pylist(), bounds, strict=True
            ):
                yield document, lines[start:stop]


def _format_rows(
    before: pa.RecordBatch, rows: pa.RecordBatch, after: pa.RecordBatch, header: str
) -> pa.Array:
    in_document, in_statement, in_list = _compare_adjacent_rows(rows, before)
    _, statement_continues, list_continues = _compare_adjacent_rows(rows, after)
    statement_start = _concat(
        pc.if_else(in_document, "", header), "\n", rows["subject"], " "
    )
    line_prefix = _concat(
        pc.if_else(in_statement, "    ", statement_start), rows["predicate"], " "
    )
    terminator = pc.if_else(
        list_continues, " ,", pc.if_else(statement_continues, " ;", " .")
    )
    return _concat(
        pc.if_else(in_list, "        ", line_prefix), rows["object"], terminator
    )


def _compare_adjacent_rows(
    rows: pa.RecordBatch, adjacent_rows: pa.RecordBatch
) -> tuple[pa.Array, ...]:
    """Return whether each row shares its document, statement and object list with its neighbour."""
    same_document, same_subject, same_predicate = (
        pc.equal(rows[name], adjacent_rows[name]).fill_null(False)
        for name in ("document", "subject", "predicate")
    )
    same_statement = pc.and_(same_document, same_subject)
    return same_document, same_statement, pc.and_(same_statement, same_predicate)


def _concat(*parts: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*parts, "")
