"""Inline blank nodes as ``[ ... ]`` and ``( ... )``, as in hand-written Turtle.

A blank node referenced exactly once is inlined, regardless of depth or size. Nodes that are shared
or part of a cycle keep their labels. A node's text is never aggregated: each triple remains a row,
with a ``path`` of the triples leading to it. Sorting by that path puts the rows in document order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.functions.terms import (
    BNODE,
    Term,
    is_blank_node,
    object_kind_is,
    object_is,
)
from triplemill.operators.graph import union_all
from triplemill.operators.joins import join_on
from triplemill.operators.paths import closure, find_reachable_paths
from triplemill.operators.patterns import (
    left_join_details,
    exists,
    matches_pattern,
    not_exists,
)
from triplemill.scratch import materialize
from triplemill.session import register_module_by_value
from triplemill.sources.turtle_terms import TurtleTermFormatter
from triplemill.vocabulary import RDF

register_module_by_value(__name__)

LINE_SORT_COLUMNS = ("top", "path")
LINE_COLUMNS = ("depth", "subject", "predicate", "object")

_LINE_WIDTH = 100
_INDENT = "    "


def build_nested_lines(
    graphs: DataFrame, graph_column: str, formatter: TurtleTermFormatter
) -> DataFrame:
    """Return one row per output line of the materialized graphs.

    The result has ``graph_column``, ``LINE_SORT_COLUMNS`` and ``LINE_COLUMNS``. For an inlined
    node, ``object`` is an opening bracket and the node's lines follow, one level deeper.
    """
    formatted = formatter.spell(graphs).withColumn("rank", F.lit(0))
    has_blank_node = is_blank_node("s") | object_kind_is(BNODE)
    node_keys = {
        "node": F.when(is_blank_node("s"), F.concat_ws(" ", "s", graph_column)),
        "target": F.when(object_kind_is(BNODE), F.concat_ws(" ", "o", graph_column)),
    }
    triples = _with_owners(
        materialize(formatted.where(has_blank_node).withColumns(node_keys))
    )
    paths = _paths(triples)

    inlined_nodes = paths.selectExpr("owner AS child", "true AS opens")
    with_paths = _join_on_nullable_key(
        _join_on_nullable_key(triples, paths, "owner"), inlined_nodes, "child"
    )
    nested = with_paths.where(F.isnull("above") | ~F.col("is_list_link")).withColumns(
        {
            "s": F.coalesce("top", "s"),
            "above": F.coalesce("above", F.array()),
            "object": F.when(F.col("opens"), F.col("bracket")).otherwise(
                F.col("object")
            ),
        }
    )
    flat = formatted.where(~has_blank_node).withColumns(
        {"step": _sibling_sort_key(F.col("o")), "above": F.array()}
    )
    return union_all(nested, flat).selectExpr(
        graph_column,
        "s AS top",
        "concat(above, array(step)) AS path",
        "size(above) AS depth",
        *LINE_COLUMNS[1:],
    )


def render_lines(lines: Iterable[tuple[int, str, str, str]]) -> Iterator[str]:
    """Stream one document's sorted lines as text, keeping only the open levels in memory."""
    levels: list[_Level] = []
    for depth, subject, predicate, value in lines:
        while len(levels) > depth + 1 or (
            levels and not depth and subject != levels[0].opener
        ):
            yield levels.pop().close()
        if not levels:
            levels.append(_Level(subject, _INDENT))
        yield levels[-1].add(predicate, value)
        if value in ("[", "("):
            levels.append(_Level(value, levels[-1].indent + _INDENT * (value == "[")))
    yield from (level.close() for level in reversed(levels))


@dataclass
class _Level:
    """Rendering state of an open statement, node or list. ``opener`` is its subject or bracket."""

    opener: str
    indent: str
    predicate: str = ""
    value: str = ""
    width: int = _LINE_WIDTH // 2

    def add(self, predicate: str, value: str) -> str:
        if self.opener == "(":
            self.width += 1 + len(value)
            prefix = " " if self.width <= _LINE_WIDTH else f"\n{self.indent}{_INDENT}"
            self.width = self.width if prefix == " " else len(prefix) + len(value)
        elif not self.predicate:
            prefix = f"\n{self.indent if self.opener == '[' else self.opener + ' '}{predicate} "
        elif predicate == self.predicate and "[" not in (value, self.value):
            prefix = f" ,\n{self.indent}{_INDENT}"
        else:
            prefix = f" ;\n{self.indent}{predicate} "
        self.predicate, self.value = predicate, value
        return prefix + value

    def close(self) -> str:
        if self.opener == "[":
            return f"\n{self.indent.removeprefix(_INDENT)}]" if self.predicate else "]"
        return " )" if self.opener == "(" else " .\n"


def _with_owners(triples: DataFrame) -> DataFrame:
    """Add each triple's ``step``, its subject's ``owner`` and, for inlinable objects, ``child``.

    A node referenced exactly once is its own owner, except that a list's last cell owns all of the
    list's cells.
    """
    outgoing = triples.dropna(subset="node")
    line = F.struct(
        ~matches_pattern(p=RDF.type),
        "p",
        F.concat_ws(" ", "predicate", "object").alias("text"),
    )
    occurrences = union_all(
        outgoing.select("node", "p", line.alias("line")),
        triples.dropna(subset="target").selectExpr("target AS node"),
    )
    is_list_cell = (
        (F.count("p") == 2) & (F.min("p") == RDF.first) & (F.max("p") == RDF.rest)
    )
    referenced_once = materialize(
        occurrences.groupBy("node")
        .agg(
            F.count_if(F.isnull("p")),
            is_list_cell,
            F.left(F.min("line")["text"], F.lit(_LINE_WIDTH)),
        )
        .toDF("node", "n_referrers", "is_cell", "heading")
        .where("n_referrers = 1")
    )
    rest_edges = exists(
        outgoing.where(matches_pattern(p=RDF.rest)),
        referenced_once.where("is_cell").select("node"),
    )
    last_cells = rest_edges.where(object_is(Term(RDF.nil))).select("node")
    list_cells = find_reachable_paths(
        last_cells, rest_edges.select("target", "node").dropna()
    ).toDF("list", "node", "hops")
    nodes = left_join_details(referenced_once, list_cells).withColumn(
        "owner", F.coalesce("list", "node")
    )

    subjects = nodes.select("node", "owner", "hops")
    objects = nodes.selectExpr(
        "node AS target",
        "owner AS child",
        "heading",
        "if(list IS NULL, '[', '(') AS bracket",
    )
    joined = _join_on_nullable_key(
        _join_on_nullable_key(triples, subjects, "node"), objects, "target"
    )
    ranked = joined.withColumn("rank", F.coalesce(-F.col("hops"), "rank"))
    return materialize(
        ranked.withColumns(
            {
                "step": _sibling_sort_key(F.coalesce("heading", "o")),
                "is_list_link": F.isnotnull("hops") & matches_pattern(p=RDF.rest),
            }
        )
    )


def _paths(triples: DataFrame) -> DataFrame:
    """Return each ``owner`` with its root subject (``top``) and path from that root (``above``)."""
    edges = triples.where("child IS NOT NULL AND NOT is_list_link")
    ancestors = closure(edges.select("child", "owner").dropna())
    cyclic_nodes = ancestors.where("source = target").selectExpr("source AS child")
    steps = not_exists(edges.select("child", "s", "step"), cyclic_nodes)
    ancestors_or_self = ancestors.union(edges.selectExpr("child", "child", "0")).toDF(
        "owner", "child", "hops"
    )
    path_from_root = F.sort_array(F.collect_list(F.struct("hops", "step")), asc=False)[
        "step"
    ]
    by_owner = join_on(ancestors_or_self, steps, "child").groupBy("owner")
    return materialize(
        by_owner.agg(F.max_by("s", "hops").alias("top"), path_from_root.alias("above"))
    )


def _sibling_sort_key(heading: Column) -> Column:
    """Build the sort key for a triple within its subject, or for an item within its list."""
    is_not_type = (~matches_pattern(p=RDF.type)).alias("is_not_type")
    return F.struct("rank", is_not_type, "p", heading.alias("heading"), "object")


def _join_on_nullable_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key``. Rows with a null key bypass the join to avoid skew."""
    joined = join_on(left.dropna(subset=key), right, key, "left")
    return union_all(joined, left.where(F.isnull(key)))
