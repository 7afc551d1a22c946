"""Set operations on graphs: merge, difference and update.

Inputs can be any DataFrame with the six triple columns and may contain duplicates. Triples are
always grouped by all six columns, so frequent subjects or predicates do not become hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from triplemill.functions.terms import TRIPLE_COLUMNS
from triplemill.scratch import materialize

ADDED, REMOVED = "added", "removed"

_HELD, _INSERTED, _DELETED = 1, 2, 4


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def statements(*tables: DataFrame) -> DataFrame:
    """Union the triple columns of the tables without the cost of deduplication."""
    return union_all(*(table.select(*TRIPLE_COLUMNS) for table in tables))


def merge(*tables: DataFrame) -> DataFrame:
    """Return the distinct triples across all tables."""
    return statements(*tables).distinct()


def merge_with_provenance(*tables: DataFrame) -> DataFrame:
    """Merge the tables, adding each triple's row count, file count and first source file."""
    rows = union_all(
        *(table.select(*TRIPLE_COLUMNS, "source_file") for table in tables)
    )
    per_file = rows.groupBy(*TRIPLE_COLUMNS, "source_file").count()
    return per_file.groupBy(*TRIPLE_COLUMNS).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_files"),
        F.min("source_file").alias("first_file"),
    )


def merge_selections(
    df: DataFrame, conditions: Sequence[Column]
) -> list[tuple[DataFrame, int]]:
    """Return the graph and triple count for each of a few, possibly overlapping, filter conditions.

    A single shuffle deduplicates all selections into one materialized table, where a bitmask
    records which selections each triple belongs to.
    """
    bits = [1 << i for i in range(len(conditions))]
    mask = sum(
        F.when(condition, bit).otherwise(0)
        for condition, bit in zip(conditions, bits, strict=True)
    )
    tagged = df.select(*TRIPLE_COLUMNS, mask.cast("long").alias("mask")).where(
        "mask > 0"
    )
    merged = tagged.groupBy(*TRIPLE_COLUMNS).agg(F.bit_or("mask").alias("mask"))
    table = materialize(merged.sortWithinPartitions("mask", F.hash("p")))
    mask_counts = dict(table.groupBy("mask").count().collect())
    # Unlike a bitwise test, an IN filter lets a small graph's scan skip the other graphs' pages.
    masks_per_graph = [[mask for mask in mask_counts if mask & bit] for bit in bits]
    graphs = (
        statements(table.where(F.col("mask").isin(masks))) for masks in masks_per_graph
    )
    return [
        (graph, sum(map(mask_counts.get, masks)))
        for graph, masks in zip(graphs, masks_per_graph, strict=True)
    ]


def cluster_by_predicate(graph: DataFrame, by_text: bool = False) -> DataFrame:
    """Cluster rows by predicate within each partition to enable page skipping on read.

    Sorting by hash is faster, but pages with multiple predicates then have wide min/max ranges and
    are rarely skipped. Sorting ``by_text`` is worth the cost for frequently filtered tables.
    """
    return graph.sortWithinPartitions("p" if by_text else F.hash("p"))


def preview(df: DataFrame, n_rows: int) -> DataFrame:
    """Return the first ``n_rows`` rows, sorted by all columns so the result is deterministic."""
    return df.orderBy(*range(1, len(df.columns) + 1)).limit(n_rows)


def diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the triples in exactly one of two graphs, with ``change`` set to added or removed."""
    return _net_changes({_HELD | _DELETED: before, _INSERTED: after})


@dataclass(frozen=True)
class GraphUpdate:
    """Triples to delete from a graph, and triples to insert afterwards.

    ``scope`` is a filter that all of these triples satisfy, typically on the predicate. When set,
    only the matching part of the graph is read and shuffled to compute the net changes.
    """

    insert: DataFrame
    delete: DataFrame | None = None
    scope: Column | None = None


@dataclass(frozen=True)
class UpdateResult:
    """The result of a graph update: retained triples, materialized net changes and change counts."""

    kept: DataFrame
    changes: DataFrame
    n_added: int
    n_removed: int

    @property
    def added(self) -> DataFrame:
        return self.changes.where(F.col("change") == ADDED).select(*TRIPLE_COLUMNS)

    @property
    def graph(self) -> DataFrame:
        return statements(self.kept, self.added) if self.n_added else self.kept


def find_new_triples(graph: DataFrame, update: GraphUpdate) -> DataFrame:
    """Return the distinct triples in ``update.insert`` that are not already in the graph."""
    return _net_changes(
        {_HELD: _filter_to_scope(graph, update.scope), _INSERTED: update.insert}
    ).select(*TRIPLE_COLUMNS)


def apply_update(
    graph: DataFrame, update: GraphUpdate, has_repeats: bool = False
) -> UpdateResult:
    """Apply an update to a graph, classifying all in-scope triples in a single shuffle.

    Insert-only updates materialize just the added triples. Updates with deletes materialize the
    entire scope.
    """
    triples_by_role = {
        _HELD: _filter_to_scope(graph, update.scope),
        _INSERTED: update.insert,
    }
    if update.delete is None and not has_repeats:
        retained = graph
        changes, counts = count_changes(
            _net_changes(triples_by_role), store=materialize
        )
    else:
        triples_by_role[_DELETED] = update.delete or graph.limit(0)
        classified, counts = count_changes(
            _classify_changes(triples_by_role), store=materialize
        )
        retained = statements(classified.where(F.isnull("change")))
        changes = classified.dropna(subset="change")
        if update.scope is not None:
            out_of_scope = graph.where(~update.scope)
            retained = statements(
                merge(out_of_scope) if has_repeats else out_of_scope, retained
            )
    return UpdateResult(retained, changes, counts[ADDED], counts[REMOVED])


def count_changes(
    changes: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, dict[str, int]]:
    """Store a diff and return it with the added and removed counts observed during the write."""
    count_exprs = [
        F.count_if(F.col("change") == kind).alias(kind) for kind in (ADDED, REMOVED)
    ]
    observation = Observation()
    stored = store(changes.observe(observation, *count_exprs))
    return stored, observation.get


def _filter_to_scope(graph: DataFrame, scope: Column | None) -> DataFrame:
    return graph if scope is None else graph.where(scope)


def _net_changes(triples_by_role: dict[int, DataFrame]) -> DataFrame:
    return _classify_changes(triples_by_role).dropna(subset="change")


def _classify_changes(triples_by_role: dict[int, DataFrame]) -> DataFrame:
    """Classify each triple by its combined role flags. ``change`` is null for unchanged triples."""
    tagged = (
        triples.select(*TRIPLE_COLUMNS, F.lit(role).alias("role"))
        for role, triples in triples_by_role.items()
    )
    role_mask = F.bit_or("role")
    is_added = role_mask.isin(_INSERTED, _INSERTED | _DELETED)
    change = F.when(is_added, ADDED).when(role_mask == _HELD | _DELETED, REMOVED)
    classified = (
        union_all(*tagged)
        .groupBy(*TRIPLE_COLUMNS)
        .agg(change.alias("change"), role_mask.alias("roles"))
    )
    return classified.where(F.col("roles") != _DELETED).select(
        "change", *TRIPLE_COLUMNS
    )
