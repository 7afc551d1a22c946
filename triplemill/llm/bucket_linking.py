"""Cluster similar bucket members without an all-pairs comparison within each bucket.

Only connectivity matters, so members of the same group are never compared, and a bucket with a
single group is resolved. Each round samples a few pivots from every unresolved bucket, compares
them with the members of other groups, and then drops them. A large set of near-duplicates thus
merges after one or two comparisons per member. The number of pivots grows each round until every
member outside a bucket's main group has been a pivot, so no edge between two groups is missed.

Members are rows of ``key, id, size, reach``. Two members can match only if neither one's ``size``
exceeds the other's ``reach``.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.llm.corpus import join_materialized
from triplemill.operators.components import connected_components
from triplemill.operators.joins import join_on
from triplemill.scratch import materialize, release, limit_output_files
from triplemill.sizing import broadcast_if_small, create_small_df

MEMBER_COLUMNS = ("key", "id", "size", "reach")
SMALL_BUCKET_SIZE = (
    16  # Up to this many members outside the main group are compared in one round.
)

_EDGE_BYTES = 16
_PIVOT_GROWTH = 16
_MEMBERS_PER_SLOT = 256


class ConnectedComponents:
    """Tracks groups of connected ids, merging them as edges are verified.

    ``verify_pairs`` filters a materialized DataFrame of distinct pairs ``a, b, size`` to those
    that match. A pair's ``size`` is the sum of its members' sizes.
    """

    def __init__(
        self, spark: SparkSession, verify_pairs: Callable[[DataFrame], DataFrame]
    ) -> None:
        self._confirm = verify_pairs
        self._table = create_small_df(spark, [], "id long, group long")
        self._stored = None

    def label(
        self, df: DataFrame, id_col: str = "id", group_col: str = "group"
    ) -> DataFrame:
        """Add a column with the group of each id. An id without edges is its own group."""
        joined = join_on(df, self._table.toDF(id_col, group_col), id_col, "left")
        return joined.withColumn(group_col, F.coalesce(group_col, id_col))

    def try_pairs(self, pairs: DataFrame, known_edges: DataFrame | None = None) -> None:
        """Verify candidate pairs and merge the groups connected by matches or ``known_edges``."""
        pairs = materialize(pairs)
        edges = self._confirm(pairs)
        if known_edges is not None:
            edges = edges.select("a", "b").union(known_edges)
        edges = self.label(self.label(edges, "a", "left"), "b", "right")
        edges = materialize(edges.selectExpr("string(left)", "string(right)"))
        if n_edges := edges.count():
            with limit_output_files(edges.sparkSession, _EDGE_BYTES * n_edges):
                components = connected_components(edges)
                components = materialize(
                    components.selectExpr("bigint(node)", "bigint(component)")
                )
            self._move(components)
        release(edges)
        release(pairs)

    def open_buckets(self, members: DataFrame) -> DataFrame:
        """Materialize the members that could still connect two groups, with bucket statistics."""
        members = self.label(members.select(*MEMBER_COLUMNS))
        group_stats = members.groupBy("key", "group").agg(
            F.count("*").alias("n"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
            F.max_by("id", "reach").alias("id"),
        )
        bucket_stats = group_stats.groupBy("key").agg(
            F.sum("n").alias("n_members"),
            (F.sum("n") - F.max("n")).alias("n_outside"),
            F.max_by("group", "n").alias("main_group"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("widest_reach"),
            F.max_by("id", "reach").alias("widest"),
        )
        bucket_stats = materialize(
            bucket_stats.where("n_outside > 0 AND least_size <= widest_reach")
        )
        joined = join_materialized(members, bucket_stats, "key")
        unresolved = materialize(
            joined.where("least_size <= reach AND size <= widest_reach")
        )
        release(bucket_stats)
        return unresolved

    def settle(self, members: DataFrame) -> None:
        """Run pivot rounds until no bucket has an edge between different groups.

        ``members`` is the output of ``open_buckets`` and is released by this method.
        """
        for round_index in count():
            if members.isEmpty():
                break
            with_pivots = members.withColumn(
                "is_pivot", F.expr(_pivot_predicate(round_index))
            )
            self.try_pairs(_pairs_with_pivots(with_pivots))
            remaining = with_pivots.where(
                f"NOT (is_pivot OR {_last_round_predicate(round_index)})"
            )
            if remaining.isEmpty():
                break
            members, previous = self.open_buckets(remaining), members
            release(previous)
        release(members)

    def _move(self, components: DataFrame) -> None:
        """Apply a materialized mapping from old groups to merged groups, taking ownership of it."""
        if previous := self._stored:
            non_roots = previous.toDF("id", "group").where("id != group")
            joined = join_on(
                non_roots, components.toDF("group", "larger"), "group", "left"
            )
            assignments = joined.selectExpr(
                "id", "coalesce(larger, group) AS group"
            ).union(components)
            self._stored = materialize(assignments)
            release(previous)
            release(components)
        else:
            self._stored = components
        self._table = broadcast_if_small(self._stored)


def _last_round_predicate(round_index: int) -> str:
    return f"n_outside <= {max(_PIVOT_GROWTH**round_index, SMALL_BUCKET_SIZE)}"


def _pivot_predicate(round_index: int) -> str:
    """Build the SQL predicate that samples a round's pivots.

    The rate is chosen so that a member is compared with a fixed number of pivots from other groups.
    """
    sample_rate = f"{_PIVOT_GROWTH**round_index} / n_outside"
    is_sampled = (
        f"pmod(xxhash64({round_index}, id), 1 << 30) / (1 << 30) < {sample_rate}"
    )
    return f"if({_last_round_predicate(round_index)}, group != main_group, id = widest OR {is_sampled})"


def _pairs_with_pivots(members: DataFrame) -> DataFrame:
    """Pair pivots with members of other groups, using a join salted by slot.

    Pivots from the main group are replicated only to the slots of the other groups.
    """
    n_outer = f"(n_outside div {_MEMBERS_PER_SLOT} + 1)"
    n_main = f"((n_members - n_outside) div {_MEMBERS_PER_SLOT} + 1)"
    slot_branches = (
        f"pmod(xxhash64(id), {n_main}) - {n_main}, pmod(xxhash64(id), {n_outer})"
    )
    pivot_slots = f"sequence(if(group = main_group, 0, -{n_main}), {n_outer} - 1)"
    member = "struct(id, size, reach, group)"
    pivots = members.where("is_pivot").selectExpr(
        "key", f"explode({pivot_slots}) slot", f"{member} x"
    )
    salted = members.selectExpr(
        "key", f"if(group = main_group, {slot_branches}) slot", f"{member} y"
    )
    return (
        join_on(pivots, salted, ["key", "slot"])
        .where("x.group != y.group AND x.size <= y.reach AND y.size <= x.reach")
        .selectExpr(
            "least(x.id, y.id) a", "greatest(x.id, y.id) b", "x.size + y.size size"
        )
        .distinct()
    )
