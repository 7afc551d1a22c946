"""Exact set overlap search: match each query set to the candidate sharing the most items.

Column names call the query sets "wanted" and the candidate sets "offers".

Joining sets on all items would be close to a cross join because of high-frequency items. Only rare
items are used as join keys, which bounds the number of pairs per row. When two sets share no rare
items, only their common items matter, so sets are deduplicated on those before searching.

The search uses branch and bound. A branch holds the sets containing a given sequence of items,
ordered rarest first. Small branches are compared exhaustively. In an oversized branch, each query
is scored against only the first candidate, and every set is expanded into one sub-branch per
remaining item. A query is pruned once its remaining items cannot improve on its best match so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.operators.joins import join_on
from triplemill.scratch import materialize, release

PAIRS_PER_ROW = (
    8  # Groups of sets that would produce more pairs per row than this are split.
)

_SIDES = "count_if(is_wanted) AS n_wanted", "count_if(NOT is_wanted) AS n_offered"
_N_LATER = "size(items) - place"


def find_best_overlaps(set_items: DataFrame) -> DataFrame:
    """Return ``name, n_items, n_unmatched, offer, n_shared`` for each query set.

    ``set_items`` must be a materialized table of distinct, non-null ``name, is_wanted, item`` rows,
    with no name on both sides. Ties go to the first candidate by name, and ``offer`` is null for a
    set with no overlap. ``n_unmatched`` counts the items that appear in no candidate. Each set's
    common items are collected into a single row, at eight bytes per item.
    """
    item_counts = set_items.groupBy("item").agg(*map(F.expr, _SIDES))
    ranked = item_counts.orderBy("n_offered").withColumn(
        "rank", F.monotonically_increasing_id()
    )
    item_stats = materialize(
        ranked.withColumn("is_common", F.expr(_exceeds_pair_limit()))
    )
    enriched = materialize(
        join_on(set_items, item_stats, "item").drop("item", "n_wanted")
    )
    sets = materialize(
        enriched.groupBy("name", "is_wanted").agg(
            F.count("*").alias("n_items"),
            F.expr("count_if(n_offered = 0) AS n_unmatched"),
            F.expr("sort_array(collect_list(if(is_common, rank, NULL))) AS items"),
        )
    )
    queries = sets.where("is_wanted").drop("is_wanted")
    candidates = sets.where("NOT is_wanted").selectExpr(
        "name AS offer", "items AS offered"
    )

    rare = enriched.where("NOT is_common")
    rare_index = rare.where("NOT is_wanted").selectExpr("rank", "name AS offer")
    pairs = (
        join_on(rare.where("is_wanted"), rare_index, "rank")
        .groupBy("name", "offer")
        .count()
    )
    rare_matches = _scored(
        join_on(join_on(pairs, queries, "name"), candidates, "offer"), "count"
    )

    deduped = materialize(
        sets.groupBy("is_wanted", "items").agg(F.min("name").alias("name"))
    )
    matches = join_on(deduped, _search_branches(deduped), "name").select(
        "items", "offer", "n_shared"
    )
    common_matches = join_on(queries, matches, "items").select(*rare_matches.columns)
    best = _select_best_match(rare_matches.union(common_matches))
    return join_on(queries.drop("items"), best, "name", "left").fillna({"n_shared": 0})


def _search_branches(sets: DataFrame) -> DataFrame:
    """Search ``name, is_wanted, items`` rows and materialize the best ``name, offer, n_shared``."""
    active = sets.withColumns({"branch": F.slice("items", 1, 0), "place": F.lit(0)})
    best = None
    while best is None or not active.where("is_wanted").isEmpty():
        members = _expand_branches(active)
        small = members.where("NOT is_crowded")
        candidates = small.where("NOT is_wanted").selectExpr(
            "branch", "name offer", "items offered"
        )
        active = members.where("is_crowded")
        queries = active.where("is_wanted")
        matches = _scored(join_on(small.where("is_wanted"), candidates, "branch"))
        matches = matches.union(_scored(queries.select("name", "items", "first.*")))
        best, previous = (
            materialize(_select_best_match(matches.union(best) if best else matches)),
            best,
        )
        if previous:
            release(previous)

        can_improve = f"size(branch) + {_N_LATER} + int(first.offer < offer) > n_shared"
        unpruned = (
            join_on(queries, best, "name").where(can_improve).select(*active.columns)
        )
        active = active.where("NOT is_wanted").union(unpruned)
    return best


def _expand_branches(members: DataFrame) -> DataFrame:
    """Materialize one row per set and remaining item, keeping branches present on both sides."""
    remaining = f"posexplode(slice(items, place + 1, {_N_LATER})) AS (step, item)"
    expanded = members.selectExpr(
        "name", "is_wanted", "items", "branch", "place", remaining
    ).selectExpr(
        "name",
        "is_wanted",
        "items",
        "array_append(branch, item) branch",
        "place + step + 1 place",
    )
    first_candidate = (
        "min(if(is_wanted, NULL, struct(name AS offer, items AS offered))) AS first"
    )
    agg_exprs = *_SIDES, first_candidate, f"sum({_N_LATER}) AS n_later"
    branches = expanded.groupBy("branch").agg(*map(F.expr, agg_exprs))
    branches = branches.where("n_wanted > 0 AND n_offered > 0").selectExpr(
        "branch", "first", f"{_exceeds_pair_limit('n_later')} AS is_crowded"
    )
    return materialize(join_on(expanded, branches, "branch"))


def _exceeds_pair_limit(n_extra_rows: str = "0") -> str:
    n_rows = f"(n_wanted + n_offered + {n_extra_rows})"
    return f"double(n_wanted) * n_offered > {PAIRS_PER_ROW} * {n_rows}"


def _scored(pairs: DataFrame, n_rare: str = "0L") -> DataFrame:
    n_shared = f"{n_rare} + size(array_intersect(items, offered)) AS n_shared"
    return pairs.selectExpr("name", "offer", n_shared)


def _select_best_match(matches: DataFrame) -> DataFrame:
    best = F.min(F.struct((-F.col("n_shared")).alias("lack"), "offer"))
    return (
        matches.groupBy("name")
        .agg(best.offer, -best.lack)
        .toDF("name", "offer", "n_shared")
    )
