"""Conversion between RDF lists and ordered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplemill.functions.terms import BLANK_PREFIX, BNODE, LITERAL, Term, node
from triplemill.operators.joins import join_on
from triplemill.operators.paths import find_reachable_paths
from triplemill.operators.patterns import instantiate_templates
from triplemill.operators.pivot import min_object_per_predicate
from triplemill.operators.ranking import with_exclusive_prefix_sum
from triplemill.scratch import materialize
from triplemill.vocabulary import RDF


def unroll_lists(graph: DataFrame, heads: DataFrame) -> DataFrame:
    """Return ``head, position, item`` for all lists starting at ``heads``, in a single traversal.

    ``item`` is a term and positions are 1-based. Traversal stops at ``rdf:nil``, at a literal, at a
    cell without a member, at an already visited cell, and after a cell without a successor.
    If a cell has multiple members or successors, the smallest of each is used.
    """
    cells = materialize(_extract_list_cells(graph))
    edges = cells.select("cell", "next").dropna()
    reachable = find_reachable_paths(heads, edges).toDF("head", "cell", "hops")
    return join_on(reachable, cells, "cell").selectExpr(
        "head", "hops + 1 AS position", "item"
    )


def list_members(graph: DataFrame, heads: DataFrame) -> DataFrame:
    """Return ``head, item`` as in ``unroll_lists``, using far fewer passes for long lists.

    Parsers label list cells in ascending order. Sorting by label therefore yields runs of
    consecutively linked cells, and the traversal crosses a whole run in one step. Any other
    labelling just produces shorter runs.
    """
    sort_keys = F.length("cell"), "cell"
    partitioned = (
        _extract_list_cells(graph)
        .repartitionByRange(*sort_keys)
        .withColumn("range", F.spark_partition_id())
    )
    window = Window.partitionBy("range").orderBy(*sort_keys)
    continues_run = F.lag("next").over(window).eqNullSafe(F.col("cell"))
    numbered = partitioned.withColumns(
        {"place": F.row_number().over(window), "starts_run": ~continues_run}
    )
    run_id = F.struct("range", F.count_if("starts_run").over(window).alias("number"))
    cells = materialize(
        numbered.select("cell", "item", "next", "place", run_id.alias("run"))
    )

    run_exits = materialize(
        cells.groupBy("run").agg(F.max_by("next", "place").alias("exit")).dropna()
    )
    entry_ids = heads.toDF("cell").union(run_exits.select("exit"))
    entry_cells = materialize(join_on(cells, entry_ids, "cell", "left_semi"))
    edges = join_on(entry_cells, run_exits, "run").select("cell", "exit")
    reachable = join_on(
        find_reachable_paths(heads, edges).toDF("head", "cell", "hops"),
        entry_cells,
        "cell",
    )
    start_positions = reachable.groupBy("head", "run").agg(
        F.min("place").alias("first")
    )
    return (
        join_on(cells, start_positions, "run")
        .where("place >= first")
        .select("head", "item")
    )


def build_list(items: DataFrame, label: str) -> tuple[Term, DataFrame]:
    """Build a sorted RDF list of the distinct terms in a single-column DataFrame.

    Return its head and triples. This turns a code list of any length into an ``sh:in`` argument.
    """
    distinct_items = items.toDF("item").distinct().withColumn("one", F.lit(1))
    numbered = with_exclusive_prefix_sum(distinct_items, ["item"], "one", "n")
    cell_prefix = f"{BLANK_PREFIX}{label}-"
    length = numbered.count()
    cell, next_cell = (
        F.concat(F.lit(cell_prefix), F.col("n") + offset) for offset in (0, 1)
    )
    rest = F.when(F.col("n") + 1 < length, next_cell).otherwise(RDF.nil)
    triples = instantiate_templates(
        numbered, (cell, RDF.first, F.col("item")), (cell, RDF.rest, node(rest))
    )
    return Term(f"{cell_prefix}0", BNODE) if length else Term(RDF.nil), materialize(
        triples
    )


def _extract_list_cells(graph: DataFrame) -> DataFrame:
    """Return ``cell, item, next`` for each list cell that has a member."""
    cells = min_object_per_predicate(graph, {"item": RDF.first, "rest": RDF.rest})
    next_cell = F.when(F.col("rest.kind") != LITERAL, F.col("rest.text")).alias("next")
    is_cell = F.isnotnull("item") & (F.col("s") != RDF.nil)
    return cells.where(is_cell).select(F.col("s").alias("cell"), "item", next_cell)
