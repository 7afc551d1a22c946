"""Canonicalize blank nodes by replacing their arbitrary labels with content-based ones.

Uses colour refinement: a node's initial colour is a fingerprint of its incident triples. Colour
classes are then split iteratively by neighbour colours until they converge. Nodes that are already
unique keep their colour, so an edit relabels few nodes beyond those it touches. Pointer jumping
doubles the distance covered along chains in each iteration, so long lists converge quickly.

Refinement alone cannot distinguish one cycle of six identical nodes from two cycles of three, so
nodes that remain tied are also coloured by a fingerprint of their connected component. This is
exact for trees and simple cycles. Components with additional edges may still be non-isomorphic;
the diff reports them as uncertain, and ``isomorphism`` resolves them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplemill.functions.terms import (
    BLANK_PREFIX,
    BNODE,
    TRIPLE_COLUMNS,
    is_blank_node,
    object_kind_is,
)
from triplemill.operators.components import connected_components
from triplemill.operators.fingerprints import compute_set_fingerprint
from triplemill.operators.graph import ADDED, REMOVED, merge, union_all
from triplemill.operators.joins import join_on
from triplemill.operators.patterns import left_join_details, exists, join
from triplemill.scratch import materialize, release

UNCERTAIN = "uncertain"

_COLOUR_DIGITS = 24
_NODE = ["scope", "node"]


def canonicalize_blank_nodes(graphs: DataFrame, scope_col: str) -> DataFrame:
    """Relabel blank nodes by content in deduplicated graphs, each identified by ``scope_col``.

    Indistinguishable nodes remain separate and are numbered in the order of their original labels.
    """
    graphs = graphs.select(F.col(scope_col).alias("scope"), *TRIPLE_COLUMNS)
    blank_triples = materialize(graphs.where(has_blank_node()))
    colours, _ = _compute_colours(blank_triples, compared_within=["scope"])
    relabelled = _apply_colours(
        blank_triples, materialize(_break_colour_ties(colours))
    ).select(*graphs.columns)
    return (
        graphs.where(~has_blank_node())
        .union(relabelled)
        .withColumnRenamed("scope", scope_col)
    )


def canonical_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two versions of a graph, ignoring differences in blank node labels.

    Blank nodes are labelled by colour. An edited node gets the same label in both versions if it is
    the only changed node at its path. ``n`` is the number of triples a row represents, and exceeds
    1 only where indistinguishable blank nodes were added or removed. ``change`` is ``uncertain``
    for edges between tied nodes whose components appear equal but may not be isomorphic.
    """
    versions = merge(before).withColumn("scope", F.lit(-1))
    versions = materialize(versions.union(merge(after).withColumn("scope", F.lit(1))))
    blank_triples = versions.where(has_blank_node())
    colours, ambiguous_edges = _compute_colours(blank_triples, compared_within=[])
    recoloured = _apply_colours(
        blank_triples, _match_edited_nodes(blank_triples, colours)
    ).select(*versions.columns)
    uncertain_triples = ambiguous_edges.select(*TRIPLE_COLUMNS, F.lit(1).alias("doubt"))
    comparable = union_all(
        versions.where(~has_blank_node()), recoloured, uncertain_triples
    )

    net_count = F.sum("scope")
    is_uncertain = (net_count == 0) & (F.count("doubt") > 0)
    change = (
        F.when(net_count > 0, ADDED)
        .when(net_count < 0, REMOVED)
        .when(is_uncertain, UNCERTAIN)
    )
    n_triples = F.when(net_count != 0, F.abs(net_count)).otherwise(
        F.count_if(F.col("scope") > 0)
    )
    classified = comparable.groupBy(*TRIPLE_COLUMNS).agg(
        change.alias("change"), n_triples.alias("n")
    )
    return classified.dropna(subset="change").select("change", *TRIPLE_COLUMNS, "n")


def mask_blank_nodes(graph: DataFrame, label: Column) -> DataFrame:
    """Replace all blank node labels with ``label`` and count each resulting triple in ``n``."""
    return (
        replace_blank_labels(graph, label)
        .groupBy(*TRIPLE_COLUMNS)
        .agg(F.count("*").alias("n"))
    )


def replace_blank_labels(triples: DataFrame, label: Column) -> DataFrame:
    """Replace all blank node labels with ``label``, without deduplicating."""
    return triples.withColumns(
        {
            "s": F.when(is_blank_node("s"), label).otherwise(F.col("s")),
            "o": F.when(object_kind_is(BNODE), label).otherwise(F.col("o")),
        }
    )


def colour_triples(graphs: DataFrame) -> DataFrame:
    """Replace blank nodes in materialized triples with colours comparable across ``scope`` values.

    If a node's colour is not unique within its scope, its original label is kept in
    ``tied_subject`` or ``tied_object``.
    """
    colours, _ = _compute_colours(graphs, compared_within=[])
    tied_colours = (
        colours.groupBy("scope", "colour").count().where("count > 1").drop("count")
    )
    tied_nodes = materialize(exists(colours, tied_colours))
    triples = _apply_colours(graphs, colours)
    for endpoint in ("subject", "object"):
        triples = left_join_details(
            triples,
            tied_nodes.selectExpr("scope", f"node {endpoint}", f"node tied_{endpoint}"),
        )
    return triples.withColumn(
        "tied_object", F.when(object_kind_is(BNODE), F.col("tied_object"))
    )


def has_blank_node() -> Column:
    return is_blank_node("s") | object_kind_is(BNODE)


def _compute_colours(
    triples: DataFrame, compared_within: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return ``scope, node, colour`` and the recoloured edges of multi-cycle tied components.

    Unless ``compared_within`` separates the scopes, colours are split consistently across them.
    """
    same_colour = [*compared_within, "colour"]
    uncoloured = triples.withColumns(
        {
            "subject": F.col("s"),
            "object": F.col("o"),
            "s": F.when(is_blank_node("s"), BLANK_PREFIX).otherwise(F.col("s")),
            "o": F.when(object_kind_is(BNODE), BLANK_PREFIX).otherwise(F.col("o")),
        }
    )
    colours = materialize(_compute_node_fingerprints(uncoloured).toDF(*_NODE, "colour"))
    edges = triples.where(is_blank_node("s") & object_kind_is(BNODE))
    colours = _refine_colours(triples, edges, colours, same_colour)

    tied_colours = (
        colours.groupBy("scope", "colour").count().where("count > 1").drop("count")
    )
    tied_edges = exists(_apply_colours(edges, colours), tied_colours.toDF("scope", "s"))
    tied_edges = materialize(exists(tied_edges, tied_colours.toDF("scope", "o")))
    if tied_edges.isEmpty():
        return colours, tied_edges
    endpoints = [
        F.concat_ws(" ", endpoint, "scope") for endpoint in ("subject", "object")
    ]
    components = connected_components(tied_edges.select(*endpoints))
    component_edges = materialize(
        join_on(tied_edges.withColumn("node", endpoints[0]), components, "node")
    )
    members = component_edges.select(
        "scope", F.explode(F.array("subject", "object")), "component"
    )
    members = members.toDF(*_NODE, "component").distinct()
    fingerprints = join(
        members, compute_set_fingerprint(component_edges, ["component"], TRIPLE_COLUMNS)
    ).drop("component")
    if refined := _split(colours, fingerprints, same_colour):
        colours = _refine_colours(triples, edges, refined, same_colour)

    dense_components = (
        component_edges.groupBy("component", "size")
        .count()
        .where("count > size")
        .select("component")
    )
    ambiguous_edges = exists(component_edges, dense_components).selectExpr(
        "scope", "subject s", "p", "object o", *TRIPLE_COLUMNS[3:]
    )
    return colours, _apply_colours(ambiguous_edges, colours)


def _refine_colours(
    triples: DataFrame, edges: DataFrame, colours: DataFrame, same_colour: Sequence[str]
) -> DataFrame:
    """Refine colours until they converge, using pointer jumping along single-parent chains."""
    parents = edges.groupBy("scope", "o").agg(
        F.min("s").alias("s"), F.max("s").alias("last")
    )
    jump_edges = parents.where("s = last").select("scope", "s", "o")
    augmented = triples
    while refined := _split(
        colours,
        _compute_node_fingerprints(_apply_colours(augmented, colours)),
        same_colour,
    ):
        join_sides = jump_edges.withColumnRenamed(
            "o", "via"
        ), jump_edges.withColumnRenamed("s", "via")
        colours = refined
        jump_edges = materialize(join(*join_sides).select(*jump_edges.columns))
        augmented = union_all(triples, jump_edges.withColumn("o_kind", F.lit(BNODE)))
    return colours


def _split(
    colours: DataFrame, fingerprints: DataFrame, same_colour: Sequence[str]
) -> DataFrame | None:
    """Split colours by fingerprint and release the old table, or return ``None`` if none split."""
    combined_hash = F.sha2(F.concat_ws(" ", "colour", "fingerprint"), 256)
    joined = colours.join(fingerprints, _NODE, "left")
    refined = materialize(joined.withColumn("fingerprint", combined_hash))
    colours_to_split = materialize(_find_colours_to_split(refined, same_colour))
    new_colours = None
    if not colours_to_split.isEmpty():
        colour = (
            F.when(F.col("splits"), _label_from_fingerprint())
            .otherwise(F.col("colour"))
            .alias("colour")
        )
        new_colours = materialize(
            join_on(refined, colours_to_split, same_colour, "left").select(
                *_NODE, colour
            )
        )
        release(colours)
    release(refined)
    release(colours_to_split)
    return new_colours


def _break_colour_ties(colours: DataFrame) -> DataFrame:
    """Break ties with a numeric suffix, bucketing by label prefix to avoid large window partitions."""
    bucket = F.expr(
        "struct(length(node) AS size, left(node, length(node) - 3) AS start)"
    )
    nodes = colours.withColumn("run", bucket)
    bucket_keys = ["scope", "colour", "run"]
    running_count = F.sum("count").over(
        Window.partitionBy("scope", "colour").orderBy("run")
    )
    offsets = (
        nodes.groupBy(bucket_keys)
        .count()
        .withColumn("before", running_count - F.col("count"))
    )
    ordinal = F.col("before") + F.row_number().over(
        Window.partitionBy(bucket_keys).orderBy("node")
    )
    label = F.concat_ws("-", "colour", F.nullif(ordinal, F.lit(1)))
    return nodes.join(offsets, bucket_keys).select(*_NODE, label.alias("colour"))


def _match_edited_nodes(triples: DataFrame, colours: DataFrame) -> DataFrame:
    """Assign the same colour to two unmatched nodes, one per version, that uniquely share a path.

    A node's path starts at its nearest ancestor present in both versions. Paths are built by
    pointer jumping, so their length doubles in each iteration.
    """
    match_status = colours.groupBy("colour").agg(
        F.expr("min(scope) = max(scope) AS is_lonely")
    )
    edited_nodes = materialize(
        exists(colours, match_status.where("is_lonely")).select(*_NODE)
    )
    if edited_nodes.isEmpty():
        return colours
    edges = exists(
        triples.where(object_kind_is(BNODE)), edited_nodes.toDF("scope", "o")
    )
    edges = left_join_details(
        _apply_colours(edges, colours),
        edited_nodes.selectExpr("scope", "node subject", "node up"),
    )
    step = F.struct(
        F.isnotnull("up"), F.expr("if(up IS NULL, s, '') || ' ' || p AS way"), "up"
    )
    first_steps = edges.groupBy("scope", F.col("object").alias("node")).agg(
        F.min(step).alias("first")
    )
    paths = left_join_details(edited_nodes, first_steps).selectExpr(
        *_NODE, "coalesce(first.way, '') AS way", "first.up"
    )

    paths = materialize(paths)
    prev_n_unresolved = None
    # Cyclic paths never resolve, so stop as soon as an iteration resolves no new paths.
    while 0 < (n_unresolved := paths.dropna(subset="up").count()) != prev_n_unresolved:
        extended = join(
            paths.dropna(subset="up"), paths.toDF("scope", "up", "start", "further")
        )
        extended = extended.selectExpr(
            *_NODE, "sha2(start || ' ' || way, 256)", "further"
        )
        paths = materialize(paths.where("up IS NULL").union(extended))
        prev_n_unresolved = n_unresolved

    resolved = paths.where("up IS NULL")
    pair_status = resolved.groupBy("way").agg(
        F.expr("count(*) = 2 AND sum(scope) = 0 AS is_pair")
    )
    matched = exists(resolved, pair_status.where("is_pair")).withColumn(
        "fingerprint", F.sha2("way", 256)
    )
    recoloured = left_join_details(colours, matched).withColumn(
        "colour", F.coalesce(_label_from_fingerprint(), "colour")
    )
    return materialize(recoloured.select(*_NODE, "colour"))


def _find_colours_to_split(refined: DataFrame, same_colour: Sequence[str]) -> DataFrame:
    """Return colours that have differing fingerprints and are shared by several nodes in a scope."""
    fingerprint_hash = F.xxhash64("fingerprint")
    per_scope = refined.groupBy("scope", "colour").agg(
        F.count("*").alias("n"),
        F.min(fingerprint_hash).alias("low"),
        F.max(fingerprint_hash).alias("high"),
    )
    should_split = (F.max("n") > 1) & (F.min("low") != F.max("high"))
    return (
        per_scope.groupBy(*same_colour)
        .agg(should_split.alias("splits"))
        .where("splits")
    )


def _apply_colours(triples: DataFrame, colours: DataFrame) -> DataFrame:
    """Replace blank nodes with their colours, keeping the labels in ``subject`` and ``object``."""
    subject_colours = colours.toDF("scope", "s", "subject_colour")
    object_colours = colours.toDF("scope", "o", "object_colour")
    blank_object_triples = join_on(
        triples.where(object_kind_is(BNODE)), object_colours, ["scope", "o"]
    )
    all_triples = blank_object_triples.unionByName(
        triples.where(~object_kind_is(BNODE)), allowMissingColumns=True
    )
    return join_on(all_triples, subject_colours, ["scope", "s"], "left").withColumns(
        {
            "subject": F.col("s"),
            "object": F.col("o"),
            "s": F.coalesce("subject_colour", "s"),
            "o": F.coalesce("object_colour", "o"),
        }
    )


def _compute_node_fingerprints(recoloured: DataFrame) -> DataFrame:
    """Fingerprint each blank node's incident triples, returning ``scope, node, fingerprint``."""
    endpoints = F.stack(
        F.lit(2),
        F.when(is_blank_node("s"), F.col("subject")),
        F.lit("from"),
        F.when(object_kind_is(BNODE), F.col("object")),
        F.lit("to"),
    )
    incident = recoloured.select(
        "scope", endpoints.alias("node", "side"), *TRIPLE_COLUMNS
    ).dropna(subset="node")
    fingerprinted = compute_set_fingerprint(
        incident, ["scope", "node"], ["side", *TRIPLE_COLUMNS]
    )
    return fingerprinted.withColumn("fingerprint", _label_from_fingerprint())


def _label_from_fingerprint() -> Column:
    return F.concat(
        F.lit(f"{BLANK_PREFIX}b"), F.left("fingerprint", F.lit(_COLOUR_DIGITS))
    )
