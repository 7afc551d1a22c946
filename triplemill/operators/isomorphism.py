"""Exact diff of two graphs, independent of blank node labels.

Triples connected through blank nodes form a component (the ``piece`` column), and isomorphic
components cancel out one for one. Each component gets a structural digest. A small component is
hashed in a single task. A large one first goes through join-based colour refinement: nodes with a
unique colour are labelled by it, and only the remaining subcomponents of tied nodes are hashed in
single tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.functions.terms import (
    BLANK_PREFIX,
    BNODE,
    TRIPLE_COLUMNS,
    is_blank_node,
    object_kind_is,
)
from triplemill.operators.canonical import (
    colour_triples,
    replace_blank_labels,
    has_blank_node,
)
from triplemill.operators.canonical_form import structure_digest
from triplemill.operators.components import connected_components
from triplemill.operators.fingerprints import compute_set_fingerprint
from triplemill.operators.graph import ADDED, REMOVED, statements
from triplemill.operators.patterns import left_join_details, exists, join, not_exists
from triplemill.scratch import materialize
from triplemill.session import register_module_by_value

register_module_by_value(__name__)

MAX_SMALL_PIECE = (
    2_000  # Maximum triples in a small component. Does not affect results.
)
MAX_KNOT = 100_000  # A subcomponent of tied nodes with more triples raises an error.

_DIGESTS_PER_BATCH = 10_000


def diff_by_component(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the diff as ``change``, the triple with blank nodes masked as ``_:``, and count ``n``.

    If a component has no match in the other graph, all its triples are reported as removed or
    added. The result is empty if and only if the graphs are isomorphic. Duplicate rows count once.
    """
    versions = materialize(
        _tag_graph_version(before, -1).union(_tag_graph_version(after, 1)).distinct()
    )
    ground_deltas = (
        versions.where(~has_blank_node())
        .groupBy(*TRIPLE_COLUMNS)
        .agg(F.sum("gain").alias("gain"))
    )

    components = _assign_components(versions.where(has_blank_node()))
    large_components = materialize(
        components.groupBy("piece").count().where(F.col("count") > MAX_SMALL_PIECE)
    )
    if large_components.isEmpty():
        digests = _compute_component_digests(components, "gain")
    else:
        digests = _compute_component_digests(
            not_exists(components, large_components), "gain"
        )
        digests = digests.unionByName(
            _compute_large_component_digests(
                materialize(exists(components, large_components))
            )
        )
    digest_deltas = digests.groupBy("digest").agg(
        F.min("piece").alias("piece"), F.expr("sum(gain) gain")
    )
    changed = join(components.drop("gain"), digest_deltas.where("gain != 0")).select(
        *ground_deltas.columns
    )

    masked = replace_blank_labels(
        ground_deltas.where("gain != 0").union(changed), F.lit(BLANK_PREFIX)
    )
    change = F.when(F.col("gain") > 0, ADDED).otherwise(REMOVED).alias("change")
    return masked.groupBy(change, *TRIPLE_COLUMNS).agg(F.sum(F.abs("gain")).alias("n"))


def _tag_graph_version(triples: DataFrame, gain: int) -> DataFrame:
    subject, target = (F.concat(node, F.lit(f" {gain}")) for node in _blank_endpoints())
    tagged_columns = {
        "s": F.coalesce(subject, "s"),
        "o": F.coalesce(target, "o"),
        "gain": F.lit(gain),
    }
    return statements(triples).withColumns(tagged_columns)


def _blank_endpoints() -> tuple[Column, Column]:
    return F.when(is_blank_node("s"), F.col("s")), F.when(
        object_kind_is(BNODE), F.col("o")
    )


def _assign_components(triples: DataFrame) -> DataFrame:
    """Add the component ID, ``piece``, to triples with a blank node and materialize the result."""
    node_components = connected_components(
        triples.select(*_blank_endpoints()).toDF("a", "b").dropna()
    )
    joined = left_join_details(
        triples.withColumn("node", F.coalesce(*_blank_endpoints())), node_components
    )
    return materialize(
        joined.selectExpr(*triples.columns, "coalesce(component, node) AS piece")
    )


def _compute_component_digests(
    components: DataFrame, passthrough_column: str, *extra_columns: str
) -> DataFrame:
    """Return ``piece``, the passthrough column and ``digest`` for each component.

    ``passthrough_column`` must be constant per component. ``extra_columns`` are hashed as content.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for (component_id, passthrough_value), component_rows in groupby(
            rows, itemgetter(0, 1)
        ):
            triples = [row[2:] for row in islice(component_rows, MAX_KNOT + 1)]
            if len(triples) > MAX_KNOT:
                raise ValueError(
                    f"Over {MAX_KNOT} triples link look-alike nodes around {component_id}"
                )
            yield {
                "piece": component_id,
                passthrough_column: passthrough_value,
                "digest": structure_digest(triples),
            }

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_digests(batches), _DIGESTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows))

    subject, target = _blank_endpoints()
    with_endpoints = components.withColumns({"subject": subject, "target": target})
    content = F.sha2(F.to_json(F.struct(*TRIPLE_COLUMNS, *extra_columns)), 256).alias(
        "content"
    )
    labelled_edges = replace_blank_labels(with_endpoints, F.lit(BLANK_PREFIX)).select(
        "piece", F.col(passthrough_column).cast("string"), "subject", content, "target"
    )
    sorted_edges = labelled_edges.repartition("piece").sortWithinPartitions("piece")
    digests = sorted_edges.mapInArrow(
        digest_partition, f"piece string, {passthrough_column} string, digest string"
    )
    return digests.withColumn(
        passthrough_column,
        F.col(passthrough_column).cast(components.schema[passthrough_column].dataType),
    )


def _compute_large_component_digests(components: DataFrame) -> DataFrame:
    coloured = materialize(
        colour_triples(components.withColumnRenamed("piece", "scope"))
    )
    subject, target = (F.concat(F.lit(" "), colour) for colour in _blank_endpoints())
    relabelled = coloured.withColumns(
        {
            "colours": F.array("s", "o"),
            "s": F.coalesce("tied_subject", subject, "s"),
            "o": F.coalesce("tied_object", target, "o"),
            "o_kind": F.expr(
                f"if(tied_object IS NULL AND o_kind = '{BNODE}', 'colour', o_kind)"
            ),
        }
    ).select("scope", "colours", *TRIPLE_COLUMNS)
    tied_digests = _compute_component_digests(
        _assign_components(relabelled.where(has_blank_node())), "scope", "colours"
    )
    resolved_triples = relabelled.where(~has_blank_node()).select(
        "scope", F.to_json(F.struct(*TRIPLE_COLUMNS))
    )
    component_digests = compute_set_fingerprint(
        tied_digests.select("scope", "digest").union(resolved_triples),
        ["scope"],
        ["digest"],
    )
    return join(
        component_digests.toDF("piece", "digest"),
        components.select("piece", "gain").distinct(),
    )
