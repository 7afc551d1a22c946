"""Exact and approximate graph statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.functions.terms import (
    BNODE,
    IRI,
    LITERAL,
    OBJECT_COLUMNS,
    TRIPLE_COLUMNS,
    is_blank_node,
    object_is_node,
    object_kind_is,
    lang_matches,
)
from triplemill.functions.text import null_if_empty, strip
from triplemill.operators.graph import merge
from triplemill.operators.patterns import (
    left_join_details,
    matches_pattern,
    match_links,
)
from triplemill.scratch import materialize
from triplemill.sizing import create_small_df
from triplemill.vocabulary import LANGUAGES, RDF

WHOLE_GRAPH = "*"

# 2^14 registers per sketch give a standard error of 0.8%.
SKETCH_PRECISION = 14

_SKETCH_COLUMNS = {
    "subjects": ("s",),
    "objects": OBJECT_COLUMNS,
    "triples": TRIPLE_COLUMNS,
}


def predicate_statistics(triples: DataFrame) -> DataFrame:
    """Return exact triple, subject and object counts per predicate and for the whole graph.

    Whole-graph totals are rolled up from the aggregates per predicate and node.
    """
    kinds = {f"n_{kind}": kind for kind in (IRI, BNODE, LITERAL)}
    totals = [F.sum(name).alias(name) for name in ("n_triples", *kinds)]
    rollup_key = F.lit(WHOLE_GRAPH).alias("p")
    subjects = materialize(
        merge(triples)
        .groupBy("p", "s")
        .agg(
            F.count("*").alias("n_triples"),
            *(
                F.count_if(object_kind_is(kind)).alias(name)
                for name, kind in kinds.items()
            ),
        )
    )
    subjects = subjects.union(subjects.groupBy(rollup_key, "s").agg(*totals))
    objects = triples.select("p", *OBJECT_COLUMNS).distinct()
    objects = objects.union(objects.select(rollup_key, *OBJECT_COLUMNS).distinct())
    subject_stats = subjects.groupBy("p").agg(
        *totals,
        F.count("*").alias("n_subjects"),
        F.max("n_triples").alias("max_per_subject"),
    )
    object_stats = objects.groupBy("p").agg(F.count("*").alias("n_objects"))
    return subject_stats.join(object_stats, "p").selectExpr(
        "p AS predicate",
        "n_triples",
        "n_subjects",
        "n_objects",
        *kinds,
        "max_per_subject",
    )


def distinct_iris(triples: DataFrame) -> DataFrame:
    """Return each distinct ``iri`` used in any triple position, including datatypes."""
    object_iri = F.when(object_kind_is(IRI), F.col("o")).otherwise(
        null_if_empty("o_dt")
    )
    iris = F.array(F.when(~is_blank_node("s"), F.col("s")), "p", object_iri)
    return triples.select(F.explode(iris).alias("iri")).dropna().distinct()


def sketch_predicates(triples: DataFrame, group_col: str) -> DataFrame:
    """Compute row counts and HyperLogLog sketches per predicate and ``group_col``, such as a day."""
    return triples.groupBy(group_col, "p").agg(
        F.count("*").alias("n_rows"),
        *(
            F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_PRECISION).alias(name)
            for name, columns in _SKETCH_COLUMNS.items()
        ),
    )


def combine_sketches(sketches: DataFrame) -> DataFrame:
    """Merge any subset of stored sketches into estimates per predicate and for the whole graph."""
    return (
        sketches.withColumn("predicate", _explode_rollup_keys("p"))
        .groupBy("predicate")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
                for name in _SKETCH_COLUMNS
            ),
        )
    )


def find_hub_nodes(triples: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return ``node, n_mentions, n_total`` for nodes with at least ``min_share`` of all mentions.

    A frequent-items sketch yields at most ``2 / min_share`` candidates with no false negatives. A
    second scan counts only those, which avoids shuffling all of the graph's nodes.
    """
    mentions = (
        triples.select("s")
        .union(triples.where(object_is_node()).select("o"))
        .toDF("node")
    )
    frequent = mentions.freqItems(["node"], min_share / 2).first()[0]
    candidates = create_small_df(
        triples.sparkSession,
        [(node, node) for node in frequent],
        "node string, candidate string",
    )
    counts = (
        mentions.join(F.broadcast(candidates), "node", "left")
        .groupBy("candidate")
        .count()
    )
    summary = counts.agg(
        F.collect_list(F.struct("candidate", "count")).alias("counts"),
        F.sum("count").alias("total"),
    )
    stats = summary.select(F.inline("counts"), "total").toDF(
        "node", "n_mentions", "n_total"
    )
    return stats.dropna(subset="node").where(
        F.col("n_mentions") / F.col("n_total") >= min_share
    )


def quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: dict[str, float],
) -> DataFrame:
    """Return the exact count ``n`` and named quantiles per group, with at most 0.1% rank error."""
    estimates = F.percentile_approx(value_col, list(probabilities.values()), 1_000)
    summary = df.groupBy(*group_cols).agg(
        F.count(value_col).alias("n"), estimates.alias("cuts")
    )
    quantile_cols = [
        F.col("cuts")[index].alias(name) for index, name in enumerate(probabilities)
    ]
    return summary.select(*group_cols, "n", *quantile_cols)


def language_coverage(
    graph: DataFrame, predicate: str, languages: Sequence[str] = LANGUAGES
) -> DataFrame:
    """Count instances with a non-blank literal for the predicate, per asserted class and language."""
    texts = graph.where(
        matches_pattern(p=predicate) & object_kind_is(LITERAL) & (strip("o") != "")
    )
    lang_flags = texts.groupBy(F.col("s").alias("node")).agg(
        *(
            F.bool_or(lang_matches("o_lang", [language])).alias(language)
            for language in languages
        )
    )
    instances = left_join_details(
        match_links(graph, RDF.type, "node", "class_iri", object_kind_is(IRI)),
        lang_flags,
    )
    counts = instances.groupBy("class_iri").agg(
        F.count("*").alias("n_nodes"),
        *(F.count_if(language).alias(language) for language in languages),
    )
    by_language = counts.unpivot(
        ["class_iri", "n_nodes"], list(languages), "lang", "n_named"
    )
    return by_language.selectExpr(
        "class_iri", "lang", "n_nodes", "n_named", "n_named / n_nodes AS coverage"
    )


def _explode_rollup_keys(predicate_col: str) -> Column:
    return F.explode(F.array(predicate_col, F.lit(WHOLE_GRAPH)))
