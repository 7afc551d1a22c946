"""Link products to their originals by admission number, e.g. ``W-18-2`` to ``W-18``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.functions.text import full_match
from triplemill.operators.patterns import (
    left_join_details,
    exists,
    matches_pattern,
    join,
    match_links_with_inverse,
)
from triplemill.register.compositions import compute_composition_fingerprints
from triplemill.scratch import materialize
from triplemill.vocabulary import REGISTER, XSD, Vocabulary

_ADMISSION_NUMBER_PATTERN = "[A-Z]-[0-9]+(-[0-9]+)?"


def admission_families(
    graph: DataFrame, vocabulary: Vocabulary = REGISTER
) -> DataFrame:
    """Match each product and valid admission number to the originals with its ``base`` number.

    ``n_sharing`` counts other products with the same full number. ``same_composition`` indicates
    whether any original has the same composition. ``n_conflicting_links`` counts products linked
    by ``isSameProductAs`` whose numbers all have a different base. Families are aggregated to
    avoid expanding them into product pairs.
    """
    base = vocabulary.base
    is_valid_number = (F.col("o_dt") == XSD.string) & full_match(
        "o", _ADMISSION_NUMBER_PATTERN
    )
    admissions = materialize(
        graph.where(matches_pattern(p=base.federalAdmissionNumber) & is_valid_number)
        .selectExpr(
            "s AS product",
            "o AS admission_number",
            "substring_index(o, '-', 2) AS base",
        )
        .distinct()
    )
    number_stats = admissions.groupBy("admission_number").agg(
        F.count("*").alias("n"), F.min("product")
    )
    duplicate_counts = number_stats.selectExpr("admission_number", "n - 1 AS n_sharing")
    with_originals = left_join_details(
        join(admissions, duplicate_counts),
        number_stats.toDF("base", "n_originals", "original"),
    )

    with_fingerprints = join(
        admissions, compute_composition_fingerprints(graph, vocabulary)
    )
    originals = (
        with_fingerprints.where("admission_number = base")
        .select("base", "fingerprint")
        .distinct()
    )
    composition_flags = left_join_details(
        with_fingerprints, originals.withColumn("is_same", F.lit(True))
    ).fillna(False)

    base_numbers = admissions.selectExpr("product AS other", "base").distinct()
    same_product_links = match_links_with_inverse(
        graph, base.isSameProductAs, base.isSameProductAs, "product", "other"
    )
    link_counts = (
        exists(same_product_links, base_numbers.select("other"))
        .groupBy("product")
        .count()
        .toDF("product", "n")
    )
    link_counts_by_base = (
        join(same_product_links, base_numbers).groupBy("product", "base").count()
    )

    joined = left_join_details(
        left_join_details(
            left_join_details(with_originals, composition_flags), link_counts
        ),
        link_counts_by_base,
    ).fillna(0)
    return joined.selectExpr(
        *admissions.columns,
        "n_sharing",
        "n_originals",
        "original",
        "if(n_originals > 0, is_same, NULL) AS same_composition",
        "n - count AS n_conflicting_links",
    )
