"""Queries, statistics and data quality checks for product compositions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.functions.terms import IRI, LITERAL, Term, object_kind_is, object_is
from triplemill.functions.xsd import parse_finite_number
from triplemill.operators.fingerprints import compute_set_fingerprint
from triplemill.operators.graph import union_all
from triplemill.operators.patterns import (
    left_join_details,
    exists,
    join,
    match_links,
    optional,
    subjects,
    values,
)
from triplemill.operators.statistics import quantiles
from triplemill.scratch import materialize
from triplemill.vocabulary import REGISTER, Vocabulary


def product_substances(
    graph: DataFrame, vocabulary: Vocabulary = REGISTER
) -> DataFrame:
    """Return the distinct ``product, substance`` pairs."""
    return (
        _join_ingredient_links(graph, vocabulary)
        .select("product", "substance")
        .distinct()
    )


def measured_ingredients(
    graph: DataFrame, vocabulary: Vocabulary = REGISTER
) -> DataFrame:
    """Return ``ingredient, substance, quantity, value, unit`` where all five are present."""
    base, schema = vocabulary.base, vocabulary.schema
    return join(
        values(graph, schema.value, "quantity", "value", object_kind_is(LITERAL)),
        match_links(graph, schema.unitCode, "quantity", "unit", object_kind_is(IRI)),
        match_links(graph, base.share, "ingredient", "quantity"),
        match_links(
            graph, base.substance, "ingredient", "substance", object_kind_is(IRI)
        ),
    )


def compositions(graph: DataFrame, vocabulary: Vocabulary = REGISTER) -> DataFrame:
    """Return ``product, substance, value, unit`` for each complete product-to-quantity path."""
    ingredients = match_links(
        graph, vocabulary.base.ingredient, "product", "ingredient"
    )
    joined = join(measured_ingredients(graph, vocabulary), ingredients)
    return joined.select("product", "substance", "value", "unit")


def compute_composition_fingerprints(
    graph: DataFrame, vocabulary: Vocabulary = REGISTER
) -> DataFrame:
    """Hash each product's set of measured substances and materialize ``product, fingerprint``."""
    components = compositions(graph, vocabulary).distinct()
    return materialize(
        compute_set_fingerprint(components, ["product"], ["substance", "value", "unit"])
    )


def same_composition_groups(
    graph: DataFrame, vocabulary: Vocabulary = REGISTER
) -> DataFrame:
    """Return ``product, group_id, group_size`` for products that share a composition.

    Products are grouped by fingerprint to avoid pairwise comparisons.
    """
    fingerprints = compute_composition_fingerprints(graph, vocabulary)
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("product").alias("group_id"), F.count("*").alias("group_size")
    )
    return join(fingerprints, groups.where("group_size > 1")).drop("fingerprint")


def find_reference_mismatches(
    graph: DataFrame, vocabulary: Vocabulary = REGISTER
) -> DataFrame:
    """Find parallel imports whose substances differ from those of their reference product.

    ``n_extra`` counts substances found only in the import, and ``n_missing`` those found only in
    the reference. ``n_missing`` is derived by subtraction to avoid join fan-out on reference
    products with many imports.
    """
    substances = materialize(product_substances(graph, vocabulary))
    reference_links = match_links(
        graph, vocabulary.base.referenceProduct, "product", "reference"
    )
    reference_substances = substances.selectExpr(
        "product AS reference", "substance", "true AS is_shared"
    )
    overlap_counts = (
        left_join_details(optional(reference_links, substances), reference_substances)
        .groupBy("product", "reference")
        .agg(
            F.count("substance").alias("n_own"), F.count("is_shared").alias("n_shared")
        )
    )
    with_reference_counts = left_join_details(
        overlap_counts, reference_substances.groupBy("reference").count()
    ).fillna(0)
    return with_reference_counts.selectExpr(
        "product",
        "reference",
        "n_shared",
        "n_own - n_shared AS n_extra",
        "count - n_shared AS n_missing",
    ).where("n_extra + n_missing > 0")


def substance_usage(graph: DataFrame, vocabulary: Vocabulary = REGISTER) -> DataFrame:
    """Return product and holder counts and percent concentration statistics per substance."""
    base, schema = vocabulary.base, vocabulary.schema
    ingredients = materialize(_join_ingredient_links(graph, vocabulary))
    products = ingredients.select("product", "substance").distinct()
    holders = join(
        products, match_links(graph, base.permissionHolder, "product", "holder")
    )

    ingredient_substances = ingredients.select("ingredient", "substance").distinct()
    shares = join(
        ingredient_substances, match_links(graph, base.share, "ingredient", "quantity")
    )
    is_percent = object_is(Term(vocabulary.unit.PERCENT))
    percentages = exists(
        values(graph, schema.value, "quantity", "value"),
        subjects(graph, schema.unitCode, "quantity", is_percent),
    )
    amounts = join(shares.select("substance", "quantity").distinct(), percentages)
    facts = union_all(
        products,
        holders.select("substance", "holder").distinct(),
        amounts.select(
            "substance", parse_finite_number(F.col("value")).alias("percent")
        ),
    )
    return facts.groupBy("substance").agg(
        F.count("product").alias("n_products"),
        F.count("holder").alias("n_holders"),
        F.count("percent").alias("n_amounts"),
        F.min("percent").alias("min_percent"),
        F.avg("percent").alias("mean_percent"),
        F.max("percent").alias("max_percent"),
    )


def estimate_concentration_ranges(
    graph: DataFrame, vocabulary: Vocabulary = REGISTER
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of the amounts per substance and unit."""
    measurements = measured_ingredients(graph, vocabulary).drop("ingredient").distinct()
    amounts = measurements.withColumn(
        "amount", parse_finite_number(F.col("value"))
    ).dropna(subset="amount")
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return quantiles(amounts, ["substance", "unit"], "amount", probabilities)


def audit_compositions(
    graph: DataFrame, vocabulary: Vocabulary = REGISTER
) -> DataFrame:
    """Report each product's total percentage, implied density range and duplicate substance count.

    An ingredient's amount in a unit is null unless its shares have exactly one distinct positive
    value. Density, in kilograms per litre, is derived from ingredients that have amounts in both
    percent and grams per litre.
    """
    base = vocabulary.base
    schema = vocabulary.schema
    unit = vocabulary.unit
    units = {"percent": unit.PERCENT, "grams": unit["GM-PER-L"]}
    quantities = values(graph, schema.value, "quantity", "value")
    quantities = quantities.select(
        "quantity", parse_finite_number(F.col("value")).alias("number")
    )
    measurements = join(
        quantities.where("number > 0"),
        match_links(
            graph, schema.unitCode, "quantity", "unit", F.col("o").isin(*units.values())
        ),
        match_links(graph, base.share, "ingredient", "quantity"),
    )
    amount_by_unit = {
        name: F.when(F.col("unit") == iri, F.col("number"))
        for name, iri in units.items()
    }
    amounts = measurements.groupBy("ingredient").agg(
        *(
            F.when(F.min(amount) == F.max(amount), F.min(amount)).alias(name)
            for name, amount in amount_by_unit.items()
        )
    )
    ingredient_amounts = left_join_details(
        match_links(graph, base.ingredient, "product", "ingredient"), amounts
    )
    substance_counts = (
        _join_ingredient_links(graph, vocabulary)
        .groupBy("product", "substance")
        .count()
    )
    facts = union_all(
        ingredient_amounts, substance_counts.where("count > 1").drop("count")
    )
    return facts.groupBy("product").agg(
        F.count("ingredient").alias("n_ingredients"),
        F.expr("count(ingredient) - count(percent) AS n_without_percent"),
        F.sum("percent").alias("total_percent"),
        F.expr("coalesce(round(sum(percent), 6) > 100, false) AS over_100"),
        F.expr("min(grams / (10 * percent)) AS min_density"),
        F.expr("max(grams / (10 * percent)) AS max_density"),
        F.count("substance").alias("n_repeated"),
    )


def _join_ingredient_links(graph: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    return join(
        match_links(graph, vocabulary.base.ingredient, "product", "ingredient"),
        match_links(graph, vocabulary.base.substance, "ingredient", "substance"),
    )
