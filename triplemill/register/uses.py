"""Approved uses (indications): which products may be used on which crops against which pests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.functions.text import full_match
from triplemill.functions.xsd import parse_date
from triplemill.operators.fan_out import skew_join
from triplemill.operators.graph import union_all
from triplemill.operators.paths import find_reachable_paths
from triplemill.operators.patterns import (
    left_join_details,
    exists,
    matches_pattern,
    join,
    match_links,
    match_links_with_inverse,
    not_exists,
    subjects,
)
from triplemill.register.products import get_active_products
from triplemill.scratch import materialize
from triplemill.vocabulary import REGISTER, XSD, Vocabulary


def approved_uses(graph: DataFrame, vocabulary: Vocabulary = REGISTER) -> DataFrame:
    """Count active products per crop and pest and find the one with the shortest waiting period."""
    base = vocabulary.base
    is_valid_days = (F.col("o_dt") == XSD.integer) & full_match("o", "[0-9]{1,9}")
    waiting_periods = (
        graph.where(matches_pattern(p=base.waitingPeriod) & is_valid_days)
        .groupBy(F.col("s").alias("indication"))
        .agg(F.min(F.col("o").try_cast("int")).alias("wait"))
    )
    uses = exists(
        _indication_links(graph, vocabulary), get_active_products(graph, vocabulary)
    )
    joined = join(
        left_join_details(uses, waiting_periods),
        _crop_links(graph, vocabulary),
        _pest_links(graph, vocabulary),
    )
    per_product = joined.groupBy("crop", "pest", "product").agg(
        F.min("wait").alias("wait")
    )
    shortest_wait = F.min(F.when(F.isnotnull("wait"), F.struct("wait", "product")))
    return per_product.groupBy("crop", "pest").agg(
        F.count("*").alias("n_products"),
        shortest_wait["wait"].alias("min_wait"),
        shortest_wait["product"].alias("quickest_product"),
    )


def expiring_uses(graph: DataFrame, vocabulary: Vocabulary = REGISTER) -> DataFrame:
    """Return the (crop, pest) pairs for which every active product has an exhaustion deadline.

    ``covered_until`` is the latest deadline among those products. If a product has several
    deadlines, the earliest valid one is used.
    """
    is_deadline = matches_pattern(p=vocabulary.base.exhaustionDeadline) & (
        F.col("o_dt") == XSD.date
    )
    deadlines = (
        graph.where(is_deadline)
        .groupBy(F.col("s").alias("product"))
        .agg(F.min(parse_date("o")).alias("deadline"))
    )
    active_products = get_active_products(graph, vocabulary).join(
        deadlines, "product", "left"
    )
    uses = join(_indication_links(graph, vocabulary), active_products)
    joined = join(uses, _crop_links(graph, vocabulary), _pest_links(graph, vocabulary))
    per_product = joined.select("crop", "pest", "product", "deadline").distinct()
    last_deadline = F.when(F.count("deadline") == F.count("*"), F.max("deadline"))
    pairs = per_product.groupBy("crop", "pest").agg(
        F.count("*").alias("n_products"), last_deadline.alias("covered_until")
    )
    return pairs.dropna(subset="covered_until")


def crop_coverage(graph: DataFrame, vocabulary: Vocabulary = REGISTER) -> DataFrame:
    """Count distinct products, indications and pests per crop or group, including descendants."""
    base = vocabulary.base
    uses = materialize(
        join(_indication_links(graph, vocabulary), _crop_links(graph, vocabulary))
    )
    indications = uses.select("crop", "indication").distinct()
    pests = (
        join(indications, _pest_links(graph, vocabulary))
        .select("crop", "pest")
        .distinct()
    )
    direct_links = union_all(
        uses.drop("indication"), uses.drop("product"), materialize(pests)
    )
    parents = match_links_with_inverse(
        graph, base.parentCrop, base.childCrop, "crop", "parent"
    )
    groups = find_reachable_paths(uses.select("crop"), parents).toDF(
        "crop", "crop_group", "hops"
    )
    rolled_up = (
        skew_join(direct_links, groups, "crop")
        .groupBy("crop_group", "product", "indication", "pest")
        .agg(F.min("hops").alias("hops"))
    )
    return rolled_up.groupBy(F.col("crop_group").alias("crop")).agg(
        F.count("product").alias("n_products"),
        F.count("indication").alias("n_indications"),
        F.count("pest").alias("n_pests"),
        F.expr("count(product) FILTER (WHERE hops = 0) AS n_direct_products"),
    )


def products_without_usable_indication(
    graph: DataFrame, vocabulary: Vocabulary = REGISTER
) -> DataFrame:
    """Return active products with ingredients but no indication that has both a crop and a pest."""
    base = vocabulary.base
    candidates = exists(
        get_active_products(graph, vocabulary),
        subjects(graph, base.ingredient, "product"),
    )
    usable_indications = exists(
        subjects(graph, base.cultivation, "indication"),
        subjects(graph, base.pest, "indication"),
    )
    links = match_links_with_inverse(
        graph, base.indication, base.product, "product", "indication"
    )
    usable_products = exists(links, usable_indications).select("product").distinct()
    indication_counts = links.groupBy("product").agg(
        F.count("*").alias("n_indications")
    )
    return left_join_details(
        not_exists(candidates, usable_products), indication_counts
    ).fillna(0)


def product_uses(graph: DataFrame, vocabulary: Vocabulary = REGISTER) -> DataFrame:
    """Return distinct ``product, crop, pest`` rows where the crop and pest share an indication."""
    patterns = (
        pattern(graph, vocabulary)
        for pattern in (_indication_links, _crop_links, _pest_links)
    )
    return join(*patterns).select("product", "crop", "pest").distinct()


def product_pests(graph: DataFrame, vocabulary: Vocabulary = REGISTER) -> DataFrame:
    """Return distinct ``product, pest`` pairs."""
    joined = join(_indication_links(graph, vocabulary), _pest_links(graph, vocabulary))
    return joined.select("product", "pest").distinct()


def _indication_links(graph: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    return match_links(graph, vocabulary.base.indication, "product", "indication")


def _crop_links(graph: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    return match_links(graph, vocabulary.base.cultivation, "indication", "crop")


def _pest_links(graph: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    return match_links(graph, vocabulary.base.pest, "indication", "pest")
