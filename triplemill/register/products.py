"""Queries for products, their statuses and their permission holders in the register graph."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.functions.terms import (
    IRI,
    LITERAL,
    Term,
    object_is_node,
    object_kind_is,
    lang_is,
    literal,
    object_is,
)
from triplemill.functions.xsd import parse_date
from triplemill.operators.components import connected_components
from triplemill.operators.graph import GraphUpdate
from triplemill.operators.hierarchy import ClassHierarchy
from triplemill.operators.patterns import (
    left_join_details,
    exists,
    instantiate_templates,
    matches_pattern,
    join,
    match_links,
    match_links_with_inverse,
    match,
    optional,
    subjects,
    values,
)
from triplemill.operators.pivot import property_table
from triplemill.register.compositions import product_substances
from triplemill.vocabulary import REGISTER, XSD, Vocabulary

ACTIVE = Term.string("active")


def get_active_products(
    graph: DataFrame, vocabulary: Vocabulary = REGISTER
) -> DataFrame:
    """Return each ``product`` with an active status, regardless of its other statuses."""
    return subjects(graph, vocabulary.base.status, "product", object_is(ACTIVE))


def build_product_listing(
    graph: DataFrame, vocabulary: Vocabulary = REGISTER
) -> DataFrame:
    """Return every combination of a product's German name, admission number, holder and status."""
    base = vocabulary.base
    is_literal = object_kind_is(LITERAL)
    return join(
        values(graph, base.federalAdmissionNumber, "product", "number", is_literal),
        values(graph, base.status, "product", "status", is_literal),
        match_links(
            graph, base.permissionHolder, "product", "holder", object_kind_is(IRI)
        ),
        values(graph, vocabulary.schema.name, "product", "name", lang_is("de")),
    ).selectExpr(
        "product",
        "name.text AS name",
        "number.text AS admission_number",
        "holder",
        "status.text AS status",
    )


def get_deadlines_and_descriptions(
    graph: DataFrame, vocabulary: Vocabulary = REGISTER
) -> DataFrame:
    """Return status, deadline and description for products with a deadline or a description.

    The deadline falls back to the sold-out deadline only if there is no exhaustion deadline.
    """
    base = vocabulary.base
    solutions = values(graph, base.status, "product", "status")
    solutions = optional(
        solutions, values(graph, base.exhaustionDeadline, "product", "deadline")
    )
    solutions = optional(
        solutions,
        values(graph, base.soldOutDeadline, "product", "deadline"),
        unbound=["deadline"],
    )
    solutions = optional(
        solutions,
        values(graph, vocabulary.schema.description, "product", "description"),
    )
    return solutions.dropna(how="all", subset=["deadline", "description"]).selectExpr(
        "product",
        *(f"{name}.text AS {name}" for name in ("status", "deadline", "description")),
    )


def product_properties(
    graph: DataFrame, vocabulary: Vocabulary = REGISTER
) -> DataFrame:
    """Return one row per ``Product`` instance, with a single value for each main property."""
    base = vocabulary.base
    is_literal = object_kind_is(LITERAL)
    column_filters = {
        "name": matches_pattern(p=vocabulary.schema.name) & lang_is("de"),
        "admission_number": matches_pattern(p=base.federalAdmissionNumber) & is_literal,
        "status": matches_pattern(p=base.status) & is_literal,
        "exhaustion_deadline": matches_pattern(p=base.exhaustionDeadline) & is_literal,
        "holder": matches_pattern(p=base.permissionHolder) & object_kind_is(IRI),
    }
    products = ClassHierarchy(graph).instances(graph, base.Product, "s")
    with_properties = products.join(property_table(graph, column_filters), "s", "left")
    return with_properties.fillna(False).withColumnRenamed("s", "product")


def expire_products(
    graph: DataFrame, as_of_date: date, vocabulary: Vocabulary = REGISTER
) -> GraphUpdate:
    """Build an update that expires products with an exhaustion deadline before ``as_of_date``.

    All existing statuses of those products are replaced with ``expired``.
    """
    base = vocabulary.base
    is_past_deadline = (F.col("o_dt") == XSD.date) & (parse_date("o") < as_of_date)
    is_status = matches_pattern(p=base.status)
    old_statuses = exists(
        match(graph, is_status),
        subjects(graph, base.exhaustionDeadline, "s", is_past_deadline),
    )
    new_statuses = instantiate_templates(
        old_statuses.select("s"), ("s", base.status, literal("expired"))
    )
    return GraphUpdate(insert=new_statuses, delete=old_statuses, scope=is_status)


def cluster_equivalent_products(
    graph: DataFrame, vocabulary: Vocabulary = REGISTER
) -> DataFrame:
    """Find connected components over same-product and reference-product links.

    Return ``product, cluster_id, cluster_size``.
    """
    base = vocabulary.base
    edges = graph.where(
        F.col("p").isin(base.isSameProductAs, base.referenceProduct) & object_is_node()
    )
    clusters = connected_components(edges.select("s", "o"))
    return clusters.toDF("product", "cluster_id", "cluster_size")


def summarize_holder_portfolios(
    graph: DataFrame, vocabulary: Vocabulary = REGISTER
) -> DataFrame:
    """Return each holder's legal name, product and substance counts, and most used substance."""
    base = vocabulary.base
    product_holders = match_links_with_inverse(
        graph, base.permissionHolder, base.holdsPermission, "product", "holder"
    )
    active_products = get_active_products(graph, vocabulary).withColumn(
        "is_active", F.lit(True)
    )
    product_counts = (
        left_join_details(product_holders, active_products)
        .groupBy("holder")
        .agg(F.count("*").alias("n_products"), F.count("is_active").alias("n_active"))
    )
    usage_counts = (
        join(product_holders, product_substances(graph, vocabulary))
        .groupBy("holder", "substance")
        .count()
    )
    substance_stats = usage_counts.groupBy("holder").agg(
        F.count("*").alias("n_substances"),
        F.min(F.struct(-F.col("count"), "substance"))["substance"].alias(
            "top_substance"
        ),
    )
    legal_names = (
        graph.where(
            matches_pattern(p=vocabulary.schema.legalName) & object_kind_is(LITERAL)
        )
        .groupBy(F.col("s").alias("holder"))
        .agg(F.min("o").alias("legal_name"))
    )
    portfolios = (
        product_counts.join(legal_names, "holder", "left")
        .join(substance_stats, "holder", "left")
        .fillna(0)
    )
    return portfolios.select(
        "holder",
        "legal_name",
        "n_products",
        "n_active",
        "n_substances",
        "top_substance",
    )
