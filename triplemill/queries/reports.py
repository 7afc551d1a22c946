"""Report queries over the published graph for analysts, growers and register editors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplemill.functions.iris import in_namespace
from triplemill.functions.terms import BNODE, object_kind_is
from triplemill.operators.descriptions import describe_resources
from triplemill.operators.hierarchy import instances_per_class
from triplemill.operators.paths import closure_by_joins
from triplemill.operators.pivot import pivot_languages
from triplemill.operators.statistics import language_coverage
from triplemill.plans.categories import suggest_categories
from triplemill.queries.tables import DATA, ONTOLOGY, Tables, resolve_output_dir
from triplemill.register import (
    admissions,
    compositions,
    hazards,
    products,
    substitutes,
    uses,
)
from triplemill.vocabulary import REGISTER


def products_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per taxonomy class, including instances of its subclasses."""
    graph_df = Tables(spark, data_dir).triples(DATA, ONTOLOGY)
    counts_df = instances_per_class(graph_df, REGISTER.base.Product)
    return counts_df.withColumnRenamed("n_instances", "n_products")


def product_property_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product, with a single value for each main property."""
    return products.product_properties(Tables(spark, data_dir).triples(DATA, ONTOLOGY))


def product_hazard_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's hazard labels in four languages, showing missing translations."""
    tables = Tables(spark, data_dir)
    return hazards.hazard_labels(tables[DATA], tables[ONTOLOGY])


def describe_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a self-contained description of each product, including all nested blank nodes."""
    descriptions_df = describe_resources(
        _load_data_triples(spark, data_dir), in_namespace("s", REGISTER.product)
    )
    return descriptions_df.withColumnRenamed("root", "product")


def lang_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot all names into one column per language."""
    return pivot_languages(
        _load_data_triples(spark, data_dir), REGISTER.schema.name, "name"
    )


def translation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count instances with a non-blank name per class and language."""
    return language_coverage(_load_data_triples(spark, data_dir), REGISTER.schema.name)


def substance_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product counts, holder counts and concentration statistics per substance."""
    return compositions.substance_usage(_load_data_triples(spark, data_dir))


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each substance's typical concentration range for setting plausibility limits."""
    return compositions.estimate_concentration_ranges(
        _load_data_triples(spark, data_dir)
    )


def same_composition_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products with identical compositions as candidates for equivalence links."""
    return compositions.same_composition_groups(_load_data_triples(spark, data_dir))


def same_product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into the connected components of their equivalence links."""
    return products.cluster_equivalent_products(_load_data_triples(spark, data_dir))


def parallel_import_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parallel imports whose substances differ from those of their reference product."""
    return compositions.find_reference_mismatches(_load_data_triples(spark, data_dir))


def admission_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each product to its original registration and check composition and link consistency."""
    return admissions.admission_families(_load_data_triples(spark, data_dir))


def substitute_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each expired product, find the active product that covers the most of its uses."""
    return substitutes.substitute_products(_load_data_triples(spark, data_dir))


def holder_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each permission holder's products and substances."""
    return products.summarize_holder_portfolios(_load_data_triples(spark, data_dir))


def approved_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active products per crop and pest and find the one with the shortest waiting period."""
    return uses.approved_uses(_load_data_triples(spark, data_dir))


def expiring_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crop and pest pairs whose active products all expire, with the coverage end date."""
    return uses.expiring_uses(_load_data_triples(spark, data_dir))


def crop_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up approved uses along the crop hierarchy."""
    return uses.crop_coverage(_load_data_triples(spark, data_dir))


def composition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's total percentage, implied densities and duplicate substances."""
    return compositions.audit_compositions(_load_data_triples(spark, data_dir))


def nested_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's direct and transitively nested blank nodes with their depth."""
    bnode_edges_df = (
        _load_data_triples(spark, data_dir)
        .where(object_kind_is(BNODE))
        .select("s", "o")
    )
    return closure_by_joins(bnode_edges_df).toDF("owner", "part", "depth")


def predict_product_category(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a class and confidence score for each unclassified or held-out product."""
    tables = Tables(spark, data_dir)
    return suggest_categories(
        tables[DATA], tables[ONTOLOGY], resolve_output_dir(spark, output)
    ).result


def _load_data_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).triples(DATA)
