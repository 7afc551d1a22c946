"""Queries over the class model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.functions import text
from triplemill.functions.terms import display_text, object_is_node, object_term
from triplemill.operators import catalog
from triplemill.operators.hierarchy import audit_hierarchy
from triplemill.operators.lists import unroll_lists
from triplemill.operators.paths import closure
from triplemill.operators.patterns import matches_pattern, match_links
from triplemill.operators.pivot import min_object_per_predicate
from triplemill.plans.catalog import export_catalog
from triplemill.plans.reasoning import extract_module
from triplemill.queries.tables import DATA, MODEL, ONTOLOGY, Tables, resolve_output_dir
from triplemill.vocabulary import OWL, RDFS, REGISTER


def class_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a multilingual catalog of classes in the register namespace and write it as CSV."""
    settings = catalog.CatalogSettings(namespace=REGISTER.base.iri)
    return export_catalog(
        _load_model_triples(spark, data_dir),
        settings,
        resolve_output_dir(spark, output),
    ).result


def describe_anonymous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the model's anonymous class expressions as readable text."""
    return catalog.describe_anonymous(_load_model_triples(spark, data_dir))


def named_anon_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's named and anonymous superclasses in separate columns."""
    return catalog.split_named_and_anonymous(
        _load_model_triples(spark, data_dir), RDFS.subClassOf, "subClassOf"
    )


def list_unroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all union, enumeration and intersection lists into members and their positions."""
    model_df = _load_model_triples(spark, data_dir)
    is_list_constructor = F.col("p").isin(
        *(OWL[name] for name in catalog.LIST_CONSTRUCTORS)
    )
    members_df = unroll_lists(
        model_df, model_df.where(is_list_constructor & object_is_node()).select("o")
    )
    return members_df.selectExpr(
        "head", "position", "item.text AS item", "item.kind AS item_kind"
    )


def path_plus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of ``rdfs:subClassOf`` with shortest path lengths."""
    graph_df = Tables(spark, data_dir).triples(MODEL, ONTOLOGY)
    return closure(match_links(graph_df, RDFS.subClassOf, "node", "parent")).toDF(
        "node", "ancestor", "hops"
    )


def hierarchy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report depth, ancestor and descendant counts, and cycle membership per named class."""
    return audit_hierarchy(Tables(spark, data_dir).triples(MODEL, ONTOLOGY))


def extract_model_module(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the subset of the class model the register data needs and write it as Turtle."""
    tables = Tables(spark, data_dir)
    source_dfs = tables[MODEL], tables[DATA], tables[ONTOLOGY]
    return extract_module(
        *source_dfs, resolve_output_dir(spark, output), tables.vocabulary
    ).result


def concat_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each subject's distinct ``rdfs:seeAlso`` values in sorted order."""
    see_also_by_subject = (
        _load_model_triples(spark, data_dir)
        .where(matches_pattern(p=RDFS.seeAlso))
        .groupBy("s")
    )
    return see_also_by_subject.agg(
        text.concat_distinct(display_text(object_term())).alias("seeAlso")
    )


def first_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum label and minimum parent for each subject that has either."""
    predicate_by_column = {"label": RDFS.label, "parent": RDFS.subClassOf}
    min_objects_df = min_object_per_predicate(
        _load_model_triples(spark, data_dir), predicate_by_column
    )
    return min_objects_df.selectExpr(
        "s", "label.text AS label", "parent.text AS parent"
    )


def _load_model_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).triples(MODEL)
