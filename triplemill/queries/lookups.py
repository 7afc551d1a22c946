"""Graph pattern queries over the register's triples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.functions.iris import in_namespace, mint_iri
from triplemill.functions.terms import (
    BNODE,
    IRI,
    LITERAL,
    Term,
    display_text,
    iri,
    object_kind_is,
    lang_is,
    node,
    object_is,
    object_term,
)
from triplemill.operators import patterns
from triplemill.operators.graph import merge
from triplemill.operators.inference import find_inverse_pairs
from triplemill.operators.patterns import (
    exists,
    matches_pattern,
    match_links,
    match,
    optional,
    subjects,
    values,
)
from triplemill.queries.tables import DATA, ONTOLOGY, Tables
from triplemill.register.compositions import compositions
from triplemill.register.products import (
    ACTIVE,
    get_deadlines_and_descriptions,
    build_product_listing,
)
from triplemill.register.uses import products_without_usable_indication
from triplemill.vocabulary import RDF, REGISTER, Namespace

BASE, SCHEMA = REGISTER.base, REGISTER.schema

# Matches first-variant foreign admission numbers.
_FIRST_VARIANT_PATTERN = "[0-9]{5}/1"


def triple_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match seven patterns in one scan: by position, language, text, term kind and namespace."""
    is_foreign_number = matches_pattern(p=BASE.foreignAdmissionNumber) & object_kind_is(
        LITERAL
    )
    conditions = {
        "subject": matches_pattern(s=REGISTER.company["0"]),
        "object": matches_pattern(o=Term(REGISTER.substance["0"])),
        "typed": matches_pattern(p=RDF.type, o=Term(BASE.WeedControl)),
        "literal": matches_pattern(p=BASE.status, o=ACTIVE),
        "language": matches_pattern(p=SCHEMA.name) & lang_is("fr", "it"),
        "regex": is_foreign_number & F.col("o").rlike(_FIRST_VARIANT_PATTERN),
        "namespace": in_namespace("s", REGISTER.product) & object_kind_is(BNODE),
    }
    return patterns.match_patterns(_load_data_triples(spark, data_dir), conditions)


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star-join products to their name, admission number, holder and status."""
    return build_product_listing(_load_data_triples(spark, data_dir))


def join_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build product compositions by joining through ingredients, substances and quantities."""
    return compositions(_load_data_triples(spark, data_dir)).selectExpr(
        "product",
        "substance",
        "value.text AS amount",
        "value.datatype AS amount_dt",
        "unit",
    )


def join_optional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join product statuses to deadlines and descriptions, keeping rows with at least one."""
    return get_deadlines_and_descriptions(_load_data_triples(spark, data_dir))


def join_not_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active products that have ingredients but no usable indication (approved use)."""
    return products_without_usable_indication(_load_data_triples(spark, data_dir))


def join_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product-holder pairs whose permission is asserted in both directions."""
    triples_df = _load_data_triples(spark, data_dir)
    return exists(
        match_links(triples_df, BASE.permissionHolder, "product", "holder"),
        match_links(triples_df, BASE.holdsPermission, "holder", "product"),
    )


def join_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each triple to its predicate's inverses, without swapping subject and object."""
    graph_df = Tables(spark, data_dir).triples(DATA, ONTOLOGY)
    return merge(find_inverse_pairs(graph_df).restate(graph_df)).withColumnRenamed(
        "p", "inverse"
    )


def filter_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name triples whose language tag is exactly ``en`` or empty."""
    return match(
        _load_data_triples(spark, data_dir),
        matches_pattern(p=SCHEMA.name) & lang_is("en", ""),
    )


def filter_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return triples whose literal contains a first-variant foreign admission number."""
    return match(
        _load_data_triples(spark, data_dir),
        object_kind_is(LITERAL) & F.col("o").rlike(_FIRST_VARIANT_PATTERN),
    )


def filter_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a status and at least one of the two deadlines."""
    triples_df = _load_data_triples(spark, data_dir)
    deadline_properties = ("exhaustionDeadline", "soldOutDeadline")
    solutions_df = subjects(triples_df, BASE.status, "product")
    for name in deadline_properties:
        solutions_df = optional(
            solutions_df, values(triples_df, BASE[name], "product", name)
        )
    return solutions_df.dropna(how="all", subset=list(deadline_properties)).selectExpr(
        "product",
        "exhaustionDeadline.text AS exhaustion",
        "soldOutDeadline.text AS sold_out",
    )


def filter_term_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return triples whose object is a blank node."""
    return match(_load_data_triples(spark, data_dir), object_kind_is(BNODE))


def filter_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return triples whose subject is in the substance namespace."""
    return match(
        _load_data_triples(spark, data_dir), in_namespace("s", REGISTER.substance)
    )


def bind_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mint an IRI for each admission number, leaving it unbound if the number is not IRI-safe."""
    return _build_admissions(_load_data_triples(spark, data_dir)).selectExpr(
        "product", "number.text AS admission_number", "admission"
    )


def construct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Construct a graph of admissions, each with its number, product and optional holder."""
    triples_df = _load_data_triples(spark, data_dir)
    holders_df = match_links(
        triples_df, BASE.permissionHolder, "product", "holder", object_kind_is(IRI)
    )
    return patterns.construct(
        optional(_build_admissions(triples_df), holders_df),
        ("admission", RDF.type, iri(BASE.Admission)),
        ("admission", SCHEMA.identifier, F.col("number")),
        ("admission", BASE.product, node(F.col("product"))),
        ("admission", BASE.permissionHolder, iri(F.col("holder"))),
    )


def distinct_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct subjects with an asserted type of ``Indication``."""
    return subjects(
        _load_data_triples(spark, data_dir),
        RDF.type,
        "s",
        object_is(Term(BASE.Indication)),
    )


def order_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hazard codes with their products, sorted by code and product."""
    product_codes_df = match_links(
        _load_data_triples(spark, data_dir),
        BASE.ghs,
        "product",
        "code",
        object_kind_is(IRI),
    )
    return product_codes_df.select("code", "product").orderBy("code", "product")


def term_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexical form and language tag of each name literal."""
    names_df = values(
        _load_data_triples(spark, data_dir),
        SCHEMA.name,
        "s",
        "name",
        object_kind_is(LITERAL),
    )
    return names_df.select("s", "name.text", "name.lang")


def term_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct triple with its object formatted for display in reports."""
    return merge(_load_data_triples(spark, data_dir)).select(
        "s", "p", display_text(object_term()).alias("text")
    )


def _build_admissions(triples_df: DataFrame) -> DataFrame:
    admission_numbers_df = values(
        triples_df,
        BASE.federalAdmissionNumber,
        "product",
        "number",
        object_kind_is(LITERAL),
    )
    return admission_numbers_df.withColumn(
        "admission", mint_iri(Namespace(BASE["admission/"]), "number.text")
    )


def _load_data_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).triples(DATA)
