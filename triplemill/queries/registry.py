"""Queries over the XML register and its code lists."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from triplemill.plans.registry import convert_register, derive_table, flatten_register
from triplemill.queries.tables import Tables, resolve_output_dir
from triplemill.register import xml_tables
from triplemill.register.code_lists import build_code_list_graph
from triplemill.register.xml_graph import build_ingredient_graph


def xml_flatten(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the register once, write its four flattened tables and return their sizes."""
    tables = Tables(spark, data_dir)
    register = _parse_register(tables)
    code_entries_df = tables["code_entries"]
    return flatten_register(
        register, code_entries_df, resolve_output_dir(spark, output)
    ).result


def xml_flatten_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one typed row per product or parallel import."""
    return _derive_register_table(
        spark, data_dir, output, xml_tables.build_product_table, "products"
    )


def xml_flatten_ingredients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row per ingredient and substance, with the substance's German name."""
    code_entries_df = Tables(spark, data_dir)["code_entries"]
    flatten = partial(xml_tables.build_ingredient_table, code_entries=code_entries_df)
    return _derive_register_table(spark, data_dir, output, flatten, "ingredients")


def xml_flatten_indications(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row per approved use, crop and pest, with dosage and waiting period."""
    return _derive_register_table(
        spark, data_dir, output, xml_tables.build_indication_table, "indications"
    )


def xml_flatten_codes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one labeled row per record and category, formulation, hazard code or holder."""
    code_entries_df = Tables(spark, data_dir)["code_entries"]
    flatten = partial(xml_tables.build_product_code_table, code_entries=code_entries_df)
    return _derive_register_table(spark, data_dir, output, flatten, "product_codes")


def nested_to_triples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert each product's ingredients and quantities to triples with nested blank nodes."""
    return _derive_register_table(
        spark, data_dir, output, build_ingredient_graph, "triples"
    )


def registry_to_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the full XML register to triples and write them as Turtle, split by class."""
    tables = Tables(spark, data_dir)
    register = _parse_register(tables)
    code_entries_df = tables["code_entries"]
    return convert_register(
        register, code_entries_df, resolve_output_dir(spark, output), tables.vocabulary
    ).result


def registry_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find code keys referenced in the XML but missing from the code lists."""
    tables = Tables(spark, data_dir)
    return xml_tables.unknown_keys(
        _parse_register(tables).records, tables["code_entries"]
    )


def code_lists_to_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the code lists to triples with parent links and multilingual names."""
    return build_code_list_graph(Tables(spark, data_dir)["code_entries"])


def _derive_register_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    transform: Callable[[DataFrame], DataFrame],
    table_name: str,
) -> DataFrame:
    register = _parse_register(Tables(spark, data_dir))
    return derive_table(
        register, transform, table_name, resolve_output_dir(spark, output)
    ).result


def _parse_register(tables: Tables) -> xml_tables.ParsedRegister:
    return xml_tables.ParsedRegister.from_table(tables["registry_records"])
