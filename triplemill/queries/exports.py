"""Queries over the cleaned product exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.functions.terms import literal, spread, lang_literal
from triplemill.functions.text import strip
from triplemill.operators import cleaning, graph
from triplemill.operators.patterns import construct
from triplemill.operators.snapshots import build_version_history
from triplemill.plans import exports
from triplemill.plans.runs import new_run, store_table
from triplemill.queries.tables import Tables, resolve_output_dir
from triplemill.register.exports import PRODUCT_COLUMNS, product_mapping
from triplemill.sources.csv import read_csv, write_csv


def table_to_triples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Map product rows to type and name triples, and also write them as Turtle."""
    tables = Tables(spark, data_dir)
    products_df = tables["product_rows"]
    return exports.map_products(
        spark, products_df, resolve_output_dir(spark, output), tables.vocabulary
    ).result


def row_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine unmappable product rows in full and return their keys and rejection reasons."""
    rejected_df = product_mapping().rejected(_load_product_rows(spark, data_dir))
    quarantined_df = store_table(
        rejected_df, resolve_output_dir(spark, output), "rejected_rows"
    ).result
    return quarantined_df.select("row_id", "export_date", "product_id", "reason")


def mapping_to_triples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Map product rows to triples using the property rules in the mapping table."""
    tables = Tables(spark, data_dir)
    rules_df = tables["mapping_rules"].where("rule_kind = 'property'")
    return exports.map_products_by_table(
        tables["product_rows"],
        rules_df,
        resolve_output_dir(spark, output),
        tables.vocabulary,
    ).result


def typed_properties(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Map deadlines, flags, admission numbers and countries to typed literals and IRIs."""
    tables = Tables(spark, data_dir)
    return exports.map_typed_properties(
        tables["product_rows"],
        tables["code_entries"],
        resolve_output_dir(spark, output),
    ).result


def graph_diff(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the product triples added and removed between consecutive daily exports."""
    return exports.compare_exports(
        _load_product_rows(spark, data_dir), resolve_output_dir(spark, output)
    ).result


def product_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each record's SCD Type 2 history from daily exports, handling gaps and deletions."""
    tracked_columns = (
        "product_type",
        "product_name",
        "exhaustion_deadline",
        "sold_out_deadline",
    )
    history_df = build_version_history(
        _load_product_rows(spark, data_dir),
        "record_id",
        "export_date",
        tracked_columns,
        "row_id",
    )
    return store_table(history_df, resolve_output_dir(spark, output), "versions").result


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column per export, counting null, blank, padded and distinct values."""
    return cleaning.profile_columns(
        _load_product_rows(spark, data_dir), "export_date", PRODUCT_COLUMNS
    )


def csv_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the product columns as comma-delimited CSV and read them back using the header."""
    with new_run(spark, resolve_output_dir(spark, output), "write_csv") as run:
        write_csv(
            _load_product_rows(spark, data_dir).select(*PRODUCT_COLUMNS),
            run.path("products"),
        )
    return read_csv(spark, run.path("products"))


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a non-null product ID and name. Blank values are allowed."""
    required_columns = ("product_id", "product_name")
    return cleaning.require_fields(
        _load_product_rows(spark, data_dir), required_columns
    ).select("row_id", *required_columns)


def emit_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map product rows to ``rdf:type`` triples."""
    products_df = _load_product_rows(spark, data_dir)
    mapping = product_mapping()
    return construct(mapping.accepted(products_df), mapping.type_template(products_df))


def emit_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map product rows to ``schema:name`` triples."""
    mapping = product_mapping()
    return construct(
        mapping.accepted(_load_product_rows(spark, data_dir)), mapping.name_template()
    )


def iri_mint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mint a product IRI for each row, or null if the ID is missing or invalid."""
    return _load_product_rows(spark, data_dir).select(
        "row_id", product_mapping().subject.alias("iri")
    )


def text_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing Unicode whitespace from each product name."""
    return _load_product_rows(spark, data_dir).select(
        "row_id", strip("product_name").alias("product_name")
    )


def literal_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert product names to German-tagged literals and admission numbers to plain literals."""
    literal_array = F.array(
        lang_literal(F.col("product_name"), "de"), literal(F.col("w_number"))
    )
    literals_df = _load_product_rows(spark, data_dir).select(
        "row_id", F.explode(literal_array).alias("term")
    )
    return literals_df.select("row_id", *spread("term")).dropna(subset="o")


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten product rows, ordered by ``row_id``."""
    return graph.preview(_load_product_rows(spark, data_dir), 10)


def _load_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["product_rows"]
