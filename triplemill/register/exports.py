"""Schemas and column-to-triple mappings for the register's CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.functions.terms import iri, literal, spread
from triplemill.functions.text import look_up, null_if_empty, strip
from triplemill.functions.xsd import parse_date
from triplemill.operators.mapping import EntityMapping
from triplemill.register.code_lists import code_iri
from triplemill.sizing import broadcast_if_small
from triplemill.vocabulary import REGISTER, XSD, Vocabulary

PRODUCT_FILES = "products_*.csv"
CODE_FILES = "codes_*.csv"

# Normalized column names of the product export.
PRODUCT_COLUMNS = (
    "product_id",
    "w_number",
    "product_internal_id",
    "service_provider_product_id",
    "product_indicator",
    "record_id",
    "product_code",
    "product_type",
    "product_name",
    "admission_number",
    "producing_country_id",
    "exhaustion_deadline",
    "sold_out_deadline",
    "sale_permission",
    "package_insert_flag",
    "termination_reason",
)

# Maps the code export's headers to normalized column names.
CODE_COLUMNS = {
    "LIST": "list_name",
    "KEY": "entry_key",
    "PARENT": "parent_key",
    "CODE": "short_code",
    "TEXT_DE": "text_de",
    "TEXT_FR": "text_fr",
    "TEXT_IT": "text_it",
    "TEXT_EN": "text_en",
    "VALID_FROM": "valid_from",
}

EXPECTED_WIDTHS = {PRODUCT_FILES: len(PRODUCT_COLUMNS), CODE_FILES: len(CODE_COLUMNS)}

# Schema of a cleaned product row at load time, including its export date and arrival timestamp.
LOADED_ROW_SCHEMA = (
    "row_id bigint, export_date date, landed_at timestamp, "
    + ", ".join(f"{name} string" for name in PRODUCT_COLUMNS)
)


def product_mapping(vocabulary: Vocabulary = REGISTER) -> EntityMapping:
    """Return the mapping from a product row to its type and German trade name triples."""
    return EntityMapping(
        namespace=vocabulary.product,
        id_column="product_id",
        name_column="product_name",
        name_property=vocabulary.schema.name,
        name_language="de",
        type_column="product_type",
        class_namespace=vocabulary.base,
        default_type="PlantProtectionProduct",
    )


def typed_properties(
    products: DataFrame, code_entries: DataFrame, vocabulary: Vocabulary = REGISTER
) -> tuple[DataFrame, DataFrame]:
    """Convert product dates, flags, admission numbers and countries to triples.

    Return the graph and the rejected cells as ``row_id, column_name, cell``. An invalid cell drops
    only its own triple, but an invalid product ID drops all triples for that row.
    """
    countries = code_entries.where("list_name = 'Country'").selectExpr(
        "entry_key AS country"
    )
    country_lookup = broadcast_if_small(countries.distinct())
    products = products.join(
        country_lookup, strip("producing_country_id") == F.col("country"), "left"
    )

    base, cell = vocabulary.base, F.col("cell")
    date = literal(F.when(parse_date(cell).isNotNull(), cell), XSD.date)
    flag = literal(F.when(cell.isin("true", "false"), cell), XSD.boolean)
    country = iri(code_iri(F.lit("Country"), F.col("country"), vocabulary))
    column_mappings = {
        "product_id": (None, iri(F.col("s"))),
        "exhaustion_deadline": (base.exhaustionDeadline, date),
        "sold_out_deadline": (base.soldOutDeadline, date),
        "sale_permission": (base.salePermission, flag),
        "w_number": (base.federalAdmissionNumber, literal(cell)),
        "producing_country_id": (base.producingCountry, country),
    }
    predicate = look_up(
        "column_name", {name: p for name, (p, _) in column_mappings.items()}
    )
    terms = [
        F.when(F.col("column_name") == name, term)
        for name, (_, term) in column_mappings.items()
    ]
    cells = (
        products.withColumn("s", product_mapping(vocabulary).subject)
        .unpivot(
            ["row_id", "s", "country"], list(column_mappings), "column_name", "cell"
        )
        .withColumn("cell", null_if_empty(strip("cell")))
        .dropna(subset="cell")
        .withColumns({"p": predicate, "term": F.coalesce(*terms)})
    )
    graph = (
        cells.select("s", "p", *spread("term"))
        .dropna(subset=["s", "p", "o"])
        .distinct()
    )
    return graph, cells.where(F.isnull("term.text")).select(
        "row_id", "column_name", "cell"
    )
