"""Flatten the nested XML register into typed tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.functions.text import full_match, null_if_empty
from triplemill.functions.xsd import parse_date
from triplemill.register.code_lists import code_labels
from triplemill.sizing import broadcast_if_small
from triplemill.sources.files import FileSet
from triplemill.sources.xml import parse_xml, read_records

RECORD_ELEMENTS = ("Product", "Parallelimport")

# Code reference elements, grouped by parent element. Each refers to the code list of the same name.
PRODUCT_CODES = (
    "ProductCategory",
    "FormulationCode",
    "DangerSymbol",
    "SignalWords",
    "CodeS",
    "CodeR",
    "PermissionHolderKey",
)
INGREDIENT_CODES = ("Substance",)
INDICATION_CODES = (
    "Measure",
    "TimeMeasure",
    "ApplicationArea",
    "Culture",
    "Pest",
    "Obligation",
)

# The attributes of a product or parallel import.
_ROOT_ATTRIBUTES = (
    "id",
    "wNbr",
    "name",
    "exhaustionDeadline",
    "soldoutDeadline",
    "isSalePermission",
    "terminationReason",
    "admissionnumber",
    "producingCountryPrimaryKey",
    "packageInsert",
)

# Map output columns to numeric indication attributes, which keep the register's spelling.
INDICATION_NUMBERS = {
    "dosage_from": "dosageFrom",
    "dosage_to": "dosageTo",
    "expenditure_from": "expenditureForm",
    "expenditure_to": "expenditureTo",
    "waiting_period": "waitingPeriod",
}


def _fields(attributes: Iterable[str], codes: Iterable[str], *child_fields: str) -> str:
    code_fields = (f"{name} array<struct<_primaryKey string>>" for name in codes)
    return ", ".join(
        [*(f"_{name} string" for name in attributes), *code_fields, *child_fields]
    )


_INGREDIENT_SCHEMA = _fields(
    ("inPercent", "inGrammPerLitre"), INGREDIENT_CODES, "SubstanceType array<string>"
)
_INDICATION_SCHEMA = _fields(INDICATION_NUMBERS.values(), INDICATION_CODES)
_PRODUCT_INFORMATION_SCHEMA = _fields(
    (),
    PRODUCT_CODES,
    f"Ingredient array<struct<{_INGREDIENT_SCHEMA}>>",
    f"Indication array<struct<{_INDICATION_SCHEMA}>>",
)
RECORD_SCHEMA = _fields(
    _ROOT_ATTRIBUTES,
    (),
    f"ProductInformation array<struct<{_PRODUCT_INFORMATION_SCHEMA}>>",
)


class ParsedRegister:
    """The parsed and materialized register, split into valid ``records`` and ``malformed`` rows.

    In ``records``, the children of ``ProductInformation`` are top-level array columns.
    """

    def __init__(self, parsed: DataFrame) -> None:
        is_valid = F.isnull("malformed")
        flatten_exprs = [
            f"flatten(array_compact(ProductInformation.{name})) AS {name}"
            for name in (*PRODUCT_CODES, "Ingredient", "Indication")
        ]
        self.records = (
            parsed.where(is_valid)
            .selectExpr("*", *flatten_exprs)
            .drop("ProductInformation")
        )
        self.malformed = parsed.where(~is_valid).selectExpr(
            "record_no", "malformed AS xml_text"
        )

    @classmethod
    def from_table(cls, raw_records: DataFrame) -> ParsedRegister:
        """Deduplicate and parse rows of ``record_no, xml_text``."""
        deduplicated = raw_records.select("record_no", "xml_text").distinct()
        return cls(parse_xml(deduplicated, "xml_text", RECORD_SCHEMA))

    @classmethod
    def from_files(cls, spark: SparkSession, path: str) -> ParsedRegister:
        """Read ``.xml`` documents that contain multiple records.

        ``record_no`` is a hash of the file name and the record's position in the file, so derived
        identifiers are stable across runs, even when other files are added or removed.
        """
        records = read_records(FileSet(spark, path, "*.xml"), RECORD_ELEMENTS)
        record_no = F.shiftrightunsigned(F.xxhash64("file_name", "position"), 1).alias(
            "record_no"
        )
        return cls(
            parse_xml(records.select(record_no, "xml_text"), "xml_text", RECORD_SCHEMA)
        )


def children(records: DataFrame, element: str) -> DataFrame:
    """Explode ingredients or indications into ``record_no, position, product_id`` and fields."""
    exploded = records.select(
        "record_no", "_id", F.posexplode(element).alias("index", "child")
    )
    return exploded.selectExpr(
        "record_no", "index + 1 AS position", "nullif(_id, '') AS product_id", "child.*"
    )


def extract_code_keys(array_expr: str) -> Column:
    """Return the non-empty keys of a code reference array, keeping duplicates. Never null."""
    return F.expr(
        f"coalesce(filter({array_expr}._primaryKey, key -> key != ''), array())"
    )


def explode_code_references(
    parents: DataFrame, exprs_by_list: Mapping[str, str], *keep_cols: str
) -> DataFrame:
    """Explode each code list's reference array expression into ``list_name, entry_key`` rows."""
    stack_args = [
        arg
        for name, expr in exprs_by_list.items()
        for arg in (F.lit(name), extract_code_keys(expr))
    ]
    stacked = parents.select(
        *keep_cols,
        F.stack(F.lit(len(exprs_by_list)), *stack_args).alias("list_name", "keys"),
    )
    return stacked.withColumn("entry_key", F.explode("keys")).drop("keys")


def parse_unsigned_decimal(attribute: str) -> Column:
    """Return the attribute's text if it matches ``digits[.digits]``, otherwise null."""
    return F.when(full_match(attribute, r"[0-9]+(?:\.[0-9]+)?"), F.col(attribute))


def parse_xml_boolean(attribute: str) -> Column:
    value = F.col(attribute)
    return F.when(value.isin("true", "1"), True).when(value.isin("false", "0"), False)


def build_product_table(records: DataFrame) -> DataFrame:
    """Return one row per product or parallel import. Missing, empty or invalid values are null."""
    return records.select(
        "record_no",
        F.col("root_name").alias("kind"),
        null_if_empty("_id").alias("product_id"),
        null_if_empty("_wNbr").alias("w_number"),
        null_if_empty("_name").alias("product_name"),
        null_if_empty("_admissionnumber").alias("admission_number"),
        parse_date("_exhaustionDeadline").alias("exhaustion_deadline"),
        parse_date("_soldoutDeadline").alias("sold_out_deadline"),
        parse_xml_boolean("_isSalePermission").alias("sale_permission"),
        F.zeroifnull(F.array_size("Ingredient")).alias("n_ingredients"),
        F.zeroifnull(F.array_size("Indication")).alias("n_indications"),
    )


def build_ingredient_table(
    records: DataFrame, code_entries: DataFrame, language: str = "de"
) -> DataFrame:
    """Return one row per ingredient and substance, with the substance name from the code lists."""
    substance_key = F.explode_outer(F.array_distinct(extract_code_keys("Substance")))
    ingredients = children(records, "Ingredient").withColumn("entry_key", substance_key)
    labels = broadcast_if_small(
        code_labels(code_entries, language).where("list_name = 'Substance'")
    )
    return ingredients.join(labels, "entry_key", "left").select(
        "record_no",
        "position",
        "product_id",
        null_if_empty(F.get("SubstanceType", 0)).alias("role"),
        F.col("entry_key").alias("substance_key"),
        F.col("label").alias("substance_name"),
        parse_unsigned_decimal("_inPercent").cast("double").alias("in_percent"),
        parse_unsigned_decimal("_inGrammPerLitre")
        .cast("double")
        .alias("grams_per_litre"),
    )


def build_indication_table(records: DataFrame) -> DataFrame:
    """Return one row per indication, crop and pest. A missing crop or pest yields a null key."""
    obligations = F.array_join(
        F.sort_array(F.array_distinct(extract_code_keys("Obligation"))), ","
    )
    numeric_columns = {
        column: parse_unsigned_decimal(f"_{attribute}").cast("double")
        for column, attribute in INDICATION_NUMBERS.items()
    }
    return (
        children(records, "Indication")
        .withColumns(numeric_columns | {"obligation_keys": obligations})
        .withColumn(
            "culture_key",
            F.explode_outer(F.array_distinct(extract_code_keys("Culture"))),
        )
        .withColumn(
            "pest_key", F.explode_outer(F.array_distinct(extract_code_keys("Pest")))
        )
        .select(
            "record_no",
            "position",
            "product_id",
            "culture_key",
            "pest_key",
            *numeric_columns,
            "obligation_keys",
        )
    )


def build_product_code_table(
    records: DataFrame, code_entries: DataFrame, language: str = "de"
) -> DataFrame:
    """List each record's distinct category, formulation, hazard and holder codes, with labels."""
    products = records.withColumn("product_id", null_if_empty("_id"))
    exprs_by_list = {name: f"array_distinct({name})" for name in PRODUCT_CODES}
    references = explode_code_references(
        products, exprs_by_list, "record_no", "product_id"
    )
    labels = broadcast_if_small(code_labels(code_entries, language))
    labelled = references.join(labels, ["list_name", "entry_key"], "left")
    return labelled.select(*references.columns, "label")


def unknown_keys(records: DataFrame, code_entries: DataFrame) -> DataFrame:
    """Return referenced keys missing from the code lists, with reference and record counts."""
    exprs_by_list = {name: name for name in PRODUCT_CODES}
    for parent, names in (
        ("Ingredient", INGREDIENT_CODES),
        ("Indication", INDICATION_CODES),
    ):
        exprs_by_list |= {
            name: f"flatten(array_compact({parent}.{name}))" for name in names
        }
    join_keys = ["list_name", "entry_key"]
    known_keys = broadcast_if_small(code_entries.select(*join_keys))
    unmatched = explode_code_references(records, exprs_by_list, "record_no").join(
        known_keys, join_keys, "left_anti"
    )
    per_record = unmatched.groupBy(*join_keys, "record_no").count()
    return per_record.groupBy(*join_keys).agg(
        F.sum("count").alias("n_references"), F.count("*").alias("n_records")
    )
