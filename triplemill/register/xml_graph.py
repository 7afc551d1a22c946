"""Convert the nested XML register to RDF triples.

Nodes without a source ID get an identifier derived from their record number and position, so
identifiers are deterministic across runs and task retries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.functions.iris import mint_iri
from triplemill.functions.terms import TRIPLE_COLUMNS, iri, literal, node, lang_literal
from triplemill.functions.text import look_up, null_if_empty, strip
from triplemill.functions.xsd import parse_date
from triplemill.operators.graph import statements, union_all
from triplemill.operators.patterns import instantiate_templates
from triplemill.register.code_lists import code_iri, build_code_list_graph
from triplemill.register.xml_tables import (
    children,
    explode_code_references,
    extract_code_keys,
    parse_unsigned_decimal,
    parse_xml_boolean,
)
from triplemill.vocabulary import RDF, REGISTER, XSD, Vocabulary

# Map each code reference element to its RDF property.
_PRODUCT_LINKS = {
    "ProductCategory": "category",
    "FormulationCode": "formulation",
    "DangerSymbol": "dangerSymbol",
    "SignalWords": "signalWord",
    "CodeS": "precautionaryStatement",
    "CodeR": "hazardStatement",
    "PermissionHolderKey": "permissionHolder",
}
_INDICATION_LINKS = {
    "Measure": "measure",
    "TimeMeasure": "timeMeasure",
    "ApplicationArea": "applicationArea",
    "Culture": "cultivation",
    "Pest": "pest",
    "Obligation": "obligation",
}

# Map each numeric indication attribute to its RDF property.
_INDICATION_AMOUNTS = {
    "_dosageFrom": "dosageFrom",
    "_dosageTo": "dosageTo",
    "_expenditureForm": "expenditureFrom",
    "_expenditureTo": "expenditureTo",
    "_waitingPeriod": "waitingPeriod",
}

# Code lists published in a dedicated part. All others default to "codes".
_PART_BY_CODE_LIST = {
    "DangerSymbol": "hazard_codes",
    "SignalWords": "hazard_codes",
    "CodeS": "hazard_codes",
    "CodeR": "hazard_codes",
    "PermissionHolderKey": "holders",
}


def build_ingredient_graph(
    records: DataFrame, vocabulary: Vocabulary = REGISTER
) -> DataFrame:
    """Build a graph of each product's ingredients and their quantities as nested blank nodes."""
    return _build_ingredient_triples(records, vocabulary).distinct()


def build_register_graph(
    records: DataFrame, code_entries: DataFrame, vocabulary: Vocabulary = REGISTER
) -> DataFrame:
    """Convert the full register to triples, each tagged with its publication ``part``.

    The parts are products, imports, ingredients, indications, hazard_codes, holders and codes.
    Records without a valid ID are skipped. For a malformed value, only that triple is dropped.
    """
    ingredients = _build_ingredient_triples(records, vocabulary, with_roles=True)
    triples = union_all(
        _build_product_triples(records, vocabulary),
        ingredients.withColumn("part", F.lit("ingredients")),
        _build_indication_triples(records, vocabulary).withColumn(
            "part", F.lit("indications")
        ),
        _build_holder_triples(records, vocabulary).withColumn("part", F.lit("holders")),
        _build_code_triples(code_entries, vocabulary),
    )
    return triples.select("part", *TRIPLE_COLUMNS).distinct()


def _build_product_triples(records: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    base = vocabulary.base
    is_import = F.col("root_name") == "Parallelimport"
    products = records.withColumns(
        {
            "part": F.when(is_import, "imports").otherwise("products"),
            "subject": mint_iri(vocabulary.product, "_id"),
        }
    )
    country = code_iri(
        F.lit("Country"), F.col("_producingCountryPrimaryKey"), vocabulary
    )
    attributes = {
        RDF.type: iri(F.when(is_import, base.ParallelImport).otherwise(base.Product)),
        vocabulary.schema.name: lang_literal(_text("_name"), "de"),
        base.federalAdmissionNumber: literal(_text("_wNbr")),
        base.foreignAdmissionNumber: literal(_text("_admissionnumber")),
        base.exhaustionDeadline: _date_literal("_exhaustionDeadline"),
        base.soldOutDeadline: _date_literal("_soldoutDeadline"),
        base.salePermission: literal(
            parse_xml_boolean("_isSalePermission").cast("string"), XSD.boolean
        ),
        base.terminationReason: literal(_text("_terminationReason")),
        base.packageInsert: literal(_text("_packageInsert")),
        base.producingCountry: iri(country),
    }
    templates = [
        ("subject", predicate, value) for predicate, value in attributes.items()
    ]
    return union_all(
        instantiate_templates(products, *templates, keep=["part"]),
        _build_code_links(products, _PRODUCT_LINKS, vocabulary, "part"),
    )


def _build_ingredient_triples(
    records: DataFrame, vocabulary: Vocabulary, with_roles: bool = False
) -> DataFrame:
    base = vocabulary.base
    schema = vocabulary.schema
    unit = vocabulary.unit
    ingredients = _explode_product_children(records, "Ingredient", "_:r", vocabulary)
    templates = [
        ("product", base.ingredient, node(F.col("subject"))),
        ("subject", RDF.type, iri(base.Ingredient)),
    ]
    if with_roles:
        templates.append(
            (
                "subject",
                base.role,
                iri(mint_iri(base, strip(F.get("SubstanceType", 0)))),
            )
        )
    amounts = (
        ("_inPercent", "_p", unit.PERCENT),
        ("_inGrammPerLitre", "_g", unit["GM-PER-L"]),
    )
    for attribute, suffix, unit_iri in amounts:
        quantity_col = f"quantity{suffix}"
        node_id = F.when(
            parse_unsigned_decimal(attribute).isNotNull(),
            F.concat("subject", F.lit(suffix)),
        )
        ingredients = ingredients.withColumn(quantity_col, node_id)
        templates += [
            ("subject", base.share, node(F.col(quantity_col))),
            (quantity_col, RDF.type, iri(schema.QuantitativeValue)),
            (quantity_col, schema.value, literal(F.col(attribute), XSD.decimal)),
            (quantity_col, schema.unitCode, iri(unit_iri)),
        ]
    substance_links = _build_code_links(
        ingredients, {"Substance": "substance"}, vocabulary
    )
    return statements(instantiate_templates(ingredients, *templates), substance_links)


def _build_indication_triples(records: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    base = vocabulary.base
    indications = _explode_product_children(
        records, "Indication", vocabulary.use["r"], vocabulary
    )
    templates = [
        ("product", base.indication, iri(F.col("subject"))),
        ("subject", RDF.type, iri(base.Indication)),
    ]
    for attribute, name in _INDICATION_AMOUNTS.items():
        is_integer_period = F.lit(name == "waitingPeriod") & ~F.col(attribute).contains(
            "."
        )
        datatype = F.when(is_integer_period, XSD.integer).otherwise(XSD.decimal)
        templates.append(
            (
                "subject",
                base[name],
                literal(parse_unsigned_decimal(attribute), datatype),
            )
        )
    code_links = _build_code_links(indications, _INDICATION_LINKS, vocabulary)
    return statements(instantiate_templates(indications, *templates), code_links)


def _build_holder_triples(records: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    product_holders = records.select(
        mint_iri(vocabulary.product, "_id").alias("product"),
        F.explode(extract_code_keys("PermissionHolderKey")).alias("key"),
    ).dropna()
    holder_iri = code_iri(F.lit("PermissionHolderKey"), F.col("key"), vocabulary)
    return instantiate_templates(
        product_holders.withColumn("holder", holder_iri),
        ("holder", RDF.type, iri(vocabulary.schema.Organization)),
        ("holder", vocabulary.base.holdsPermission, iri(F.col("product"))),
    )


def _build_code_triples(code_entries: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    list_name = F.substring_index(
        F.substr("s", F.lit(len(vocabulary.code.iri) + 1)), "/", 1
    )
    part = F.coalesce(look_up(list_name, _PART_BY_CODE_LIST), F.lit("codes"))
    return build_code_list_graph(code_entries, vocabulary).withColumn("part", part)


def _explode_product_children(
    records: DataFrame, element: str, subject_prefix: str, vocabulary: Vocabulary
) -> DataFrame:
    """Explode child elements, adding the parent ``product`` IRI and a ``subject`` identifier."""
    id_columns = {
        "product": mint_iri(vocabulary.product, "product_id"),
        "subject": F.concat(F.lit(subject_prefix), "record_no", F.lit("_"), "position"),
    }
    return children(records, element).withColumns(id_columns).dropna(subset="product")


def _build_code_links(
    parents: DataFrame,
    properties: Mapping[str, str],
    vocabulary: Vocabulary,
    *keep_cols: str,
) -> DataFrame:
    references = explode_code_references(
        parents, {name: name for name in properties}, "subject", *keep_cols
    )
    predicates = {
        element: vocabulary.base[name] for element, name in properties.items()
    }
    entry_iri = iri(code_iri(F.col("list_name"), F.col("entry_key"), vocabulary))
    template = ("subject", look_up("list_name", predicates), entry_iri)
    return instantiate_templates(references, template, keep=keep_cols)


def _text(attribute: str) -> Column:
    return null_if_empty(strip(attribute))


def _date_literal(attribute: str) -> Column:
    return literal(parse_date(attribute).cast("string"), XSD.date)
