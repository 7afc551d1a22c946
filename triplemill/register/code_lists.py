"""The register's nested, multilingual code lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.functions.iris import is_iri_safe, mint_iri
from triplemill.functions.terms import iri, literal, lang_literal
from triplemill.functions.text import null_if_empty, strip
from triplemill.operators.graph import merge
from triplemill.operators.patterns import instantiate_templates
from triplemill.vocabulary import RDF, REGISTER, SKOS, Vocabulary


def code_iri(
    list_name: Column, key: Column, vocabulary: Vocabulary = REGISTER
) -> Column:
    """Return the IRI ``code:LIST/KEY``, or null if either part is not IRI-safe."""
    return F.when(
        is_iri_safe(key),
        F.concat(mint_iri(vocabulary.code, list_name), F.lit("/"), key),
    )


def build_code_list_graph(
    entries: DataFrame, vocabulary: Vocabulary = REGISTER
) -> DataFrame:
    """Map each entry to an instance of its code list, with its parents, names and short codes.

    Triples from duplicate rows for the same entry are merged.
    """
    list_name = F.col("list_name")
    schema = vocabulary.schema
    entries = entries.withColumn(
        "entry", code_iri(list_name, F.col("entry_key"), vocabulary)
    )
    hierarchy_triples = instantiate_templates(
        entries.withColumn("parent", F.explode_outer("parent_keys")),
        ("entry", RDF.type, iri(mint_iri(vocabulary.code, list_name))),
        ("entry", SKOS.broader, iri(code_iri(list_name, F.col("parent"), vocabulary))),
    )
    description_triples = instantiate_templates(
        entries.select("entry", F.inline("descriptions")),
        (
            "entry",
            schema.name,
            lang_literal(null_if_empty(strip("label")), F.col("lang")),
        ),
        ("entry", schema.identifier, literal(null_if_empty("short_code"))),
    )
    return merge(hierarchy_triples, description_triples)


def code_labels(entries: DataFrame, language: str) -> DataFrame:
    """Return ``list_name, entry_key, label`` with each entry's minimum label in ``language``."""
    labels = entries.select("list_name", "entry_key", F.inline("descriptions"))
    localized_labels = labels.where(F.col("lang") == language)
    return localized_labels.groupBy("list_name", "entry_key").agg(
        F.min("label").alias("label")
    )
