"""Mapping of table rows to triples."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.functions.iris import expand_prefixed_name, is_iri_safe, mint_iri
from triplemill.functions.terms import TRIPLE_SCHEMA, iri, lang_literal
from triplemill.functions.text import null_if_empty, strip
from triplemill.operators.patterns import Template, construct, instantiate_templates
from triplemill.sizing import collect_config_rows, create_small_df
from triplemill.vocabulary import RDF, Namespace


@dataclass(frozen=True)
class EntityMapping:
    """A mapping from rows with an id, a name and a type to named, typed resources.

    Ids and names are trimmed. Types are not, and ids are neither escaped nor case-folded: a row
    whose values do not form valid IRIs is rejected, so that it can be fixed at the source.
    """

    namespace: Namespace
    id_column: str
    name_column: str
    name_property: str
    name_language: str
    type_column: str
    class_namespace: Namespace
    default_type: str

    @property
    def subject(self) -> Column:
        """The IRI of a row's resource, or null if its id is invalid."""
        return mint_iri(self.namespace, strip(self.id_column))

    def accepted(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass validation."""
        return df.where(F.isnull(self._rejection(df)))

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the invalid rows with all their columns and the first applicable ``reason``."""
        return df.withColumn("reason", self._rejection(df)).dropna(subset="reason")

    def type_template(self, df: DataFrame) -> Template:
        """Build the ``rdf:type`` template.

        The default type is used if the type column is missing. A null value produces no triple.
        """
        class_iri = F.concat(F.lit(self.class_namespace.iri), self._type(df))
        return self._accepted_subject(), RDF.type, iri(class_iri)

    def name_template(self) -> Template:
        name = lang_literal(strip(self.name_column), self.name_language)
        return self._accepted_subject(), self.name_property, name

    def statements(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the type and name statements of the accepted rows, without deduplicating."""
        templates = (self.type_template(df), self.name_template())
        return instantiate_templates(self.accepted(df), *templates, keep=keep)

    def graph(self, df: DataFrame) -> DataFrame:
        """Return the distinct statements. A duplicate id keeps all its names and types."""
        return self.statements(df).distinct()

    def _accepted_subject(self) -> Column:
        return F.concat(F.lit(self.namespace.iri), strip(self.id_column))

    def _type(self, df: DataFrame) -> Column:
        has_type_column = self.type_column in df.columns
        return F.col(self.type_column) if has_type_column else F.lit(self.default_type)

    def _rejection(self, df: DataFrame) -> Column:
        entity_id = strip(self.id_column)
        return (
            F.when(F.isnull(self.id_column), "missing_id")
            .when(F.isnull(self.name_column), "missing_name")
            .when(entity_id == "", "empty_id")
            .when(~is_iri_safe(entity_id), "illegal_id")
            .when(~is_iri_safe(self._type(df)), "illegal_type")
        )


class FieldRule(NamedTuple):
    """A mapping from a column to a property of a class. An empty language gives plain strings."""

    column: str
    class_iri: str
    property_iri: str
    language: str


def read_field_rules(
    rules: DataFrame, prefixes: Mapping[str, str], columns: Collection[str]
) -> tuple[list[FieldRule], list[dict[str, Any]]]:
    """Parse a table of ``field_name, target_class, target_property`` into valid and skipped rules.

    Targets are prefixed names, and the property may end in ``@tag``. Each skipped rule is returned
    with its ``reason``.
    """
    rules_df = rules.select("field_name", "target_class", "target_property")
    valid_rules, skipped_rules = [], []
    for row in sorted(collect_config_rows(rules_df, "The field mapping"), key=str):
        property_name, _, language = (row["target_property"] or "").partition("@")
        class_iri = expand_prefixed_name(row["target_class"] or "", prefixes)
        property_iri = expand_prefixed_name(property_name, prefixes)
        if row["field_name"] not in columns:
            skipped_rules.append(row | {"reason": "unknown column"})
        elif class_iri is None or property_iri is None:
            skipped_rules.append(row | {"reason": "missing target or unknown prefix"})
        else:
            valid_rules.append(
                FieldRule(row["field_name"], class_iri, property_iri, language)
            )
    return valid_rules, skipped_rules


def map_fields(df: DataFrame, subject: Column, rules: Sequence[FieldRule]) -> DataFrame:
    """Build property and type triples by applying the rules to every trimmed, non-empty value."""
    if not rules:
        return create_small_df(df.sparkSession, [], TRIPLE_SCHEMA)
    cleaned_columns = {
        rule.column: null_if_empty(strip(rule.column)).alias(rule.column)
        for rule in rules
    }
    solutions = df.select(subject.alias("subject"), *cleaned_columns.values())
    templates = [
        ("subject", rule.property_iri, lang_literal(F.col(rule.column), rule.language))
        for rule in rules
    ]
    for class_iri in sorted({rule.class_iri for rule in rules}):
        first_non_null = F.coalesce(
            *(rule.column for rule in rules if rule.class_iri == class_iri)
        )
        templates.append(
            ("subject", RDF.type, iri(F.when(first_non_null.isNotNull(), class_iri)))
        )
    return construct(solutions, *templates)
