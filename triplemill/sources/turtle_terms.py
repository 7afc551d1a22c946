"""Format the terms of a triple table as Turtle."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.functions.iris import (
    IRI_CHARACTER,
    bracket_iri,
    is_iri_safe,
    namespace_byte_length,
    compact_iri,
)
from triplemill.functions.terms import IRI, is_blank_node, object_kind_is
from triplemill.functions.text import full_match
from triplemill.sources.rdf_syntax import PN_PREFIX, format_object, format_subject
from triplemill.vocabulary import RDF, XSD

# Literals that need no quotes. Unusual lexical forms stay quoted so parsers do not normalise them.
_UNQUOTED_LITERAL_PATTERNS = {
    XSD.integer: "0|-?[1-9][0-9]*",
    XSD.decimal: r"-?(?:0|[1-9][0-9]*)\.[0-9]+",
    XSD.boolean: "true|false",
}
_PREFIX_BINDING = re.compile(f"(?:{PN_PREFIX})? {IRI_CHARACTER}+")


class TurtleTermFormatter:
    """Formats terms using the given prefixes, ignoring any that are invalid in Turtle."""

    def __init__(self, prefixes: Mapping[str, str]) -> None:
        valid_prefixes = [
            pair
            for pair in sorted(prefixes.items())
            if _PREFIX_BINDING.fullmatch(" ".join(pair))
        ]
        self.header = "".join(
            f"@prefix {name}: <{iri}> .\n" for name, iri in valid_prefixes
        )
        iri_conditions = {
            "s": ~is_blank_node("s"),
            "p": F.col("p") != RDF.type,
            "o": object_kind_is(IRI),
            "o_dt": F.col("o_dt") != XSD.string,
        }
        # Spark does not eliminate common subexpressions within a conditional branch, so compute
        # each namespace length once in its own column.
        self._cuts = {
            f"cut_{column}": F.when(
                condition, namespace_byte_length(column, dict(valid_prefixes))
            )
            for column, condition in iri_conditions.items()
        }
        self._short_names = {
            f"short_{column}": compact_iri(
                column, dict(valid_prefixes), F.col(f"cut_{column}")
            )
            for column in iri_conditions
        }
        is_unquoted = F.lit(False)
        for datatype, pattern in _UNQUOTED_LITERAL_PATTERNS.items():
            is_unquoted |= (F.col("o_dt") == datatype) & full_match("o", pattern)
        self._spellings = {
            "subject": format_subject(_format_iri),
            "predicate": F.when(F.col("p") == RDF.type, "a").otherwise(
                _format_iri("p")
            ),
            "object": F.when(is_unquoted, F.col("o")).otherwise(
                format_object(_format_iri)
            ),
        }

    def spell(self, triples: DataFrame) -> DataFrame:
        """Add Turtle-formatted ``subject``, ``predicate`` and ``object`` columns."""
        compacted = triples.withColumns(self._cuts).withColumns(self._short_names)
        return compacted.withColumns(self._spellings).drop(
            *self._cuts, *self._short_names
        )


def _format_iri(column: str) -> Column:
    unescaped = F.when(full_match(column, f"{IRI_CHARACTER}*+"), F.col(column))
    escaped = F.array_join(F.transform(F.split(column, ""), _escape_in_iri), "")
    return F.coalesce(f"short_{column}", bracket_iri(F.coalesce(unescaped, escaped)))


def _escape_in_iri(char: Column) -> Column:
    return F.when(is_iri_safe(char), char).otherwise(
        F.format_string(r"\U%08X", F.ascii(char))
    )
