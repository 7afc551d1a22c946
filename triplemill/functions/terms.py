"""RDF terms as Spark values.

A triple table stores its object in four flat columns to allow Parquet predicate pushdown.
Elsewhere a term is a single ``struct<text, kind, datatype, lang>``, which compares and sorts as a
whole. The constructors treat a string argument as a constant, not a column name.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplemill.functions.text import as_column, full_match, strip
from triplemill.vocabulary import RDF, XSD

IRI, BNODE, LITERAL = "iri", "bnode", "literal"
BLANK_PREFIX = "_:"

OBJECT_COLUMNS = ("o", "o_kind", "o_dt", "o_lang")
TRIPLE_COLUMNS = ("s", "p", *OBJECT_COLUMNS)
TRIPLE_SCHEMA = ", ".join(f"{name} string" for name in TRIPLE_COLUMNS)


class Term(NamedTuple):
    """A constant term, such as the object of a pattern or the argument of a constraint."""

    text: str
    kind: str = IRI
    datatype: str = ""
    lang: str = ""

    @classmethod
    def string(cls, text: str) -> Term:
        return cls(text, LITERAL, XSD.string)


TERM_TYPE = f"struct<{','.join(f'{name}:string' for name in Term._fields)}>"


def term(*parts: Column | str) -> Column:
    """Build a term struct from its text, kind, datatype and language tag."""
    pairs = zip(Term._fields, parts, strict=True)
    return F.named_struct(*(F.lit(item) for pair in pairs for item in pair))


def iri(text: Column | str) -> Column:
    return term(text, IRI, "", "")


def node(text: Column) -> Column:
    """Build an IRI or blank node term from a subject's text."""
    return term(text, F.when(is_blank_node(text), BNODE).otherwise(IRI), "", "")


def literal(text: Column | str, datatype: Column | str = XSD.string) -> Column:
    return term(text, LITERAL, datatype, "")


def lang_literal(text: Column | str, lang: Column | str) -> Column:
    """Build a literal with a lowercase language tag; a null or empty tag gives a plain string."""
    tag = F.lower(F.coalesce(F.lit(lang), F.lit("")))
    return term(
        text, LITERAL, F.when(tag == "", XSD.string).otherwise(RDF.langString), tag
    )


def object_term() -> Column:
    """Combine the object columns of a triple table into a term struct."""
    pairs = zip(OBJECT_COLUMNS, Term._fields, strict=True)
    return F.expr(
        f"struct({', '.join(f'{column} AS {field}' for column, field in pairs)})"
    )


def spread(value: Column | str, names: Iterable[str] = OBJECT_COLUMNS) -> list[Column]:
    """Flatten a term struct into four columns, by default a triple's object columns."""
    term_col = as_column(value)
    return [
        term_col[field].alias(name)
        for field, name in zip(Term._fields, names, strict=True)
    ]


def display_text(value: Column) -> Column:
    """Format a term for reports: trim literals, and leave IRIs and blank nodes unchanged."""
    return F.when(value.kind == LITERAL, strip(value.text)).otherwise(value.text)


def is_blank_node(text: Column | str) -> Column:
    """Return whether a node's text, given as a column or column name, is a blank node label."""
    return F.startswith(text, F.lit(BLANK_PREFIX))


def object_is(value: Term) -> Column:
    """Return whether a triple's object is exactly the given term."""
    text, kind, datatype, lang = (
        F.col(n) == part for n, part in zip(OBJECT_COLUMNS, value, strict=True)
    )
    return text & kind & datatype & lang


def object_kind_is(*kinds: str) -> Column:
    """Return whether a triple's object has one of the given kinds."""
    return F.col("o_kind").isin(*kinds)


def object_is_node() -> Column:
    """Return whether a triple's object is a node rather than a literal, regardless of its text."""
    return F.col("o_kind") != LITERAL


def lang_is(*tags: str) -> Column:
    """Return whether the object is a literal with one of these exact tags (``''`` for untagged)."""
    return object_kind_is(LITERAL) & F.col("o_lang").isin(*tags)


def lang_matches(tag: Column | str, ranges: Iterable[str]) -> Column:
    """Apply basic language filtering: ``de`` matches ``de-CH``, not ``del``; ``*`` matches any tag."""
    patterns = [
        ".+" if lang_range == "*" else re.escape(lang_range)
        for lang_range in ranges
        if lang_range
    ]
    return (
        full_match(tag, f"(?i:{'|'.join(patterns)})(?:-.*)?")
        if patterns
        else F.lit(False)
    )
