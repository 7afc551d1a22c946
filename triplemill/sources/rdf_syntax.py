"""Grammar terminals and term serialization shared by N-Triples and Turtle.

The patterns follow the productions of the same names in the W3C grammars, and are valid in both
Python's and Java's regular expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplemill.functions.iris import IRI_CHARACTER
from triplemill.functions.terms import (
    BLANK_PREFIX,
    BNODE,
    IRI,
    is_blank_node,
    object_kind_is,
)
from triplemill.functions.text import full_match
from triplemill.vocabulary import XSD


def _ranges(*pairs: tuple[int, int]) -> str:
    return "".join(f"{chr(first)}-{chr(last)}" for first, last in pairs)


PN_CHARS_BASE = "A-Za-z" + _ranges(
    (0x00C0, 0x00D6),
    (0x00D8, 0x00F6),
    (0x00F8, 0x02FF),
    (0x0370, 0x037D),
    (0x037F, 0x1FFF),
    (0x200C, 0x200D),
    (0x2070, 0x218F),
    (0x2C00, 0x2FEF),
    (0x3001, 0xD7FF),
    (0xF900, 0xFDCF),
    (0xFDF0, 0xFFFD),
    (0x10000, 0xEFFFF),
)
PN_CHARS = rf"0-9_\-{PN_CHARS_BASE}" + _ranges(
    (0xB7, 0xB7), (0x0300, 0x036F), (0x203F, 0x2040)
)
_NAME_TAIL = rf"(?:\.*+[{PN_CHARS}]++)*+"

PN_PREFIX = rf"[{PN_CHARS_BASE}]{_NAME_TAIL}"
BLANK_LABEL = rf"[0-9_{PN_CHARS_BASE}]{_NAME_TAIL}"
LANGUAGE_TAG = r"[a-zA-Z]++(?:-[a-zA-Z0-9]++)*+"

# Escapes must be Unicode scalar values, which excludes surrogates and values above U+10FFFF.
UCHAR = r"\\(?:(?:u|U0000)(?![Dd][89A-Fa-f])|U00(?:0[1-9A-Fa-f]|10))[0-9A-Fa-f]{4}"
ECHAR = r"""\\[tbnrf"'\\]"""
ECHAR_MEANINGS = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f"}

IRI_BODY = rf"(?:{IRI_CHARACTER}++|{UCHAR})*+"

# An invalid blank node label is serialized as this prefix followed by its hex-encoded bytes.
ENCODED_LABEL_MARK = "hex--"


def string_body(quote: str) -> str:
    """Return a regex for the body of a single-line string literal delimited by ``quote``."""
    return rf"(?:[^{quote}\\\n\r]++|{ECHAR}|{UCHAR})*+"


def format_subject(format_iri: Callable[[str], Column]) -> Column:
    """Serialize a triple's subject in RDF syntax, using ``format_iri`` to render IRI columns."""
    return F.when(is_blank_node("s"), _format_blank_label("s")).otherwise(
        format_iri("s")
    )


def format_object(format_iri: Callable[[str], Column]) -> Column:
    """Serialize a triple's object in RDF syntax, applying only the four required escapes."""
    text = F.col("o")
    for raw, escaped in (("\\", r"\\"), ('"', r"\""), ("\n", r"\n"), ("\r", r"\r")):
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    suffix = (
        F.when(F.col("o_lang") != "", F.concat(F.lit("@"), "o_lang"))
        .when(F.col("o_dt") != XSD.string, F.concat(F.lit("^^"), format_iri("o_dt")))
        .otherwise("")
    )
    return (
        F.when(object_kind_is(IRI), format_iri("o"))
        .when(object_kind_is(BNODE), _format_blank_label("o"))
        .otherwise(F.concat(F.lit('"'), text, F.lit('"'), suffix))
    )


def _format_blank_label(column: str) -> Column:
    is_valid = full_match(
        column, rf"{BLANK_PREFIX}(?!{ENCODED_LABEL_MARK})(?:\w++|{BLANK_LABEL})"
    )
    encoded = F.concat(
        F.lit(BLANK_PREFIX + ENCODED_LABEL_MARK), F.hex(F.substr(column, F.lit(3)))
    )
    return F.when(is_valid, F.col(column)).otherwise(encoded)
