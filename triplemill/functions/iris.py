"""Mint, validate, compact and expand IRIs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplemill.functions.text import as_column, full_match, look_up
from triplemill.vocabulary import Namespace

# A character that N-Triples and Turtle allow inside an IRI.
IRI_CHARACTER = r'[^\x00-\x20<>"{}|^`\\]'

# Local names that every Turtle parser accepts without escapes, including the empty name.
_PLAIN_LOCAL_NAME = r"(?:[A-Za-z0-9_][A-Za-z0-9_.-]*+(?<!\.))?"


def is_iri_safe(text: Column | str) -> Column:
    """Return whether the text is non-empty and valid in an IRI without escaping."""
    return full_match(text, f"{IRI_CHARACTER}++")


def mint_iri(namespace: Namespace, key: Column | str) -> Column:
    """Return the IRI for a key, or null if the key is not IRI-safe. Keys are never altered."""
    return F.when(is_iri_safe(key), F.concat(F.lit(namespace.iri), key))


def in_namespace(text: Column | str, namespace: Namespace) -> Column:
    return F.startswith(text, F.lit(namespace.iri))


def bracket_iri(iri: Column | str) -> Column:
    return F.concat(F.lit("<"), iri, F.lit(">"))


def namespace_byte_length(iri: Column | str, prefixes: Mapping[str, str]) -> Column:
    """Return the byte length of the namespace before the IRI's only candidate local name.

    A valid local name contains no ``/`` or ``#``, so the IRI is split after the last of them. Only
    namespaces that end in another character are checked individually.
    """
    last_segment = F.substring_index(F.substring_index(iri, "/", -1), "#", -1)
    split_offset = F.octet_length(iri) - F.octet_length(last_segment)
    other_offsets = [
        F.when(F.startswith(iri, F.lit(namespace)), len(namespace.encode()))
        for namespace in sorted(set(prefixes.values()))
        if not namespace.endswith(("/", "#"))
    ]
    return F.greatest(split_offset, *other_offsets) if other_offsets else split_offset


def compact_iri(
    iri: Column | str, prefixes: Mapping[str, str], split_offset: Column | None = None
) -> Column:
    """Return the IRI as ``prefix:local`` using its longest namespace, or null if that is invalid.

    If a namespace has several prefixes, the first in sort order is used. ``split_offset`` is an
    optional column with the IRI's precomputed ``namespace_byte_length``.
    """
    prefix_by_namespace = {
        ns: f"{prefix}:" for prefix, ns in sorted(prefixes.items(), reverse=True)
    }
    split_offset = (
        namespace_byte_length(iri, prefixes) if split_offset is None else split_offset
    )
    encoded = as_column(iri).cast("binary")
    namespace = F.substr(encoded, F.lit(1), split_offset).cast("string")
    local_name = F.substr(encoded, split_offset + 1).cast("string")
    is_valid = full_match(local_name, _PLAIN_LOCAL_NAME)
    return F.concat(
        look_up(namespace, prefix_by_namespace), F.when(is_valid, local_name)
    )


def compact(
    iri: Column | str,
    prefixes: Mapping[str, str],
    overrides: Mapping[str, str] | None = None,
) -> Column:
    """Return the prefixed name of an IRI, falling back to the IRI in angle brackets.

    An override replaces both the existing binding of its prefix and any other prefixes bound to
    its namespace.
    """
    overrides = dict(overrides or {})
    base_prefixes = {
        prefix: ns for prefix, ns in prefixes.items() if ns not in overrides.values()
    }
    return F.coalesce(compact_iri(iri, base_prefixes | overrides), bracket_iri(iri))


def expand_prefixed_name(name: str, prefixes: Mapping[str, str]) -> str | None:
    """Expand a configured prefixed name to an IRI, or return ``None`` for an unknown prefix."""
    prefix, colon, local_name = name.partition(":")
    return prefixes[prefix] + local_name if colon and prefix in prefixes else None
