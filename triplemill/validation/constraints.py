"""Column expressions that evaluate SHACL value constraints.

The expressions read the term in the ``value`` column. Some also read lookup columns: ``classes``
(the classes the value is an instance of), ``broken`` (the property shapes it violates) or
``lists`` (the long ``sh:in`` lists that contain it).
"""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplemill.functions.terms import BNODE, LITERAL, TERM_TYPE, lang_matches
from triplemill.functions.text import nested_literal
from triplemill.functions.xsd import exceeds, is_well_formed
from triplemill.validation.shapes import NODE_KINDS, Constraint, Shapes
from triplemill.vocabulary import SH

CLASSES = "classes"
BROKEN = "broken"
LISTS = "lists"

# Without this flag, Java's "." excludes several more characters, such as the paragraph separator.
_UNIX_LINES_FLAG = "(?d)"
_ESCAPE_OR_CLASS_OR_END = re.compile(r"(?s)(\\.|\[(?:\\.|[^\]\\])*\])|\$")


def satisfies_constraint(constraint: Constraint, shapes: Shapes) -> Column:
    """Check if ``value`` satisfies a constraint or counts towards its cardinality. Never null."""
    value = F.col("value")
    argument = constraint.argument.text
    match constraint.component:
        case "datatype":
            return (value.datatype == argument) & is_well_formed(value.text, argument)
        case "nodeKind":
            allowed = argument.removeprefix(SH.iri).split("Or")
            return value.kind.isin(
                [kind for kind, name in NODE_KINDS.items() if name in allowed]
            )
        case "pattern":
            return (value.kind != BNODE) & value.text.rlike(_to_java_pattern(argument))
        case "minLength":
            return (value.kind != BNODE) & (F.length(value.text) >= int(argument))
        case "minExclusive":
            return exceeds(value, constraint.argument)
        case "in" if constraint.members is None:
            return _contains_any(LISTS, [argument])
        case "in":
            allowed = [member._asdict() for member in constraint.members]
            return F.array_contains(
                nested_literal(allowed, f"array<{TERM_TYPE}>"), value
            )
        case "languageIn":
            return lang_matches(
                value.lang, [member.text for member in constraint.members]
            )
        case "class":
            return _contains_any(CLASSES, [argument])
        case _:
            return _conforms(constraint.inner, shapes)


def lookups(constraint: Constraint, shapes: Shapes) -> frozenset[str]:
    """Return the lookup columns (``classes``, ``broken``, ``lists``) that a constraint reads."""
    nested = shapes.nested_in(constraint)
    value_constraints = [constraint, *(inner for inner in nested if inner.path is None)]
    required = {
        CLASSES: any(c.component == "class" for c in value_constraints),
        BROKEN: any(inner.path is not None for inner in nested),
        LISTS: any(c.members is None for c in value_constraints),
    }
    return frozenset(name for name, is_required in required.items() if is_required)


def _to_java_pattern(pattern: str) -> str:
    """Convert a SHACL pattern to a Java regex.

    In SHACL, ``$`` matches only at the end of input. Java also matches before a trailing newline.
    """
    return _UNIX_LINES_FLAG + _ESCAPE_OR_CLASS_OR_END.sub(
        lambda m: m[1] or r"\z", pattern
    )


def _contains_any(array_col: str, wanted: Collection[str]) -> Column:
    overlap = F.arrays_overlap(
        array_col, nested_literal(sorted(wanted), "array<string>")
    )
    return F.coalesce(overlap, F.lit(False))


def _conforms(shape: str | None, shapes: Shapes) -> Column:
    required = shapes.required_by(shape)
    property_constraints = [c for c in required if c.path is not None]
    is_valid = F.lit(True)
    if property_constraints:
        # A literal has no properties, so it fails if and only if a constraint requires a value.
        literal_conforms = not any(_requires_value(c) for c in property_constraints)
        node_conforms = ~_contains_any(BROKEN, {c.shape for c in property_constraints})
        is_valid = F.when(F.col("value.kind") == LITERAL, literal_conforms).otherwise(
            node_conforms
        )
    for constraint in required:
        if constraint.path is None:
            is_valid &= satisfies_constraint(constraint, shapes)
    return is_valid


def _requires_value(constraint: Constraint) -> bool:
    is_min_count = constraint.component in ("minCount", "qualifiedMinCount")
    return is_min_count and int(constraint.argument.text) > 0
