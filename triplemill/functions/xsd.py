"""Lexical validation and parsing of XML Schema datatypes.

Spark's casts are more lenient than XML Schema (``2020`` is a date, ``y`` a boolean and ``3d`` a
double), so text is always matched against its lexical form before it is cast.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from triplemill.functions.terms import Term
from triplemill.functions.text import as_column, full_match, look_up
from triplemill.vocabulary import XSD

_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_DOUBLE = rf"{_DECIMAL}(?:[eE][+-]?[0-9]+)?|[+-]?INF|NaN"
_BOOLEAN = r"true|false|1|0"

_DAY_OF_ANY_YEAR = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_MULTIPLE_OF_FOUR = r"(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY = rf"(?<={_MULTIPLE_OF_FOUR}-|{_MULTIPLE_OF_FOUR}00-|0000-)02-29"
_MONTH_AND_DAY = rf"(?:{_DAY_OF_ANY_YEAR}|{_LEAP_DAY})"
_TIME_ZONE = r"(?:Z|[+-](?:(?:0[0-9]|1[0-3]):[0-5][0-9]|14:00))"
_DATE = rf"-?(?:[1-9][0-9]{{3,}}|0[0-9]{{3}})-{_MONTH_AND_DAY}{_TIME_ZONE}?"

# Inclusive (min, max) of each integer datatype; None means unbounded.
_INTEGER_RANGES = {
    XSD.integer: (None, None),
    XSD.nonPositiveInteger: (None, 0),
    XSD.negativeInteger: (None, -1),
    XSD.nonNegativeInteger: (0, None),
    XSD.positiveInteger: (1, None),
    XSD.long: (-(2**63), 2**63 - 1),
    XSD.int: (-(2**31), 2**31 - 1),
    XSD.short: (-(2**15), 2**15 - 1),
    XSD.byte: (-(2**7), 2**7 - 1),
    XSD.unsignedLong: (0, 2**64 - 1),
    XSD.unsignedInt: (0, 2**32 - 1),
    XSD.unsignedShort: (0, 2**16 - 1),
    XSD.unsignedByte: (0, 2**8 - 1),
}
_FLOATING = (XSD.double, XSD.float)
NUMERIC_DATATYPES = (*_INTEGER_RANGES, XSD.decimal, *_FLOATING)

_LEXICAL_FORMS = {
    XSD.integer: _INTEGER,
    XSD.decimal: _DECIMAL,
    XSD.double: _DOUBLE,
    XSD.float: _DOUBLE,
    XSD.boolean: _BOOLEAN,
    XSD.date: _DATE,
}


def is_well_formed(text: Column, datatype: str) -> Column:
    """Return whether the untrimmed text is valid for the datatype. Unknown types accept any text."""
    if datatype in _LEXICAL_FORMS:
        return full_match(text, _LEXICAL_FORMS[datatype])
    if datatype in _INTEGER_RANGES:
        return _is_integer_in_range(text, F.lit(datatype))
    return F.lit(True)


def is_well_formed_per_row(text: Column, datatype: Column) -> Column:
    """Apply ``is_well_formed`` with the datatype read from a column."""
    lexical_checks = (
        F.when(datatype == name, is_well_formed(text, name)) for name in _LEXICAL_FORMS
    )
    range_check = F.when(
        datatype.isin(*_INTEGER_RANGES), _is_integer_in_range(text, datatype)
    )
    return F.coalesce(*lexical_checks, range_check, F.lit(True))


def parse_date(text: Column | str) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format; return null otherwise."""
    is_valid = full_match(text, rf"(?!0000)[0-9]{{4}}-{_MONTH_AND_DAY}")
    return F.when(is_valid, as_column(text).try_cast("date"))


def parse_finite_number(value: Column) -> Column:
    """Parse a well-formed, finite integer, decimal or double term; return null otherwise."""
    number = value.text.try_cast("double")
    is_supported_type = value.datatype.isin(XSD.integer, XSD.decimal, XSD.double)
    return F.when(
        is_supported_type & _is_number(value) & (F.abs(number) < float("inf")), number
    )


def exceeds(value: Column, bound: Term) -> Column:
    """Return whether a term is a well-formed number greater than the bound. Never null.

    Integers and decimals that tie at double precision are compared digit by digit.
    """
    limit = float(bound.text)
    number = value.text.try_cast("double")
    is_greater = (number > limit) & ~F.isnan(number)
    if bound.datatype not in _FLOATING:
        is_tie = (number == limit) & ~value.datatype.isin(*_FLOATING)
        is_greater = F.when(
            is_tie, _digits_exceed(value.text, Decimal(bound.text))
        ).otherwise(is_greater)
    return F.coalesce(_is_number(value) & is_greater, F.lit(False))


def _is_number(value: Column) -> Column:
    text, datatype = value.text, value.datatype
    return (
        F.when(datatype == XSD.decimal, full_match(text, _DECIMAL))
        .when(datatype == XSD.integer, full_match(text, _INTEGER))
        .when(datatype.isin(*_FLOATING), full_match(text, _DOUBLE))
        .otherwise(
            datatype.isin(*_INTEGER_RANGES) & _is_integer_in_range(text, datatype)
        )
    )


def _is_integer_in_range(text: Column, datatype: Column) -> Column:
    def get_bound(index: int) -> Column:
        bounds = {name: pair[index] for name, pair in _INTEGER_RANGES.items()}
        bound_strings = {
            name: str(value) for name, value in bounds.items() if value is not None
        }
        return look_up(datatype, bound_strings).cast("decimal(38,0)")

    # A number that overflows decimal(38,0) is beyond every finite bound, so only its sign matters.
    overflow_value = (
        F.when(text.startswith("-"), "-1e37").otherwise("1e37").cast("decimal(38,0)")
    )
    number = F.coalesce(text.try_cast("decimal(38,0)"), overflow_value)
    is_out_of_range = F.coalesce(
        (number < get_bound(0)) | (number > get_bound(1)), F.lit(False)
    )
    return full_match(text, _INTEGER) & ~is_out_of_range


def _digits_exceed(text: Column, bound: Decimal) -> Column:
    is_negative = text.startswith("-")
    magnitude = _magnitude(text)
    bound_magnitude = _magnitude(F.lit(f"{bound:f}"))
    if bound < 0:
        return ~is_negative | (magnitude < bound_magnitude)
    return ~is_negative & (magnitude > bound_magnitude)


def _magnitude(text: Column) -> Column:
    """Build a sort key that orders decimal strings by absolute value."""
    int_part = F.regexp_extract(text, r"\A[+-]?0*([0-9]*)", 1)
    fraction = F.rtrim(F.regexp_extract(text, r"\.([0-9]*)", 1), F.lit("0"))
    return F.struct(
        F.length(int_part).alias("digits"),
        int_part.alias("whole"),
        fraction.alias("rest"),
    )
