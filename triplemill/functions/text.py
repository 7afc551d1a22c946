"""Text expressions. As in ``pyspark.sql.functions``, a string argument names a column."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points that have the Unicode White_Space property.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(point)
    for first, last in _WHITE_SPACE_RANGES
    for point in range(first, last + 1)
)

# What stands between the values of a multi-valued report cell.
VALUE_SEPARATOR = "\n---\n"


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def strip(text: Column | str) -> Column:
    """Remove all Unicode white space at both ends, where ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """The text, or null in place of the empty string."""
    return F.nullif(text, F.lit(""))


def full_match(text: Column | str, pattern: str) -> Column:
    """Whether the whole text matches. Unlike ``$``, this does not forgive a final line break."""
    return F.regexp_like(text, F.lit(rf"(?s)\A(?:{pattern})\z"))


def concat_distinct(text: Column | str, separator: str = VALUE_SEPARATOR) -> Column:
    """Aggregate the distinct texts of a group into one sorted cell; no texts give ``''``."""
    return F.array_join(F.sort_array(F.collect_set(text)), separator)


def nested_literal(value: Any, data_type: str) -> Column:
    """A nested literal, built in one call however large it is and folded when it is planned."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def look_up(key: Column | str, table: Mapping[str, str]) -> Column:
    """The value that a small dictionary holds for the key, else null."""
    return F.try_element_at(nested_literal(dict(table), "map<string,string>"), key)
