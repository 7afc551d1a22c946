"""Join a large or wide DataFrame to a table matching few of its rows, shuffling only candidates.

If the table is too large to broadcast, a fixed-size Bloom filter is built from its join keys. Rows
rejected by the filter cannot match and skip the shuffle. The rest go through an exact join, so
false positives do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.operators.joins import join_on
from triplemill.operators.key_filter import (
    FILTER_WORDS,
    KEEPS_UNMATCHED,
    split_by_bloom_filter,
)
from triplemill.sizing import is_broadcastable

MAX_KEYS_PER_WORD = 32  # Beyond this load, the false positive rate reaches about 50%.


def join_sparse(
    left: DataFrame, right: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Return the equivalent of ``left.join(right, keys, how)`` for a materialized ``right``.

    Join keys must have the same types on both sides. ``how`` is inner, left, left_semi or
    left_anti. Joins that keep unmatched rows may scan ``left`` twice. A small ``right`` is
    broadcast, and one that would saturate the Bloom filter falls back to a full shuffle join.
    """
    keys = [keys] if isinstance(keys, str) else keys
    keeps_unmatched = KEEPS_UNMATCHED[how]
    if is_broadcastable(right):
        return left.join(F.broadcast(right), keys, how)
    if right.count() > FILTER_WORDS * MAX_KEYS_PER_WORD:
        return join_on(left, right, keys, how)

    candidates, unmatched = split_by_bloom_filter(left, right, keys, FILTER_WORDS)
    joined = join_on(candidates, right, keys, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if keeps_unmatched
        else joined
    )
