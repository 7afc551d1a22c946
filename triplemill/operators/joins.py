"""Equi-joins that tolerate skew from hot keys or heavily duplicated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.operators.key_filter import KEEPS_UNMATCHED, split_by_bloom_filter
from triplemill.sizing import is_broadcastable

_KEY_HASH = "_key_hash"


def join_on(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``left.join(right, keys, how)``, but lets adaptive execution split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle, which is not
    the case for a side just grouped or joined by the same key. Adding the key hash to the join keys
    forces a shuffle on each side. It also lets the sort compare numbers first, where IRIs would tie
    on their common namespace prefix.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = F.xxhash64(*keys)
    left, right = (side.withColumn(_KEY_HASH, key_hash) for side in (left, right))
    return left.join(right, [_KEY_HASH, *keys], how).drop(_KEY_HASH)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized lookup table, choosing the strategy by the table's size.

    A small table is broadcast to avoid a shuffle. Otherwise ``df`` is deduplicated before a shuffle
    join, so callers must not rely on duplicates being preserved.
    """
    if is_broadcastable(lookup):
        return df.join(
            F.broadcast(lookup), keys if isinstance(keys, str) else list(keys), how
        )
    return join_on(df.distinct(), lookup, keys, how)


def join_selective_lookup(
    df: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``join_lookup``, for a lookup table that matches a small fraction of the rows.

    However large the table is, only rows that pass a Bloom filter of its keys are shuffled. Join
    types that keep unmatched rows scan ``df`` twice as a result.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    keeps_unmatched = KEEPS_UNMATCHED[how]
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), keys, how)
    candidates, unmatched = split_by_bloom_filter(df, lookup, keys)
    joined = join_on(candidates.distinct(), lookup, keys, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if keeps_unmatched
        else joined
    )
