"""A fixed-size Bloom filter over the join keys of a table that is too large to broadcast.

Each key sets three bits of one 64-bit word (Putze, Sanders and Singler, WEA 2007).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.scratch import materialize

FILTER_WORDS = (
    1 << 20
)  # Maximum rows in the filter (two longs each), regardless of table size.

KEEPS_UNMATCHED = {"inner": False, "left_semi": False, "left": True, "left_anti": True}


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], n_words: int = FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches of a materialized table."""
    word_index, mask = _bloom_word_and_mask(keys, n_words)
    bloom_filter = materialize(
        lookup.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    may_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return (
        df.join(F.broadcast(bloom_filter), may_match, "left_semi"),
        df.join(F.broadcast(bloom_filter), may_match, "left_anti"),
    )


def _bloom_word_and_mask(keys: Sequence[str], n_words: int) -> tuple[Column, Column]:
    """Derive the word index from the key hash's low bits and the bit mask from its high bits."""
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    first_bit, second_bit, third_bit = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    return F.pmod(key_hash, F.lit(n_words)), first_bit.bitwiseOR(second_bit).bitwiseOR(
        third_bit
    )
