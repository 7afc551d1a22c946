"""A salted join that sizes its partitions by output row count.

Adaptive query execution sizes tasks by compressed input bytes. Instances of the same class compress
well and each joins to all of its ancestors, so a single task can produce most of the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplemill.operators.joins import join_on
from triplemill.operators.key_filter import split_by_bloom_filter
from triplemill.scratch import materialize
from triplemill.sizing import broadcast_if_small

PAIRS_PER_TASK = 400_000

_SLICES_PER_TASK = (
    8  # Hash partitioning is only balanced if each task gets several salt buckets.
)
_PLACE = "_place"


def skew_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join the distinct rows of ``df`` to a materialized lookup table. Scans ``df`` twice.

    Output rows are first counted per join key. Skewed keys are salted, and their lookup rows are
    replicated to every salt bucket. Unmatched rows are filtered out before the shuffle.
    """
    row_counts = df.groupBy(key).agg(F.count("*").alias("n_rows"))
    lookup_counts = lookup.groupBy(key).agg(F.count("*").alias("n_partners"))
    key_counts = materialize(join_on(row_counts, lookup_counts, key))
    n_pairs = F.expr("n_rows * n_partners")
    n_partitions = (key_counts.agg(F.sum(n_pairs)).first()[0] or 0) // PAIRS_PER_TASK
    n_partitions = max(n_partitions, df.sparkSession.sparkContext.defaultParallelism)

    n_salts = F.least(F.ceil(n_pairs * _SLICES_PER_TASK / PAIRS_PER_TASK), "n_rows")
    skewed_keys = broadcast_if_small(
        key_counts.select(key, n_salts.alias("_n_slices")).where("_n_slices > 1")
    )
    n_salts = F.coalesce("_n_slices", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*df.columns), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))
    candidates, _ = split_by_bloom_filter(df, key_counts, [key])
    left, right = (
        side.join(skewed_keys, key, "left")
        .withColumn("_slice", salt)
        .select(*side.columns, F.xxhash64(key, "_slice").alias(_PLACE), "_slice")
        .repartition(n_partitions, _PLACE, key, "_slice")
        for side, salt in ((candidates.distinct(), row_salt), (lookup, all_salts))
    )
    return left.join(right.hint("merge"), [_PLACE, key, "_slice"]).drop(
        _PLACE, "_slice"
    )
