"""Global running totals that avoid a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplemill.scratch import materialize
from triplemill.sizing import create_small_df

_RANGE_OFFSETS_SCHEMA = "range int, base bigint"


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over all preceding rows. ``order_by`` must have no ties.

    Rows are range-partitioned. Only one sum per partition is collected to the driver; the rest is
    computed within each partition.
    """
    partitioned = df.repartitionByRange(*order_by)
    with_range = materialize(partitioned.withColumn("range", F.spark_partition_id()))
    range_sums = dict(sorted(with_range.groupBy("range").sum(value_col).collect()))
    offsets = zip(range_sums, accumulate(range_sums.values(), initial=0), strict=False)
    joined = with_range.join(
        F.broadcast(create_small_df(df.sparkSession, offsets, _RANGE_OFFSETS_SCHEMA)),
        "range",
    )
    running_sum = F.sum(value_col).over(Window.partitionBy("range").orderBy(*order_by))
    return joined.select(
        *df.columns, (F.col("base") + running_sum - F.col(value_col)).alias(output_col)
    )
