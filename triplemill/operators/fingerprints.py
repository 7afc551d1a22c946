"""Order-independent fingerprints for groups of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Five sums of 28-bit values. None can overflow until a group reaches 34 billion rows.
_LANES, _HEX_DIGITS = 5, 7


def compute_set_fingerprint(
    df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute a ``fingerprint`` per group that is equal for groups containing the same rows.

    Row digests are summed, so the result is order-independent and groups of any size are partially
    aggregated before the shuffle instead of being collected and sorted.
    """
    digests = df.select(
        *group_cols, F.sha2(F.to_json(F.struct(*value_cols)), 256).alias("digest")
    )
    sums = ", ".join(
        f"sum(bigint(conv(substr(digest, {lane * _HEX_DIGITS + 1}, {_HEX_DIGITS}), 16, 10)))"
        for lane in range(_LANES)
    )
    fingerprint = F.expr(f"sha2(concat_ws(' ', {sums}), 256)")
    return digests.groupBy(*group_cols).agg(fingerprint.alias("fingerprint"))
