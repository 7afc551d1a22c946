"""A table bucketed by one key, so that joins and aggregations on that key share one shuffle.

Plain bucketing would send all rows of a hot key to one task. To detect skew, keys are hashed into a
fixed number of cells and the rows in each are counted before writing. The rows of a hot cell, one
that would overfill a bucket on its own, are salted across all buckets. They are read back as a
separate DataFrame, which Spark shuffles as usual, with partial aggregation and skew join splitting.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.bucket_files import BucketSpec, max_bucket_count
from triplemill.scratch import BucketedTable

MIN_HUB_ROWS = 100_000

# The key hash is the first bucket column, so sorts compare numbers instead of similar IRIs.
SLOT = "key_slot"

_CELLS_PER_PARTITION = 16


def count_rows_per_cell(df: DataFrame, key: str) -> dict[int, int]:
    """Count the rows in each hash cell. There are a few cells per shuffle partition."""
    return dict(df.groupBy(_cell(df.sparkSession, key)).count().collect())


def choose_bucket_count(spark: SparkSession, n_rows: int, rows_per_bucket: int) -> int:
    """Return the bucket count: one per shuffle partition, or fewer for a small table."""
    return min(max_bucket_count(spark), max(n_rows // rows_per_bucket + 1, 2))


class KeyedTable:
    """An appendable bucketed scratch table. Join and group its ``parts`` by ``buckets.keys``."""

    def __init__(self, spark: SparkSession, key: str, n_buckets: int) -> None:
        self.buckets = BucketSpec([SLOT, key], n_buckets)
        self._key, self._cell = key, _cell(spark, key)
        self._table = BucketedTable(spark, self.buckets)
        self._crowded: set[int] = set()

    def add(
        self,
        df: DataFrame,
        cell_counts: Mapping[int, int] | None = None,
        distinct: bool = False,
        order: Sequence[str] = (),
    ) -> None:
        """Append ``df``. Skew detection costs an extra scan unless ``cell_counts`` is provided.

        ``distinct`` deduplicates the appended rows, except those of hot keys.
        """
        self._crowded |= self._crowded_by(df, cell_counts)
        salted_slot = F.xxhash64(*df.columns, F.spark_partition_id())
        slotted = self.with_slot(df)
        if self._crowded:
            slot = F.when(self._is_hub(self._crowded), salted_slot).otherwise(
                F.col(SLOT)
            )
            slotted = slotted.withColumn(SLOT, slot)
        self._table.add(
            self.buckets.deal(slotted).distinct() if distinct else slotted, order
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def with_slot(self, df: DataFrame) -> DataFrame:
        return df.withColumn(SLOT, F.xxhash64(self._key))

    def parts(self, df: DataFrame) -> list[DataFrame]:
        """Split ``df`` into regular-key rows and, if the table has hot keys, hot-key rows.

        ``df`` can be this table's rows or any DataFrame with a slot column.
        """
        return self._split(df, self._crowded)

    def join(
        self, probes: DataFrame, cell_counts: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Inner join with materialized ``probes``, shuffling only the hot-key rows of this table.

        Keys that are hot in ``probes`` are also treated as hot. The ``cell_counts`` of ``probes``
        are computed if not provided.
        """
        hot_cells = self._crowded | self._crowded_by(probes, cell_counts)
        regular_probes, *hot_probes = self._split(self.with_slot(probes), hot_cells)
        regular_rows, *hot_rows = self._split(self.read(), hot_cells)
        joined = self.buckets.deal(regular_probes).join(
            regular_rows.hint("merge"), self.buckets.keys
        )
        for left, right in zip(hot_probes, hot_rows, strict=True):
            joined = joined.union(left.join(right, self.buckets.keys))
        return joined.drop(SLOT)

    def release(self) -> None:
        self._table.release()

    def _crowded_by(
        self, df: DataFrame, cell_counts: Mapping[int, int] | None = None
    ) -> set[int]:
        if (
            self.buckets.n <= 2
        ):  # With two buckets, neither can exceed twice the average size.
            return set()
        cell_counts = (
            count_rows_per_cell(df, self._key) if cell_counts is None else cell_counts
        )
        skew_threshold = max(MIN_HUB_ROWS, sum(cell_counts.values()) / self.buckets.n)
        return {cell for cell, n_rows in cell_counts.items() if n_rows > skew_threshold}

    def _split(self, df: DataFrame, hot_cells: Collection[int]) -> list[DataFrame]:
        if not hot_cells:
            return [df]
        is_hot = self._is_hub(hot_cells)
        return [df.where(~is_hot), self.with_slot(df.where(is_hot))]

    def _is_hub(self, hot_cells: Collection[int]) -> Column:
        return self._cell.isin(sorted(hot_cells))


def _cell(spark: SparkSession, key: str) -> Column:
    return F.pmod(
        F.xxhash64(key), F.lit(_CELLS_PER_PARTITION * max_bucket_count(spark))
    )
