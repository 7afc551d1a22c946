"""Bucketed Parquet datasets that Spark can join and group by their bucket keys without a shuffle.

Spark only gets bucketing metadata from its catalog, so a table is registered just long enough to
plan a write or a scan. The table is external, so dropping it does not delete the data files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class BucketSpec(NamedTuple):
    """The key columns and bucket count of a hash-bucketed table."""

    keys: Sequence[str]
    n: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket keys so that rows are co-partitioned with the stored table."""
        return df.repartition(self.n, *self.keys)

    def without(
        self, df: DataFrame, bucketed_df: DataFrame, on: Column | list[str]
    ) -> DataFrame:
        """Anti-join against a table bucketed by this spec without shuffling that table.

        Uses a left join and a null filter because Catalyst would push a native anti-join below the
        repartition and then shuffle both sides.
        """
        flagged_df = bucketed_df.withColumn("is_stored", F.lit(True)).hint("merge")
        joined_df = self.deal(df).join(flagged_df, on, "left")
        return joined_df.where("is_stored IS NULL").select(*df.columns)

    def write(self, df: DataFrame, path: str, order: Sequence[str] = ()) -> None:
        """Write a new directory with one file per non-empty bucket."""
        writer = self.deal(df).write.bucketBy(self.n, *self.keys)
        with _temporary_table(df.sparkSession) as table_name:
            (writer.sortBy(*order) if order else writer).saveAsTable(
                table_name, "parquet", path=path
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a path recursively, with one task per bucket if the query benefits from it."""
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
                f" OPTIONS (recursiveFileLookup true) LOCATION '{escaped_path}'"
                f" CLUSTERED BY ({', '.join(self.keys)}) INTO {self.n} BUCKETS"
            )
            return spark.table(table_name).select("*")


def max_bucket_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, capped at Spark's bucket limit."""
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    return min(int(spark.conf.get(key)) for key in config_keys)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"triplemill_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
