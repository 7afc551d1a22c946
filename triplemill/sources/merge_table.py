"""A merge-on-read table whose merge cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.operators.graph import union_all
from triplemill.sizing import broadcast_if_small
from triplemill.sources.versions import Version, VersionStore

_BUCKET, _BUCKETS = "key_bucket", 4096


class LookupKeys:
    """A materialized single-column key table, with buckets and size computed once for reuse."""

    def __init__(self, table: DataFrame) -> None:
        (key_col,) = table.columns
        self.buckets = [
            row[0] for row in table.select(_bucket(key_col)).distinct().collect()
        ]
        self.rows = broadcast_if_small(table)


class MergeTable:
    """A table that writes each batch as a small Parquet part and merges the parts on read.

    ``combine`` aggregates rows to one per key. Its result must not depend on how the input was
    partitioned or partially aggregated, as with sums, maxima and set unions. Aggregated rows that
    match ``deleted`` are tombstones and are excluded from reads. Above ``max_parts``, the newest
    parts are compacted into one; an older part is included only once their combined size is
    comparable to its own.

    If ``lookup_key`` is set, parts are sorted by that column's hash bucket, so a lookup of a few
    keys reads only the Parquet pages for their buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        combine: Callable[[DataFrame], DataFrame],
        deleted: Column | None = None,
        max_parts: int = 16,
        lookup_key: str | None = None,
    ) -> None:
        self._root = root
        self._versions = VersionStore(spark, root)
        self._combine = combine
        self._deleted = deleted
        self._max_parts = max_parts
        self._lookup_key = lookup_key

    def merge(self, batch: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Merge a batch and return its aggregated rows as a scan of the newly written part.

        With increasing batch IDs this is idempotent: a replayed batch is aggregated but not written.
        """
        parts = self._versions.current()
        last_batch_id = parts[0].notes["batch_id"] if parts else None
        if batch_id is None:
            batch_id = last_batch_id
        elif last_batch_id is not None and batch_id <= last_batch_id:
            return self._combine(batch)
        written_df = self._write(self._combine(batch), batch_id, builds_on=parts)
        if len(parts) >= self._max_parts:
            self._fold_newest()
        return written_df

    def compact(self) -> None:
        """Rewrite the whole table as one part, which can then be read without a shuffle."""
        self._write(self.read(), self._parts()[0].notes["batch_id"], builds_on=[])

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def read(self) -> DataFrame:
        """Return the current merged rows, excluding tombstones."""
        parts = self._parts()
        df = (
            _read_parts(parts) if len(parts) == 1 else self._combine(_read_parts(parts))
        )
        return df if self._deleted is None else df.where(~self._deleted)

    def snapshot(self) -> list[Version]:
        """Return the table's current parts, if any. Later merges do not modify them."""
        return self._versions.current()

    def look_up(
        self, keys: DataFrame | LookupKeys, snapshot: list[Version] | None = None
    ) -> DataFrame:
        """Return the rows whose ``lookup_key`` is in the materialized ``keys`` table.

        Only matching rows are aggregated. They are read from the current table, or from
        ``snapshot`` if given, which must contain at least one part.
        """
        key_col = self._lookup_key
        parts = self._parts() if snapshot is None else snapshot
        keys = (
            keys if isinstance(keys, LookupKeys) else LookupKeys(keys.select(key_col))
        )
        candidates = _read_parts(
            parts, f"{_BUCKET} IN ({', '.join(map(str, keys.buckets)) or 'NULL'})"
        )
        # Parts are already deduplicated, and the aggregation can reuse a shuffle on the key alone.
        df = self._combine(
            candidates.join(keys.rows.toDF(key_col), key_col, "left_semi")
        )
        return df if self._deleted is None else df.where(~self._deleted)

    def _fold_newest(self) -> None:
        parts, n_to_compact = self._parts(), 2
        sizes = [part.size_in_bytes() for part in parts]
        while n_to_compact < len(parts) and sizes[n_to_compact] <= 2 * sum(
            sizes[:n_to_compact]
        ):
            n_to_compact += 1
        if n_to_compact == len(parts):
            self.compact()
        else:
            compacted_df = self._combine(_read_parts(parts[:n_to_compact]))
            self._write(
                compacted_df, parts[0].notes["batch_id"], builds_on=parts[n_to_compact:]
            )

    def _parts(self) -> list[Version]:
        if parts := self._versions.current():
            return parts
        raise FileNotFoundError(f"Nothing has been merged into {self._root}")

    def _write(
        self, df: DataFrame, batch_id: int | None, builds_on: Sequence[Version]
    ) -> DataFrame:
        with self._versions.create(builds_on, batch_id=batch_id) as version:
            if self._lookup_key:
                bucket = _bucket(self._lookup_key)
                df = df.withColumn(_BUCKET, bucket).sortWithinPartitions(_BUCKET)
            return version.write_table("rows", df).drop(_BUCKET)


def _bucket(key_col: str) -> Column:
    return F.pmod(F.xxhash64(key_col), F.lit(_BUCKETS))


def _read_parts(
    parts: Sequence[Version], condition: Column | str = "true"
) -> DataFrame:
    return (
        union_all(*(part.read_table("rows") for part in parts))
        .where(condition)
        .drop(_BUCKET)
    )
