"""Streaming jobs that process incoming product exports.

Entire exports can arrive days late, so these jobs use no watermark. Each micro-batch is aggregated
and merged into a stored table with an order-independent operation, so late data is always handled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.functions.terms import TRIPLE_COLUMNS
from triplemill.operators.graph import merge
from triplemill.register.exports import product_mapping
from triplemill.sources.graph_store import GraphStore
from triplemill.sources.merge_table import MergeTable
from triplemill.streaming.jobs import ForeachBatchJob
from triplemill.vocabulary import REGISTER, Vocabulary

_MICROSECONDS_PER_DAY = 86_400_000_000


class PublishedExport(ForeachBatchJob):
    """Syncs a named graph with the latest full export, even if exports are late or span batches."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        store: GraphStore,
        graph_name: str = "products",
        vocabulary: Vocabulary = REGISTER,
    ) -> None:
        super().__init__(spark, output)
        self._store = store
        self._name = graph_name
        self._mapping = product_mapping(vocabulary)
        self.rejected = MergeTable(spark, f"{output}/rejected_rows", _identity)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.rejected.merge(self._mapping.rejected(batch), batch_id)
        max_date = batch.agg(F.max("export_date")).first()[0]
        published_date = self._published_date()
        if max_date is None or (
            published_date is not None and max_date < published_date
        ):
            return
        graph = merge(
            self._mapping.statements(batch.where(F.col("export_date") == max_date))
        )
        if max_date == published_date:
            self._store.extend(self._name, graph, export_date=max_date.isoformat())
        else:
            self._store.replace(
                self._name, graph, growing=True, export_date=max_date.isoformat()
            )

    def result(self) -> DataFrame:
        export_date = F.lit(self._published_date()).cast("date").alias("export_date")
        return self._store.read(self._name).select(export_date, *TRIPLE_COLUMNS)

    def _published_date(self) -> date | None:
        iso_date = self._store.notes(self._name).get("export_date")
        return date.fromisoformat(iso_date) if iso_date else None


class LatestRecords(ForeachBatchJob):
    """Upserts the latest row for each ``record_id`` and tracks its first export date."""

    COLUMNS = ("product_id", "product_type", "product_name", "exhaustion_deadline")

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._records = MergeTable(spark, f"{output}/records", self._keep_latest)
        self.rejected = MergeTable(spark, f"{output}/rows_without_record_id", _identity)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.rejected.merge(batch.where(F.isnull("record_id")), batch_id)
        valid = batch.dropna(subset="record_id")
        self._records.merge(
            valid.withColumn("first_export_date", F.col("export_date")), batch_id
        )

    def result(self) -> DataFrame:
        return self._records.read()

    def _keep_latest(self, rows: DataFrame) -> DataFrame:
        latest = rows.groupBy("record_id").agg(
            F.max(F.struct("export_date", "row_id", *self.COLUMNS)).alias("winner"),
            F.min("first_export_date").alias("first_export_date"),
        )
        return latest.select("*", "winner.*").select(
            "record_id", "row_id", "export_date", "first_export_date", *self.COLUMNS
        )


class ArrivalMonitor(ForeachBatchJob):
    """Counts total, incomplete and late rows by UTC arrival hour and export date."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._counts = MergeTable(spark, f"{output}/counts", self._add_up)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        end_of_utc_day = (F.unix_date("export_date") + 1) * _MICROSECONDS_PER_DAY
        is_incomplete = F.isnull("product_id") | F.isnull("product_name")
        row_metrics = batch.select(
            F.window("landed_at", "1 hour")["start"].alias("window_start"),
            "export_date",
            F.lit(1).alias("n_rows"),
            is_incomplete.cast("int").alias("n_incomplete"),
            (F.unix_micros("landed_at") >= end_of_utc_day).cast("int").alias("n_late"),
            F.col("landed_at").alias("last_landed_at"),
        )
        self._counts.merge(row_metrics, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy("window_start", "export_date").agg(
            *(F.sum(name).alias(name) for name in ("n_rows", "n_incomplete", "n_late")),
            F.max("last_landed_at").alias("last_landed_at"),
        )


def _identity(rows: DataFrame) -> DataFrame:
    return rows
