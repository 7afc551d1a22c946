"""Streaming jobs over triples. Results are unaffected by batching, late data and duplicates."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from triplemill.functions.terms import TRIPLE_COLUMNS, TRIPLE_SCHEMA
from triplemill.operators.graph import merge, statements, union_all
from triplemill.operators.hierarchy import ClassHierarchy
from triplemill.operators.inference import find_inverse_pairs
from triplemill.scratch import materialize, release
from triplemill.session import register_module_by_value
from triplemill.sources.merge_table import LookupKeys, MergeTable
from triplemill.streaming.jobs import ForeachBatchJob, StreamingJob
from triplemill.validation.shapes import Shapes
from triplemill.validation.validator import Validator
from triplemill.vocabulary import RDF

register_module_by_value(__name__)


class DistinctFeed(StreamingJob):
    """Deduplicates a triple stream, appending each first occurrence to a Parquet feed.

    Duplicates can arrive arbitrarily late, so the state has no watermark and grows with the graph.
    ``session.apply_runtime_defaults`` stores it in RocksDB, spread evenly across executor disks.
    """

    def result(self) -> DataFrame:
        return self.spark.read.schema(TRIPLE_SCHEMA).parquet(f"{self.output}/feed")

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        feed = (
            statements(stream)
            .mapInArrow(_deduplicate_locally, TRIPLE_SCHEMA)
            .dropDuplicates()
        )
        return feed.writeStream.format("parquet").option("path", f"{self.output}/feed")


class ReasonedGraph(ForeachBatchJob):
    """Maintains all triples plus their inverses and inherited types, under a fixed ontology.

    Each inference depends on a single triple, so a batch is expanded without reading the store.
    """

    def __init__(self, spark: SparkSession, output: str, ontology: DataFrame) -> None:
        super().__init__(spark, output)
        self._inverses = find_inverse_pairs(ontology)
        self._hierarchy = ClassHierarchy(ontology, closed=True)
        self._graph = MergeTable(spark, f"{output}/graph", self._once_each)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        asserted = statements(batch)
        inferred = self._inverses.reverse(asserted).union(
            self._hierarchy.inherited_types(asserted)
        )
        flagged = asserted.selectExpr("*", "true AS stated").union(
            inferred.selectExpr("*", "false")
        )
        self._graph.merge(flagged, batch_id)

    def result(self) -> DataFrame:
        """Return the triples, with ``stated`` true if ever asserted and false if only inferred."""
        return self._graph.read()

    @staticmethod
    def _once_each(triples: DataFrame) -> DataFrame:
        return triples.groupBy(*TRIPLE_COLUMNS).agg(F.bool_or("stated").alias("stated"))


class OpenCountViolations(ForeachBatchJob):
    """Tracks open ``sh:minCount`` and ``sh:maxCount`` violations and removes resolved ones.

    Only the subjects in a batch are revalidated. Their results are upserted, and a subject's row
    is deleted when it has no violations left.
    """

    COMPONENTS = ("minCount", "maxCount")

    def __init__(
        self, spark: SparkSession, output: str, ontology: DataFrame, shapes: Shapes
    ) -> None:
        super().__init__(spark, output)
        self._shapes = shapes
        self._hierarchy = ClassHierarchy(ontology)
        self._paths = {
            c.path for c in shapes.constraints if c.component in self.COMPONENTS
        }
        self._facts = MergeTable(spark, f"{output}/facts", merge, lookup_key="s")
        self._verdicts = MergeTable(
            spark,
            f"{output}/violations",
            self._newest_verdicts,
            deleted=F.size("violations") == 0,
            lookup_key="focus",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        relevant = statements(batch).where(F.col("p").isin(RDF.type, *self._paths))
        previous_snapshot = self._facts.snapshot()
        incoming = self._facts.merge(relevant, batch_id).dropna(subset="s")
        if not previous_snapshot:
            self._judge(incoming, batch_id)
            return
        subjects = materialize(incoming.select("s").distinct())
        affected_keys = LookupKeys(subjects)
        existing = materialize(self._facts.look_up(affected_keys, previous_snapshot))
        self._judge(statements(incoming, existing), batch_id, replaced=affected_keys)
        release(subjects)
        release(existing)

    def result(self) -> DataFrame:
        return self._verdicts.read().select("focus", F.inline("violations"))

    def _judge(
        self, facts: DataFrame, batch_id: int, replaced: LookupKeys | None = None
    ) -> None:
        """Validate facts (duplicates allowed) and upsert results, overwriting ``replaced`` keys."""
        validator = Validator(facts, self._shapes, self.COMPONENTS, self._hierarchy)
        violation = F.struct("shape", "component", "path", "n_values").alias(
            "violation"
        )
        results = validator.violations.select("focus", violation)
        if replaced and self._verdicts.exists():
            results = union_all(
                results, self._verdicts.look_up(replaced).select("focus")
            )
        updates = results.groupBy("focus").agg(
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.collect_list("violation").alias("violations"),
        )
        self._verdicts.merge(updates, batch_id)
        validator.release()

    @staticmethod
    def _newest_verdicts(results: DataFrame) -> DataFrame:
        return results.groupBy("focus").agg(
            F.max("batch_id").alias("batch_id"),
            F.max_by("violations", "batch_id").alias("violations"),
        )


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch, since streaming shuffles every copy of a row to one task."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()
