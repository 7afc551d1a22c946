"""File stream readers and base classes for checkpointed streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from triplemill.functions.terms import TRIPLE_SCHEMA
from triplemill.register.exports import LOADED_ROW_SCHEMA


def read_export_stream(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Stream product rows from files as they arrive in a directory.

    The ``format`` option defaults to Parquet. Other options, such as
    ``maxBytesPerTrigger``, are passed to the file source.
    """
    return (
        spark.readStream.format("parquet")
        .schema(LOADED_ROW_SCHEMA)
        .load(folder, **options)
    )


def read_triple_stream(spark: SparkSession, folder: str, **options: Any) -> DataFrame:
    """Stream triples from a directory. Accepts the same options as ``read_export_stream``."""
    return (
        spark.readStream.format("parquet").schema(TRIPLE_SCHEMA).load(folder, **options)
    )


class StreamingJob(ABC):
    """Base class for jobs that store their results and checkpoint in one output directory.

    A new instance with the same directory resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start with a trigger such as ``processingTime="1 minute"`` (default ``availableNow``)."""
        writer = self._sink(stream).option(
            "checkpointLocation", f"{self.output}/checkpoint"
        )
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data and block until the query terminates."""
        self.start(stream).awaitTermination()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    @abstractmethod
    def _sink(self, stream: DataFrame) -> DataStreamWriter: ...


class ForeachBatchJob(StreamingJob):
    """A streaming job that writes each micro-batch through ``foreachBatch``."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as Spark may replay it after a restart."""

    def _sink(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.process)
