"""Spark session configuration tuned for triple tables."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    # High-degree nodes skew joins. By default, AQE won't split them if an aggregation follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew is measured in compressed bytes, and rows sharing a hot key compress better than others.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Triples compress about 30x in Parquet, so a default split would hold gigabytes of rows.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    # For the same reason, file sizes alone would make Spark broadcast tables that are too large.
    "spark.sql.sources.fileCompressionFactor": "4",
    # HotSpot won't JIT-compile larger methods, which stages with many string predicates can produce.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Arrow batches for Python have several off-heap copies, and string data fills any size limit.
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
    # Streaming deduplication keeps state for every triple, so store it on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

TRIPLE_BYTES_PER_TASK = (
    3 << 20
)  # About half a million triples, or 150 MB in a hash table.

_SCAN_TASKS = "spark.sql.files.minPartitionNum"
_SHUFFLE_TASKS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SHUFFLE_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_FITTED = "triplemill.fitted."  # Config key prefix for tracking values set by ``tune_parallelism``.


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``RUNTIME_SETTINGS`` without overriding values set by the user."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    tune_parallelism(spark, 0)
    return spark


def tune_parallelism(spark: SparkSession, triple_bytes: int) -> None:
    """Set scan and shuffle parallelism for subsequent jobs from the triples' size in Parquet.

    Spark targets one task per core until it reaches its compressed size limits, by which point a
    task holds millions of triples. The settings apply until the next call to this function or
    ``apply_runtime_defaults``. Values set by the user are preserved.
    """
    n_tasks = triple_bytes // TRIPLE_BYTES_PER_TASK
    target_conf = {}
    if n_tasks > spark.sparkContext.defaultParallelism:
        target_conf = {_SCAN_TASKS: str(n_tasks), _SHUFFLE_BYTES: "16m"}
    if n_tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        target_conf[_SHUFFLE_TASKS] = str(n_tasks)
    for key in (_SCAN_TASKS, _SHUFFLE_TASKS, _SHUFFLE_BYTES):
        if spark.conf.get(key, None) != spark.conf.get(_FITTED + key, None):
            continue
        for conf_key in (key, _FITTED + key):
            if key in target_conf:
                spark.conf.set(conf_key, target_conf[key])
            else:
                spark.conf.unset(conf_key)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one. Master and resources come from ``spark-submit``."""
    defaults = {
        "spark.app.name": "triplemill",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        # Recording the call site of every column expression triples the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A single job generates more classes than the default cache holds, and reuses many of them.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.config(map=defaults | dict(settings or {}))
    return apply_runtime_defaults(
        SparkSession.getActiveSession() or builder.getOrCreate()
    )


@contextmanager
def temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting within a block and restore it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors don't need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
