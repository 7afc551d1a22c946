"""Helpers for counting shuffled rows, scanned rows and Spark jobs."""

from __future__ import annotations

import re
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and sum the row counts of the shuffle stages in its final plan."""
    df.collect()
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([\d.E+]+)", plan
    )
    assert counts or "ShuffleQueryStage" not in plan
    return round(sum(map(float, counts)))


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a filter on one stored table and return the scan's row count after data skipping."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Call ``action`` and return the number of Spark jobs it triggers."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))
