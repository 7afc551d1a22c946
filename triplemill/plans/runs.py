"""Shared job utilities: run folders, metrics and pass/fail status."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from triplemill.operators.graph import preview
from triplemill.sources.versions import Version, VersionStore

log = logging.getLogger(__name__)


class JobFailed(RuntimeError):
    """Raised when a job rejects its input or ``JobResult.check`` is called on a failed result."""


@dataclass(frozen=True)
class JobResult:
    """A completed job's main output table and the run holding its files and metrics."""

    result: DataFrame
    run: Version

    @property
    def figures(self) -> dict[str, Any]:
        return self.run.notes

    @property
    def ok(self) -> bool:
        """Whether the job's checks passed. Defaults to true for jobs that report no status."""
        return self.figures.get("ok", True)

    def check(self) -> DataFrame:
        """Return the result, or raise ``JobFailed`` if ``ok`` is false."""
        if not self.ok:
            raise JobFailed(f"{self.figures['job']} failed; see {self.run.folder}")
        return self.result


@contextmanager
def new_run(spark: SparkSession, output: str, job: str) -> Iterator[Version]:
    """Create the next run folder under ``output``; save and log its metadata on completion."""
    with VersionStore(spark, output).create(job=job) as run:
        yield run
    log.info(
        "%s: %s", run.folder, json.dumps(run.notes, default=str, ensure_ascii=False)
    )


def store_table(table: DataFrame, output: str, name: str, **metrics: Any) -> JobResult:
    """Write a single table in a new run and record its row count."""
    with new_run(table.sparkSession, output, "store_table") as run:
        observation = Observation()
        output_df = run.write_table(
            name, table.observe(observation, F.count("*").alias(f"n_{name}"))
        )
        run.notes.update(metrics, **observation.get)
    return JobResult(output_df, run)


def quarantine(run: Version, name: str, df: DataFrame) -> int:
    """Write rows to a quarantine table in the run, then record and return the row count."""
    run.notes[f"n_{name}"] = run.write_table(name, df).count()
    return run.notes[f"n_{name}"]


def preview_rows(df: DataFrame, n_rows: int) -> list[dict[str, Any]]:
    return [row.asDict() for row in preview(df, n_rows).collect()]
