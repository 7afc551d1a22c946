"""Shared fixtures for the Spark session, sample data directories and Turtle test graphs."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.building import parse_triples
from tests.comparing import get_executed_plan
from triplemill.functions.terms import TRIPLE_SCHEMA
from triplemill.session import build_session
from triplemill.sizing import create_small_df
from triplemill.sources import files, pieces


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def graph(spark: SparkSession) -> Callable[[str], DataFrame]:
    """Return a factory for triple DataFrames from Turtle, with register prefixes predeclared."""
    return lambda turtle: create_small_df(spark, parse_triples(turtle), TRIPLE_SCHEMA)


@pytest.fixture
def cut_files(monkeypatch: pytest.MonkeyPatch) -> Callable[[int], None]:
    """Return a function that makes later reads split small files into blocks of a given size."""

    def force_block_reads(block_bytes: int) -> None:
        monkeypatch.setattr(pieces, "MAX_WHOLE_FILE_BYTES", 100)
        monkeypatch.setattr(files, "BLOCK_BYTES", block_bytes)

    return force_block_reads


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def override_conf(values: dict[str, str]) -> None:
        for key, value in values.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch, settings) -> list[str]:
    """Capture the physical plan of each subsequent ``parquet`` or ``saveAsTable`` write."""

    def with_plan_capture(write: Callable[..., None]) -> Callable[..., None]:
        def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
            plans.append(get_executed_plan(writer._df))
            write(writer, *args, **kwargs)

        return record_and_write

    plans: list[str] = []
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    for method in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    return plans
