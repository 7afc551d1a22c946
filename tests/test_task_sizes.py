"""Tests that the task count scales with the size of the triple tables."""

import pytest

from triplemill import session
from triplemill.queries.tables import DATA, Tables

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def large_folder(spark, tmp_path, monkeypatch, settings):
    """Write a table and lower the target bytes per task so that it needs five tasks per core."""
    spark.range(5000).selectExpr("md5(string(id)) AS s").write.parquet(
        f"{tmp_path}/{DATA}.parquet"
    )
    n_bytes = sum(file.stat().st_size for file in tmp_path.glob("*/*.parquet"))
    n_tasks = 5 * max(spark.sparkContext.defaultParallelism, 2)
    monkeypatch.setattr(session, "TRIPLE_BYTES_PER_TASK", n_bytes // n_tasks)
    settings({"spark.sql.files.openCostInBytes": "1"})
    yield str(tmp_path), n_tasks
    session.apply_runtime_defaults(spark)


def test_scan_and_shuffle_partitions_scale_with_table_size(spark, large_folder):
    data_dir, n_tasks = large_folder
    assert Tables(spark, data_dir)[DATA].rdd.getNumPartitions() >= n_tasks
    assert int(spark.conf.get(INITIAL_PARTITIONS_KEY)) >= n_tasks
    assert (
        session.apply_runtime_defaults(spark).conf.get(INITIAL_PARTITIONS_KEY, None)
        is None
    )


def test_user_configured_partition_count_is_preserved(spark, large_folder, settings):
    settings({INITIAL_PARTITIONS_KEY: "3"})
    Tables(spark, large_folder[0]).triples(DATA)
    assert session.apply_runtime_defaults(spark).conf.get(INITIAL_PARTITIONS_KEY) == "3"
