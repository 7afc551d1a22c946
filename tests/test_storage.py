"""Tests for versioned directories, the graph store, merge tables, scratch space and size checks."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.building import parse_triples, write_tree
from tests.comparing import assert_rows_equal
from triplemill import scratch, sizing
from triplemill.plans.turtle import ingest_turtle
from triplemill.session import apply_runtime_defaults
from triplemill.sizing import create_small_df
from triplemill.sources import graph_store
from triplemill.sources.graph_store import GraphStore
from triplemill.sources.merge_table import MergeTable
from triplemill.sources.versions import VersionStore


def test_replacing_one_graph_leaves_the_others_untouched(spark, graph, output):
    store = GraphStore(spark, output)
    other_name = "https://graphs.example/_other graph*"
    store.replace("main", graph(":a :p 1 ."))
    store.replace("draft", graph(":a :p 2 ."))
    store.replace(other_name, graph(":a :p 3 ."))
    other_files = store.read(other_name).inputFiles()

    for _ in range(2):
        store.replace("main", graph(":b :p 4 ."))
        store.clear("draft")
    expected = [
        ("main", *parse_triples(":b :p 4 .")[0]),
        (other_name, *parse_triples(":a :p 3 .")[0]),
    ]
    assert_rows_equal(store.read_all(), expected)
    assert store.read(other_name).inputFiles() == other_files


def test_extending_a_graph_writes_only_new_triples(spark, graph, output, monkeypatch):
    monkeypatch.setattr(graph_store, "_MAX_PARTS", 2)
    store = GraphStore(spark, output)
    initial_turtle = ":a :p 1, 2, 3, 4 ."
    store.replace("g", graph(initial_turtle), growing=True)
    for addition in (":a :p 4, 5 .", ":a :p 6 ."):
        store.extend("g", graph(addition))
    assert_rows_equal(store.read("g"), parse_triples(":a :p 1, 2, 3, 4, 5, 6 ."))
    parts = VersionStore(spark, f"{output}/graph-g").current()
    assert [part.read_table("triples").count() for part in parts] == [2, 4]


def test_interrupted_write_is_not_visible_and_is_superseded_on_retry(
    spark, graph, output
):
    versions = VersionStore(spark, output)
    with versions.create() as version:
        version.write_table("triples", graph(":a :p 1 ."))
    with pytest.raises(InterruptedError), versions.create() as version:
        version.write_table("triples", graph(":a :p 2 ."))
        raise InterruptedError
    assert_rows_equal(
        versions.latest().read_table("triples"), parse_triples(":a :p 1 .")
    )

    with versions.create() as version:
        version.write_table("triples", graph(":a :p 3 ."))
    assert_rows_equal(
        versions.latest().read_table("triples"), parse_triples(":a :p 3 .")
    )
    assert len(versions.superseded()) == 2


def test_failed_replace_preserves_previous_graph(spark, graph, output):
    store = GraphStore(spark, output)
    store.replace("main", graph(':a :p "x" .'))
    with pytest.raises(PySparkException):
        store.replace(
            "main", store.read("main").withColumn("o", F.expr("string(int(o))"))
        )
    assert_rows_equal(store.read("main"), parse_triples(':a :p "x" .'))


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_small_batches_and_deletions_do_not_rewrite_a_large_table(spark, output):
    table = MergeTable(spark, output, add_up, deleted=F.col("n") == 0, max_parts=2)
    df = spark.range(20_000).selectExpr("id", "sha2(string(id), 256) AS key")
    table.merge(df.withColumn("n", F.lit(1)))
    initial_files = set(table.read().inputFiles())
    for row_id in range(3):
        table.merge(df.where(F.col("id") == row_id).withColumn("n", F.lit(-1)))
    assert table.read().count() == 20_000 - 3
    assert initial_files < set(table.read().inputFiles())
    assert len(VersionStore(spark, output).current()) == 2


def test_merge_table_skips_replayed_batches_and_auto_compacts(spark, output):
    for batch_id in (0, 1, 1, 2, 2, 0, 3):
        batch_df = create_small_df(
            spark, [("all", 1), (f"own{batch_id}", 1)], "key string, n bigint"
        )
        MergeTable(spark, output, add_up, max_parts=2).merge(batch_df, batch_id)
    merged_df = MergeTable(spark, output, add_up).read()
    assert_rows_equal(merged_df, [("all", 4), *((f"own{n}", 1) for n in range(4))])
    active_versions = {Path(file).parent.parent.name for file in merged_df.inputFiles()}
    superseded_versions = {
        Path(path).name for path in VersionStore(spark, output).superseded()
    }
    assert len(active_versions) == 2
    assert (
        superseded_versions
        == {path.name for path in Path(output).iterdir()} - active_versions
    )


def test_scratch_tables_are_stored_in_checkpoint_dir_until_released(spark):
    df = scratch.materialize(spark.range(3, numPartitions=1))
    (data_file,) = (Path(file.removeprefix("file://")) for file in df.inputFiles())
    assert (
        data_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        and data_file.exists()
    )
    scratch.release(df)
    assert not data_file.exists()
    with pytest.raises(KeyError):
        scratch.release(spark.range(3))


def test_completed_job_cleans_up_scratch_tables(spark, tmp_path, output):
    def list_scratch_tables():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/table-*"))

    initial_tables = list_scratch_tables()
    outcome = ingest_turtle(
        spark, write_tree(tmp_path / "in", {"a.ttl": "<a> a <b> ."}), output
    )
    assert list_scratch_tables() == initial_tables and outcome.result.count() == 1


def test_small_tables_are_stored_in_few_files(spark):
    df = spark.range(100, numPartitions=5).select(
        F.monotonically_increasing_id().alias("id")
    )
    with scratch.limit_output_files(spark, 800):
        small_df = scratch.materialize(df)
    assert len(small_df.inputFiles()) == 1 and small_df.distinct().count() == 100
    assert len(scratch.materialize(df).inputFiles()) == 5


def test_cluster_requires_explicit_checkpoint_dir():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert scratch.get_checkpoint_dir(make_fake_session("local[8]")).startswith("file:")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_checkpoint_dir(make_fake_session(master))


def test_only_tables_within_size_limit_are_broadcast(
    spark, monkeypatch, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 10_000)
    for width, expect_broadcast in ((10, True), (2_000, False)):
        right_df = spark.range(10).withColumn("text", F.repeat(F.lit("x"), width))
        spark.range(100).join(sizing.broadcast_if_small(right_df), "id").explain()
        assert ("Broadcast" in capsys.readouterr().out) == expect_broadcast


def test_collect_config_rows_enforces_row_limit(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_CONFIGURATION_ROWS", 5)
    assert (
        len(sizing.collect_config_rows(spark.range(100).selectExpr("id % 5"), "Rules"))
        == 5
    )
    with pytest.raises(ValueError, match="too large"):
        sizing.collect_config_rows(spark.range(6), "Rules")


def test_runtime_defaults_do_not_override_user_config(spark, settings):
    settings({"spark.sql.files.maxPartitionBytes": "7m"})
    assert (
        apply_runtime_defaults(spark).conf.get("spark.sql.files.maxPartitionBytes")
        == "7m"
    )
