"""Tests that graph traversal avoids repeated scans when the edges are too large to broadcast."""

from tests.comparing import assert_rows_equal
from triplemill.operators import paths


def test_traversal_materializes_edges_once(spark, monkeypatch, written_plans):
    monkeypatch.setattr(paths, "MAX_BROADCAST_EDGES", 0)
    edges_df = spark.range(7000, 7002).selectExpr("string(id)", "string(id + 1)")
    reachable_df = paths.find_reachable_paths(
        spark.sql("SELECT '7000'"), edges_df, with_self=False
    )
    assert_rows_equal(reachable_df, [("7000", "7001", 1), ("7000", "7002", 2)])
    assert sum("Range (7000" in plan for plan in written_plans) == 1


def test_each_iteration_inspects_its_tables_once(spark, monkeypatch):
    def spy_on(action):
        def record_and_run(df):
            scanned_file_sets.append(frozenset(df.inputFiles()))
            return action(df)

        return record_and_run

    monkeypatch.setattr(paths, "MAX_BROADCAST_EDGES", 0)
    monkeypatch.setattr(paths, "_EDGES_PER_BUCKET", 1)
    edges_df = spark.range(5).selectExpr("string(id)", "string(id + 1)")
    scanned_file_sets = []
    for name in ("isEmpty", "collect"):
        monkeypatch.setattr(type(edges_df), name, spy_on(getattr(type(edges_df), name)))
    reachable_df = paths.find_reachable_paths(spark.sql("SELECT '0'"), edges_df)
    assert_rows_equal(reachable_df, [("0", str(n), n) for n in range(6)])
    assert 0 < len(scanned_file_sets) == len(set(scanned_file_sets))
