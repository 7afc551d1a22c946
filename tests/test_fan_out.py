"""Tests for fan-out joins, which produce many output rows per input row."""

from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, collect_rows
from tests.measuring import count_shuffled_rows
from triplemill import sizing
from triplemill.operators import fan_out
from triplemill.operators.hierarchy import ClassHierarchy
from triplemill.scratch import materialize


def test_skew_join_matches_regular_join(spark, monkeypatch):
    monkeypatch.setattr(fan_out, "PAIRS_PER_TASK", 200)
    df = spark.range(600).selectExpr(
        "nullif(id % 2 * id % 50, 7) AS key", "id % 400 AS value"
    )
    lookup_df = spark.range(150).selectExpr(
        "nullif(id % 40, 9) AS key", "id % 120 AS partner"
    )
    expected = collect_rows(df.distinct().join(lookup_df, "key"))
    assert_rows_equal(fan_out.skew_join(df, lookup_df, "key"), expected)


def test_unmatched_rows_are_not_shuffled(spark):
    df = spark.range(20_000).selectExpr("id % 1000 AS key", "id AS value")
    lookup_df = spark.range(10).selectExpr("id AS key", "-id AS partner")
    joined_df = fan_out.skew_join(df, lookup_df, "key")
    assert count_shuffled_rows(joined_df) < 1000
    assert_rows_equal(joined_df, collect_rows(df.join(lookup_df, "key")))


def test_inherited_types_spreads_skewed_class_across_partitions(
    graph, monkeypatch, settings
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 200)
    monkeypatch.setattr(fan_out, "PAIRS_PER_TASK", 500)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data = graph(
        ":A rdfs:subClassOf :B, :C . " + " ".join(f":n{n} a :A ." for n in range(3000))
    )
    types = (
        ClassHierarchy(data)
        .inherited_types(data)
        .withColumn("task", F.spark_partition_id())
    )
    partition_sizes = [
        size for _, size in materialize(types).groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 1500
