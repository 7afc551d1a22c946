"""Tests for the Bloom filter join, checked against Spark's built-in join."""

import pytest

from tests.comparing import assert_rows_equal, collect_rows
from triplemill import sizing
from triplemill.llm import sparse_join


@pytest.fixture(autouse=True)
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", -1)


@pytest.mark.parametrize(
    ("how", "n_words"),
    [("inner", 2), ("left", 2), ("left_semi", 2), ("left_anti", 2), ("left", 1)],
)
def test_saturated_bloom_filter_does_not_change_results(
    spark, monkeypatch, how, n_words
):
    monkeypatch.setattr(sparse_join, "FILTER_WORDS", n_words)
    left_df = spark.range(600).selectExpr("nullif(id % 300, 14) AS key", "id")
    right_df = spark.range(60).selectExpr(
        "nullif(id % 50 * 7, 21) AS key", "id AS value"
    )
    expected = collect_rows(left_df.join(right_df, "key", how))
    assert_rows_equal(sparse_join.join_sparse(left_df, right_df, "key", how), expected)


@pytest.mark.parametrize("n_stored", [0, 100])
def test_unmatched_rows_are_not_shuffled(spark, monkeypatch, n_stored):
    shuffled_counts = []

    def join_spy(left_df, *args):
        shuffled_counts.append(left_df.count())
        return left_df.join(*args)

    monkeypatch.setattr(sparse_join, "join_on", join_spy)
    joined_df = sparse_join.join_sparse(
        spark.range(50_000), spark.range(n_stored), "id", "left"
    )
    assert joined_df.count() == 50_000
    assert shuffled_counts == [n_stored]
