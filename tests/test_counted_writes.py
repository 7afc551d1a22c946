"""Tests that row and change counts are collected during writes, without rereading the table."""

import pytest

from tests.comparing import assert_rows_equal
from tests.measuring import count_spark_jobs
from triplemill.functions.terms import TRIPLE_SCHEMA
from triplemill.operators.graph import GraphUpdate, apply_update, merge
from triplemill.operators.rules import apply_rules
from triplemill.plans.runs import store_table
from triplemill.scratch import materialize
from triplemill.sizing import create_small_df


def test_counts_trigger_no_extra_spark_jobs(spark, graph, output):
    triples_df = materialize(graph(":a :p 1, 2 ."))
    insert_df = graph(":a :p 2, 3 .")
    n_write_jobs = count_spark_jobs(spark, lambda: materialize(merge(triples_df)))
    assert count_spark_jobs(spark, lambda: apply_rules(triples_df, [])) == n_write_jobs
    assert (
        count_spark_jobs(
            spark, lambda: apply_update(triples_df, GraphUpdate(insert_df))
        )
        == n_write_jobs
    )
    assert (
        count_spark_jobs(
            spark, lambda: apply_update(triples_df, GraphUpdate(insert_df, triples_df))
        )
        == n_write_jobs
    )
    assert (
        count_spark_jobs(
            spark, lambda: store_table(merge(triples_df), output, "triples")
        )
        == n_write_jobs
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(None,) * 6, (None,) * 6, ("a", None, "b", "iri", "", "")]],
    ids=["empty", "null"],
)
def test_counts_handle_empty_input_nulls_and_duplicates(spark, output, rows):
    triples_df = create_small_df(spark, rows, TRIPLE_SCHEMA)
    n_distinct = len(set(rows))

    def clear(graph):
        return GraphUpdate(graph.limit(0), delete=graph)

    result = apply_rules(triples_df, ["inverse", clear, lambda graph: triples_df])
    assert [
        (step.added, step.removed, step.n_triples, step.ok) for step in result.steps
    ] == [
        (0, 0, n_distinct, True),
        (0, n_distinct, 0, True),
        (n_distinct, 0, n_distinct, True),
    ]
    assert_rows_equal(result.graph, set(rows))
    assert store_table(triples_df, output, "triples").figures["n_triples"] == len(rows)
