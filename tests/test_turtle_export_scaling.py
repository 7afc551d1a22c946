"""Tests that a sorted export deduplicates triples during the sort."""

import pytest

from tests.comparing import assert_rows_equal, get_executed_plan, collect_rows
from triplemill.plans.turtle import export_turtle, read_export
from triplemill.scratch import materialize
from triplemill.sources import turtle_writer


@pytest.mark.parametrize(("most_repeats", "n_shuffles"), [(10, 1), (4, 2)])
def test_deduplication_adds_shuffle_only_above_duplicate_threshold(
    graph, output, monkeypatch, settings, most_repeats, n_shuffles
):
    def capture_plan_and_write(df, *args):
        plans.append(get_executed_plan(df))
        original_write(df, *args)

    original_write = turtle_writer.write_parts
    plans = []
    monkeypatch.setattr(turtle_writer, "write_parts", capture_plan_and_write)
    monkeypatch.setattr(
        turtle_writer, "MAX_SORTED_REPEATS", most_repeats, raising=False
    )
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    triples = graph(':a a :C ; :p "x"@de, "x"@en, "x" . :b :p "x" .')
    duplicated = materialize(triples.selectExpr("*", "explode(sequence(1, 7))"))
    exported = read_export(export_turtle(duplicated, output).run).in_order()
    assert_rows_equal(
        exported, [(*row, n) for n, row in enumerate(collect_rows(triples), start=1)]
    )
    assert [plan.count("Exchange ") for plan in plans] == [n_shuffles]
