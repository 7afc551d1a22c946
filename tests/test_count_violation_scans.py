"""Tests that open count violations are updated with a single scan of each batch."""

import pytest

from tests.building import expand_iri, parse_triples
from tests.comparing import assert_rows_equal
from triplemill.functions.terms import TRIPLE_SCHEMA
from triplemill.operators.graph import merge
from triplemill.scratch import materialize
from triplemill.sizing import create_small_df
from triplemill.sources.merge_table import MergeTable
from triplemill.streaming import statements
from triplemill.validation.shapes import Shapes


@pytest.fixture
def job(spark, graph, output):
    shapes = Shapes(
        graph(":S sh:targetClass :B; sh:path :p; sh:minCount 1; sh:maxCount 1 .")
    )
    return statements.OpenCountViolations(
        spark, output, graph(":A rdfs:subClassOf :B ."), shapes
    )


def test_each_batch_is_read_once(spark, graph, job, tmp_path, written_plans):
    for batch_id, text in enumerate(
        [":x a :A . :y a :A; :p 1 .", ":x :p 1 . :y :p 1, 2 ."]
    ):
        graph(text).write.parquet(batch_dir := str(tmp_path / f"batch-{batch_id}"))
        job.process(spark.read.parquet(batch_dir), batch_id)
        assert sum(plan.count(batch_dir) for plan in written_plans) == 1
    assert_rows_equal(job.result().select("focus", "n_values"), [(expand_iri(":y"), 2)])


def test_empty_batches_null_subjects_and_duplicates_add_no_violations(spark, job):
    rows = parse_triples(":x a :A; :p 1, 1 . :y a :A; :p 1 .")
    rows += [(None, expand_iri("rdf:type"), expand_iri(":A"), "iri", "", "")]
    rows += [(expand_iri(":y"), expand_iri(":p"), None, None, None, None)]
    for batch_id, batch in enumerate([rows, rows, []]):
        job.process(create_small_df(spark, batch, TRIPLE_SCHEMA), batch_id)
        assert_rows_equal(
            job.result().select("focus", "n_values"), [(expand_iri(":y"), 2)]
        )


def test_retry_completes_batch_interrupted_between_merge_and_validation(
    graph, job, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    for batch_id, text in enumerate([":x a :A . :y a :A .", ":x :p 1 ."]):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(statements, "Validator", raise_interrupted)
            job.process(graph(text), batch_id)
        job.process(graph(text), batch_id)
    assert_rows_equal(job.result().select("focus", "n_values"), [(expand_iri(":y"), 0)])


def test_snapshot_and_batch_remain_readable_after_compaction(spark, graph, output):
    table = MergeTable(spark, output, merge, max_parts=1, lookup_key="s")
    table.merge(graph(":x :p 1 . :y :p 1 ."))
    snapshot = table.snapshot()
    batch_df = table.merge(graph(":x :p 2, 2 ."))
    assert len(table.snapshot()) == 1
    assert_rows_equal(batch_df, parse_triples(":x :p 2 ."))
    assert_rows_equal(
        table.look_up(materialize(batch_df.select("s")), snapshot),
        parse_triples(":x :p 1 ."),
    )
