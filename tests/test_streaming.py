"""Tests for streaming jobs with late, split and duplicate input, and for crash recovery."""

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import expand_iri, product_rows, parse_triples
from tests.comparing import assert_rows_equal
from triplemill.sources.graph_store import GraphStore
from triplemill.streaming.exports import ArrivalMonitor, LatestRecords, PublishedExport
from triplemill.streaming.jobs import read_export_stream, read_triple_stream
from triplemill.streaming.statements import (
    DistinctFeed,
    OpenCountViolations,
    ReasonedGraph,
)
from triplemill.validation.shapes import Shapes


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to the source directory and runs a job on the new data.

    With ``crash``, the job first fails after writing the batch but before Spark commits it to the
    checkpoint, so the batch is processed twice.
    """
    source_dir = str(tmp_path / "arrivals")

    def append_and_run(job, df, crash=False):
        df.write.mode("append").parquet(source_dir)
        read_stream = (
            read_export_stream if "row_id" in df.columns else read_triple_stream
        )
        if crash:
            original_process = job.process

            def process_then_fail(batch_df, batch_id):
                original_process(batch_df, batch_id)
                raise InterruptedError

            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException
            ):
                patch.setattr(job, "process", process_then_fail)
                job.catch_up(read_stream(spark, source_dir))
        job.catch_up(read_stream(spark, source_dir))
        return job.result()

    return append_and_run


def test_published_graph_reflects_latest_export(spark, tmp_path, output, deliver):
    job = PublishedExport(spark, output, GraphStore(spark, str(tmp_path / "store")))

    def run_batch(*entries, crash=False):
        rows = [
            {"day": day, "product_id": key, "product_name": key} for day, key in entries
        ]
        return deliver(job, product_rows(spark, rows), crash).selectExpr(
            "day(export_date)", "o"
        )

    assert_rows_equal(run_batch((2, "gone"), (3, "a")), [(3, "a")])
    assert_rows_equal(
        run_batch((3, "b"), (3, "a"), (3, None), crash=True), [(3, "a"), (3, "b")]
    )
    assert_rows_equal(run_batch((5, None)), [])
    assert_rows_equal(run_batch((4, "late")), [])
    assert_rows_equal(run_batch((5, "c")), [(5, "c")])
    assert_rows_equal(job.rejected.read().selectExpr("day(export_date)"), [(3,), (5,)])


def test_keeps_entire_latest_row_regardless_of_arrival_order(spark, output, deliver):
    job = LatestRecords(spark, output)
    initial_rows = [
        {"row_id": 1, "day": 5, "record_id": "007", "product_name": "tie"},
        {"row_id": 2, "day": 5, "record_id": "007"},
        {"row_id": 3, "day": 5},
    ]
    late_rows = [
        {"row_id": 9, "day": 2, "record_id": "007", "product_name": "old"},
        {"row_id": 8, "day": 2, "record_id": "7", "product_name": "other"},
    ]
    deliver(job, product_rows(spark, initial_rows), crash=True)
    records = deliver(job, product_rows(spark, late_rows))
    assert_rows_equal(
        records.selectExpr(
            "record_id", "row_id", "day(first_export_date)", "product_name"
        ),
        [("007", 2, 2, None), ("7", 8, 2, "other")],
    )
    assert_rows_equal(job.rejected.read().select("row_id"), [(3,)])


def test_hourly_counts_use_utc_and_are_idempotent_on_replay(
    spark, output, deliver, settings
):
    settings({"spark.sql.session.timeZone": "Asia/Kolkata"})
    job = ArrivalMonitor(spark, output)
    base_row = {"product_id": "", "product_name": " "}
    before_midnight = datetime(2026, 3, 2, 23, 59, 59)
    midnight = datetime(2026, 3, 3)
    rows = [
        base_row | {"landed_at": ts.replace(tzinfo=UTC)}
        for ts in (before_midnight, midnight)
    ]
    deliver(job, product_rows(spark, rows), crash=True)
    incomplete_row = {"landed_at": datetime(2026, 3, 2, 23, tzinfo=UTC)}
    counts = deliver(job, product_rows(spark, [incomplete_row]))
    assert_rows_equal(
        counts,
        [
            (datetime(2026, 3, 2, 23), date(2026, 3, 2), 2, 1, 0, before_midnight),
            (midnight, date(2026, 3, 2), 1, 0, 1, midnight),
        ],
    )


def test_feed_deduplicates_triples_and_is_append_only(spark, graph, output, deliver):
    initial_files = deliver(
        DistinctFeed(spark, output), graph(":a :p 1, 1, 2 .")
    ).inputFiles()
    feed = deliver(DistinctFeed(spark, output), graph(":a :p 2, 2.0 ."))
    assert_rows_equal(feed, parse_triples(":a :p 1, 2, 2.0 ."))
    assert set(initial_files) < set(feed.inputFiles())


def test_inferred_triple_is_marked_asserted_once_ingested(
    spark, graph, output, deliver
):
    ontology = graph(
        ":p owl:inverseOf :q . :q owl:inverseOf :r . :A rdfs:subClassOf :B, :C ."
    )
    job = ReasonedGraph(spark, output, ontology)
    deliver(job, graph(":x a :A; :p :y . :C rdfs:subClassOf :Ignored ."), crash=True)
    result = deliver(job, graph(":x a :B ."))
    asserted = parse_triples(":x a :A, :B; :p :y . :C rdfs:subClassOf :Ignored .")
    inferred = parse_triples(":x a :C . :y :q :x .")
    assert_rows_equal(
        result, [(*triple, triple in asserted) for triple in asserted + inferred]
    )


def test_cardinality_violations_are_reported_and_resolved_incrementally(
    spark, graph, output, deliver
):
    shapes = Shapes(
        graph(":S sh:targetClass :B; sh:path :p; sh:minCount 1; sh:maxCount 1 .")
    )
    job = OpenCountViolations(spark, output, graph(":A rdfs:subClassOf :B ."), shapes)
    columns = ("focus", "component", "n_values")

    first_batch = graph(
        ":cured a :A . :open a :B . :typed_late :p 1, 2 . :again a :A; :p 1 ."
    )
    first_result = deliver(job, first_batch)
    assert_rows_equal(
        first_result.select(*columns),
        [(expand_iri(s), "minCount", 0) for s in (":cured", ":open")],
    )
    second_result = deliver(
        job, graph(":cured :p 1 . :typed_late a :A . :again :p 1 ."), crash=True
    )
    assert_rows_equal(
        second_result.select(*columns),
        [
            (expand_iri(":open"), "minCount", 0),
            (expand_iri(":typed_late"), "maxCount", 2),
        ],
    )
