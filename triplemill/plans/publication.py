"""Publish a named graph from prepared triples or from a landing folder of raw exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.functions.terms import TRIPLE_COLUMNS
from triplemill.operators.cleaning import CleaningRules
from triplemill.operators.graph import merge, statements
from triplemill.operators.patterns import left_join_details
from triplemill.operators.rules import FULL_GRAPH_RULES
from triplemill.plans.exports import audit_landing, clean_product_exports, map_products
from triplemill.plans.quality import validate_graph
from triplemill.plans.reasoning import build_graph
from triplemill.plans.runs import JobResult, new_run, quarantine
from triplemill.scratch import scratch_scope
from triplemill.sources.graph_store import GraphStore
from triplemill.validation.conforming import PUBLISHED, filter_conforming
from triplemill.validation.shapes import Shapes
from triplemill.vocabulary import REGISTER, Vocabulary


@dataclass(frozen=True)
class Publication:
    """Inputs, settings and destination for publishing a graph.

    A failed rule raises ``JobFailed`` and leaves the published graph unchanged. In ``strict`` mode,
    so does an empty file or any validation result; otherwise these are only reported.
    """

    cleaning: CleaningRules
    ontology: DataFrame
    shapes: DataFrame
    store: GraphStore
    graph_name: str = "register"
    strict: bool = True
    vocabulary: Vocabulary = REGISTER


def publish_graph(
    triples: DataFrame, store: GraphStore, name: str, output: str
) -> JobResult:
    """Overwrite a named graph with the deduplicated triples and return the stored graph."""
    with new_run(triples.sparkSession, output, "publish_graph") as run:
        store.replace(name, merge(triples), built_in=run.folder)
        run.notes.update(graph=name, n_triples=store.read(name).count())
    return JobResult(store.read(name), run)


@scratch_scope()
def publish_conforming(
    data: DataFrame,
    ontology: DataFrame,
    shapes: DataFrame,
    store: GraphStore,
    name: str,
    output: str,
    vocabulary: Vocabulary = REGISTER,
) -> JobResult:
    """Overwrite a named graph with the data, excluding nodes that violate the shapes.

    The result contains every triple with its ``outcome``. The ``withheld_triples`` and the rejected
    nodes' ``violations`` are quarantined so that the data can be fixed upstream.
    """
    filter_result = filter_conforming(data, ontology, Shapes(shapes), vocabulary)
    with new_run(data.sparkSession, output, "publish_conforming") as run:
        triples = run.write_table("triples", filter_result.triples)
        is_published = F.col("outcome") == PUBLISHED
        quarantine(run, "withheld_triples", triples.where(~is_published))
        quarantine(run, "violations", filter_result.violations)
        store.replace(name, triples.where(is_published), built_in=run.folder)
        rejection_counts = triples.dropna(subset="round_no").groupBy("round_no").count()
        run.notes.update(
            graph=name,
            n_triples=dict(triples.groupBy("outcome").count().collect()),
            n_rejected_by_round=dict(sorted(rejection_counts.collect())),
        )
    return JobResult(triples, run)


@scratch_scope()
def publish_exports(
    spark: SparkSession, landing: str, publication: Publication, output: str
) -> JobResult:
    """Audit, clean and map the exports, run inference, validate, and overwrite the named graph.

    The store is updated atomically as the final step, so a run can safely be interrupted and
    retried. The result is the published graph, with the number of ``findings`` for each subject.
    """
    vocabulary = publication.vocabulary
    with new_run(spark, output, "publish_exports") as run:

        def record_and_check(
            stage: JobResult, strict: bool = publication.strict
        ) -> DataFrame:
            run.notes[stage.figures["job"]] = stage.figures
            return stage.check() if strict else stage.result

        record_and_check(audit_landing(spark, landing, run.path("audit")))
        products = record_and_check(
            clean_product_exports(
                spark, landing, publication.cleaning, run.path("clean")
            )
        )
        product_graph = record_and_check(
            map_products(spark, products, run.path("products"), vocabulary)
        )
        source_triples = statements(
            product_graph, publication.ontology, publication.shapes
        )
        build_result = build_graph(
            source_triples, FULL_GRAPH_RULES, run.path("graph"), vocabulary
        )
        graph = record_and_check(build_result, strict=True)
        results = record_and_check(
            validate_graph(graph, publication.shapes, run.path("validate"))
        )
        publication.store.replace(publication.graph_name, graph, built_in=run.folder)

    finding_counts = results.groupBy(F.col("focus").alias("s")).agg(
        F.count("*").alias("findings")
    )
    published_graph = left_join_details(
        publication.store.read(publication.graph_name), finding_counts
    )
    return JobResult(published_graph.fillna(0).select(*TRIPLE_COLUMNS, "findings"), run)
