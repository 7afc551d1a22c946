"""Queries that merge, store, update and profile whole graphs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplemill.functions.iris import compact
from triplemill.operators import statistics
from triplemill.operators.graph import apply_update, merge, merge_with_provenance
from triplemill.plans.reasoning import LoadedGraph
from triplemill.plans.runs import store_table
from triplemill.queries.tables import (
    DATA,
    MODEL,
    ONTOLOGY,
    SHAPES,
    Tables,
    resolve_output_dir,
)
from triplemill.register.products import expire_products
from triplemill.sources.graph_store import GraphStore

CORRECTION_FILES = "data/corrections-"


def triple_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the loaded triples."""
    return merge(Tables(spark, data_dir)[DATA])


def graph_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct loaded triples."""
    return triple_dedup(spark, data_dir).agg(F.count("*").alias("n_triples"))


def graph_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all four triple tables into one graph and store it with per-triple provenance."""
    tables = Tables(spark, data_dir)
    merged_df = merge_with_provenance(
        *(tables[name] for name in (DATA, MODEL, ONTOLOGY, SHAPES))
    )
    return store_table(merged_df, resolve_output_dir(spark, output), "triples").result


def graph_replace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store three named graphs, overwrite one with the data, clear another and read all back."""
    tables = Tables(spark, data_dir)
    store = GraphStore(spark, resolve_output_dir(spark, output))
    for graph_name, table_name in (
        ("main", MODEL),
        ("ontology", ONTOLOGY),
        ("draft", SHAPES),
    ):
        store.replace(graph_name, merge(tables[table_name]))
    store.replace("main", merge(tables[DATA]))
    store.clear("draft")
    return store.read_all()


def graph_extend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the ontology, extend it with the model and data, and read the combined graph."""
    tables = Tables(spark, data_dir)
    store = GraphStore(spark, resolve_output_dir(spark, output))
    store.replace("register", merge(tables[ONTOLOGY]), growing=True)
    for table_name in (MODEL, DATA):
        store.extend("register", merge(tables[table_name]))
    return store.read("register")


def graph_update(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of_date: date = date(2026, 3, 28),
) -> DataFrame:
    """Mark products past their deadline as expired, then store and return the full graph."""
    triples_df = Tables(spark, data_dir).triples(DATA)
    update_result = apply_update(
        triples_df, expire_products(triples_df, as_of_date), has_repeats=True
    )
    unchanged_df = update_result.kept.withColumn("is_new", F.lit(False))
    graph_df = unchanged_df.unionByName(
        update_result.added.withColumn("is_new", F.lit(True))
    )
    counts = {"added": update_result.n_added, "removed": update_result.n_removed}
    return store_table(
        graph_df, resolve_output_dir(spark, output), "triples", **counts
    ).result


def graph_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the corrections, then the rest as late-arriving data, and read the stored graph."""
    tables = Tables(spark, data_dir)
    graph = LoadedGraph(tables[ONTOLOGY], resolve_output_dir(spark, output))
    is_correction = F.col("source_file").startswith(CORRECTION_FILES)
    graph.upsert(tables[DATA].where(is_correction))
    graph.upsert(tables[DATA].where(~is_correction))
    return graph.read()


def iri_compact(
    spark: SparkSession, data_dir: str, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Return each data and model IRI with its compact form. ``overrides`` rebinds prefixes."""
    tables = Tables(spark, data_dir)
    iris_df = statistics.distinct_iris(tables.triples(DATA, MODEL))
    return iris_df.withColumn("short_name", compact("iri", tables.prefixes, overrides))


def graph_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-predicate and overall counts for publication metadata."""
    return statistics.predicate_statistics(
        Tables(spark, data_dir).triples(DATA, ONTOLOGY, MODEL)
    )


def approx_graph_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct counts per predicate by merging sketches stored per UTC load day."""
    load_day = F.expr(
        "date_from_unix_date(int(floor(unix_seconds(loaded_at) / 86400)))"
    )
    triples_df = Tables(spark, data_dir)[DATA].withColumn("load_day", load_day)
    sketches_df = statistics.sketch_predicates(triples_df, "load_day")
    stored_sketches_df = store_table(
        sketches_df, resolve_output_dir(spark, output), "sketches"
    ).result
    return statistics.combine_sketches(stored_sketches_df)


def approx_hub_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hub nodes (heavy hitters) that account for at least 0.1% of all node occurrences."""
    hubs_df = statistics.find_hub_nodes(Tables(spark, data_dir)[DATA])
    return hubs_df.withColumnRenamed("n_mentions", "approx_mentions")
