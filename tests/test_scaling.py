"""Tests for query plan properties that only matter on large or skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from tests.building import expand_iri
from triplemill.operators.graph import merge
from triplemill.operators.inference import inverse_rule
from triplemill.operators.patterns import (
    left_join_details,
    exists,
    join,
    optional,
    subjects,
)
from triplemill.queries import lookups, reports, validation
from triplemill.queries.tables import DATA, ONTOLOGY, Tables
from triplemill.scratch import materialize

N_ROWS = 60_000


@pytest.fixture
def hub_graph(spark, settings):
    """Build a graph with a third of its triples on one subject and scale down Spark's size thresholds."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    return spark.range(N_ROWS, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 'n:hub', 'n:s' || id % 1000) AS s",
        "'n:p' AS p",
        "'n:' || sha2(string(id), 256) AS o",
        "'iri' AS o_kind",
        "'' AS o_dt",
        "'' AS o_lang",
    )


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def max_partition_fraction(df):
    """Return the fraction of a DataFrame's rows in its largest partition."""
    partition_sizes = (
        materialize(df.withColumn("task", F.spark_partition_id()))
        .groupBy("task")
        .count()
    )
    max_rows, total_rows = partition_sizes.agg(F.max("count"), F.sum("count")).first()
    assert total_rows == N_ROWS
    return max_rows / total_rows


@pytest.mark.parametrize("combine", [join, optional, left_join_details, exists])
def test_pattern_joins_split_skewed_key_across_tasks(hub_graph, combine):
    solutions = combine(hub_graph.select("s", "o"), subjects(hub_graph, "n:p", "s"))
    assert max_partition_fraction(solutions) < 0.15


def test_optional_handles_right_side_skew_unlike_left_join(hub_graph):
    solutions = subjects(hub_graph, "n:p", "s")
    pattern = hub_graph.select("s", "o")
    assert max_partition_fraction(solutions.join(pattern, "s", "left")) > 0.33
    assert max_partition_fraction(optional(solutions, pattern)) < 0.15


def test_merge_distributes_skewed_subject_evenly(hub_graph):
    assert max_partition_fraction(merge(hub_graph)) < 0.05


def test_axiom_properties_are_pushed_down_as_scan_filters(spark, small_tables, plan_of):
    plan = plan_of(
        inverse_rule(Tables(spark, small_tables).triples(DATA, ONTOLOGY)).insert
    )
    pushed_filters = re.findall("PushedFilters.*", plan)
    assert pushed_filters and all(
        expand_iri(":permissionHolder") in filters for filters in pushed_filters
    )
    assert "Exchange hashpartitioning" not in plan and "source_file" not in plan


@pytest.mark.parametrize(
    ("query", "n_path_searches"),
    [
        (lookups.join_chain, 0),
        (lookups.join_optional, 0),
        (reports.product_hazard_labels, 0),
        (reports.translation_coverage, 0),
        (validation.shape_languages, 1),
    ],
)
def test_all_stages_use_equi_joins_and_only_hierarchy_traversal_uses_python(
    spark, small_tables, plan_of, written_plans, query, n_path_searches
):
    plan = plan_of(query(spark, small_tables)) + "".join(written_plans)
    for operator in ("Cartesian", "NestedLoop", "SinglePartition", "Python"):
        assert operator not in plan
    assert re.findall(r"MapIn\w+ (\w+)", plan) == ["search"] * n_path_searches
