"""Tests that rules scan few stored rows beyond those matching their predicate filters."""

from pyspark.sql import functions as F

from tests.building import expand_iri, parse_triples
from tests.comparing import assert_rows_equal
from tests.measuring import count_scanned_rows
from triplemill.functions.terms import TRIPLE_COLUMNS, TRIPLE_SCHEMA
from triplemill.operators.rules import FULL_GRAPH_RULES, apply_rules
from triplemill.sizing import create_small_df


def test_rule_scan_skips_parquet_pages_of_other_predicates(spark, settings):
    settings({"spark.sql.shuffle.partitions": "1"})
    column_exprs = (
        "string(id)",
        "format_string('p%02d', id % 100)",
        "'o'",
        "'iri'",
        "''",
        "''",
    )
    triples = spark.range(60_000).selectExpr(*column_exprs).toDF(*TRIPLE_COLUMNS)
    boundary_predicates = [f"p{n:02d}" for n in (*range(6), *range(94, 100))]
    scanned_row_counts = []

    def measure_scans(graph):
        for predicates in (["p50"], boundary_predicates):
            scanned_row_counts.append(
                count_scanned_rows(graph.where(F.col("p").isin(predicates)))
            )
        return graph.limit(0)

    assert apply_rules(triples, [measure_scans]).ok
    assert 600 <= scanned_row_counts[0] <= 4_000
    assert 7_200 <= scanned_row_counts[1] <= 12_000


def test_apply_rules_leaves_spark_conf_unchanged(spark, graph):
    triples = graph(":a :p :b .")
    original_conf = spark.conf.getAll
    apply_rules(triples, ["inverse", "absent"])
    assert spark.conf.getAll == original_conf


def test_apply_rules_handles_null_and_duplicate_rows(spark):
    asserted = parse_triples(
        ":p owl:inverseOf :q . :A rdfs:subClassOf :B . :x a :A; :p :y ."
    )
    asserted += [
        (None,) * 6,
        (None, expand_iri("rdf:type"), expand_iri(":A"), "iri", "", ""),
    ]
    inferred = parse_triples(":x a :B . :y :q :x .")
    inferred += [(None, expand_iri("rdf:type"), expand_iri(":B"), "iri", "", "")]
    result = apply_rules(
        create_small_df(spark, 2 * asserted, TRIPLE_SCHEMA), FULL_GRAPH_RULES
    )
    assert_rows_equal(result.graph, asserted + inferred)
    assert result.n_triples == len(asserted + inferred)
