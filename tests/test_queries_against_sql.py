"""Check every built-in query that has a SQL equivalent against DuckDB's result."""

import importlib

import pytest

from tests.comparing import assert_matches_sql
from triplemill.operators import paths
from triplemill.queries import all_queries

TRAVERSAL_QUERIES = (
    "path_plus",
    "list_unroll",
    "infer_subclass",
    "describe_products",
    "crop_coverage",
)


def _queries_with_sql():
    for name, query in all_queries().items():
        sql_module = importlib.import_module(f"{query.__module__}_sql")
        if hasattr(sql_module, name.upper()):
            yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(("query", "statement"), list(_queries_with_sql()))
def test_query_matches_sql(spark, small_tables, query, statement):
    assert_matches_sql(query(spark, small_tables), statement, small_tables)


@pytest.mark.parametrize(
    ("query", "statement"),
    [case for case in _queries_with_sql() if case.id in TRAVERSAL_QUERIES],
)
def test_query_matches_sql_when_edges_exceed_broadcast_threshold(
    spark, small_tables, monkeypatch, query, statement
):
    monkeypatch.setattr(paths, "MAX_BROADCAST_EDGES", 0)
    assert_matches_sql(query(spark, small_tables), statement, small_tables)
