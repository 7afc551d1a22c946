"""Reference DuckDB SQL for the whole-graph queries."""

from triplemill.queries.common_sql import TRIPLE, parse_date_sql, graph_sql, sql

TRIPLE_DEDUP = graph_sql("data")

GRAPH_COUNT = f"SELECT count(*) AS n_triples FROM ({graph_sql('data')})"

_ALL_ROWS = " UNION ALL ".join(
    f"SELECT {TRIPLE}, source_file FROM {table}_triples"
    for table in ("data", "model", "ontology", "shape")
)

GRAPH_MERGE = f"""
SELECT {TRIPLE}, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
       min(source_file) AS first_file
FROM ({_ALL_ROWS}) GROUP BY {TRIPLE}
"""

GRAPH_REPLACE = f"""
SELECT 'main' AS g, {TRIPLE} FROM data_triples
UNION SELECT 'ontology', {TRIPLE} FROM ontology_triples
"""

GRAPH_UPDATE = sql(f"""
WITH g AS ({graph_sql("data")}), matched AS (
    SELECT s FROM g WHERE p = <:status>
    INTERSECT
    SELECT s FROM g
    WHERE p = <:exhaustionDeadline> AND o_dt = <xsd:date> AND {parse_date_sql("o")} < '2026-03-28'
), updated AS (
    SELECT * FROM g WHERE NOT (p = <:status> AND s IN (FROM matched))
    UNION SELECT s, <:status>, 'expired', 'literal', <xsd:string>, '' FROM matched
)
SELECT *, true AS is_new FROM (FROM updated EXCEPT FROM g)
UNION ALL SELECT *, false FROM (FROM updated INTERSECT FROM g)
""")

GRAPH_UPSERT = sql(f"""
WITH surviving AS (
    SELECT * FROM data_triples
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY s, p) OR p NOT IN (
        SELECT a.s FROM ontology_triples a
        WHERE a.p = <rdf:type> AND a.o = <owl:FunctionalProperty> AND a.o_kind = 'iri'
    )
)
SELECT {TRIPLE}, max(loaded_at) AS last_loaded_at FROM surviving GROUP BY {TRIPLE}
""")

IRI_COMPACT = f"""
WITH g AS ({graph_sql("data", "model")}), iris AS (
    SELECT s AS iri FROM g WHERE NOT starts_with(s, '_:') UNION SELECT p FROM g
    UNION SELECT o FROM g WHERE o_kind = 'iri' UNION SELECT o_dt FROM g WHERE o_dt <> ''
), best AS (
    SELECT iri, prefix_name, substr(iri, length(namespace_iri) + 1) AS local_name
    FROM iris LEFT JOIN iri_prefixes ON starts_with(iri, namespace_iri)
    QUALIFY rank() OVER (PARTITION BY iri ORDER BY length(namespace_iri) DESC, prefix_name) = 1
)
SELECT iri, CASE WHEN regexp_full_match(local_name, '([A-Za-z0-9_][A-Za-z0-9_.-]*)?')
                  AND NOT ends_with(local_name, '.')
                 THEN prefix_name || ':' || local_name ELSE '<' || iri || '>' END AS short_name
FROM best
"""

GRAPH_STATISTICS = f"""
WITH g AS ({graph_sql("data", "ontology", "model")}),
twice AS (SELECT p AS predicate, * FROM g UNION ALL SELECT '*', * FROM g),
sized AS (SELECT *, count(*) OVER (PARTITION BY predicate, s) AS of_subject FROM twice)
SELECT predicate, count(*) AS n_triples, count(DISTINCT s) AS n_subjects,
       count(DISTINCT (o, o_kind, o_dt, o_lang)) AS n_objects,
       count(*) FILTER (o_kind = 'iri') AS n_iri, count(*) FILTER (o_kind = 'bnode') AS n_bnode,
       count(*) FILTER (o_kind = 'literal') AS n_literal, max(of_subject) AS max_per_subject
FROM sized GROUP BY predicate
"""

APPROX_HUB_NODES = """
WITH mentions AS (
    SELECT s AS node FROM data_triples
    UNION ALL SELECT o FROM data_triples WHERE o_kind <> 'literal'
)
SELECT node, count(*) AS approx_mentions, (SELECT count(*) FROM mentions) AS n_total
FROM mentions GROUP BY node HAVING count(*) * 1000 >= (SELECT count(*) FROM mentions)
"""

GRAPH_EXTEND = graph_sql("ontology", "model", "data")
