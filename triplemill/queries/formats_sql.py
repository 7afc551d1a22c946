"""Reference DuckDB SQL for the N-Triples and Turtle export queries."""

from triplemill.queries.common_sql import graph_sql, sql

_ESCAPED = r"""
replace(replace(replace(replace(o, '\', '\\'), '"', '\"'), chr(10), '\n'), chr(13), '\r')
"""

NTRIPLES_EXPORT = sql(f"""
SELECT if(starts_with(s, '_:'), s, '<' || s || '>') || ' <' || p || '> ' || CASE
    WHEN o_kind = 'iri' THEN '<' || o || '>'
    WHEN o_kind = 'bnode' THEN o
    WHEN o_lang <> '' THEN '"' || {_ESCAPED} || '"@' || o_lang
    WHEN o_dt = <xsd:string> THEN '"' || {_ESCAPED} || '"'
    ELSE '"' || {_ESCAPED} || '"^^<' || o_dt || '>' END || ' .' AS line
FROM ({graph_sql("data")})
""")

NTRIPLES_IO = graph_sql("model")

NTRIPLES_BZIP2_IO = graph_sql("data")

TURTLE_EXPORT = graph_sql("model")

TURTLE_EXPORT_SORTED = sql(f"""
SELECT *, row_number() OVER (ORDER BY s, p <> <rdf:type>, p, o, o_kind, o_dt, o_lang) AS position
FROM ({graph_sql("data")})
""")
