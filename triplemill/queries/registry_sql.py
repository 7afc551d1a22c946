"""DuckDB SQL equivalent of the code list query. DuckDB cannot read the other queries' XML."""

from triplemill.queries.common_sql import is_iri_safe_sql, sql, trim_sql

CODE_LISTS_TO_TRIPLES = sql(f"""
WITH entries AS (
    SELECT *, <code:> || list_name AS class, <code:> || list_name || '/' || entry_key AS s
    FROM code_entries WHERE {is_iri_safe_sql("list_name")} AND {is_iri_safe_sql("entry_key")}
), parents AS (SELECT s, class, unnest(parent_keys) AS parent FROM entries),
texts AS (SELECT s, unnest(descriptions) AS d FROM entries)
SELECT s, <rdf:type> AS p, class AS o, 'iri' AS o_kind, '' AS o_dt, '' AS o_lang FROM entries
UNION SELECT s, <skos:broader>, class || '/' || parent, 'iri', '', ''
FROM parents WHERE {is_iri_safe_sql("parent")}
UNION SELECT s, <schema:name>, {trim_sql("d.label")}, 'literal',
    if(d.lang <> '', <rdf:langString>, <xsd:string>), lower(coalesce(d.lang, ''))
FROM texts WHERE {trim_sql("d.label")} <> ''
UNION SELECT s, <schema:identifier>, d.short_code, 'literal', <xsd:string>, ''
FROM texts WHERE d.short_code <> ''
""")
