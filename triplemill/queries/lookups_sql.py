"""Reference DuckDB SQL for the graph pattern queries."""

from triplemill.queries.common_sql import (
    ACTIVE_PRODUCTS_SQL,
    COMPOSITION_CTE,
    graph_sql,
    is_iri_safe_sql,
    link,
    node_term_sql,
    sql,
    trim_sql,
)

_WITH_DATA = f"WITH g AS ({graph_sql('data')})"

TRIPLE_MATCH = sql(f"""
{_WITH_DATA}
SELECT 'subject' AS pattern, * FROM g WHERE s = <company:0>
UNION ALL SELECT 'object', * FROM g WHERE o = <substance:0> AND o_kind = 'iri'
UNION ALL SELECT 'typed', * FROM g WHERE p = <rdf:type> AND o = <:WeedControl> AND o_kind = 'iri'
UNION ALL SELECT 'literal', * FROM g WHERE p = <:status> AND o = 'active' AND o_dt = <xsd:string>
UNION ALL SELECT 'language', * FROM g WHERE p = <schema:name> AND o_lang IN ('fr', 'it')
UNION ALL SELECT 'regex', * FROM g
    WHERE p = <:foreignAdmissionNumber> AND o_kind = 'literal' AND regexp_matches(o, '[0-9]{{5}}/1')
UNION ALL SELECT 'namespace', * FROM g WHERE starts_with(s, <product:>) AND o_kind = 'bnode'
""")

JOIN_STAR = sql(f"""
{_WITH_DATA}
SELECT s AS product, n.o AS name, a.o AS admission_number, h.o AS holder, t.o AS status
FROM g n JOIN g a USING (s) JOIN g h USING (s) JOIN g t USING (s)
WHERE n.p = <schema:name> AND n.o_lang = 'de'
  AND a.p = <:federalAdmissionNumber> AND a.o_kind = 'literal'
  AND h.p = <:permissionHolder> AND h.o_kind = 'iri'
  AND t.p = <:status> AND t.o_kind = 'literal'
""")

JOIN_CHAIN = sql(
    f"{_WITH_DATA}, {COMPOSITION_CTE} SELECT * EXCLUDE (o_lang) FROM composition"
)

JOIN_OPTIONAL = sql(f"""
{_WITH_DATA}, deadlines AS (
    SELECT s, o FROM g WHERE p = <:exhaustionDeadline>
    UNION ALL
    SELECT s, o FROM g
    WHERE p = <:soldOutDeadline> AND s NOT IN (SELECT s FROM g WHERE p = <:exhaustionDeadline>)
)
SELECT t.s AS product, t.o AS status, d.o AS deadline, x.o AS description
FROM g t LEFT JOIN deadlines d ON d.s = t.s
LEFT JOIN g x ON x.s = t.s AND x.p = <schema:description>
WHERE t.p = <:status> AND coalesce(d.o, x.o) IS NOT NULL
""")

JOIN_NOT_EXISTS = sql(f"""
{_WITH_DATA}, named AS (
    SELECT product, i FROM {link(":indication", "product", "i")}
    UNION SELECT product, i FROM {link(":product", "i", "product")}
), usable AS (
    SELECT s AS i FROM g WHERE p = <:cultivation> INTERSECT SELECT s FROM g WHERE p = <:pest>
)
SELECT s AS product, (SELECT count(*) FROM named WHERE named.product = active.s) AS n_indications
FROM {ACTIVE_PRODUCTS_SQL} active
WHERE s IN (SELECT s FROM g WHERE p = <:ingredient>)
  AND s NOT IN (SELECT named.product FROM named JOIN usable USING (i))
""")

JOIN_EXISTS = sql(f"""
{_WITH_DATA}
SELECT product, holder FROM {link(":permissionHolder", "product", "holder")}
INTERSECT SELECT product, holder FROM {link(":holdsPermission", "holder", "product")}
""")

JOIN_PREDICATE = sql(f"""
WITH g AS ({graph_sql("data", "ontology")})
SELECT DISTINCT t.s, a.o AS inverse, t.o, t.o_kind, t.o_dt, t.o_lang
FROM g t JOIN g a ON a.s = t.p WHERE a.p = <owl:inverseOf> AND a.o_kind = 'iri'
""")

FILTER_LANG = sql(f"""
{_WITH_DATA} SELECT * FROM g WHERE p = <schema:name> AND o_kind = 'literal' AND o_lang IN ('en', '')
""")

FILTER_REGEX = f"""
{_WITH_DATA} SELECT * FROM g WHERE o_kind = 'literal' AND regexp_matches(o, '[0-9]{{5}}/1')
"""

FILTER_BOUND = sql(f"""
{_WITH_DATA}
SELECT product, e.o AS exhaustion, d.o AS sold_out
FROM (SELECT DISTINCT s AS product FROM g WHERE p = <:status>)
LEFT JOIN g e ON e.s = product AND e.p = <:exhaustionDeadline>
LEFT JOIN g d ON d.s = product AND d.p = <:soldOutDeadline>
WHERE coalesce(e.o, d.o) IS NOT NULL
""")

FILTER_TERM_KIND = f"{_WITH_DATA} SELECT * FROM g WHERE o_kind = 'bnode'"

FILTER_NAMESPACE = sql(
    f"{_WITH_DATA} SELECT * FROM g WHERE starts_with(s, <substance:>)"
)

_ADMISSIONS = f"""admissions AS (
    SELECT *, CASE WHEN {is_iri_safe_sql("o")} THEN <:admission/> || o END AS admission
    FROM g WHERE p = <:federalAdmissionNumber> AND o_kind = 'literal'
)"""

BIND_PROJECT = sql(f"""
{_WITH_DATA}, {_ADMISSIONS} SELECT s AS product, o AS admission_number, admission FROM admissions
""")

CONSTRUCT = sql(f"""
{_WITH_DATA}, {_ADMISSIONS}, a AS (FROM admissions WHERE admission IS NOT NULL)
SELECT admission AS s, <schema:identifier> AS p, o, o_kind, o_dt, o_lang FROM a
UNION SELECT admission, <rdf:type>, <:Admission>, 'iri', '', '' FROM a
UNION SELECT admission, <:product>, {node_term_sql("a.s")} FROM a
UNION SELECT admission, h.p, h.o, 'iri', '', ''
FROM a JOIN g h USING (s) WHERE h.p = <:permissionHolder> AND h.o_kind = 'iri'
""")

DISTINCT_SUBJECTS = sql("""
SELECT DISTINCT s FROM data_triples WHERE p = <rdf:type> AND o = <:Indication> AND o_kind = 'iri'
""")

ORDER_BY = sql(f"""
{_WITH_DATA} SELECT o AS code, s AS product FROM g WHERE p = <:ghs> AND o_kind = 'iri' ORDER BY ALL
""")

TERM_ACCESS = sql(f"""
{_WITH_DATA}
SELECT s, o AS text, o_lang AS lang FROM g WHERE p = <schema:name> AND o_kind = 'literal'
""")

TERM_TEXT = f"{_WITH_DATA} SELECT s, p, if(o_kind = 'literal', {trim_sql('o')}, o) AS text FROM g"
