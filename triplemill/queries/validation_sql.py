"""DuckDB SQL equivalents of the validation queries.

The full validation report is omitted because SQL cannot express arbitrarily nested shapes.
"""

from triplemill.queries.common_sql import (
    DECIMAL,
    DOUBLE,
    INTEGER,
    MEMBER_CTE,
    graph_sql,
    link,
    number,
    sql,
)

_WITH_SHAPES = f"""
WITH RECURSIVE g AS MATERIALIZED ({graph_sql("data", "ontology")}), {MEMBER_CTE},
sg AS (SELECT *, replace(p, <sh:>, '') AS component FROM ({graph_sql("shape")})),
cells AS (
    SELECT s AS shape, component, o AS cell, 1 AS position FROM sg
    WHERE component IN ('in', 'languageIn')
    UNION ALL
    SELECT shape, cells.component, o, position + 1 FROM cells JOIN sg ON s = cell AND p = <rdf:rest>
), items AS (
    SELECT shape, cells.component, position, o, o_kind, o_dt, o_lang
    FROM cells JOIN sg ON s = cell AND p = <rdf:first>
), checked AS (
    SELECT DISTINCT node AS focus, own.o AS shape, path.o AS path
    FROM sg target JOIN member ON class = target.o
    JOIN sg own ON own.s = target.s JOIN sg path ON path.s = own.o
    WHERE target.p = <sh:targetClass> AND own.p = <sh:property> AND path.p = <sh:path>
), seen AS MATERIALIZED (
    SELECT checked.*, o AS value, o_kind AS value_kind, o_dt AS value_dt, o_lang AS value_lang
    FROM checked LEFT JOIN g ON s = focus AND p = path
), tested AS (
    SELECT seen.*, component, o AS argument FROM seen JOIN sg ON s = shape
)"""

_VALUE_COLUMNS = "value, value_kind, value_dt, value_lang"


def _filter_by_component(query: str, component: str) -> str:
    return f"SELECT * FROM ({query}) WHERE component = '{component}'"


def _language_in_condition(shape_column: str) -> str:
    return f"""EXISTS (
        FROM items i WHERE i.shape = {shape_column} AND i.component = 'languageIn'
        AND value_lang <> '' AND starts_with(value_lang || '-', lower(i.o) || '-')
    )"""


SHAPE_TABLE = sql(f"""
{_WITH_SHAPES}, arguments AS (
    SELECT shape, component, position, o, o_kind FROM items
    UNION ALL
    SELECT s, component, 0, o, o_kind FROM sg WHERE component IN (
        'minCount', 'maxCount', 'datatype', 'pattern', 'minLength', 'class', 'minExclusive',
        'uniqueLang', 'qualifiedValueShape', 'qualifiedMinCount', 'node'
    )
)
SELECT own.s AS node_shape, shape,
       (SELECT min(d.o) FROM sg d WHERE d.s = shape AND d.p = <sh:path>) AS path,
       a.component, position, a.o AS argument, a.o_kind AS argument_kind,
       (SELECT min(d.o) FROM sg d WHERE d.s = shape AND d.p = <sh:message>) AS message
FROM sg own JOIN arguments a ON shape = own.o WHERE own.p = <sh:property>
""")

SHAPE_TARGETS = sql(f"""
{_WITH_SHAPES}
SELECT d.s AS node_shape, count(DISTINCT t.o) AS n_targets, count(DISTINCT m.node) AS n_focus,
       count(DISTINCT own.node) AS n_direct
FROM sg d LEFT JOIN sg t ON t.s = d.s AND t.p = <sh:targetClass> AND t.o_kind <> 'literal'
LEFT JOIN member m ON m.class = t.o
LEFT JOIN {link("rdf:type", "node", "class")} own ON own.node = m.node AND own.class = m.class
WHERE d.p = <rdf:type> AND d.o = <sh:NodeShape> GROUP BY d.s
""")

SHAPE_VALUES = sql(f"{_WITH_SHAPES} FROM seen")

SHAPE_CARDINALITY = sql(f"""
{_WITH_SHAPES}, counted AS (
    SELECT focus, shape, component, path, argument::BIGINT AS bound, count(value) AS n_values
    FROM tested WHERE component IN ('minCount', 'maxCount') GROUP BY ALL
)
FROM counted WHERE if(component = 'minCount', n_values < bound, n_values > bound)
""")
SHAPE_MIN_COUNT = _filter_by_component(SHAPE_CARDINALITY, "minCount")
SHAPE_MAX_COUNT = _filter_by_component(SHAPE_CARDINALITY, "maxCount")

SHAPE_DATATYPE = sql(f"""
{_WITH_SHAPES}, judged AS (
    SELECT focus, shape, {_VALUE_COLUMNS}, path, CASE
        WHEN value_kind <> 'literal' THEN 'not_literal'
        WHEN value_dt <> argument THEN 'wrong_datatype'
        WHEN NOT CASE argument
            WHEN <xsd:integer> THEN regexp_full_match(value, '{INTEGER}')
            WHEN <xsd:decimal> THEN regexp_full_match(value, '{DECIMAL}')
            WHEN <xsd:double> THEN regexp_full_match(value, '{DOUBLE}')
            WHEN <xsd:boolean> THEN value IN ('true', 'false', '1', '0')
            WHEN <xsd:date> THEN try_cast(left(value, 10) AS DATE) IS NOT NULL
                AND regexp_full_match(value, '[0-9]{{4}}(-[0-9]{{2}}){{2}}(Z|[+-][0-9:]{{5}})?')
            END THEN 'ill_formed' END AS reason
    FROM tested WHERE component = 'datatype' AND value IS NOT NULL
)
FROM judged WHERE reason IS NOT NULL
""")

SHAPE_VALUE_BOUNDS = sql(f"""
{_WITH_SHAPES}
SELECT DISTINCT focus, shape, component, {_VALUE_COLUMNS}, path FROM tested
WHERE value IS NOT NULL AND CASE component
    WHEN 'pattern' THEN value_kind = 'bnode' OR NOT regexp_matches(value, argument)
    WHEN 'minLength' THEN value_kind = 'bnode' OR length(value) < try_cast(argument AS INT)
    WHEN 'minExclusive' THEN value = 'NaN'
        OR NOT coalesce({number("value", "value_dt")} > try_cast(argument AS DOUBLE), false)
    END
""")
SHAPE_PATTERN = _filter_by_component(SHAPE_VALUE_BOUNDS, "pattern")
SHAPE_MIN_LENGTH = _filter_by_component(SHAPE_VALUE_BOUNDS, "minLength")
SHAPE_MIN_EXCLUSIVE = _filter_by_component(SHAPE_VALUE_BOUNDS, "minExclusive")

SHAPE_MEMBERSHIP = sql(f"""
{_WITH_SHAPES}
SELECT focus, shape, component, {_VALUE_COLUMNS}, path FROM tested
WHERE component = 'class' AND value IS NOT NULL AND NOT EXISTS (
    FROM member WHERE node = value AND class = argument AND value_kind <> 'literal'
)
UNION
SELECT focus, shape, component, {_VALUE_COLUMNS}, path FROM tested t
WHERE component = 'in' AND value IS NOT NULL AND NOT EXISTS (
    FROM items i WHERE i.shape = t.shape AND i.component = 'in'
    AND o = value AND o_kind = value_kind AND o_dt = value_dt AND o_lang = value_lang
)
""")
SHAPE_CLASS = _filter_by_component(SHAPE_MEMBERSHIP, "class")
SHAPE_IN = _filter_by_component(SHAPE_MEMBERSHIP, "in")

SHAPE_LANGUAGES = sql(f"""
{_WITH_SHAPES}, qualified AS (
    SELECT t.*, {_language_in_condition("q.o")} AS fits
    FROM tested t JOIN sg q ON q.s = t.shape AND q.p = <sh:qualifiedValueShape>
    WHERE t.component = 'qualifiedMinCount'
)
SELECT focus, shape, component, value_lang AS lang, path, count(*) AS n_values FROM tested
WHERE component = 'uniqueLang' AND argument = 'true' AND value_lang <> ''
GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT focus, shape, component, value_lang, path, count(*) FROM tested t
WHERE component = 'languageIn' AND value IS NOT NULL AND NOT {_language_in_condition("t.shape")}
GROUP BY ALL
UNION ALL
SELECT focus, shape, component, '', path, count(*) FILTER (fits) FROM qualified
GROUP BY focus, shape, component, path, argument HAVING count(*) FILTER (fits) < argument::INT
""")
SHAPE_UNIQUE_LANG = _filter_by_component(SHAPE_LANGUAGES, "uniqueLang")
SHAPE_LANGUAGE_IN = _filter_by_component(SHAPE_LANGUAGES, "languageIn")
SHAPE_QUALIFIED_MIN = _filter_by_component(SHAPE_LANGUAGES, "qualifiedMinCount")

DOMAIN_RANGE_AUDIT = sql(f"""
WITH RECURSIVE g AS MATERIALIZED ({graph_sql("data", "ontology")}), {MEMBER_CTE}, axioms AS (
    SELECT s AS property, replace(p, <rdfs:>, '') AS side, o AS expected
    FROM g WHERE p IN (<rdfs:domain>, <rdfs:range>) AND o_kind = 'iri'
), judged AS (
    SELECT axioms.*, s, CASE
        WHEN side = 'domain' THEN node IS NULL
        WHEN starts_with(expected, <xsd:>) THEN o_dt <> expected
        ELSE o_kind = 'literal' OR node IS NULL END AS fails
    FROM axioms LEFT JOIN g ON p = property
    LEFT JOIN member ON node = if(side = 'domain', s, o) AND class = expected
)
SELECT property, side, expected, count(s) AS n_triples, count(s) FILTER (fails) AS n_failing,
       min(s) FILTER (fails) AS example
FROM judged GROUP BY property, side, expected
""")

_WITH_ALL = (
    f"WITH RECURSIVE g AS MATERIALIZED ({graph_sql('data', 'ontology', 'model')})"
)

DISJOINT_CLASS_CONFLICTS = sql(f"""
{_WITH_ALL}, {MEMBER_CTE}, pairs AS (
    SELECT DISTINCT least(s, o) AS class_a, greatest(s, o) AS class_b FROM g
    WHERE p = <owl:disjointWith> AND o_kind = 'iri' AND NOT starts_with(s, '_:') AND s <> o
), stated AS {link("rdf:type", "node", "class")}
SELECT a.node, class_a, class_b, 2 = (
    SELECT count(*) FROM stated WHERE stated.node = a.node AND stated.class IN (class_a, class_b)
) AS both_stated
FROM pairs JOIN member a ON a.class = class_a JOIN member b ON b.class = class_b AND b.node = a.node
""")

DANGLING_REFERENCES = sql(f"""
{_WITH_ALL}
SELECT o AS target, p AS predicate, count(DISTINCT s) AS n_referrers, min(s) AS first_referrer
FROM g WHERE (o_kind = 'bnode' OR (o_kind = 'iri' AND starts_with(o, <:>)))
  AND o NOT IN (SELECT s FROM g)
GROUP BY o, p
""")

UNDECLARED_TERMS = sql(f"""
WITH g AS ({graph_sql("data")}), used AS (
    SELECT p AS term, 'property' AS role FROM g
    UNION ALL SELECT o, 'class' FROM g WHERE p = <rdf:type> AND o_kind = 'iri'
)
SELECT term, role, count(*) AS n_triples FROM used
WHERE starts_with(term, <:>)
  AND term NOT IN (SELECT s FROM ({graph_sql("ontology", "model")}) WHERE p = <rdf:type>)
GROUP BY term, role
""")
