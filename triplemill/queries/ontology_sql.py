"""DuckDB SQL equivalents of the class model queries."""

from triplemill.queries.common_sql import (
    graph_sql,
    concat_distinct_sql,
    link,
    sql,
    trim_sql,
)

_WITH_MODEL = f"WITH RECURSIVE g AS ({graph_sql('model')})"
_DISPLAY_TEXT = f"if(o_kind = 'literal', {trim_sql('o')}, o)"

_MIN_OBJECTS = f"""smallest AS MATERIALIZED (
    SELECT s, p, o, o_kind, {_DISPLAY_TEXT} AS shown FROM g
    QUALIFY row_number() OVER (PARTITION BY s, p ORDER BY o, o_kind, o_dt, o_lang) = 1
)"""

_MEMBERS = """walk AS (
    SELECT DISTINCT o AS head, o AS cell, [o] AS seen FROM g
    WHERE p IN (<owl:unionOf>, <owl:oneOf>, <owl:intersectionOf>) AND o_kind <> 'literal'
    UNION ALL
    SELECT head, r.o, list_append(seen, r.o)
    FROM walk JOIN smallest f ON f.s = cell JOIN smallest r ON r.s = cell
    WHERE f.p = <rdf:first> AND r.p = <rdf:rest> AND cell <> <rdf:nil>
      AND r.o_kind <> 'literal' AND NOT list_contains(seen, r.o)
), members AS (
    SELECT head, len(seen)::INT AS position, o AS item, o_kind AS item_kind, shown
    FROM walk JOIN smallest ON s = cell WHERE p = <rdf:first> AND cell <> <rdf:nil>
)"""

_DESCRIPTIONS = """restrictions AS (
    SELECT s, string_agg(name || ' ' || shown, '; ' ORDER BY place) AS details
    FROM smallest JOIN (
        VALUES (1, 'onProperty'), (2, 'cardinality'), (3, 'minCardinality'), (4, 'maxCardinality'),
               (5, 'allValuesFrom'), (6, 'someValuesFrom')
    ) parts(place, name) ON p = <owl:> || name
    GROUP BY s
), lists AS (
    SELECT head, string_agg(shown, ', ' ORDER BY position) AS items FROM members GROUP BY head
), calls AS (
    SELECT s, arg_min(name || '(' || coalesce(items, '') || ')', place) AS expression
    FROM smallest
    JOIN (VALUES (1, 'unionOf'), (2, 'oneOf'), (3, 'intersectionOf')) kinds(place, name)
      ON p = <owl:> || name
    LEFT JOIN lists ON head = o AND o_kind <> 'literal'
    GROUP BY s
), descriptions AS (
    SELECT node, CASE
        WHEN node IN (SELECT s FROM g WHERE p = <rdf:type> AND o = <owl:Restriction> AND o_dt = '')
            THEN 'Restriction' || coalesce('(' || details || ')', '')
        ELSE coalesce(expression, 'AnonymousClassExpression') END AS description
    FROM (
        SELECT DISTINCT o AS node FROM g WHERE o_kind = 'bnode'
        AND p IN (<rdfs:subClassOf>, <owl:equivalentClass>, <owl:disjointWith>)
    ) LEFT JOIN restrictions r ON r.s = node LEFT JOIN calls c ON c.s = node
)"""

_WITH_DESCRIBED = f"""
{_WITH_MODEL}, {_MIN_OBJECTS}, {_MEMBERS}, {_DESCRIPTIONS}, described AS (
    SELECT g.*, {_DISPLAY_TEXT} AS shown, description FROM g LEFT JOIN descriptions ON node = o
)"""


def _text_columns(predicate: str) -> str:
    is_text = f"p = <{predicate}> AND o_kind = 'literal' AND shown <> ''"
    conditions = {
        lang: f"{is_text} AND o_lang = '{lang}'"
        for lang in ("de", "en", "fr", "it", "")
    }
    column_prefix = predicate.partition(":")[2]
    return ", ".join(
        f"{concat_distinct_sql('shown', condition)} AS {column_prefix}_{lang or 'nolang'}"
        for lang, condition in conditions.items()
    )


def _relation_columns(predicate: str) -> str:
    column_prefix = predicate.partition(":")[2]
    named_expr = concat_distinct_sql(
        "shown", f"p = <{predicate}> AND o_kind <> 'bnode'"
    )
    anonymous_expr = concat_distinct_sql(
        "description", f"p = <{predicate}> AND o_kind = 'bnode'"
    )
    return f"{named_expr} AS {column_prefix}_named, {anonymous_expr} AS {column_prefix}_anonymous"


LIST_UNROLL = sql(
    f"{_WITH_MODEL}, {_MIN_OBJECTS}, {_MEMBERS} SELECT * EXCLUDE (shown) FROM members"
)

DESCRIBE_ANONYMOUS = sql(f"{_WITH_DESCRIBED} FROM descriptions")

NAMED_ANON_SPLIT = sql(f"""
{_WITH_DESCRIBED}
SELECT s, {_relation_columns("rdfs:subClassOf")}
FROM described WHERE p = <rdfs:subClassOf> GROUP BY s
""")

CLASS_CATALOG = sql(f"""
{_WITH_DESCRIBED}
SELECT s AS class_iri, {_text_columns("rdfs:label")}, {_text_columns("rdfs:comment")},
       {_text_columns("skos:scopeNote")},
       {concat_distinct_sql("shown", "p = <rdfs:seeAlso>")} AS seeAlso,
       {concat_distinct_sql("shown", "p = <rdfs:isDefinedBy>")} AS isDefinedBy,
       {_relation_columns("rdfs:subClassOf")}, {_relation_columns("owl:disjointWith")},
       {_relation_columns("owl:equivalentClass")},
       {_text_columns("skos:altLabel")}, {_text_columns("skos:definition")}
FROM described WHERE starts_with(s, <:>)
GROUP BY s HAVING bool_or(p = <rdf:type> AND o = <owl:Class> AND o_kind = 'iri')
""")

CONCAT_DISTINCT = sql(f"""
{_WITH_MODEL} SELECT s, {concat_distinct_sql(_DISPLAY_TEXT)} AS seeAlso FROM g WHERE p = <rdfs:seeAlso> GROUP BY s
""")

FIRST_OBJECT = sql("""
SELECT s, min(o) FILTER (p = <rdfs:label>) AS label, min(o) FILTER (p <> <rdfs:label>) AS parent
FROM model_triples WHERE p IN (<rdfs:label>, <rdfs:subClassOf>) GROUP BY s
""")

# Breadth-first search from every node. Each level tracks the nodes already visited.
_PATHS = """levels AS (
    SELECT child AS node, list(parent) AS frontier, list(parent) AS seen, 1 AS hops
    FROM edges GROUP BY child
    UNION ALL
    SELECT node, list(DISTINCT parent), any_value(seen) || list(DISTINCT parent), hops + 1
    FROM (SELECT node, unnest(frontier) AS child, seen, hops FROM levels) JOIN edges USING (child)
    WHERE NOT list_contains(seen, parent) GROUP BY node, hops
), paths AS (SELECT node, unnest(frontier) AS ancestor, hops FROM levels)"""

_WITH_CLASSES = f"WITH RECURSIVE g AS ({graph_sql('model', 'ontology')})"

PATH_PLUS = sql(f"""
{_WITH_CLASSES}, edges AS MATERIALIZED {link("rdfs:subClassOf", "child", "parent")}, {_PATHS}
FROM paths
""")

HIERARCHY_AUDIT = sql(f"""
{_WITH_CLASSES}, edges AS MATERIALIZED (
    SELECT s AS child, o AS parent FROM g
    WHERE p = <rdfs:subClassOf> AND o_kind = 'iri' AND NOT starts_with(s, '_:')
), {_PATHS}, classes AS (
    SELECT child AS c FROM edges UNION SELECT parent FROM edges
    UNION SELECT s FROM g
    WHERE p = <rdf:type> AND o = <owl:Class> AND o_kind = 'iri' AND NOT starts_with(s, '_:')
), roots AS (SELECT c FROM classes EXCEPT SELECT child FROM edges WHERE child <> parent)
SELECT c AS class_iri,
       (SELECT count(*) FROM edges WHERE child = c AND parent <> c) AS n_parents,
       (SELECT count(*) FROM paths WHERE node = c AND ancestor <> c) AS n_ancestors,
       (SELECT count(*) FROM paths WHERE ancestor = c AND node <> c) AS n_descendants,
       if(c IN (FROM roots), 0, (
           SELECT min(hops) FROM paths WHERE node = classes.c AND ancestor IN (FROM roots)
       )) AS depth,
       c IN (SELECT node FROM paths WHERE node = ancestor) AS on_cycle
FROM classes
""")

EXTRACT_MODEL_MODULE = sql(f"""
{_WITH_MODEL}, classes AS (
    SELECT o AS node FROM data_triples WHERE p = <rdf:type> AND o_kind <> 'literal'
    UNION
    SELECT o FROM classes JOIN ({graph_sql("model", "ontology")}) ON s = node
    WHERE p = <rdfs:subClassOf> AND o_kind <> 'literal'
), described AS (
    SELECT node FROM classes
    UNION
    SELECT o FROM described JOIN g ON s = node WHERE o_kind = 'bnode'
), needed AS (FROM g WHERE s IN (SELECT node FROM described))
SELECT *, 'needed' AS reason FROM needed
UNION ALL
SELECT *, 'mentioned' FROM g
WHERE s IN (SELECT o FROM needed WHERE o_kind = 'iri') AND s NOT IN (SELECT node FROM described)
  AND p IN (<rdf:type>, <rdfs:label>, <schema:name>) AND o_kind <> 'bnode'
""")
