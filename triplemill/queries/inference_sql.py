"""Reference DuckDB SQL for the inference queries."""

from triplemill.queries.common_sql import TRIPLE, graph_sql, node_term_sql, sql


def _inverse_cte(source: str, cte_name: str) -> str:
    return f"""{cte_name} AS MATERIALIZED (
        FROM {source}
        UNION
        SELECT t.o, a.o, {node_term_sql("t.s")} FROM {source} t JOIN {source} a ON a.s = t.p
        WHERE a.p = <owl:inverseOf> AND a.o_kind = 'iri' AND t.o_kind <> 'literal'
    )"""


def _above(source: str, predicate: str, cte_name: str) -> str:
    return f"""{cte_name}_links AS MATERIALIZED (FROM {source} WHERE p = <{predicate}>),
    {cte_name} AS (
        FROM {cte_name}_links
        UNION
        SELECT a.s, e.* EXCLUDE (s) FROM {cte_name} a JOIN {cte_name}_links e ON e.s = a.o
        WHERE a.o_kind <> 'literal'
    )"""


def _subclass_cte(source: str, cte_name: str) -> str:
    return f"""{_above(source, "rdfs:subClassOf", f"{cte_name}_above")},
    {cte_name} AS MATERIALIZED (
        FROM {source}
        UNION
        SELECT t.s, t.p, a.* EXCLUDE (s, p) FROM {source} t JOIN {cte_name}_above a ON a.s = t.o
        WHERE t.p = <rdf:type> AND t.o_kind <> 'literal'
    )"""


def _subproperty_cte(source: str, cte_name: str) -> str:
    return f"""{_above(source, "rdfs:subPropertyOf", f"{cte_name}_above")},
    {cte_name} AS MATERIALIZED (
        FROM {source}
        UNION
        SELECT t.s, a.o, t.* EXCLUDE (s, p) FROM {source} t JOIN {cte_name}_above a ON a.s = t.p
        WHERE a.o_kind = 'iri'
    )"""


def _annotations_cte(source: str, cte_name: str) -> str:
    named_subjects_sql = f"(SELECT n.s FROM {source} n WHERE n.p = <schema:name>)"
    return f"""{cte_name} AS MATERIALIZED (
        SELECT DISTINCT s, CASE
            WHEN p = <schema:name> THEN <rdfs:label>
            WHEN p = <schema:description> AND (s IN {named_subjects_sql} OR NOT EXISTS {named_subjects_sql})
                THEN <rdfs:comment>
            ELSE p END AS p, o, o_kind, o_dt, o_lang
        FROM {source}
    )"""


_WITH_REGISTER = f"WITH RECURSIVE g AS ({graph_sql('data', 'ontology')})"
_WITH_ALL = f"WITH RECURSIVE g AS ({graph_sql('data', 'ontology', 'model')})"

INFER_INVERSE = sql(
    f"{_WITH_REGISTER}, {_inverse_cte('g', 'g1')} FROM g1 EXCEPT FROM g"
)
INFER_SUBPROPERTY = sql(
    f"{_WITH_REGISTER}, {_subproperty_cte('g', 'g1')} FROM g1 EXCEPT FROM g"
)
INFER_SUBCLASS = sql(f"{_WITH_ALL}, {_subclass_cte('g', 'g1')} FROM g1 EXCEPT FROM g")

INFER_RETRACT = sql(f"""
{_WITH_REGISTER}, {_inverse_cte("g", "g1")}, {_subclass_cte("g1", "before")},
withdrawn AS (
    SELECT {TRIPLE} FROM data_triples WHERE starts_with(source_file, 'data/corrections-')
), rest AS (
    SELECT {TRIPLE} FROM data_triples WHERE NOT starts_with(source_file, 'data/corrections-')
    UNION {graph_sql("ontology")}
), {_inverse_cte("rest", "rest1")}, {_subclass_cte("rest1", "rebuilt")},
lost AS (FROM before EXCEPT FROM rebuilt)
SELECT *, true AS was_stated FROM (FROM lost INTERSECT FROM withdrawn)
UNION ALL SELECT *, false FROM (FROM lost EXCEPT FROM withdrawn)
""")

REWRITE_ANNOTATIONS = sql(f"""
WITH g AS ({graph_sql("data", "model")}), {_annotations_cte("g", "g1")}
SELECT 'added' AS change, * FROM (FROM g1 EXCEPT FROM g)
UNION ALL SELECT 'removed', * FROM (FROM g EXCEPT FROM g1)
""")

BUILD_ONTOLOGY_VIEW = sql(f"""
WITH RECURSIVE g AS ({graph_sql("ontology", "model")}),
{_inverse_cte("g", "g1")}, {_annotations_cte("g1", "g2")}, {_subclass_cte("g2", "g3")}
FROM g3
""")

BUILD_FULL_GRAPH = sql(f"""
WITH RECURSIVE g AS ({graph_sql("ontology", "data", "shape")}),
{_inverse_cte("g", "g1")}, {_subclass_cte("g1", "g2")}
FROM g2
""")
