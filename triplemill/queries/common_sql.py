"""DuckDB SQL fragments shared by multiple queries."""

from __future__ import annotations

import re

from triplemill.vocabulary import REGISTER

TRIPLE = "s, p, o, o_kind, o_dt, o_lang"
SEPARATOR = "chr(10) || '---' || chr(10)"
LANGUAGES_SQL = "(VALUES ('de'), ('en'), ('fr'), ('it')) languages(lang)"

INTEGER = "[+-]?[0-9]+"
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
DOUBLE = f"{DECIMAL}([eE][+-]?[0-9]+)?|[+-]?INF|NaN"


def sql(template: str) -> str:
    """Expand each ``<prefix:name>`` to its full IRI as a SQL string literal."""
    prefixes = REGISTER.prefixes
    return re.sub(
        r"<(\w*):([\w/-]*)>",
        lambda match: f"'{prefixes[match[1]]}{match[2]}'",
        template,
    )


def graph_sql(*table_prefixes: str) -> str:
    """Return SQL for the distinct triples across the given ``{prefix}_triples`` tables."""
    return " UNION ".join(
        f"SELECT DISTINCT {TRIPLE} FROM {prefix}_triples" for prefix in table_prefixes
    )


def trim_sql(expr: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def is_iri_safe_sql(expr: str) -> str:
    return rf"""regexp_full_match({expr}, '[^\x00-\x20<>"{{}}|^`\\]+')"""


def node_term_sql(expr: str) -> str:
    """Return SQL for the four object columns of an IRI or blank node."""
    kind = f"if(starts_with({expr}, '_:'), 'bnode', 'iri')"
    return f"{expr} AS o, {kind} AS o_kind, '' AS o_dt, '' AS o_lang"


def parse_date_sql(expr: str) -> str:
    is_iso_date = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_iso_date} THEN try_cast({expr} AS DATE) END"


def number(expr: str, datatype: str) -> str:
    """Return SQL that casts a well-formed integer, decimal or double to DOUBLE, otherwise NULL."""
    return f"""CASE WHEN ({datatype} = <xsd:integer> AND regexp_full_match({expr}, '{INTEGER}'))
        OR ({datatype} = <xsd:decimal> AND regexp_full_match({expr}, '{DECIMAL}'))
        OR ({datatype} = <xsd:double> AND regexp_full_match({expr}, '{DOUBLE}'))
        THEN try_cast({expr} AS DOUBLE) END"""


def concat_distinct_sql(expr: str, condition: str = "true") -> str:
    """Return SQL that concatenates a group's distinct values in sorted order."""
    sorted_values = f"list_sort(list(DISTINCT {expr}) FILTER ({condition}))"
    return f"coalesce(array_to_string({sorted_values}, {SEPARATOR}), '')"


def link(predicate: str, subject_alias: str, object_alias: str) -> str:
    """Return a subquery for a predicate's subjects and non-literal objects in graph ``g``."""
    condition = f"p = <{predicate}> AND o_kind <> 'literal'"
    return (
        f"(SELECT s AS {subject_alias}, o AS {object_alias} FROM g WHERE {condition})"
    )


# Class membership of each node in graph g, including transitive superclasses.
MEMBER_CTE = """member AS (
    SELECT s AS node, o AS class FROM g WHERE p = <rdf:type> AND o_kind <> 'literal'
    UNION
    SELECT m.node, g.o FROM member m JOIN g ON g.s = m.class
    WHERE g.p = <rdfs:subClassOf> AND g.o_kind <> 'literal'
)"""

# Product triples for each export date.
PRODUCT_TRIPLES_CTE = f"""accepted AS (
    SELECT export_date, <product:> || {trim_sql("product_id")} AS s, product_type, product_name
    FROM product_rows
    WHERE {is_iri_safe_sql(trim_sql("product_id"))} AND product_name IS NOT NULL
      AND coalesce({is_iri_safe_sql("product_type")}, true)
), product_triples AS (
    SELECT export_date, s, <schema:name> AS p, {trim_sql("product_name")} AS o,
           'literal' AS o_kind, <rdf:langString> AS o_dt, 'de' AS o_lang
    FROM accepted
    UNION
    SELECT export_date, s, <rdf:type>, <:> || product_type, 'iri', '', ''
    FROM accepted WHERE product_type IS NOT NULL
)"""

# Product ingredients in graph g that have a substance, an amount and a unit.
COMPOSITION_CTE = f"""composition AS (
    SELECT product, sub.o AS substance, v.o AS amount, v.o_dt AS amount_dt, v.o_lang, u.o AS unit
    FROM {link(":ingredient", "product", "i")} JOIN {link(":share", "i", "q")} USING (i)
    JOIN g sub ON sub.s = i AND sub.p = <:substance> AND sub.o_kind = 'iri'
    JOIN g v ON v.s = q AND v.p = <schema:value> AND v.o_kind = 'literal'
    JOIN g u ON u.s = q AND u.p = <schema:unitCode> AND u.o_kind = 'iri'
)"""

ACTIVE_PRODUCTS_SQL = (
    "(SELECT s FROM g WHERE p = <:status> AND o = 'active' AND o_dt = <xsd:string>)"
)
