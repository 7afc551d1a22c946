"""Reference DuckDB SQL for the product export queries."""

from triplemill.queries.common_sql import (
    PRODUCT_TRIPLES_CTE,
    TRIPLE,
    parse_date_sql,
    is_iri_safe_sql,
    sql,
    trim_sql,
)
from triplemill.register.exports import PRODUCT_COLUMNS

_ID = trim_sql("product_id")
_CELLS = " UNION ALL ".join(
    f"SELECT export_date, product_id, '{name}' AS column_name, {name} AS cell FROM product_rows"
    for name in PRODUCT_COLUMNS
)
_NON_EMPTY_CELLS = f"""filled AS (
    SELECT <product:> || {_ID} AS s, column_name, {trim_sql("cell")} AS cell
    FROM ({_CELLS}) WHERE {is_iri_safe_sql(_ID)} AND {trim_sql("cell")} <> ''
)"""

TABLE_TO_TRIPLES = sql(
    f"WITH {PRODUCT_TRIPLES_CTE} SELECT DISTINCT {TRIPLE} FROM product_triples"
)
EMIT_TYPE = sql(f"{TABLE_TO_TRIPLES} WHERE p = <rdf:type>")
EMIT_NAME = sql(f"{TABLE_TO_TRIPLES} WHERE p = <schema:name>")

ROW_QUARANTINE = f"""
SELECT * FROM (
    SELECT row_id, export_date, product_id, CASE
        WHEN product_id IS NULL THEN 'missing_id'
        WHEN product_name IS NULL THEN 'missing_name'
        WHEN {_ID} = '' THEN 'empty_id'
        WHEN NOT {is_iri_safe_sql(_ID)} THEN 'illegal_id'
        WHEN NOT {is_iri_safe_sql("product_type")} THEN 'illegal_type' END AS reason
    FROM product_rows
) WHERE reason IS NOT NULL
"""

MAPPING_TO_TRIPLES = sql(f"""
WITH {_NON_EMPTY_CELLS}, rules AS (
    SELECT field_name,
           c.namespace_iri || substr(target_class, length(c.prefix_name) + 2) AS class,
           p.namespace_iri || substr(split_part(target_property, '@', 1), length(p.prefix_name) + 2)
               AS property,
           lower(split_part(target_property, '@', 2)) AS tag
    FROM mapping_rules
    JOIN iri_prefixes c ON starts_with(target_class, c.prefix_name || ':')
    JOIN iri_prefixes p ON starts_with(target_property, p.prefix_name || ':')
    WHERE rule_kind = 'property'
), matched AS (SELECT * FROM filled JOIN rules ON field_name = column_name)
SELECT s, property AS p, cell AS o, 'literal' AS o_kind,
       if(tag = '', <xsd:string>, <rdf:langString>) AS o_dt, tag AS o_lang
FROM matched
UNION SELECT s, <rdf:type>, class, 'iri', '', '' FROM matched
""")

TYPED_PROPERTIES = sql(f"""
WITH {_NON_EMPTY_CELLS}
SELECT s, if(column_name = 'sold_out_deadline', <:soldOutDeadline>, <:exhaustionDeadline>) AS p,
       cell AS o, 'literal' AS o_kind, <xsd:date> AS o_dt, '' AS o_lang
FROM filled WHERE ends_with(column_name, '_deadline') AND {parse_date_sql("cell")} IS NOT NULL
UNION SELECT s, <:salePermission>, cell, 'literal', <xsd:boolean>, ''
FROM filled WHERE column_name = 'sale_permission' AND cell IN ('true', 'false')
UNION SELECT s, <:federalAdmissionNumber>, cell, 'literal', <xsd:string>, ''
FROM filled WHERE column_name = 'w_number'
UNION SELECT s, <:producingCountry>, <code:Country/> || cell, 'iri', '', ''
FROM filled WHERE column_name = 'producing_country_id' AND {is_iri_safe_sql("cell")}
  AND cell IN (SELECT entry_key FROM code_entries WHERE list_name = 'Country')
""")

_CALENDAR = """calendar AS (
    SELECT export_date, row_number() OVER days AS number, lead(export_date) OVER days AS next_date
    FROM (SELECT DISTINCT export_date FROM product_rows) WINDOW days AS (ORDER BY export_date)
)"""

GRAPH_DIFF = sql(f"""
WITH {PRODUCT_TRIPLES_CTE}, {_CALENDAR},
later AS (
    SELECT export_date, {TRIPLE} FROM product_triples JOIN calendar USING (export_date)
    WHERE number > 1
), earlier AS (
    SELECT next_date AS export_date, {TRIPLE} FROM product_triples JOIN calendar USING (export_date)
    WHERE next_date IS NOT NULL
)
SELECT export_date, 'added' AS change, {TRIPLE} FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT export_date, 'removed', {TRIPLE} FROM (FROM earlier EXCEPT FROM later)
""")

_TRACKED_COLUMNS = "product_type, product_name, exhaustion_deadline, sold_out_deadline"

PRODUCT_HISTORY = f"""
WITH {_CALENDAR}, winners AS (
    SELECT * FROM product_rows WHERE record_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY record_id, export_date)
), islands AS (
    SELECT *,
           number - row_number() OVER (PARTITION BY record_id, {_TRACKED_COLUMNS} ORDER BY number) AS island
    FROM winners JOIN calendar USING (export_date)
)
SELECT record_id, min(export_date) AS valid_from,
       CASE WHEN count(next_date) = count(*) THEN max(next_date) END AS valid_to, {_TRACKED_COLUMNS}
FROM islands GROUP BY record_id, island, {_TRACKED_COLUMNS}
"""

EXPORT_COLUMN_PROFILE = f"""
SELECT export_date, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
       count(*) FILTER ({trim_sql("cell")} = '') AS n_blank,
       count(*) FILTER ({trim_sql("cell")} NOT IN ('', cell)) AS n_padded,
       count(DISTINCT cell) AS n_distinct, max(length(cell))::INT AS max_length
FROM ({_CELLS}) GROUP BY export_date, column_name
"""

CSV_SINK = f"SELECT {', '.join(PRODUCT_COLUMNS)} FROM product_rows"

REQUIRE_FIELDS = """
SELECT row_id, product_id, product_name FROM product_rows
WHERE product_id IS NOT NULL AND product_name IS NOT NULL
"""

IRI_MINT = sql(f"""
SELECT row_id, CASE WHEN {is_iri_safe_sql(_ID)} THEN <product:> || {_ID} END AS iri FROM product_rows
""")

TEXT_STRIP = (
    f"SELECT row_id, {trim_sql('product_name')} AS product_name FROM product_rows"
)

LITERAL_MAKE = sql("""
SELECT row_id, product_name AS o, 'literal' AS o_kind, <rdf:langString> AS o_dt, 'de' AS o_lang
FROM product_rows WHERE product_name IS NOT NULL
UNION ALL
SELECT row_id, w_number, 'literal', <xsd:string>, '' FROM product_rows WHERE w_number IS NOT NULL
""")

PREVIEW = "SELECT * FROM product_rows ORDER BY row_id LIMIT 10"
