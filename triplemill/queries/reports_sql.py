"""DuckDB SQL equivalents of the report queries."""

from triplemill.queries.common_sql import (
    ACTIVE_PRODUCTS_SQL,
    COMPOSITION_CTE,
    LANGUAGES_SQL,
    MEMBER_CTE,
    parse_date_sql,
    graph_sql,
    concat_distinct_sql,
    link,
    number,
    sql,
    trim_sql,
)

_WITH_DATA = f"WITH RECURSIVE g AS MATERIALIZED ({graph_sql('data')})"
_WITH_MEMBERS = (
    f"WITH RECURSIVE g AS MATERIALIZED ({graph_sql('data', 'ontology')}), {MEMBER_CTE}"
)

_INGREDIENTS = f"""ingredients AS (
    FROM {link(":ingredient", "product", "i")} JOIN {link(":substance", "i", "substance")} USING (i)
)"""
_USES = f"""uses AS (
    FROM {link(":indication", "product", "i")} JOIN {link(":cultivation", "i", "crop")} USING (i)
)"""

PRODUCTS_PER_CLASS = sql(f"""
{_WITH_MEMBERS}
SELECT m.class AS class_iri, count(*) AS n_products, count(own.node) AS n_direct
FROM member m
LEFT JOIN {link("rdf:type", "node", "class")} own ON own.node = m.node AND own.class = m.class
WHERE m.node IN (SELECT node FROM member WHERE class = <:Product>)
  AND NOT starts_with(m.class, '_:')
GROUP BY m.class
""")

PRODUCT_PROPERTY_TABLE = sql(f"""
{_WITH_MEMBERS}, candidates AS (
    SELECT DISTINCT s, p, o FROM g
    WHERE (p = <schema:name> AND o_lang = 'de') OR (p = <:permissionHolder> AND o_kind = 'iri')
       OR (p IN (<:federalAdmissionNumber>, <:status>, <:exhaustionDeadline>)
           AND o_kind = 'literal')
)
SELECT node AS product, min(o) FILTER (p = <schema:name>) AS name,
       min(o) FILTER (p = <:federalAdmissionNumber>) AS admission_number,
       min(o) FILTER (p = <:status>) AS status,
       min(o) FILTER (p = <:exhaustionDeadline>) AS exhaustion_deadline,
       min(o) FILTER (p = <:permissionHolder>) AS holder,
       count(p) > count(DISTINCT p) AS ambiguous
FROM member LEFT JOIN candidates ON s = node WHERE class = <:Product> GROUP BY node
""")

PRODUCT_HAZARD_LABELS = sql(f"""
WITH codes AS (
    SELECT DISTINCT d.s AS product, coalesce(part.o, d.o) AS code
    FROM data_triples d
    LEFT JOIN ontology_triples part
      ON part.s = d.o AND part.p = <ghs:hasPart> AND part.o_kind = 'iri'
    WHERE d.p = <:ghs> AND d.o_kind = 'iri'
), texts AS (
    SELECT s, o_lang, min(o) AS o FROM ontology_triples WHERE p = <schema:name> GROUP BY s, o_lang
)
SELECT product, code, lang, coalesce(own.o, english.o) AS label,
       coalesce(own.o_lang, english.o_lang) AS label_lang
FROM (FROM codes, {LANGUAGES_SQL})
LEFT JOIN texts own ON own.s = code AND own.o_lang = lang
LEFT JOIN texts english ON english.s = code AND english.o_lang = 'en'
""")

DESCRIBE_PRODUCTS = sql(f"""
{_WITH_DATA}, nested AS MATERIALIZED (SELECT DISTINCT s, o FROM g WHERE o_kind = 'bnode'), walk AS (
    SELECT DISTINCT s AS product, s AS node, [s] AS seen FROM g WHERE starts_with(s, <product:>)
    UNION ALL
    SELECT product, o, list_append(seen, o) FROM walk JOIN nested ON s = node
    WHERE NOT list_contains(seen, o)
), reached AS (SELECT product, node, min(len(seen))::INT - 1 AS depth FROM walk GROUP BY ALL)
SELECT product, g.*, depth FROM reached JOIN g ON s = node
""")

_NAME_COLUMNS = ", ".join(
    concat_distinct_sql(
        "name", f"o_kind = 'literal' AND name <> '' AND o_lang = '{lang}'"
    )
    + f" AS name_{lang or 'nolang'}"
    for lang in ("de", "en", "fr", "it", "")
)

LANG_PIVOT = sql(f"""
SELECT s, {_NAME_COLUMNS}
FROM (SELECT *, {trim_sql("o")} AS name FROM data_triples WHERE p = <schema:name>) GROUP BY s
""")

TRANSLATION_COVERAGE = sql(f"""
{_WITH_DATA}, named AS (
    SELECT DISTINCT s, split_part(o_lang, '-', 1) AS lang, 1 AS hit
    FROM g WHERE p = <schema:name> AND {trim_sql("o")} <> ''
)
SELECT o AS class_iri, lang, count(*) AS n_nodes, count(hit) AS n_named,
       count(hit) / count(*) AS coverage
FROM (FROM g, {LANGUAGES_SQL} WHERE p = <rdf:type> AND o_kind = 'iri') LEFT JOIN named USING (s, lang)
GROUP BY o, lang
""")

SUBSTANCE_USAGE = sql(f"""
{_WITH_DATA}, {_INGREDIENTS}, users AS (
    SELECT substance, count(DISTINCT product) AS n_products, count(DISTINCT holder) AS n_holders
    FROM ingredients LEFT JOIN {link(":permissionHolder", "product", "holder")} USING (product)
    GROUP BY substance
), amounts AS (
    SELECT substance, {number("o", "o_dt")} AS amount
    FROM (SELECT DISTINCT substance, q FROM ingredients JOIN {link(":share", "i", "q")} USING (i))
    JOIN {link("schema:unitCode", "q", "unit")} USING (q) JOIN g ON s = q
    WHERE unit = <unit:PERCENT> AND p = <schema:value>
)
SELECT substance, n_products, n_holders, count(amount) AS n_amounts, min(amount) AS min_percent,
       avg(amount) AS mean_percent, max(amount) AS max_percent
FROM users LEFT JOIN (FROM amounts WHERE isfinite(amount)) USING (substance) GROUP BY ALL
""")

SAME_COMPOSITION_GROUPS = sql(f"""
{_WITH_DATA}, {COMPOSITION_CTE}, recipes AS (
    SELECT product, list_sort(list(DISTINCT [substance, amount, amount_dt, o_lang, unit])) AS recipe
    FROM composition GROUP BY product
)
SELECT product, min(product) OVER alike AS group_id, count(*) OVER alike AS group_size
FROM recipes WINDOW alike AS (PARTITION BY recipe) QUALIFY group_size > 1
""")

SAME_PRODUCT_CLUSTERS = sql("""
WITH RECURSIVE stated AS (
    SELECT s, o FROM data_triples
    WHERE p IN (<:isSameProductAs>, <:referenceProduct>) AND o_kind <> 'literal'
), edges AS MATERIALIZED (SELECT s, o FROM stated UNION SELECT o, s FROM stated), reached AS (
    SELECT s AS origin, s AS product FROM edges
    UNION
    SELECT origin, o FROM reached JOIN edges ON s = product WHERE o > origin
), clusters AS (SELECT product, min(origin) AS cluster_id FROM reached GROUP BY product)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters
""")

HOLDER_PORTFOLIO = sql(f"""
{_WITH_DATA}, {_INGREDIENTS}, held AS (
    SELECT holder, product FROM {link(":permissionHolder", "product", "holder")}
    UNION SELECT holder, product FROM {link(":holdsPermission", "holder", "product")}
), usage AS (
    SELECT holder, substance, count(DISTINCT product) AS n
    FROM held JOIN ingredients USING (product) GROUP BY ALL
), sizes AS (
    SELECT holder, count(*) AS n_products, count(s) AS n_active
    FROM held LEFT JOIN {ACTIVE_PRODUCTS_SQL} ON s = product GROUP BY holder
)
SELECT holder,
       (SELECT min(o) FROM g WHERE s = holder AND p = <schema:legalName> AND o_kind = 'literal')
           AS legal_name,
       n_products, n_active,
       (SELECT count(*) FROM usage u WHERE u.holder = sizes.holder) AS n_substances,
       (SELECT first(substance ORDER BY n DESC, substance) FROM usage WHERE holder = sizes.holder)
           AS top_substance
FROM sizes
""")

APPROVED_USES = sql(f"""
{_WITH_DATA}, {_USES}, waits AS (
    SELECT s AS i, try_cast(o AS INT) AS wait FROM g
    WHERE p = <:waitingPeriod> AND o_dt = <xsd:integer> AND regexp_full_match(o, '[0-9]{{1,9}}')
)
SELECT crop, pest, count(DISTINCT product) AS n_products, min(wait) AS min_wait,
       first(product ORDER BY wait, product) FILTER (wait IS NOT NULL) AS quickest_product
FROM uses JOIN {link(":pest", "i", "pest")} USING (i) LEFT JOIN waits USING (i)
WHERE product IN {ACTIVE_PRODUCTS_SQL} GROUP BY crop, pest
""")

CROP_COVERAGE = sql(f"""
{_WITH_DATA}, {_USES}, parents AS MATERIALIZED (
    SELECT child, parent FROM {link(":parentCrop", "child", "parent")}
    UNION SELECT child, parent FROM {link(":childCrop", "parent", "child")}
), above AS (
    SELECT crop, crop AS ancestor FROM uses
    UNION SELECT crop, parent FROM above JOIN parents ON child = ancestor
)
SELECT ancestor AS crop, count(DISTINCT product) AS n_products, count(DISTINCT i) AS n_indications,
       count(DISTINCT pest) AS n_pests,
       count(DISTINCT product) FILTER (uses.crop = ancestor) AS n_direct_products
FROM uses JOIN above USING (crop) LEFT JOIN {link(":pest", "i", "pest")} USING (i) GROUP BY ancestor
""")

PARALLEL_IMPORT_MISMATCHES = sql(f"""
{_WITH_DATA}, {_INGREDIENTS},
contents AS (SELECT product, list(DISTINCT substance) AS held FROM ingredients GROUP BY product),
compared AS (
    SELECT pair.*, coalesce(a.held, []) AS own, coalesce(b.held, []) AS other
    FROM {link(":referenceProduct", "product", "reference")} pair
    LEFT JOIN contents a ON a.product = pair.product LEFT JOIN contents b ON b.product = reference
)
SELECT product, reference, len(list_intersect(own, other)) AS n_shared,
       len(own) - n_shared AS n_extra, len(other) - n_shared AS n_missing
FROM compared WHERE list_sort(own) <> list_sort(other)
""")

EXPIRING_USES = sql(f"""
{_WITH_DATA}, {_USES}, deadlines AS (
    SELECT s AS product, min({parse_date_sql("o")}) AS deadline
    FROM g WHERE p = <:exhaustionDeadline> AND o_dt = <xsd:date> GROUP BY s
)
SELECT crop, pest, count(DISTINCT product) AS n_products, max(deadline) AS covered_until
FROM uses JOIN {link(":pest", "i", "pest")} USING (i) LEFT JOIN deadlines USING (product)
WHERE product IN {ACTIVE_PRODUCTS_SQL} GROUP BY crop, pest HAVING bool_and(deadline IS NOT NULL)
""")

COMPOSITION_AUDIT = sql(f"""
{_WITH_DATA}, {_INGREDIENTS}, amounts AS (
    SELECT i, unit, min(amount) AS amount
    FROM {link(":share", "i", "q")} JOIN {link("schema:unitCode", "q", "unit")} USING (q)
    JOIN (SELECT s AS q, {number("o", "o_dt")} AS amount FROM g WHERE p = <schema:value>) USING (q)
    WHERE isfinite(amount) AND amount > 0
    GROUP BY ALL HAVING count(DISTINCT amount) = 1
), repeated AS (
    SELECT product AS repeating FROM ingredients GROUP BY product, substance HAVING count(*) > 1
)
SELECT product, count(*) AS n_ingredients, count(*) - count(pc.amount) AS n_without_percent,
       sum(pc.amount) AS total_percent, coalesce(round(sum(pc.amount), 6) > 100, false) AS over_100,
       min(gl.amount / (10 * pc.amount)) AS min_density,
       max(gl.amount / (10 * pc.amount)) AS max_density,
       (SELECT count(*) FROM repeated WHERE repeating = product) AS n_repeated
FROM {link(":ingredient", "product", "own")}
LEFT JOIN amounts pc ON pc.i = own AND pc.unit = <unit:PERCENT>
LEFT JOIN amounts gl ON gl.i = own AND gl.unit = <unit:GM-PER-L>
GROUP BY product
""")

NESTED_PARTS = f"""
{_WITH_DATA}, holds AS (SELECT DISTINCT s, o FROM g WHERE o_kind = 'bnode'), walk AS (
    SELECT s AS owner, o AS part, [o] AS seen FROM holds
    UNION ALL
    SELECT owner, o, list_append(seen, o) FROM walk JOIN holds ON s = part
    WHERE NOT list_contains(seen, o)
)
SELECT owner, part, min(len(seen))::INT AS depth FROM walk GROUP BY ALL
"""
