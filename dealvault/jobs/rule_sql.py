"""Reference SQL (DuckDB) of the rule jobs in ``rule_jobs``."""

from __future__ import annotations

from dealvault.jobs.sql_fragments import BUSINESS, DEALS, RULES_NORM, condition, latest, matches, strip

RULE_TABLE_LOAD = f"WITH {RULES_NORM} SELECT * FROM rules_norm"

_DEC_RE = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'"
RULE_CHECK = f"""
WITH t AS (
  SELECT deal_name, rule_no, {strip('column_name')} AS c, upper({strip('operator')}) AS o,
         {strip('value')} AS v, value AS raw
  FROM deal_rules
), r AS (
  SELECT deal_name, rule_no, CASE
    WHEN coalesce(length(c), 0) = 0 THEN 'missing_column'
    WHEN coalesce(length(o), 0) = 0 THEN 'missing_operator'
    WHEN c NOT IN ('product_base_id', 'product_name', 'product_description', 'category', 'brand', 'product_rating',
                   'product_image', 'shop_name', 'shop_link', 'revenue', 'month', 'price', 'quantity') THEN 'unknown_column'
    WHEN o NOT IN ('EQUALS', 'CONTAINS', 'STARTS_WITH', 'ENDS_WITH', 'GREATER_THAN', 'LESS_THAN', 'BETWEEN', 'IN') THEN 'unknown_operator'
    WHEN raw IS NULL THEN 'bad_value'
    WHEN o IN ('GREATER_THAN', 'LESS_THAN') AND NOT regexp_matches(v, {_DEC_RE}) THEN 'bad_value'
    WHEN o = 'EQUALS' AND c IN ('product_base_id', 'product_rating', 'revenue', 'price', 'quantity')
         AND NOT regexp_matches(v, {_DEC_RE}) THEN 'bad_value'
    WHEN o = 'BETWEEN' AND NOT (len(string_split(raw, ',')) = 2
         AND regexp_matches(trim(split_part(raw, ',', 1)), {_DEC_RE})
         AND regexp_matches(trim(split_part(raw, ',', 2)), {_DEC_RE})) THEN 'bad_value'
    WHEN o = 'IN' AND NOT EXISTS (SELECT 1 FROM unnest(string_split(raw, ',')) AS s(x) WHERE trim(x) <> '') THEN 'bad_value'
  END AS reason
  FROM t
)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def _operator_counts(op: str) -> str:
    return f"""
WITH {RULES_NORM},
src AS (SELECT row_number() OVER () AS rid, * FROM products)
SELECT r.deal_name, r.rule_no, CAST(count(*) FILTER (WHERE {condition()}) AS BIGINT) AS n_rows
FROM rules_norm r CROSS JOIN src p
WHERE r.operator = '{op}'
GROUP BY r.deal_name, r.rule_no
"""


RULE_EQUALS = _operator_counts("EQUALS")
RULE_CONTAINS = _operator_counts("CONTAINS")
RULE_STARTS_WITH = _operator_counts("STARTS_WITH")
RULE_ENDS_WITH = _operator_counts("ENDS_WITH")
RULE_GREATER_THAN = _operator_counts("GREATER_THAN")
RULE_LESS_THAN = _operator_counts("LESS_THAN")
RULE_BETWEEN = _operator_counts("BETWEEN")
RULE_IN = _operator_counts("IN")


def _deal_counts(casefold: bool = False) -> str:
    return f"""
WITH {RULES_NORM}, {DEALS},
src AS (SELECT row_number() OVER () AS rid, * FROM products),
{matches('src', casefold=casefold)}
SELECT d.deal_name, CAST(count(m.rid) AS BIGINT) AS n_rows
FROM deals d LEFT JOIN deal_match m ON m.deal_name = d.deal_name
GROUP BY d.deal_name
"""


RULE_SET_FILTER = _deal_counts()
RULE_CASEFOLD_MATCH = _deal_counts(casefold=True)

RULE_OR_LOGIC = f"""
WITH {RULES_NORM}, {DEALS},
grouped AS (
  SELECT *, sum(CASE WHEN logical_operator = 'OR' AND rn > 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY deal_name ORDER BY rule_no ROWS UNBOUNDED PRECEDING) AS grp
  FROM (SELECT *, row_number() OVER (PARTITION BY deal_name ORDER BY rule_no) AS rn FROM rules_norm)
),
src AS (SELECT row_number() OVER () AS rid, * FROM products),
group_ok AS (
  SELECT p.rid, r.deal_name, r.grp FROM src p CROSS JOIN grouped r
  GROUP BY p.rid, r.deal_name, r.grp HAVING bool_and({condition()})
),
m AS (SELECT DISTINCT rid, deal_name FROM group_ok)
SELECT d.deal_name, CAST(count(m.rid) AS BIGINT) AS n_rows
FROM deals d LEFT JOIN m ON m.deal_name = d.deal_name
GROUP BY d.deal_name
"""

_CURRENT = f"""{RULES_NORM}, {DEALS}, {latest()},
cur AS (SELECT product_base_id AS rid, * FROM latest),
{matches('cur')}"""

SOURCE_LATEST_VERSION = f"WITH {latest()} SELECT * EXCLUDE (product_hash_diff) FROM latest"

DEAL_TAGGING = f"""
WITH {_CURRENT}
SELECT c.product_base_id,
       coalesce(list_sort(list(m.deal_name) FILTER (WHERE m.deal_name IS NOT NULL)), []::VARCHAR[]) AS deals
FROM cur c LEFT JOIN deal_match m ON m.rid = c.rid
GROUP BY c.product_base_id
"""

DEAL_FANOUT = f"WITH {_CURRENT} SELECT rid AS product_base_id, deal_name FROM deal_match"

DEAL_OVERLAP = f"""
WITH {_CURRENT}
SELECT a.deal_name AS deal_a, b.deal_name AS deal_b, CAST(count(*) AS BIGINT) AS n_products
FROM deal_match a JOIN deal_match b ON a.rid = b.rid AND a.deal_name < b.deal_name
GROUP BY a.deal_name, b.deal_name
"""

RULE_NEAR_MISSES = f"""
WITH {RULES_NORM}, {latest()},
cur AS (SELECT product_base_id AS rid, * FROM latest),
truth AS (SELECT p.rid, r.deal_name, r.rule_no, {condition()} AS ok FROM cur p CROSS JOIN rules_norm r),
per AS (
  SELECT t.deal_name, t.rule_no,
         CAST(count(*) FILTER (WHERE NOT t.ok AND o.others_ok) AS BIGINT) AS n_blocked
  FROM truth t JOIN (
    SELECT rid, deal_name, count(*) FILTER (WHERE NOT ok) AS fails FROM truth GROUP BY rid, deal_name
  ) f ON f.rid = t.rid AND f.deal_name = t.deal_name
  CROSS JOIN LATERAL (SELECT (f.fails - CASE WHEN t.ok THEN 0 ELSE 1 END) = 0 AS others_ok) o
  GROUP BY t.deal_name, t.rule_no
)
SELECT * FROM per
"""

SOURCE_EXTRACT = f"""
WITH {RULES_NORM},
src AS (SELECT row_number() OVER () AS rid, * FROM products),
{matches('src')}
SELECT {BUSINESS} FROM src WHERE rid IN (SELECT rid FROM deal_match WHERE deal_name = 'Velora Skincare')
"""

REFERENCE = {
    "rule_table_load": RULE_TABLE_LOAD,
    "rule_check": RULE_CHECK,
    "rule_equals": RULE_EQUALS,
    "rule_contains": RULE_CONTAINS,
    "rule_starts_with": RULE_STARTS_WITH,
    "rule_ends_with": RULE_ENDS_WITH,
    "rule_greater_than": RULE_GREATER_THAN,
    "rule_less_than": RULE_LESS_THAN,
    "rule_between": RULE_BETWEEN,
    "rule_in": RULE_IN,
    "rule_set_filter": RULE_SET_FILTER,
    "rule_casefold_match": RULE_CASEFOLD_MATCH,
    "rule_or_logic": RULE_OR_LOGIC,
    "source_latest_version": SOURCE_LATEST_VERSION,
    "deal_tagging": DEAL_TAGGING,
    "deal_fanout": DEAL_FANOUT,
    "deal_overlap": DEAL_OVERLAP,
    "rule_near_misses": RULE_NEAR_MISSES,
    "source_extract": SOURCE_EXTRACT,
}
