"""Shared pieces of the DuckDB reference SQL (tables are views named after them).

The reference SQL restates, brute force, what a job returns: rules are
evaluated by joining every product row with every rule row, which is fine
for the small test scales it runs at and independent of the Spark code.
"""

from __future__ import annotations

BUSINESS = (
    "product_base_id, product_name, product_description, category, brand, product_rating, "
    "product_image, shop_name, shop_link, revenue, month, price, quantity"
)
UPPER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
LOWER = "'abcdefghijklmnopqrstuvwxyz'"


def h(expr: str) -> str:
    """First 15 hex digits of the MD5 of ``expr`` as a bigint."""
    return f"('0x' || substr(md5({expr}), 1, 15))::BIGINT"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def money(expr: str) -> str:
    return f"coalesce(CAST(CAST({expr} AS DECIMAL(18,2)) AS VARCHAR), 'None')"


def hash_diff(name: str = "product_name", price: str = "price", revenue: str = "revenue") -> str:
    return h(f"coalesce({name}, 'None') || '||' || {money(price)} || '||' || {money(revenue)}")


RULES_NORM = f"""rules_norm AS (
  SELECT deal_name, rule_no,
         {strip('column_name')} AS column_name,
         upper({strip('operator')}) AS operator,
         {strip('value')} AS value,
         coalesce(nullif(upper({strip('logical_operator')}), ''), 'AND') AS logical_operator
  FROM deal_rules
  WHERE coalesce(length({strip('column_name')}), 0) > 0
    AND coalesce(length({strip('operator')}), 0) > 0
)"""

DEALS = "deals AS (SELECT DISTINCT deal_name FROM rules_norm)"

_TXT = (
    "CASE r.column_name WHEN 'product_base_id' THEN CAST(p.product_base_id AS VARCHAR) "
    "WHEN 'product_name' THEN p.product_name WHEN 'product_description' THEN p.product_description "
    "WHEN 'category' THEN p.category WHEN 'brand' THEN p.brand "
    "WHEN 'product_rating' THEN CAST(p.product_rating AS VARCHAR) WHEN 'product_image' THEN p.product_image "
    "WHEN 'shop_name' THEN p.shop_name WHEN 'shop_link' THEN p.shop_link "
    "WHEN 'revenue' THEN CAST(p.revenue AS VARCHAR) WHEN 'month' THEN p.month "
    "WHEN 'price' THEN CAST(p.price AS VARCHAR) WHEN 'quantity' THEN CAST(p.quantity AS VARCHAR) END"
)
_DEC = (
    "CASE r.column_name WHEN 'product_base_id' THEN CAST(p.product_base_id AS DECIMAL(38,10)) "
    "WHEN 'revenue' THEN CAST(p.revenue AS DECIMAL(38,10)) WHEN 'price' THEN CAST(p.price AS DECIMAL(38,10)) "
    "WHEN 'quantity' THEN CAST(p.quantity AS DECIMAL(38,10)) END"
)
_NUMERIC = "r.column_name IN ('product_base_id', 'product_rating', 'revenue', 'price', 'quantity')"


def _num(op: str, v: str) -> str:
    return (
        f"(CASE WHEN r.column_name = 'product_rating' THEN CAST(p.product_rating AS DOUBLE) {op} TRY_CAST({v} AS DOUBLE) "
        f"ELSE {_DEC} {op} TRY_CAST({v} AS DECIMAL(38,10)) END)"
    )


def condition(casefold: bool = False) -> str:
    """Truth of rule row ``r`` on product row ``p`` (null never matches)."""
    lo, hi = "trim(split_part(r.value, ',', 1))", "trim(split_part(r.value, ',', 2))"
    txt = f"lower({_TXT})" if casefold else _TXT
    val = "lower(r.value)" if casefold else "r.value"
    item = "lower(trim(x))" if casefold else "trim(x)"
    contains = (
        f"contains(lower({_TXT}), lower(r.value))"
        if casefold
        else f"contains(translate({_TXT}, {UPPER}, {LOWER}), translate(r.value, {UPPER}, {LOWER}))"
    )
    return f"""coalesce(CASE
    WHEN r.operator = 'GREATER_THAN' THEN {_num('>', 'r.value')}
    WHEN r.operator = 'LESS_THAN' THEN {_num('<', 'r.value')}
    WHEN r.operator = 'BETWEEN' THEN {_num('>=', lo)} AND {_num('<=', hi)}
    WHEN r.operator = 'EQUALS' AND {_NUMERIC} THEN {_num('=', 'r.value')}
    WHEN r.operator = 'IN' AND {_NUMERIC} THEN EXISTS (SELECT 1 FROM unnest(string_split(r.value, ',')) AS t(x) WHERE trim(x) <> '' AND {_num('=', 'trim(x)')})
    WHEN r.operator = 'EQUALS' THEN {txt} = {val}
    WHEN r.operator = 'CONTAINS' THEN {contains}
    WHEN r.operator = 'STARTS_WITH' THEN starts_with({txt}, {val})
    WHEN r.operator = 'ENDS_WITH' THEN suffix({txt}, {val})
    WHEN r.operator = 'IN' THEN EXISTS (SELECT 1 FROM unnest(string_split(r.value, ',')) AS t(x) WHERE trim(x) <> '' AND {txt} = {item})
  END, false)"""


def latest(source: str = "products", where: str = "TRUE", name: str = "latest") -> str:
    """Latest version per product of ``source``: greatest updated_at, then
    digest, then the other columns (nulls lowest)."""
    order = ", ".join(
        f"{c} DESC NULLS LAST"
        for c in ["updated_at", "product_hash_diff"]
        + [c.strip() for c in BUSINESS.split(",") if c.strip() != "product_base_id"]
        + ["created_at"]
    )
    return f"""{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_base_id ORDER BY {order}) AS rn
    FROM (SELECT *, {hash_diff()} AS product_hash_diff FROM {source} WHERE {where})
  ) WHERE rn = 1
)"""


def matches(rows: str, name: str = "deal_match", casefold: bool = False) -> str:
    """(rid, deal_name) for every row of ``rows`` (with a ``rid``) matching a deal, AND of all conditions."""
    return f"""{name} AS (
  SELECT p.rid, r.deal_name
  FROM {rows} p CROSS JOIN rules_norm r
  GROUP BY p.rid, r.deal_name
  HAVING bool_and({condition(casefold)})
)"""
