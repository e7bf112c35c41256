"""Reference SQL (DuckDB) of the loading jobs in ``load_jobs``."""

from __future__ import annotations

from dealvault.jobs.sql_fragments import BUSINESS, DEALS, RULES_NORM, h, hash_diff, latest, matches

LOAD_TIME = "TIMESTAMP '2025-01-01 00:00:00'"


def backfill(deals: str) -> str:
    """Landing rows of the latest source versions for the deals in CTE ``deals``."""
    return f"""{latest()},
cur AS (SELECT product_base_id AS rid, * FROM latest),
{matches('cur')},
backfill AS (
  SELECT {', '.join('c.' + x.strip() for x in BUSINESS.split(','))}, m.deal_name,
         {LOAD_TIME} AS load_date, 'initial_load' AS record_source,
         {h('CAST(c.product_base_id AS VARCHAR)')} AS product_hash_key,
         {h('m.deal_name')} AS deal_hash_key,
         {h("CAST(c.product_base_id AS VARCHAR) || '||' || m.deal_name")} AS product_deal_hash_key,
         {hash_diff('c.product_name', 'c.price', 'c.revenue')} AS product_hash_diff,
         CAST(NULL AS VARCHAR) AS operation_type, CAST(NULL AS TIMESTAMP) AS change_timestamp
  FROM cur c JOIN deal_match m ON m.rid = c.rid
  WHERE m.deal_name IN (SELECT deal_name FROM {deals})
)"""


NEW_DEALS_CTE = """new_deals AS (
  SELECT deal_name FROM deals
  WHERE deal_name NOT IN (SELECT deal_name FROM loaded_deals WHERE deal_name IS NOT NULL)
)"""

INITIAL_LOAD = f"WITH {RULES_NORM}, {DEALS}, {NEW_DEALS_CTE}, {backfill('new_deals')} SELECT * FROM backfill"
STAGING_APPEND = INITIAL_LOAD
DEAL_BACKFILL_NAMED = f"WITH {RULES_NORM}, {DEALS}, {backfill('deals')} SELECT * FROM backfill"
NEW_DEALS = f"WITH {RULES_NORM}, {DEALS}, {NEW_DEALS_CTE} SELECT * FROM new_deals"
EXISTING_DEALS = "SELECT DISTINCT deal_name FROM loaded_deals WHERE deal_name IS NOT NULL"

LINEAGE_STAMP = f"SELECT {BUSINESS}, {LOAD_TIME} AS load_date, 'initial_load' AS record_source FROM products"

PRODUCT_HASH_KEY = f"""SELECT product_base_id, {h('CAST(product_base_id AS VARCHAR)')} AS product_hash_key
FROM (SELECT DISTINCT product_base_id FROM products)"""
DEAL_HASH_KEY = f"WITH {RULES_NORM}, {DEALS} SELECT deal_name, {h('deal_name')} AS deal_hash_key FROM deals"
LINK_HASH_KEY = f"""WITH {RULES_NORM}, {DEALS}, {latest()},
cur AS (SELECT product_base_id AS rid, * FROM latest),
{matches('cur')}
SELECT rid AS product_base_id, deal_name, {h("CAST(rid AS VARCHAR) || '||' || deal_name")} AS product_deal_hash_key
FROM deal_match"""
PRODUCT_HASH_DIFF = f"""SELECT product_base_id, product_name, price, revenue, {hash_diff()} AS product_hash_diff
FROM (SELECT DISTINCT product_base_id, product_name, price, revenue FROM products)"""
REVENUE_HASH_DIFF = f"""SELECT revenue, month, quantity,
  {h("CAST(revenue AS VARCHAR) || '||' || month || '||' || CAST(quantity AS VARCHAR)")} AS revenue_hash_diff
FROM (SELECT DISTINCT revenue, month, quantity FROM products)"""

HASH_KEY_COLLISIONS = f"""WITH {RULES_NORM}, {DEALS}, {latest()},
cur AS (SELECT product_base_id AS rid, * FROM latest),
{matches('cur')},
k AS (
  SELECT 'product' AS kind, {h('CAST(id AS VARCHAR)')} AS hash_key, CAST(id AS VARCHAR) AS bk
  FROM (SELECT product_base_id AS id FROM products UNION SELECT product_base_id FROM product_changes_log)
  UNION ALL
  SELECT 'deal', {h('n')}, n FROM (SELECT deal_name AS n FROM deals UNION SELECT deal_name FROM loaded_deals WHERE deal_name IS NOT NULL)
  UNION ALL
  SELECT 'link', {h("CAST(rid AS VARCHAR) || '||' || deal_name")}, CAST(rid AS VARCHAR) || '|' || deal_name FROM deal_match
)
SELECT kind, hash_key, CAST(count(DISTINCT bk) AS BIGINT) AS n_keys FROM k GROUP BY kind, hash_key HAVING count(DISTINCT bk) >= 2"""

CLUSTERED_WRITE = "SELECT *, strftime(CAST(updated_at AS TIMESTAMP), '%Y%m') AS updated_month FROM products"

SNAPSHOT_HANDOVER = f"""WITH {latest(where="updated_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'")}
SELECT {BUSINESS}, 'r' AS operation_type, CAST(updated_at AS TIMESTAMP) AS change_timestamp, 'snapshot' AS source FROM latest
UNION ALL
SELECT {BUSINESS}, operation_type, CAST(change_timestamp AS TIMESTAMP), 'changes' FROM product_changes_log
WHERE change_timestamp >= TIMESTAMPTZ '2025-01-01 00:00:00+00'"""

CHANGE_LOG_POLL = """SELECT * FROM product_changes_log
WHERE change_timestamp > TIMESTAMPTZ '2025-03-01 00:00:00+00' AND change_timestamp <= TIMESTAMPTZ '2025-03-08 00:00:00+00'"""

_LOAD_DATE = """CASE
  WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(t, '%Y-%m-%dT%H:%M:%S')
  WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d') END"""

BULK_LOAD = f"""SELECT * FROM (
  SELECT product_base_id, coalesce(product_name, '') AS product_name, '' AS product_description, '' AS category,
         CAST(NULL AS VARCHAR) AS brand, CAST(NULL AS FLOAT) AS product_rating, CAST(NULL AS VARCHAR) AS product_image,
         '' AS shop_name, CAST(NULL AS VARCHAR) AS shop_link, CAST(0 AS DECIMAL(18,2)) AS revenue, '' AS month,
         CAST(0 AS DECIMAL(18,2)) AS price, CAST(0 AS BIGINT) AS quantity, coalesce(deal_name, '') AS deal_name,
         {_LOAD_DATE} AS load_date, '' AS record_source, CAST(0 AS BIGINT) AS product_hash_key,
         CAST(0 AS BIGINT) AS deal_hash_key, CAST(0 AS BIGINT) AS product_deal_hash_key,
         CAST(0 AS BIGINT) AS product_hash_diff, CAST(NULL AS VARCHAR) AS operation_type,
         CAST(NULL AS TIMESTAMP) AS change_timestamp
  FROM (SELECT *, regexp_replace(load_date, '^\\s+|\\s+$', '', 'g') AS t FROM sparse_landing)
) WHERE load_date IS NOT NULL"""

REFERENCE = {
    "initial_load": INITIAL_LOAD,
    "staging_append": STAGING_APPEND,
    "deal_backfill_named": DEAL_BACKFILL_NAMED,
    "new_deals": NEW_DEALS,
    "existing_deals": EXISTING_DEALS,
    "lineage_stamp": LINEAGE_STAMP,
    "product_hash_key": PRODUCT_HASH_KEY,
    "deal_hash_key": DEAL_HASH_KEY,
    "link_hash_key": LINK_HASH_KEY,
    "product_hash_diff": PRODUCT_HASH_DIFF,
    "revenue_hash_diff": REVENUE_HASH_DIFF,
    "hash_key_collisions": HASH_KEY_COLLISIONS,
    "clustered_write": CLUSTERED_WRITE,
    "snapshot_handover": SNAPSHOT_HANDOVER,
    "change_log_poll": CHANGE_LOG_POLL,
    "bulk_load": BULK_LOAD,
}
