"""Reference SQL (DuckDB) of the landing, vault and history jobs.

The landing ``L`` is the backfill of every configured deal at
2025-01-01 00:00:00 plus the deal-tagged, de-duplicated valid images of the
change feed.
"""

from __future__ import annotations

from dealvault.jobs.feed_sql import FEED
from dealvault.jobs.load_sql import backfill
from dealvault.jobs.sql_fragments import BUSINESS, DEALS, RULES_NORM, h, hash_diff, money, matches

_BIZ = [c.strip() for c in BUSINESS.split(",")]
_R = ", ".join(f"r.{c}" for c in _BIZ)

LANDING = f"""{RULES_NORM}, {DEALS}, {backfill('deals')}, {FEED},
{matches('records', name='feed_match')},
feed_rows AS (
  SELECT {_R}, m.deal_name, r.change_ts AS load_date, 'cdc_kafka' AS record_source,
         {h('CAST(r.product_base_id AS VARCHAR)')} AS product_hash_key,
         {h('m.deal_name')} AS deal_hash_key,
         {h("CAST(r.product_base_id AS VARCHAR) || '||' || m.deal_name")} AS product_deal_hash_key,
         {hash_diff('r.product_name', 'r.price', 'r.revenue')} AS product_hash_diff,
         r.op AS operation_type, r.change_ts AS change_timestamp
  FROM records r JOIN feed_match m ON m.rid = r.rid
  WHERE r.copy_no = 1
),
l AS (SELECT * FROM backfill UNION ALL SELECT * FROM feed_rows)"""

_SAT_ATTRS = "product_name, product_description, category, brand, product_rating, product_image, shop_name, shop_link, price"
_SAT = f"product_hash_key, product_hash_diff, {_SAT_ATTRS}, load_date, record_source"
_ORDER_ASC = ", ".join(f"{c} ASC NULLS FIRST" for c in ["load_date", "product_hash_diff"] + _SAT_ATTRS.split(", ") + ["record_source"])
_ORDER_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in ["load_date", "product_hash_diff"] + _SAT_ATTRS.split(", ") + ["record_source"])

VAULT = f"""{LANDING},
stg_product AS (
  SELECT {BUSINESS}, product_hash_key, product_hash_diff, max(load_date) AS load_date, max(record_source) AS record_source
  FROM l GROUP BY ALL
),
stg_product_deals AS (
  SELECT product_base_id, deal_name, product_hash_key, deal_hash_key, product_deal_hash_key,
         max(load_date) AS load_date, max(record_source) AS record_source
  FROM l GROUP BY ALL
),
hub_product AS (
  SELECT product_hash_key, product_base_id AS product_business_key, load_date, record_source FROM (
    SELECT *, row_number() OVER (PARTITION BY product_hash_key ORDER BY load_date, record_source, product_base_id) AS k
    FROM stg_product) WHERE k = 1
),
hub_deal AS (
  SELECT deal_hash_key, deal_name AS deal_business_key, load_date, record_source FROM (
    SELECT *, row_number() OVER (PARTITION BY deal_hash_key ORDER BY load_date, record_source, deal_name) AS k
    FROM stg_product_deals WHERE deal_name IS NOT NULL) WHERE k = 1
),
link_product_deal AS (
  SELECT product_deal_hash_key, product_hash_key, deal_hash_key, load_date, record_source FROM (
    SELECT *, row_number() OVER (PARTITION BY product_deal_hash_key
                                 ORDER BY load_date, record_source, product_hash_key, deal_hash_key) AS k
    FROM stg_product_deals WHERE product_hash_key IS NOT NULL AND deal_hash_key IS NOT NULL) WHERE k = 1
),
sat_product AS (SELECT DISTINCT {_SAT} FROM stg_product),
sat_product_deal AS (
  SELECT DISTINCT product_deal_hash_key,
         {h(f"{money('revenue')} || '||' || coalesce(month, 'None') || '||' || coalesce(CAST(quantity AS VARCHAR), 'None')")} AS revenue_hash_diff,
         revenue, month, quantity, load_date, record_source
  FROM l
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_hash_key ORDER BY {_ORDER_ASC}) AS INTEGER) AS rn,
            CAST(row_number() OVER (PARTITION BY product_hash_key ORDER BY {_ORDER_DESC}) AS INTEGER) AS rn_desc,
            lead(load_date) OVER (PARTITION BY product_hash_key ORDER BY {_ORDER_ASC}) AS next_load_date,
            lag(price) OVER (PARTITION BY product_hash_key ORDER BY {_ORDER_ASC}) AS prev_price
  FROM sat_product
),
history AS (
  SELECT {_SAT}, coalesce(next_load_date, TIMESTAMP '9999-12-31 23:59:59') AS load_end_date,
         CASE WHEN next_load_date IS NULL THEN 1 ELSE 0 END AS is_current
  FROM ranked
),
pair_latest AS (
  SELECT s.*, p.product_base_id, p.deal_name FROM (
    SELECT *, row_number() OVER (PARTITION BY product_deal_hash_key, month ORDER BY load_date DESC, revenue_hash_diff DESC) AS k
    FROM sat_product_deal) s
  JOIN (SELECT DISTINCT product_deal_hash_key, product_base_id, deal_name FROM stg_product_deals) p
    ON p.product_deal_hash_key = s.product_deal_hash_key
  WHERE s.k = 1
)"""

ROWS_PER_DEAL = f"WITH {LANDING} SELECT deal_name, CAST(count(*) AS BIGINT) AS n FROM l GROUP BY deal_name"
STG_PRODUCT = f"WITH {VAULT} SELECT * FROM stg_product"
STG_PRODUCT_DEALS = f"WITH {VAULT} SELECT * FROM stg_product_deals"
HUB_PRODUCT = f"WITH {VAULT} SELECT * FROM hub_product"
HUB_DEAL = f"WITH {VAULT} SELECT * FROM hub_deal"
LINK_PRODUCT_DEAL = f"WITH {VAULT} SELECT * FROM link_product_deal"
SAT_PRODUCT = f"WITH {VAULT} SELECT * FROM sat_product"
SAT_PRODUCT_DEAL = f"WITH {VAULT} SELECT * FROM sat_product_deal"
VERSION_RANK = f"WITH {VAULT} SELECT {_SAT}, rn, rn_desc FROM ranked"
NEXT_VERSION = f"WITH {VAULT} SELECT {_SAT}, next_load_date FROM ranked"
SAT_PRODUCT_HISTORY = f"WITH {VAULT} SELECT * FROM history"
SATELLITE_COLLAPSE = f"""WITH {VAULT} SELECT {_SAT} FROM (
  SELECT *, row_number() OVER (PARTITION BY product_hash_key, product_hash_diff ORDER BY {_ORDER_DESC}) AS k
  FROM sat_product) WHERE k = 1"""
CURRENT_STATE = f"WITH {VAULT} SELECT {_SAT} FROM history WHERE is_current = 1"
PRODUCT_STATE_AS_OF = f"""WITH {VAULT} SELECT {_SAT}, load_end_date FROM history
WHERE load_date <= TIMESTAMP '2025-04-01 00:00:00' AND TIMESTAMP '2025-04-01 00:00:00' < load_end_date"""
PRICE_CHANGES = f"""WITH {VAULT} SELECT product_hash_key, load_date, prev_price AS old_price, price AS new_price
FROM ranked WHERE rn > 1 AND prev_price IS DISTINCT FROM price"""

_CLOSED = f"""WITH {VAULT},
events AS (
  SELECT DISTINCT {_SAT}, 0 AS is_delete FROM versions
  UNION ALL
  SELECT {h('CAST(product_base_id AS VARCHAR)')}, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
         change_ts, NULL, 1
  FROM classified WHERE outcome = 'tombstone'
),
ordered AS (
  SELECT *, lead(load_date) OVER (PARTITION BY product_hash_key ORDER BY load_date ASC NULLS FIRST, is_delete,
    {', '.join(f'{c} ASC NULLS FIRST' for c in ['product_hash_diff'] + _SAT_ATTRS.split(', ') + ['record_source'])}) AS nxt
  FROM events
)
SELECT {_SAT}, coalesce(nxt, TIMESTAMP '9999-12-31 23:59:59') AS load_end_date,
       CASE WHEN nxt IS NULL THEN 1 ELSE 0 END AS is_current
FROM ordered WHERE is_delete = 0"""

APPLY_DELETES = _CLOSED.replace("FROM versions", "FROM sat_product")
# Every state at every load date: the landing rows themselves.
LIVE_WAREHOUSE = _CLOSED.replace("FROM versions", "FROM l")

TABLE_REBUILD = SAT_PRODUCT_HISTORY
VAULT_REFRESH = SAT_PRODUCT_HISTORY

VAULT_ROW_COUNTS = f"""WITH {VAULT}
SELECT 'stg_products' AS table_name, CAST(count(*) AS BIGINT) AS n FROM l
UNION ALL SELECT 'hub_product', count(*) FROM hub_product
UNION ALL SELECT 'hub_deal', count(*) FROM hub_deal
UNION ALL SELECT 'link_product_deal', count(*) FROM link_product_deal
UNION ALL SELECT 'sat_product_current', count(*) FROM sat_product
UNION ALL SELECT 'sat_product_deal_current', count(*) FROM sat_product_deal
UNION ALL SELECT 'sat_product_history', count(*) FROM history"""

VAULT_INTEGRITY = f"""WITH {VAULT},
nxt AS (SELECT *, lead(load_date) OVER (PARTITION BY product_hash_key ORDER BY {_ORDER_ASC}) AS next_start FROM history)
SELECT 'hub_product_key_dup' AS check_name, CAST(count(*) - count(DISTINCT product_hash_key) AS BIGINT) AS violations FROM hub_product
UNION ALL SELECT 'hub_deal_key_dup', count(*) - count(DISTINCT deal_hash_key) FROM hub_deal
UNION ALL SELECT 'link_key_dup', count(*) - count(DISTINCT product_deal_hash_key) FROM link_product_deal
UNION ALL SELECT 'link_product_orphan', count(*) FROM link_product_deal WHERE product_hash_key NOT IN (SELECT product_hash_key FROM hub_product)
UNION ALL SELECT 'link_deal_orphan', count(*) FROM link_product_deal WHERE deal_hash_key NOT IN (SELECT deal_hash_key FROM hub_deal)
UNION ALL SELECT 'history_current', count(*) FROM (SELECT product_hash_key FROM history GROUP BY 1 HAVING sum(is_current) <> 1)
UNION ALL SELECT 'history_gap', count(*) FROM nxt WHERE next_start IS NOT NULL AND load_end_date <> next_start"""

DEAL_MART = f"""WITH {VAULT}
SELECT deal_name, month, CAST(count(*) AS BIGINT) AS n_products, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM pair_latest GROUP BY deal_name, month"""

TOP_PRODUCTS_PER_DEAL = f"""WITH {VAULT},
rev AS (SELECT deal_name, product_base_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue FROM pair_latest GROUP BY 1, 2)
SELECT deal_name, rank, product_base_id, revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY deal_name ORDER BY revenue DESC, product_base_id) AS INTEGER) AS rank FROM rev
) WHERE rank <= 5"""

DISTINCT_PRODUCTS_PER_DEAL_APPROX = f"""WITH {LANDING}
SELECT deal_name, CAST(count(DISTINCT product_base_id) AS DOUBLE) AS n_products_est FROM l GROUP BY deal_name"""

DEAL_EXITS = f"""WITH {VAULT},
last_state AS (
  SELECT *, product_base_id AS rid FROM (
    SELECT *, row_number() OVER (PARTITION BY product_base_id ORDER BY load_date DESC NULLS LAST,
      product_hash_diff DESC NULLS LAST, {', '.join(f'{c} DESC NULLS LAST' for c in _BIZ[1:])},
      deal_name DESC NULLS LAST, record_source DESC NULLS LAST, product_hash_key DESC NULLS LAST,
      deal_hash_key DESC NULLS LAST, product_deal_hash_key DESC NULLS LAST, operation_type DESC NULLS LAST,
      change_timestamp DESC NULLS LAST) AS k
    FROM l) WHERE k = 1
),
{matches('last_state', name='now_match')}
SELECT DISTINCT s.product_base_id, s.deal_name FROM stg_product_deals s
WHERE s.deal_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM now_match m WHERE m.rid = s.product_base_id AND m.deal_name = s.deal_name)"""

INCREMENTAL_MATERIALIZE = f"""WITH {VAULT},
first_run AS (
  SELECT DISTINCT {h('CAST(product_base_id AS VARCHAR)')} AS product_hash_key FROM l
  WHERE load_date < TIMESTAMP '2025-04-01 00:00:00'
)
SELECT * FROM hub_product WHERE product_hash_key NOT IN (SELECT product_hash_key FROM first_run)"""

CDC_INGEST = f"""WITH {LANDING}
SELECT * FROM feed_rows
UNION ALL
SELECT product_base_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       change_ts, 'cdc_kafka_delete', NULL, NULL, NULL, NULL, 'd', change_ts
FROM classified WHERE outcome = 'tombstone'"""

STREAM_ROWS_PER_DEAL = f"WITH {LANDING} SELECT deal_name, CAST(count(*) AS BIGINT) AS n FROM feed_rows GROUP BY deal_name"

MICROBATCH_COMMIT = """SELECT partition, max("offset") + 1 AS committed_offset FROM change_messages GROUP BY partition"""

DEAL_ENTRIES_PER_MONTH = f"""WITH {VAULT}
SELECT deal_name, strftime(entered, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS n_new_products
FROM (SELECT product_base_id, deal_name, min(load_date) AS entered FROM l WHERE deal_name IS NOT NULL GROUP BY ALL)
GROUP BY 1, 2"""

REFERENCE = {
    "deal_entries_per_month": DEAL_ENTRIES_PER_MONTH,
    "rows_per_deal": ROWS_PER_DEAL,
    "stg_product": STG_PRODUCT,
    "stg_product_deals": STG_PRODUCT_DEALS,
    "hub_product": HUB_PRODUCT,
    "hub_deal": HUB_DEAL,
    "link_product_deal": LINK_PRODUCT_DEAL,
    "sat_product": SAT_PRODUCT,
    "sat_product_deal": SAT_PRODUCT_DEAL,
    "version_rank": VERSION_RANK,
    "next_version": NEXT_VERSION,
    "sat_product_history": SAT_PRODUCT_HISTORY,
    "satellite_collapse": SATELLITE_COLLAPSE,
    "current_state": CURRENT_STATE,
    "product_state_as_of": PRODUCT_STATE_AS_OF,
    "price_changes": PRICE_CHANGES,
    "apply_deletes": APPLY_DELETES,
    "live_warehouse": LIVE_WAREHOUSE,
    "table_rebuild": TABLE_REBUILD,
    "vault_refresh": VAULT_REFRESH,
    "vault_row_counts": VAULT_ROW_COUNTS,
    "vault_integrity": VAULT_INTEGRITY,
    "deal_mart": DEAL_MART,
    "top_products_per_deal": TOP_PRODUCTS_PER_DEAL,
    "distinct_products_per_deal_approx": DISTINCT_PRODUCTS_PER_DEAL_APPROX,
    "deal_exits": DEAL_EXITS,
    "incremental_materialize": INCREMENTAL_MATERIALIZE,
    "cdc_ingest": CDC_INGEST,
    "stream_rows_per_deal": STREAM_ROWS_PER_DEAL,
    "microbatch_commit": MICROBATCH_COMMIT,
}
