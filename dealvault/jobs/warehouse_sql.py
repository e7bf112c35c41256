"""Reference SQL (DuckDB) of the warehouse runs and the reports on deals over time."""

from __future__ import annotations

from dealvault.jobs.load_sql import backfill
from dealvault.jobs.sql_fragments import BUSINESS, DEALS, RULES_NORM, condition, h, hash_diff, matches
from dealvault.jobs.vault_sql import LANDING, VAULT

_COLUMNS = [c.strip() for c in BUSINESS.split(",")]
_GREATEST = ", ".join(f"{c} DESC NULLS LAST" for c in ["product_hash_diff"] + _COLUMNS[1:])
_ATTRIBUTES = "product_name, product_description, category, brand, product_rating, product_image, shop_name, shop_link, price"
_SAT = f"product_hash_key, product_hash_diff, {_ATTRIBUTES}, load_date, record_source"

STAYS = f"""states AS (
  SELECT *, row_number() OVER () AS rid FROM (
    SELECT {BUSINESS}, product_hash_diff, TIMESTAMP '2025-01-01 00:00:00' AS moment, 0 AS gone FROM latest
    UNION ALL
    SELECT {BUSINESS}, {hash_diff()}, change_ts, 0 FROM records WHERE copy_no = 1
    UNION ALL
    SELECT product_base_id, {', '.join(['NULL'] * (len(_COLUMNS) - 1))}, NULL, change_ts, 1 FROM classified WHERE outcome = 'tombstone')
),
last_states AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_base_id, moment ORDER BY gone DESC, {_GREATEST}) AS k FROM states)
  WHERE k = 1
),
{matches('last_states', name='state_match')},
inside AS (
  SELECT s.product_base_id, d.deal_name, s.moment, s.gone = 0 AND m.rid IS NOT NULL AS is_in
  FROM last_states s CROSS JOIN deals d LEFT JOIN state_match m ON m.rid = s.rid AND m.deal_name = d.deal_name
),
turns AS (
  SELECT * FROM (SELECT *, lag(is_in, 1, false) OVER (PARTITION BY product_base_id, deal_name ORDER BY moment) AS was_in FROM inside)
  WHERE is_in <> was_in
),
stays AS (
  SELECT product_base_id, deal_name, entered_at, left_at FROM (
    SELECT *, moment AS entered_at, lead(moment) OVER (PARTITION BY product_base_id, deal_name ORDER BY moment) AS left_at FROM turns)
  WHERE is_in
)"""

DEAL_MEMBERSHIP_CHANGES = f"WITH {LANDING}, {STAYS} SELECT * FROM stays"

DIM_PRODUCT_DEALS = f"""WITH {VAULT}, {STAYS},
sales AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_deal_hash_key
    ORDER BY month DESC NULLS LAST, load_date DESC, revenue_hash_diff DESC) AS k FROM sat_product_deal)
  WHERE k = 1
)
SELECT p.product_business_key AS product_base_id, d.deal_business_key AS deal_name, c.product_name, c.category, c.brand,
       c.product_rating, c.shop_name, c.price, s.month, s.revenue, s.quantity,
       EXISTS (SELECT 1 FROM stays t WHERE t.left_at IS NULL AND t.product_base_id = p.product_business_key
               AND t.deal_name = d.deal_business_key) AS is_member
FROM link_product_deal k
JOIN hub_product p ON p.product_hash_key = k.product_hash_key
JOIN hub_deal d ON d.deal_hash_key = k.deal_hash_key
JOIN history c ON c.product_hash_key = k.product_hash_key AND c.is_current = 1
JOIN sales s ON s.product_deal_hash_key = k.product_deal_hash_key"""

DEAL_MONTHLY_GROWTH = f"""WITH {VAULT},
sold AS (
  SELECT deal_name, product_base_id, revenue, TRY_CAST(month || '-01' AS DATE) AS moment FROM pair_latest
  WHERE regexp_full_match(month, '[0-9]{{4}}-[0-9]{{2}}') AND TRY_CAST(month || '-01' AS DATE) IS NOT NULL
),
steps AS (
  SELECT coalesce(n.deal_name, b.deal_name) AS deal_name, coalesce(n.moment, CAST(b.moment + INTERVAL 1 MONTH AS DATE)) AS moment,
         n.moment IS NOT NULL AS is_now, b.moment IS NOT NULL AS was, coalesce(n.revenue, 0) - coalesce(b.revenue, 0) AS change
  FROM sold n FULL JOIN sold b
    ON b.deal_name = n.deal_name AND b.product_base_id = n.product_base_id AND n.moment = CAST(b.moment + INTERVAL 1 MONTH AS DATE)
)
SELECT deal_name, strftime(moment, '%Y-%m') AS month, CAST(count(*) FILTER (is_now AND NOT was) AS BIGINT) AS n_added,
       CAST(count(*) FILTER (was AND NOT is_now) AS BIGINT) AS n_dropped, CAST(sum(change) AS DECIMAL(38,2)) AS revenue_change
FROM steps WHERE moment <= (SELECT max(moment) FROM sold) GROUP BY deal_name, moment"""

DEAL_ONBOARDING = f"""WITH {RULES_NORM}, {DEALS}, {backfill('deals')}
SELECT deal_name, CASE WHEN deal_name IN (SELECT deal_name FROM loaded_deals WHERE deal_name IS NOT NULL)
         THEN TIMESTAMP '2025-01-01 00:00:00' ELSE TIMESTAMP '2025-02-01 00:00:00' END AS load_date,
       CAST(count(*) AS BIGINT) AS n_products
FROM backfill GROUP BY 1, 2"""

VAULT_DRIFT = f"""WITH {LANDING},
newest AS (
  SELECT *, product_base_id AS rid FROM (
    SELECT *, row_number() OVER (PARTITION BY product_base_id
      ORDER BY change_timestamp DESC, operation_type = 'd' DESC, {_GREATEST}) AS k
    FROM (SELECT *, {hash_diff()} AS product_hash_diff FROM product_changes_log WHERE operation_type IN ('c', 'u', 'r', 'd')))
  WHERE k = 1
),
{matches('newest', name='newest_match')},
events AS (
  SELECT product_base_id, load_date, 0 AS gone FROM l
  UNION ALL SELECT product_base_id, change_ts, 1 FROM classified WHERE outcome = 'tombstone'
),
last_event AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_base_id ORDER BY load_date DESC, gone DESC) AS k FROM events)
  WHERE k = 1
),
compared AS (
  SELECT n.product_base_id, n.operation_type, CAST(n.change_timestamp AS TIMESTAMP) AS source_time, e.load_date AS vault_time, e.gone,
         n.product_base_id IN (SELECT rid FROM newest_match) AS wanted
  FROM newest n LEFT JOIN last_event e ON e.product_base_id = n.product_base_id
)
SELECT product_base_id, problem, source_time, vault_time FROM (
  SELECT *, CASE WHEN operation_type = 'd' THEN CASE WHEN gone = 0 AND vault_time <= source_time THEN 'not_deleted' END
                 WHEN wanted AND vault_time IS NULL THEN 'missing'
                 WHEN wanted AND vault_time < source_time THEN 'stale' END AS problem
  FROM compared)
WHERE problem IS NOT NULL"""


def _satellite(rows: str) -> str:
    return f"""SELECT DISTINCT {_SAT} FROM (
    SELECT {BUSINESS}, product_hash_key, product_hash_diff, max(load_date) AS load_date, max(record_source) AS record_source
    FROM landed WHERE {rows} GROUP BY ALL)"""


WAREHOUSE_RESUME = f"""WITH {LANDING},
images AS (
  SELECT *, row_number() OVER (PARTITION BY {BUSINESS}, image_ts, early ORDER BY partition, "offset") AS copy,
         bool_or(early) OVER (PARTITION BY {BUSINESS}, image_ts) AS seen_early
  FROM (SELECT *, CAST("timestamp" AS TIMESTAMP) < TIMESTAMP '2025-04-01 00:00:00' AS early FROM records)
),
landed AS (
  SELECT {BUSINESS}, product_hash_key, product_hash_diff, load_date, record_source, true AS early FROM backfill
  UNION ALL
  SELECT {BUSINESS}, {h('CAST(product_base_id AS VARCHAR)')}, {hash_diff()}, change_ts, 'cdc_kafka', early
  FROM images WHERE copy = 1 AND (early OR NOT seen_early) AND rid IN (SELECT rid FROM feed_match)
),
first_sat AS ({_satellite('early')}),
all_sat AS ({_satellite('true')}),
stored AS (
  SELECT * FROM first_sat
  UNION ALL
  SELECT * FROM all_sat a WHERE NOT EXISTS (
    SELECT 1 FROM first_sat f WHERE f.product_hash_key = a.product_hash_key AND f.product_hash_diff = a.product_hash_diff
      AND f.load_date = a.load_date)
),
followed AS (
  SELECT *, lead(load_date) OVER (PARTITION BY product_hash_key ORDER BY load_date,
    {', '.join(f'{c} ASC NULLS FIRST' for c in ['product_hash_diff', *_ATTRIBUTES.split(', '), 'record_source'])}) AS nxt
  FROM stored
)
SELECT {_SAT}, coalesce(nxt, TIMESTAMP '9999-12-31 23:59:59') AS load_end_date, CASE WHEN nxt IS NULL THEN 1 ELSE 0 END AS is_current
FROM followed"""

SOURCE_CHANGE_SYNC = f"""WITH {RULES_NORM}, {DEALS},
changes AS (
  SELECT *, row_number() OVER () AS rid FROM (
    SELECT {BUSINESS}, CAST(change_timestamp AS TIMESTAMP) AS change_ts, min(operation_type) AS op
    FROM product_changes_log WHERE operation_type IN ('c', 'u', 'r') GROUP BY {BUSINESS}, change_timestamp)
),
{matches('changes', name='change_match')}
SELECT {', '.join(f'c.{c}' for c in _COLUMNS)}, m.deal_name, c.change_ts AS load_date, 'cdc_kafka' AS record_source,
       {h('CAST(c.product_base_id AS VARCHAR)')} AS product_hash_key, {h('m.deal_name')} AS deal_hash_key,
       {h("CAST(c.product_base_id AS VARCHAR) || '||' || m.deal_name")} AS product_deal_hash_key,
       {hash_diff('c.product_name', 'c.price', 'c.revenue')} AS product_hash_diff, c.op AS operation_type, c.change_ts AS change_timestamp
FROM changes c JOIN change_match m ON m.rid = c.rid
UNION ALL
SELECT product_base_id, {', '.join(['NULL'] * len(_COLUMNS))}, CAST(change_timestamp AS TIMESTAMP), 'cdc_kafka_delete',
       NULL, NULL, NULL, NULL, 'd', CAST(change_timestamp AS TIMESTAMP)
FROM product_changes_log WHERE operation_type = 'd'"""

MEMBERSHIP_AUDIT = f"""WITH {LANDING},
states AS (
  SELECT *, row_number() OVER () AS rid FROM (
    SELECT {BUSINESS}, product_hash_diff, TIMESTAMP '2025-01-01 00:00:00' AS moment, 0 AS gone, NULL::INTEGER AS part, NULL::BIGINT AS off FROM latest
    UNION ALL
    SELECT {BUSINESS}, {hash_diff()}, change_ts, 0, partition, "offset" FROM records WHERE copy_no = 1
    UNION ALL
    SELECT product_base_id, {', '.join(['NULL'] * (len(_COLUMNS) - 1))}, NULL, change_ts, 1, partition, "offset" FROM classified WHERE outcome = 'tombstone')
),
last_states AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_base_id, moment
    ORDER BY gone DESC, {_GREATEST}, part NULLS FIRST, off) AS k FROM states)
  WHERE k = 1
),
tested AS (
  SELECT p.rid, r.deal_name, list(r.rule_no ORDER BY r.rule_no) FILTER (WHERE NOT {condition()}) AS failed
  FROM last_states p CROSS JOIN rules_norm r GROUP BY p.rid, r.deal_name
),
turns AS (
  SELECT * FROM (
    SELECT *, lag(is_in, 1, false) OVER (PARTITION BY product_base_id, deal_name ORDER BY moment) AS was_in FROM (
      SELECT s.*, t.deal_name, t.failed, s.gone = 0 AND t.failed IS NULL AS is_in FROM last_states s JOIN tested t ON t.rid = s.rid))
  WHERE is_in <> was_in
)
SELECT product_base_id, deal_name, moment AS changed_at,
       CASE WHEN is_in THEN 'entered' WHEN gone = 1 THEN 'deleted' ELSE 'left' END AS event,
       part AS partition, off AS "offset", CASE WHEN is_in OR gone = 1 THEN []::INTEGER[] ELSE failed END AS failed_rules
FROM turns"""

SOURCE_REPLICA = f"""WITH {LANDING},
states AS (
  SELECT {BUSINESS}, product_hash_diff, CAST(updated_at AS TIMESTAMP) AS moment, 0 AS gone FROM latest
  UNION ALL
  SELECT {BUSINESS}, {hash_diff()}, change_ts, 0 FROM records WHERE copy_no = 1
  UNION ALL
  SELECT product_base_id, {', '.join(['NULL'] * (len(_COLUMNS) - 1))}, NULL, change_ts, 1 FROM classified WHERE outcome = 'tombstone'
)
SELECT {BUSINESS}, moment AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product_base_id ORDER BY moment DESC, gone DESC, {_GREATEST}) AS k FROM states)
WHERE k = 1 AND gone = 0"""


def _merged(name: str) -> str:
    return f"nfc_normalize(lower(trim(regexp_replace({name}, '[\\s\\p{{Z}}]+', ' ', 'g'))))"


BRAND_MARKET_SHARE = f"""WITH monthly AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_base_id, month
      ORDER BY updated_at DESC, {_GREATEST}, created_at DESC NULLS LAST) AS k
    FROM (SELECT *, {hash_diff()} AS product_hash_diff FROM products WHERE regexp_full_match(month, '[0-9]{{4}}-(0[1-9]|1[0-2])')))
  WHERE k = 1
),
brands AS (
  SELECT month, {_merged('category')} AS category, nullif({_merged('brand')}, '') AS brand, count(*) AS n_products, sum(revenue) AS revenue
  FROM monthly GROUP BY ALL
)
SELECT month, category, brand, n_products, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY month, category) AS DOUBLE), 0) AS share
FROM brands"""

REFERENCE = {
    "membership_audit": MEMBERSHIP_AUDIT,
    "source_replica": SOURCE_REPLICA,
    "brand_market_share": BRAND_MARKET_SHARE,
    "source_change_sync": SOURCE_CHANGE_SYNC,
    "warehouse_resume": WAREHOUSE_RESUME,
    "deal_onboarding": DEAL_ONBOARDING,
    "deal_membership_changes": DEAL_MEMBERSHIP_CHANGES,
    "dim_product_deals": DIM_PRODUCT_DEALS,
    "deal_monthly_growth": DEAL_MONTHLY_GROWTH,
    "vault_drift": VAULT_DRIFT,
}
