"""Reference SQL (DuckDB) of the change-feed jobs in ``feed_jobs``, written
with DuckDB's JSON functions, independently of the Spark VARIANT path."""

from __future__ import annotations

from dealvault.jobs.sql_fragments import RULES_NORM, hash_diff, h, matches

_INT_TEXT = "'[+-]?[0-9]+'"
_DEC_TEXT = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"


def _t(f: str) -> str:
    return f"json_type(img, '$.{f}')"


def _s(f: str) -> str:
    return f"json_extract_string(img, '$.{f}')"


def _present(f: str) -> str:
    return f"coalesce({_t(f)} <> 'NULL', false)"


def _integer(f: str) -> str:
    return (
        f"CASE WHEN {_t(f)} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({_s(f)} AS BIGINT) "
        f"WHEN {_t(f)} = 'VARCHAR' AND regexp_full_match({_s(f)}, {_INT_TEXT}) THEN TRY_CAST({_s(f)} AS BIGINT) END"
    )


def _money(f: str) -> str:
    return (
        f"CASE WHEN {_t(f)} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({_s(f)} AS DECIMAL(18,2)) "
        f"WHEN {_t(f)} = 'VARCHAR' AND regexp_full_match({_s(f)}, {_DEC_TEXT}) THEN TRY_CAST({_s(f)} AS DECIMAL(18,2)) END"
    )


_REQUIRED = ["product_base_id", "product_name", "category", "price", "revenue", "month"]
_REQ_REASON = "CASE " + " ".join(f"WHEN NOT {_present(f)} THEN 'missing_{f}'" for f in _REQUIRED) + " END"

FEED = f"""
valid_json AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS jv FROM change_messages
),
msg AS (
  SELECT *, coalesce(json_type(jv) = 'OBJECT', false) AS is_json FROM valid_json
),
env AS (
  SELECT *,
    CASE WHEN is_json THEN coalesce(json_extract_string(jv, '$.op'), 'c') END AS op,
    is_json AND coalesce(json_type(jv, '$.before') = 'OBJECT' AND len(json_keys(jv, '$.before')) > 0, false) AS has_before,
    is_json AND coalesce(json_type(jv, '$.after') = 'OBJECT' AND len(json_keys(jv, '$.after')) > 0, false) AS has_after
  FROM msg
),
routed AS (
  SELECT *, CASE WHEN side = 'before' THEN json_extract(jv, '$.before')
                 WHEN side = 'after' THEN json_extract(jv, '$.after') END AS img
  FROM (SELECT *, CASE WHEN op = 'd' AND has_before THEN 'before'
                       WHEN op IN ('c', 'u', 'r') AND has_after THEN 'after' END AS side FROM env)
),
typed AS (
  SELECT partition, "offset", "timestamp", key, value, is_json, op, has_before, has_after, side,
    {_integer('product_base_id')} AS product_base_id,
    {_s('product_name')} AS product_name,
    {_s('product_description')} AS product_description,
    {_s('category')} AS category,
    {_s('brand')} AS brand,
    TRY_CAST({_s('product_rating')} AS FLOAT) AS product_rating,
    {_s('product_image')} AS product_image,
    {_s('shop_name')} AS shop_name,
    {_s('shop_link')} AS shop_link,
    {_money('revenue')} AS revenue,
    {_s('month')} AS month,
    {_money('price')} AS price,
    TRY_CAST({_s('quantity')} AS BIGINT) AS quantity,
    try_strptime({_s('change_timestamp')}, '%Y-%m-%d %H:%M:%S') AS image_ts,
    CASE WHEN side = 'after' THEN {_REQ_REASON} END AS required_reason
  FROM routed
),
checked AS (
  SELECT *,
    CASE WHEN side = 'after' AND required_reason IS NULL THEN
      CASE WHEN product_base_id IS NULL THEN 'bad_product_base_id'
           WHEN price IS NULL THEN 'bad_price'
           WHEN revenue IS NULL THEN 'bad_revenue' END END AS type_reason
  FROM typed
),
classified AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN NOT is_json THEN 'bad_json'
         WHEN op NOT IN ('c', 'u', 'r', 'd') THEN 'unknown_op'
         WHEN side IS NULL THEN 'empty_image'
         WHEN op = 'd' AND product_base_id IS NULL THEN 'empty_image'
         WHEN op = 'd' THEN 'tombstone'
         WHEN required_reason IS NOT NULL THEN required_reason
         WHEN type_reason IS NOT NULL THEN type_reason
         ELSE 'valid' END AS outcome,
    coalesce(image_ts, CAST("timestamp" AS TIMESTAMP)) AS change_ts
  FROM checked
),
records AS (
  SELECT *, row_number() OVER (
      PARTITION BY product_base_id, product_name, product_description, category, brand, product_rating,
                   product_image, shop_name, shop_link, revenue, month, price, quantity, image_ts
      ORDER BY partition, "offset") AS copy_no,
    row_number() OVER () AS rid
  FROM classified WHERE outcome = 'valid'
)"""

_REC_COLS = (
    "partition, \"offset\", product_base_id, product_name, product_description, category, brand, product_rating, "
    "product_image, shop_name, shop_link, revenue, month, price, quantity"
)

CDC_DECODE = f"WITH {FEED} SELECT partition, \"offset\", is_json, op, has_before, has_after FROM classified WHERE value IS NOT NULL"
CDC_ROUTE = f"WITH {FEED} SELECT partition, \"offset\", op, side, product_base_id FROM classified WHERE is_json AND side IS NOT NULL"
VALIDATE_REQUIRED = f"WITH {FEED} SELECT partition, \"offset\", required_reason AS reason FROM classified WHERE is_json AND side = 'after'"
VALIDATE_TYPES = (
    f"WITH {FEED} SELECT partition, \"offset\", type_reason AS reason FROM classified "
    "WHERE is_json AND side = 'after' AND required_reason IS NULL"
)
CDC_CHANGE_RECORD = f"""WITH {FEED}
SELECT {_REC_COLS}, op AS operation_type, change_ts AS change_timestamp, change_ts AS load_date,
       'cdc_kafka' AS record_source, {h('CAST(product_base_id AS VARCHAR)')} AS product_hash_key,
       {hash_diff()} AS product_hash_diff
FROM records"""
CDC_DELETE_RECORD = f"""WITH {FEED}
SELECT partition, "offset", product_base_id, 'd' AS operation_type, 'cdc_kafka_delete' AS record_source,
       change_ts AS change_timestamp, change_ts AS load_date
FROM classified WHERE outcome = 'tombstone'"""

FEED_OUTCOMES = f"""WITH {FEED}, {RULES_NORM},
{matches('records')},
per AS (
  SELECT CASE WHEN c.outcome <> 'valid' THEN c.outcome
              WHEN r.copy_no > 1 THEN 'duplicate'
              WHEN EXISTS (SELECT 1 FROM deal_match m WHERE m.rid = r.rid) THEN 'loaded'
              ELSE 'no_deal' END AS outcome
  FROM classified c LEFT JOIN records r ON r.partition = c.partition AND r."offset" = c."offset"
)
SELECT outcome, CAST(count(*) AS BIGINT) AS n FROM per GROUP BY outcome"""

BATCH_DEDUP = f"""WITH {FEED}, {RULES_NORM},
{matches('records')},
tagged AS (SELECT r.*, m.deal_name FROM records r JOIN deal_match m ON m.rid = r.rid)
SELECT partition, "offset", product_base_id, deal_name FROM (
  SELECT *, row_number() OVER (PARTITION BY product_base_id, deal_name, op, product_name, price, revenue, month
                               ORDER BY partition, "offset") AS k
  FROM tagged) WHERE k = 1"""

STREAM_DEDUP = f"WITH {FEED} SELECT partition, \"offset\" FROM records WHERE copy_no = 1"

LATE_CHANGE_REPORT = f"""WITH {FEED}
SELECT partition, "offset", product_base_id,
       CAST(epoch(CAST("timestamp" AS TIMESTAMP)) - epoch(image_ts) AS BIGINT) AS lag_seconds
FROM records WHERE image_ts IS NOT NULL AND epoch(CAST("timestamp" AS TIMESTAMP)) - epoch(image_ts) > 3600"""

BUSIEST_PRODUCTS = """
WITH k AS (SELECT TRY_CAST(key AS BIGINT) AS product_base_id FROM change_messages
           WHERE regexp_full_match(key, '[+-]?[0-9]+')),
c AS (SELECT product_base_id, count(*) AS n FROM k WHERE product_base_id IS NOT NULL GROUP BY 1),
t AS (SELECT sum(n) AS total FROM c)
SELECT CAST(row_number() OVER (ORDER BY n DESC, product_base_id) AS INTEGER) AS rank, product_base_id,
       CAST(n AS BIGINT) AS n, n / total AS share
FROM c, t ORDER BY n DESC, product_base_id LIMIT 10"""

CHANGES_PER_OPERATION = "SELECT operation_type, CAST(count(*) AS BIGINT) AS n FROM product_changes_log GROUP BY 1"

_STATS = """stats AS (SELECT partition, min("offset") AS first_offset, max("offset") + 1 AS end_offset
                   FROM change_messages GROUP BY partition)"""

FEED_OFFSET_STATS = f"""WITH {_STATS}
SELECT partition, first_offset, end_offset, end_offset - first_offset AS n_messages FROM stats
UNION ALL
SELECT CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(sum(end_offset - first_offset) AS BIGINT) FROM stats"""

FEED_BACKLOG = f"""WITH {_STATS},
pos AS (SELECT group_id, partition, committed_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, partition ORDER BY committed_at DESC, committed_offset DESC) AS k
  FROM consumer_commits) WHERE k = 1),
g AS (SELECT DISTINCT group_id FROM consumer_commits)
SELECT g.group_id, s.partition, s.end_offset, coalesce(p.committed_offset, s.first_offset) AS position,
       s.end_offset - coalesce(p.committed_offset, s.first_offset) AS backlog
FROM g CROSS JOIN stats s LEFT JOIN pos p ON p.group_id = g.group_id AND p.partition = s.partition"""

FEED_RATE_PER_WINDOW = """
SELECT CAST(time_bucket(INTERVAL 1 HOUR, CAST("timestamp" AS TIMESTAMP)) AS TIMESTAMP) AS window_start, partition,
       CAST(count(*) AS BIGINT) AS n
FROM change_messages GROUP BY 1, 2"""

CHANGE_STREAM_READ = 'SELECT key, value, partition, "offset", "timestamp" FROM change_messages WHERE value IS NOT NULL'

QUARANTINE_REPORT = f"""WITH {FEED}
SELECT partition, "offset", key, value, CAST("timestamp" AS TIMESTAMP) AS "timestamp", outcome AS reason
FROM classified WHERE outcome NOT IN ('valid', 'tombstone')"""

FEED_FRESHNESS = f"""WITH {FEED},
own AS (SELECT partition, max(image_ts) AS newest_change FROM records GROUP BY partition),
newest AS (SELECT partition, max(CAST("timestamp" AS TIMESTAMP)) AS newest_message FROM change_messages GROUP BY partition)
SELECT n.partition, newest_message, newest_change,
       CAST(epoch((SELECT max(newest_message) FROM newest)) - epoch(newest_change) AS BIGINT) AS lag_seconds
FROM newest n LEFT JOIN own o ON o.partition = n.partition"""

REFERENCE = {
    "feed_freshness": FEED_FRESHNESS,
    "quarantine_report": QUARANTINE_REPORT,
    "cdc_decode": CDC_DECODE,
    "cdc_route": CDC_ROUTE,
    "validate_required": VALIDATE_REQUIRED,
    "validate_types": VALIDATE_TYPES,
    "cdc_change_record": CDC_CHANGE_RECORD,
    "cdc_delete_record": CDC_DELETE_RECORD,
    "feed_outcomes": FEED_OUTCOMES,
    "batch_dedup": BATCH_DEDUP,
    "stream_dedup": STREAM_DEDUP,
    "late_change_report": LATE_CHANGE_REPORT,
    "busiest_products": BUSIEST_PRODUCTS,
    "changes_per_operation": CHANGES_PER_OPERATION,
    "feed_offset_stats": FEED_OFFSET_STATS,
    "feed_backlog": FEED_BACKLOG,
    "feed_rate_per_window": FEED_RATE_PER_WINDOW,
    "change_stream_read": CHANGE_STREAM_READ,
}
