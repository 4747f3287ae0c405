-- Upload log: distinct rows, copies removed and the latest verdict per order export.
-- DuckDB over the landed tables; CSV null tokens count as null.
WITH c AS (
  SELECT CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_id END AS customer_id, CASE WHEN customer_unique_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_unique_id END AS customer_unique_id, CASE WHEN customer_zip_code_prefix IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_zip_code_prefix END AS customer_zip_code_prefix, CASE WHEN customer_city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_city END AS customer_city, CASE WHEN customer_state IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_state END AS customer_state
  FROM shop_customers
),
o AS (
  SELECT CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_id END AS order_id, CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_id END AS customer_id, CASE WHEN order_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_status END AS order_status, CASE WHEN order_purchase_timestamp IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_purchase_timestamp END AS order_purchase_timestamp, CASE WHEN order_approved_at IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_approved_at END AS order_approved_at, CASE WHEN order_delivered_carrier_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_delivered_carrier_date END AS order_delivered_carrier_date, CASE WHEN order_delivered_customer_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_delivered_customer_date END AS order_delivered_customer_date, CASE WHEN order_estimated_delivery_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_estimated_delivery_date END AS order_estimated_delivery_date
  FROM shop_orders
),
i AS (
  SELECT CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_id END AS order_id, order_item_id, CASE WHEN product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE product_id END AS product_id, CASE WHEN seller_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE seller_id END AS seller_id, CASE WHEN shipping_limit_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE shipping_limit_date END AS shipping_limit_date, price, freight_value
  FROM order_items
),
p AS (
  SELECT CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_id END AS order_id, payment_sequential, CASE WHEN payment_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE payment_type END AS payment_type, payment_installments, payment_value
  FROM order_payments
),
r AS (
  SELECT reply_id, dataset, received_at,
         CASE WHEN contains(reply, '```json')
              THEN regexp_replace(split_part(split_part(reply, '```json', 2), '```', 1), '^\s+|\s+$', '', 'g')
              ELSE reply END AS cand
  FROM judge_replies
),
v AS (
  SELECT *, CASE WHEN coalesce(json_valid(cand), false) THEN json_type(cand) = 'OBJECT' ELSE false END AS is_obj
  FROM r
),
verdicts AS (
  SELECT reply_id, dataset, received_at,
         CASE WHEN is_obj THEN 'OK' ELSE 'ERROR' END AS status,
         CASE WHEN is_obj AND json_type(json_extract(cand, '$.quality_score_1_to_10')) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(json_extract(cand, '$.quality_score_1_to_10') AS DOUBLE) END AS score,
         CASE WHEN is_obj THEN try_cast(json_extract(cand, '$.issues_found') AS VARCHAR[]) END AS issues
  FROM v
),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY received_at DESC, reply_id DESC) AS rn
  FROM verdicts
),
profiles AS (
  SELECT 'customers' AS dataset, (SELECT count(*) FROM c) AS all_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM c)) AS rows
  UNION ALL SELECT 'orders', (SELECT count(*) FROM o), (SELECT count(*) FROM (SELECT DISTINCT * FROM o))
  UNION ALL SELECT 'items', (SELECT count(*) FROM i), (SELECT count(*) FROM (SELECT DISTINCT * FROM i))
  UNION ALL SELECT 'payments', (SELECT count(*) FROM p), (SELECT count(*) FROM (SELECT DISTINCT * FROM p))
)
SELECT pr.dataset, pr.rows, pr.all_rows - pr.rows AS duplicates_removed,
       CASE WHEN l.score IS NULL THEN NULL
            WHEN l.score = floor(l.score) THEN CAST(CAST(l.score AS BIGINT) AS VARCHAR) || '/10'
            ELSE CAST(l.score AS VARCHAR) || '/10' END AS score_label,
       CASE WHEN l.status = 'OK' AND coalesce(l.score >= 7, false) THEN 'PASSED' ELSE 'FAILED' END AS status,
       CASE WHEN coalesce(len(l.issues), 0) > 0 THEN array_to_string(l.issues, ', ') ELSE 'None' END AS issues_label
FROM profiles pr LEFT JOIN (SELECT * FROM latest WHERE rn = 1) l ON pr.dataset = l.dataset
