-- Distinct order rows, then the five times parsed.
-- DuckDB over the landed tables; CSV null tokens count as null.
WITH o AS (
  SELECT CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_id END AS order_id, CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_id END AS customer_id, CASE WHEN order_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_status END AS order_status, CASE WHEN order_purchase_timestamp IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_purchase_timestamp END AS order_purchase_timestamp, CASE WHEN order_approved_at IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_approved_at END AS order_approved_at, CASE WHEN order_delivered_carrier_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_delivered_carrier_date END AS order_delivered_carrier_date, CASE WHEN order_delivered_customer_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_delivered_customer_date END AS order_delivered_customer_date, CASE WHEN order_estimated_delivery_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_estimated_delivery_date END AS order_estimated_delivery_date
  FROM shop_orders
),
d AS (SELECT DISTINCT * FROM o)
SELECT order_id, customer_id, order_status,
       CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d') END AS order_purchase_timestamp,
       CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d') END AS order_approved_at,
       CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d') END AS order_delivered_carrier_date,
       CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d') END AS order_delivered_customer_date,
       CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d') END AS order_estimated_delivery_date
FROM d
