-- Rows, distinct rows and excess copies per dataset.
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
s AS (
  SELECT CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_id END AS customer_id, CASE WHEN name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE name END AS name, CASE WHEN email IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE email END AS email, CASE WHEN city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE city END AS city
  FROM synthetic_customers
)
SELECT dataset, rows, distinct_rows, rows - distinct_rows AS duplicate_rows
FROM (
  SELECT 'customers' AS dataset, (SELECT count(*) FROM c) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM c)) AS distinct_rows
  UNION ALL SELECT 'orders' AS dataset, (SELECT count(*) FROM o) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM o)) AS distinct_rows
  UNION ALL SELECT 'items' AS dataset, (SELECT count(*) FROM i) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM i)) AS distinct_rows
  UNION ALL SELECT 'payments' AS dataset, (SELECT count(*) FROM p) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM p)) AS distinct_rows
  UNION ALL SELECT 'synthetic_customers' AS dataset, (SELECT count(*) FROM s) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM s)) AS distinct_rows
)
