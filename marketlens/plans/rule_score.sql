-- Every row against the quality rules; a 1-10 grade per dataset.
-- DuckDB over the landed tables; CSV null tokens count as null.
WITH c AS (
  SELECT CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_id END AS customer_id, CASE WHEN customer_unique_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_unique_id END AS customer_unique_id, CASE WHEN customer_zip_code_prefix IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_zip_code_prefix END AS customer_zip_code_prefix, CASE WHEN customer_city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_city END AS customer_city, CASE WHEN customer_state IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_state END AS customer_state
  FROM shop_customers
),
c_g AS (SELECT *, count(*) AS copies FROM c GROUP BY ALL),
c_f AS (
  SELECT copies,
         (customer_id IS NULL OR customer_unique_id IS NULL OR customer_zip_code_prefix IS NULL OR customer_city IS NULL OR customer_state IS NULL) AS missing_values,
         (coalesce(NOT regexp_full_match(customer_id, '[0-9a-f]{32}'), false) OR coalesce(NOT regexp_full_match(customer_unique_id, '[0-9a-f]{32}'), false)) AS malformed_id,
         false AS unrealistic_price,
         coalesce(NOT regexp_full_match(customer_state, '[A-Z]{2}'), false) AS impossible_state,
         false AS bad_email
  FROM c_g
),
c_t AS (
  SELECT 'customers' AS dataset, coalesce(sum(copies), 0) AS rows, count(*) AS distinct_rows,
         coalesce(sum(CASE WHEN missing_values OR malformed_id OR unrealistic_price OR impossible_state OR bad_email THEN copies ELSE copies - 1 END), 0) AS bad_rows,
         coalesce(sum(copies - 1), 0) AS duplicate,
         coalesce(sum(CASE WHEN missing_values THEN copies ELSE 0 END), 0) AS missing_values,
         coalesce(sum(CASE WHEN malformed_id THEN copies ELSE 0 END), 0) AS malformed_id,
         coalesce(sum(CASE WHEN unrealistic_price THEN copies ELSE 0 END), 0) AS unrealistic_price,
         coalesce(sum(CASE WHEN impossible_state THEN copies ELSE 0 END), 0) AS impossible_state,
         coalesce(sum(CASE WHEN bad_email THEN copies ELSE 0 END), 0) AS bad_email
  FROM c_f
),
o AS (
  SELECT CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_id END AS order_id, CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_id END AS customer_id, CASE WHEN order_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_status END AS order_status, CASE WHEN order_purchase_timestamp IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_purchase_timestamp END AS order_purchase_timestamp, CASE WHEN order_approved_at IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_approved_at END AS order_approved_at, CASE WHEN order_delivered_carrier_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_delivered_carrier_date END AS order_delivered_carrier_date, CASE WHEN order_delivered_customer_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_delivered_customer_date END AS order_delivered_customer_date, CASE WHEN order_estimated_delivery_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_estimated_delivery_date END AS order_estimated_delivery_date
  FROM shop_orders
),
o_g AS (SELECT *, count(*) AS copies FROM o GROUP BY ALL),
o_f AS (
  SELECT copies,
         (order_id IS NULL OR customer_id IS NULL OR order_status IS NULL OR order_purchase_timestamp IS NULL) AS missing_values,
         (coalesce(NOT regexp_full_match(order_id, '[0-9a-f]{32}'), false) OR coalesce(NOT regexp_full_match(customer_id, '[0-9a-f]{32}'), false)) AS malformed_id,
         false AS unrealistic_price,
         (coalesce(order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved'), false) OR coalesce((CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d') END) < (CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d') END), false) OR (coalesce(NOT (regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false) AND order_purchase_timestamp IS NOT NULL) OR (coalesce(NOT (regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false) AND order_approved_at IS NOT NULL) OR (coalesce(NOT (regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false) AND order_delivered_carrier_date IS NOT NULL) OR (coalesce(NOT (regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false) AND order_delivered_customer_date IS NOT NULL) OR (coalesce(NOT (regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false) AND order_estimated_delivery_date IS NOT NULL)) AS impossible_state,
         false AS bad_email
  FROM o_g
),
o_t AS (
  SELECT 'orders' AS dataset, coalesce(sum(copies), 0) AS rows, count(*) AS distinct_rows,
         coalesce(sum(CASE WHEN missing_values OR malformed_id OR unrealistic_price OR impossible_state OR bad_email THEN copies ELSE copies - 1 END), 0) AS bad_rows,
         coalesce(sum(copies - 1), 0) AS duplicate,
         coalesce(sum(CASE WHEN missing_values THEN copies ELSE 0 END), 0) AS missing_values,
         coalesce(sum(CASE WHEN malformed_id THEN copies ELSE 0 END), 0) AS malformed_id,
         coalesce(sum(CASE WHEN unrealistic_price THEN copies ELSE 0 END), 0) AS unrealistic_price,
         coalesce(sum(CASE WHEN impossible_state THEN copies ELSE 0 END), 0) AS impossible_state,
         coalesce(sum(CASE WHEN bad_email THEN copies ELSE 0 END), 0) AS bad_email
  FROM o_f
),
i AS (
  SELECT CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_id END AS order_id, order_item_id, CASE WHEN product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE product_id END AS product_id, CASE WHEN seller_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE seller_id END AS seller_id, CASE WHEN shipping_limit_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE shipping_limit_date END AS shipping_limit_date, price, freight_value
  FROM order_items
),
i_g AS (SELECT *, count(*) AS copies FROM i GROUP BY ALL),
i_f AS (
  SELECT copies,
         (order_id IS NULL OR order_item_id IS NULL OR product_id IS NULL OR seller_id IS NULL OR shipping_limit_date IS NULL OR price IS NULL OR freight_value IS NULL) AS missing_values,
         (coalesce(NOT regexp_full_match(order_id, '[0-9a-f]{32}'), false) OR coalesce(NOT regexp_full_match(product_id, '[0-9a-f]{32}'), false) OR coalesce(NOT regexp_full_match(seller_id, '[0-9a-f]{32}'), false)) AS malformed_id,
         coalesce(price <= 0 OR price > 100000, false) OR coalesce(freight_value < 0, false) AS unrealistic_price,
         (coalesce(NOT (regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false) AND shipping_limit_date IS NOT NULL) AS impossible_state,
         false AS bad_email
  FROM i_g
),
i_t AS (
  SELECT 'items' AS dataset, coalesce(sum(copies), 0) AS rows, count(*) AS distinct_rows,
         coalesce(sum(CASE WHEN missing_values OR malformed_id OR unrealistic_price OR impossible_state OR bad_email THEN copies ELSE copies - 1 END), 0) AS bad_rows,
         coalesce(sum(copies - 1), 0) AS duplicate,
         coalesce(sum(CASE WHEN missing_values THEN copies ELSE 0 END), 0) AS missing_values,
         coalesce(sum(CASE WHEN malformed_id THEN copies ELSE 0 END), 0) AS malformed_id,
         coalesce(sum(CASE WHEN unrealistic_price THEN copies ELSE 0 END), 0) AS unrealistic_price,
         coalesce(sum(CASE WHEN impossible_state THEN copies ELSE 0 END), 0) AS impossible_state,
         coalesce(sum(CASE WHEN bad_email THEN copies ELSE 0 END), 0) AS bad_email
  FROM i_f
),
p AS (
  SELECT CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_id END AS order_id, payment_sequential, CASE WHEN payment_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE payment_type END AS payment_type, payment_installments, payment_value
  FROM order_payments
),
p_g AS (SELECT *, count(*) AS copies FROM p GROUP BY ALL),
p_f AS (
  SELECT copies,
         (order_id IS NULL OR payment_sequential IS NULL OR payment_type IS NULL OR payment_installments IS NULL OR payment_value IS NULL) AS missing_values,
         coalesce(NOT regexp_full_match(order_id, '[0-9a-f]{32}'), false) AS malformed_id,
         coalesce(payment_value < 0, false) AS unrealistic_price,
         false AS impossible_state,
         false AS bad_email
  FROM p_g
),
p_t AS (
  SELECT 'payments' AS dataset, coalesce(sum(copies), 0) AS rows, count(*) AS distinct_rows,
         coalesce(sum(CASE WHEN missing_values OR malformed_id OR unrealistic_price OR impossible_state OR bad_email THEN copies ELSE copies - 1 END), 0) AS bad_rows,
         coalesce(sum(copies - 1), 0) AS duplicate,
         coalesce(sum(CASE WHEN missing_values THEN copies ELSE 0 END), 0) AS missing_values,
         coalesce(sum(CASE WHEN malformed_id THEN copies ELSE 0 END), 0) AS malformed_id,
         coalesce(sum(CASE WHEN unrealistic_price THEN copies ELSE 0 END), 0) AS unrealistic_price,
         coalesce(sum(CASE WHEN impossible_state THEN copies ELSE 0 END), 0) AS impossible_state,
         coalesce(sum(CASE WHEN bad_email THEN copies ELSE 0 END), 0) AS bad_email
  FROM p_f
),
s AS (
  SELECT CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_id END AS customer_id, CASE WHEN name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE name END AS name, CASE WHEN email IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE email END AS email, CASE WHEN city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE city END AS city
  FROM synthetic_customers
),
s_g AS (SELECT *, count(*) AS copies FROM s GROUP BY ALL),
s_f AS (
  SELECT copies,
         (customer_id IS NULL OR name IS NULL OR email IS NULL OR city IS NULL) AS missing_values,
         coalesce(NOT regexp_full_match(customer_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'), false) AS malformed_id,
         false AS unrealistic_price,
         false AS impossible_state,
         (email IS NOT NULL AND NOT coalesce(regexp_matches(email, '^[^@]+@[^@]+\.[^@]'), false)) AS bad_email
  FROM s_g
),
s_t AS (
  SELECT 'synthetic_customers' AS dataset, coalesce(sum(copies), 0) AS rows, count(*) AS distinct_rows,
         coalesce(sum(CASE WHEN missing_values OR malformed_id OR unrealistic_price OR impossible_state OR bad_email THEN copies ELSE copies - 1 END), 0) AS bad_rows,
         coalesce(sum(copies - 1), 0) AS duplicate,
         coalesce(sum(CASE WHEN missing_values THEN copies ELSE 0 END), 0) AS missing_values,
         coalesce(sum(CASE WHEN malformed_id THEN copies ELSE 0 END), 0) AS malformed_id,
         coalesce(sum(CASE WHEN unrealistic_price THEN copies ELSE 0 END), 0) AS unrealistic_price,
         coalesce(sum(CASE WHEN impossible_state THEN copies ELSE 0 END), 0) AS impossible_state,
         coalesce(sum(CASE WHEN bad_email THEN copies ELSE 0 END), 0) AS bad_email
  FROM s_f
),
t AS (
  SELECT * FROM c_t
  UNION ALL SELECT * FROM o_t
  UNION ALL SELECT * FROM i_t
  UNION ALL SELECT * FROM p_t
  UNION ALL SELECT * FROM s_t
)
SELECT dataset, rows, bad_rows, CASE WHEN rows > 0 THEN CAST(greatest(1, 10 - (100 * bad_rows + rows - 1) // rows) AS INTEGER) END AS score, list_sort(list_filter([CASE WHEN duplicate > 0 THEN 'duplicate' END, CASE WHEN missing_values > 0 THEN 'missing_values' END, CASE WHEN malformed_id > 0 THEN 'malformed_id' END, CASE WHEN unrealistic_price > 0 THEN 'unrealistic_price' END, CASE WHEN impossible_state > 0 THEN 'impossible_state' END, CASE WHEN bad_email > 0 THEN 'bad_email' END], lambda x: x IS NOT NULL)) AS issues
FROM t
