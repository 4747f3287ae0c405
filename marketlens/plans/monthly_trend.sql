-- Monthly payment rows, distinct orders and revenue for purchases from 2017 on.
-- DuckDB over the landed tables; CSV null tokens count as null.
WITH o AS (
  SELECT CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_id END AS order_id, CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_id END AS customer_id, CASE WHEN order_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_status END AS order_status, CASE WHEN order_purchase_timestamp IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_purchase_timestamp END AS order_purchase_timestamp, CASE WHEN order_approved_at IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_approved_at END AS order_approved_at, CASE WHEN order_delivered_carrier_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_delivered_carrier_date END AS order_delivered_carrier_date, CASE WHEN order_delivered_customer_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_delivered_customer_date END AS order_delivered_customer_date, CASE WHEN order_estimated_delivery_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_estimated_delivery_date END AS order_estimated_delivery_date
  FROM shop_orders
),
p AS (
  SELECT CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_id END AS order_id, payment_sequential, CASE WHEN payment_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE payment_type END AS payment_type, payment_installments, payment_value
  FROM order_payments
),
j AS (
  SELECT o.order_id, CASE WHEN regexp_full_match(o.order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(o.order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d') END AS t, p.payment_value
  FROM o JOIN p ON o.order_id = p.order_id
)
SELECT strftime(t, '%Y-%m') AS month, count(*) AS orders, count(DISTINCT order_id) AS distinct_orders,
       CAST(round(sum(payment_value), 2) AS DOUBLE) AS revenue
FROM j
WHERE t >= TIMESTAMP '2017-01-01 00:00:00'
GROUP BY month
ORDER BY month
