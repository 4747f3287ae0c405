-- Spending on delivered orders per person; CSV null tokens count as null.
WITH o AS (
  SELECT order_id, min(customer_id) FILTER (WHERE customer_id NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS customer_id,
    min(order_status) FILTER (WHERE order_status NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS order_status,
    min(CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
        THEN try_cast(order_purchase_timestamp AS TIMESTAMP) END) AS purchased_at
  FROM shop_orders GROUP BY 1),
c AS (
  SELECT customer_id, min(customer_unique_id) FILTER (WHERE customer_unique_id NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS person
  FROM shop_customers GROUP BY 1),
p AS (
  SELECT order_id, sum(payment_value) AS paid
  FROM (SELECT DISTINCT ON (order_id, payment_sequential) * FROM order_payments) GROUP BY 1),
v AS (
  SELECT person, count(*) AS orders, coalesce(sum(paid), 0) AS spent, max(purchased_at) AS last_order
  FROM o JOIN c USING (customer_id) LEFT JOIN p USING (order_id)
  WHERE order_status = 'delivered' AND person IS NOT NULL GROUP BY 1)
SELECT person AS customer_unique_id, orders, CAST(spent AS DOUBLE) AS spent, last_order,
  date_diff('day', last_order, (SELECT max(purchased_at) FROM o)) AS days_since,
  CAST(sum(spent) OVER (ORDER BY spent DESC) AS DOUBLE) / nullif(CAST(sum(spent) OVER () AS DOUBLE), 0) AS revenue_share
FROM v
