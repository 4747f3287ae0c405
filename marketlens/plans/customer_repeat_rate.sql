-- Persons with a delivered order, and those with more than one, per customer state.
-- DuckDB over the landed tables; CSV null tokens count as null.
WITH o AS (
  SELECT CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_id END AS order_id,
         CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_id END AS customer_id
  FROM shop_orders
  WHERE order_status = 'delivered'
),
c AS (
  SELECT CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_id END AS customer_id,
         CASE WHEN customer_state IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_state END AS customer_state,
         CASE WHEN customer_unique_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_unique_id END AS customer_unique_id
  FROM shop_customers
),
p AS (
  SELECT c.customer_state, c.customer_unique_id, count(DISTINCT o.order_id) AS orders
  FROM o JOIN c ON o.customer_id = c.customer_id
  WHERE o.order_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT customer_state, count(*) AS persons, count(*) FILTER (WHERE orders > 1) AS repeat_persons,
       count(*) FILTER (WHERE orders > 1) / count(*) AS repeat_share
FROM p
GROUP BY customer_state
ORDER BY persons DESC, customer_state NULLS LAST
