-- Delivered items per customer state and seller state; CSV null tokens count as null.
WITH c AS (SELECT customer_id, CASE WHEN customer_state NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN customer_state END AS state FROM shop_customers),
s AS (SELECT seller_id, CASE WHEN seller_state NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN seller_state END AS state FROM sellers),
r AS (
  SELECT DISTINCT i.order_id, i.order_item_id, i.freight_value, c.state AS customer_state, s.state AS seller_state
  FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
  LEFT JOIN c ON c.customer_id = o.customer_id LEFT JOIN s ON s.seller_id = i.seller_id
)
SELECT customer_state, seller_state, count(*) AS items, CAST(sum(freight_value) AS DOUBLE) AS freight_value,
       CAST(sum(freight_value) AS DOUBLE) / CAST(sum(sum(freight_value)) OVER () AS DOUBLE) AS freight_share
FROM r GROUP BY 1, 2
