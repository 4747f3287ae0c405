-- The ten sellers with the highest item revenue, freight excluded.
-- DuckDB over the landed tables; CSV null tokens count as null.
WITH i AS (
  SELECT CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_id END AS order_id, order_item_id, CASE WHEN product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE product_id END AS product_id, CASE WHEN seller_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE seller_id END AS seller_id, CASE WHEN shipping_limit_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE shipping_limit_date END AS shipping_limit_date, price, freight_value
  FROM order_items
),
g AS (SELECT seller_id, count(*) AS items_sold, CAST(round(sum(price), 2) AS DOUBLE) AS revenue FROM i GROUP BY seller_id)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, seller_id ASC NULLS LAST) AS INTEGER) AS rank,
       seller_id, items_sold, revenue
FROM g
ORDER BY rank
LIMIT 10
