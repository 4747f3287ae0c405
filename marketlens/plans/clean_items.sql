-- Distinct item rows, shipping limit parsed.
-- DuckDB over the landed tables; CSV null tokens count as null.
WITH i AS (
  SELECT CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_id END AS order_id, order_item_id, CASE WHEN product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE product_id END AS product_id, CASE WHEN seller_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE seller_id END AS seller_id, CASE WHEN shipping_limit_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE shipping_limit_date END AS shipping_limit_date, price, freight_value
  FROM order_items
),
d AS (SELECT DISTINCT * FROM i)
SELECT order_id, order_item_id, product_id, seller_id, CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(shipping_limit_date, '%Y-%m-%d') END AS shipping_limit_date,
       price, freight_value
FROM d
