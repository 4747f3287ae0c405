-- Items sold and item revenue per seller and purchase month (earliest parseable purchase time per order).
-- DuckDB over the landed tables; CSV null tokens count as null.
WITH o AS (
  SELECT CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_id END AS order_id,
         min(CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')
                  WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d') END) AS ts
  FROM shop_orders
  GROUP BY 1
),
i AS (
  SELECT CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_id END AS order_id,
         CASE WHEN seller_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE seller_id END AS seller_id, price
  FROM order_items
)
SELECT i.seller_id, strftime(o.ts, '%Y-%m') AS month, count(*) AS items_sold,
       CAST(round(sum(i.price), 2) AS DOUBLE) AS revenue
FROM i JOIN o ON i.order_id = o.order_id
WHERE o.ts IS NOT NULL
GROUP BY 1, 2
ORDER BY 1 NULLS LAST, 2
