-- Per seller: items of delivered orders, mean days from purchase to carrier hand-off,
-- and the share handed to the carrier after the shipping limit.
-- DuckDB over the landed tables; CSV null tokens count as null.
WITH o AS (
  SELECT CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_id END AS order_id,
         min(CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d') END) AS purchased,
         min(CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d') END) AS handed
  FROM shop_orders
  WHERE order_status = 'delivered'
  GROUP BY 1
),
i AS (
  SELECT CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_id END AS order_id,
         CASE WHEN seller_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE seller_id END AS seller_id,
         CASE WHEN regexp_full_match(CASE WHEN shipping_limit_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE shipping_limit_date END, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(CASE WHEN shipping_limit_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE shipping_limit_date END, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(CASE WHEN shipping_limit_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE shipping_limit_date END, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(CASE WHEN shipping_limit_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE shipping_limit_date END, '%Y-%m-%d') END AS limit_ts
  FROM order_items
),
r AS (
  SELECT i.seller_id,
         CASE WHEN o.purchased IS NOT NULL AND o.handed IS NOT NULL
              THEN (epoch(o.handed) - epoch(o.purchased)) / 86400.0 END AS days,
         CASE WHEN o.handed IS NOT NULL AND i.limit_ts IS NOT NULL THEN o.handed > i.limit_ts END AS late
  FROM i JOIN o ON i.order_id = o.order_id
)
SELECT seller_id, count(*) AS delivered_items, round(avg(days), 6) AS avg_days_to_carrier,
       count(*) FILTER (WHERE late) AS late_handoffs, count(late) AS checked_handoffs,
       CASE WHEN count(late) > 0 THEN (count(*) FILTER (WHERE late)) / count(late) END AS late_share
FROM r
GROUP BY seller_id
ORDER BY delivered_items DESC, seller_id NULLS LAST
