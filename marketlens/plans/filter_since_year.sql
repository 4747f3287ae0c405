-- Orders purchased on or after 1 January 2017, purchase time parsed.
SELECT order_id, customer_id, order_status, t AS order_purchase_timestamp
FROM (SELECT *, CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d') END AS t FROM shop_orders)
WHERE t >= TIMESTAMP '2017-01-01 00:00:00'
