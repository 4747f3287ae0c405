-- Pairs of products in two or more common orders, and their lift.
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders,
       count(*) * (SELECT count(DISTINCT order_id) FROM b)
         / (any_value(nx.n)::DOUBLE * any_value(ny.n)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN n nx ON nx.product_id = x.product_id JOIN n ny ON ny.product_id = y.product_id
GROUP BY 1, 2 HAVING count(*) >= 2
