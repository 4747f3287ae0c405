-- Orders whose payments and items differ in value; copies count once.
WITH i AS (
  SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS v
  FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items) GROUP BY 1
),
p AS (
  SELECT order_id, sum(coalesce(payment_value, 0)) AS v
  FROM (SELECT DISTINCT ON (order_id, payment_sequential) * FROM order_payments) GROUP BY 1
)
SELECT order_id, CAST(i.v AS DOUBLE) AS ordered_value, CAST(p.v AS DOUBLE) AS paid_value,
       CAST(coalesce(p.v, 0) - coalesce(i.v, 0) AS DOUBLE) AS difference,
       CASE WHEN i.v IS NULL THEN 'no_items' WHEN p.v IS NULL THEN 'no_payments'
            WHEN p.v < i.v THEN 'underpaid' ELSE 'overpaid' END AS problem
FROM i FULL JOIN p USING (order_id)
WHERE i.v IS DISTINCT FROM p.v
