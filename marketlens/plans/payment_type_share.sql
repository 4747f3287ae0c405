-- Each payment type's share of the total of the rounded type totals.
-- DuckDB over the landed tables; CSV null tokens count as null.
WITH p AS (
  SELECT CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_id END AS order_id, payment_sequential, CASE WHEN payment_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE payment_type END AS payment_type, payment_installments, payment_value
  FROM order_payments
),
g AS (SELECT payment_type, CAST(round(sum(payment_value), 2) AS DOUBLE) AS total_value FROM p GROUP BY payment_type)
SELECT payment_type, total_value,
       CASE WHEN sum(total_value) OVER () <> 0 THEN total_value / sum(total_value) OVER () END AS share
FROM g
ORDER BY total_value DESC NULLS LAST, payment_type ASC NULLS LAST
