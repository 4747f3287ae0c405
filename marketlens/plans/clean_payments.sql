-- Distinct payment rows.
-- DuckDB over the landed tables; CSV null tokens count as null.
WITH p AS (
  SELECT CASE WHEN order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE order_id END AS order_id, payment_sequential, CASE WHEN payment_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE payment_type END AS payment_type, payment_installments, payment_value
  FROM order_payments
)
SELECT DISTINCT * FROM p
