-- Payments, rounded value and mean value per installment by payment type and installments.
-- DuckDB over the landed tables; CSV null tokens count as null.
WITH p AS (
  SELECT CASE WHEN payment_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE payment_type END AS payment_type,
         payment_installments, payment_value
  FROM order_payments
)
SELECT payment_type, payment_installments, count(*) AS payments,
       CAST(round(sum(payment_value), 2) AS DOUBLE) AS total_value,
       avg(CASE WHEN payment_installments > 0
                THEN CAST(payment_value AS DOUBLE) / payment_installments END) AS avg_installment_value
FROM p
GROUP BY 1, 2
ORDER BY 1 NULLS LAST, 2 NULLS LAST
