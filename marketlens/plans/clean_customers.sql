-- Distinct customer rows.
-- DuckDB over the landed tables; CSV null tokens count as null.
WITH c AS (
  SELECT CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_id END AS customer_id, CASE WHEN customer_unique_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_unique_id END AS customer_unique_id, CASE WHEN customer_zip_code_prefix IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_zip_code_prefix END AS customer_zip_code_prefix, CASE WHEN customer_city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_city END AS customer_city, CASE WHEN customer_state IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_state END AS customer_state
  FROM shop_customers
)
SELECT DISTINCT * FROM c
