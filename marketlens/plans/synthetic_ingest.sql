-- The contact load's verdict over the list as it stands.
WITH s AS (SELECT CASE WHEN customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE customer_id END AS customer_id, CASE WHEN name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE name END AS name, CASE WHEN email IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE email END AS email, CASE WHEN city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL ELSE city END AS city FROM synthetic_customers),
s_g AS (SELECT *, count(*) AS copies FROM s GROUP BY ALL),
s_f AS (
  SELECT copies,
         (customer_id IS NULL OR name IS NULL OR email IS NULL OR city IS NULL) AS missing_values,
         coalesce(NOT regexp_full_match(customer_id, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'), false) AS malformed_id,
         false AS unrealistic_price,
         false AS impossible_state,
         (email IS NOT NULL AND NOT coalesce(regexp_matches(email, '^[^@]+@[^@]+\.[^@]'), false)) AS bad_email
  FROM s_g
),
s_t AS (
  SELECT 'synthetic_customers' AS dataset, coalesce(sum(copies), 0) AS rows,
         coalesce(sum(CASE WHEN missing_values OR malformed_id OR unrealistic_price OR impossible_state OR bad_email THEN copies ELSE copies - 1 END), 0) AS bad_rows,
         coalesce(sum(copies - 1), 0) AS duplicate,
         coalesce(sum(CASE WHEN missing_values THEN copies ELSE 0 END), 0) AS missing_values,
         coalesce(sum(CASE WHEN malformed_id THEN copies ELSE 0 END), 0) AS malformed_id,
         coalesce(sum(CASE WHEN unrealistic_price THEN copies ELSE 0 END), 0) AS unrealistic_price,
         coalesce(sum(CASE WHEN impossible_state THEN copies ELSE 0 END), 0) AS impossible_state,
         coalesce(sum(CASE WHEN bad_email THEN copies ELSE 0 END), 0) AS bad_email
  FROM s_f
),
v AS (SELECT CASE WHEN rows > 0 THEN CAST(greatest(1, 10 - (100 * bad_rows + rows - 1) // rows) AS INTEGER) END AS score FROM s_t)
SELECT 'synthetic_customers' AS dataset, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM synthetic_customers)) AS duplicate_rows,
       count(*) FILTER (WHERE NOT coalesce(regexp_matches(email, '^[^@]+@[^@]+\.[^@]'), false)) AS invalid_emails,
       (SELECT score FROM v) AS score,
       CASE WHEN (SELECT score FROM v) >= 7 THEN 'PASSED' ELSE 'FAILED' END AS status,
       coalesce((SELECT score FROM v) >= 7, false) AS loaded
FROM synthetic_customers
