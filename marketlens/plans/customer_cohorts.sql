-- Persons active in each month after their first; CSV null tokens count as null.
WITH o AS (
  SELECT customer_id, date_trunc('month',
         CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d') END) AS month
  FROM shop_orders WHERE order_status = 'delivered'
),
a AS (
  SELECT DISTINCT c.customer_unique_id AS person, o.month
  FROM o JOIN shop_customers c USING (customer_id)
  WHERE o.month IS NOT NULL AND c.customer_unique_id NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') AND customer_id NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
),
f AS (SELECT person, min(month) AS first FROM a GROUP BY 1),
s AS (SELECT first, count(*) AS size FROM f GROUP BY 1)
SELECT strftime(first, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', first, month) AS INTEGER) AS months_later,
       any_value(size) AS cohort_size, count(*) AS active, count(*) / any_value(size) AS share
FROM a JOIN f USING (person) JOIN s USING (first)
GROUP BY first, month
