-- Bad values per load and column beside all earlier loads; null tokens count as null.
WITH
tokens AS (SELECT ['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'] AS t),
rows_of AS (
  SELECT 'orders' AS dataset, order_id AS id, to_json(o)::JSON AS r FROM shop_orders o
  UNION ALL SELECT 'items', order_id, to_json(i)::JSON FROM order_items i
  UNION ALL SELECT 'payments', order_id, to_json(p)::JSON FROM order_payments p
  UNION ALL SELECT 'customers', customer_id, to_json(c)::JSON FROM shop_customers c
),
bought AS (
  SELECT order_id, strftime(min(
         CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d') END), '%Y-%m') AS load
  FROM shop_orders GROUP BY 1
),
loads AS (
  SELECT unnest(['orders', 'items', 'payments']) AS dataset, order_id AS id, load FROM bought
  UNION ALL
  SELECT 'customers', customer_id, min(load) FROM shop_orders JOIN bought USING (order_id) GROUP BY 2
),
cells AS (
  SELECT dataset, load, unnest(json_keys(r)) AS column_name, r
  FROM rows_of JOIN loads USING (dataset, id), tokens
  WHERE load IS NOT NULL AND NOT list_contains(t, id)
),
texts AS (
  SELECT dataset, load, column_name, json_extract_string(r, '$.' || column_name) AS v FROM cells
),
counts AS (
  SELECT dataset, column_name, load, count(*) AS rows, count(*) FILTER (
    v IS NULL OR list_contains(t, v) OR (
      (column_name LIKE '%_date' OR column_name IN ('order_purchase_timestamp', 'order_approved_at'))
      AND coalesce(
        CASE WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(v, '%Y-%m-%d %H:%M:%S')
             WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(v, '%Y-%m-%d') END) IS NULL)) AS bad
  FROM texts, tokens GROUP BY 1, 2, 3
),
past AS (
  SELECT *, sum(rows) OVER w AS past_rows, sum(bad) OVER w AS past_bad FROM counts
  WINDOW w AS (PARTITION BY dataset, column_name ORDER BY load
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT dataset, column_name, load, rows, bad, past_bad / past_rows AS earlier_share,
       coalesce(100 * (bad * past_rows - past_bad * rows) > 5 * rows * past_rows, false) AS worse
FROM past
