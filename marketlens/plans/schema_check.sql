-- Required columns each export lacks, from the table columns only.
WITH required(dataset, table_name, pos, column_name) AS (VALUES
  ('customers', 'shop_customers', 1, 'customer_id'),
  ('customers', 'shop_customers', 2, 'customer_unique_id'),
  ('customers', 'shop_customers', 3, 'customer_zip_code_prefix'),
  ('customers', 'shop_customers', 4, 'customer_city'),
  ('customers', 'shop_customers', 5, 'customer_state'),
  ('orders', 'shop_orders', 1, 'order_id'),
  ('orders', 'shop_orders', 2, 'customer_id'),
  ('orders', 'shop_orders', 3, 'order_status'),
  ('orders', 'shop_orders', 4, 'order_purchase_timestamp'),
  ('items', 'order_items', 1, 'order_id'),
  ('items', 'order_items', 2, 'order_item_id'),
  ('items', 'order_items', 3, 'product_id'),
  ('items', 'order_items', 4, 'seller_id'),
  ('items', 'order_items', 5, 'price'),
  ('items', 'order_items', 6, 'freight_value'),
  ('payments', 'order_payments', 1, 'order_id'),
  ('payments', 'order_payments', 2, 'payment_sequential'),
  ('payments', 'order_payments', 3, 'payment_type'),
  ('payments', 'order_payments', 4, 'payment_installments'),
  ('payments', 'order_payments', 5, 'payment_value')
),
checked AS (
  SELECT r.dataset, r.pos, r.column_name, c.column_name IS NULL AS absent
  FROM required r LEFT JOIN information_schema.columns c
    ON c.table_name = r.table_name AND c.column_name = r.column_name
)
SELECT dataset,
       coalesce(list(column_name ORDER BY pos) FILTER (WHERE absent), CAST([] AS VARCHAR[])) AS missing_columns,
       CASE WHEN bool_or(absent) THEN 'SCHEMA ERROR' ELSE 'OK' END AS status
FROM checked
GROUP BY dataset
