-- Rows written per stored table: the four exports as given.
SELECT 'customers' AS table_name, count(*) AS rows FROM shop_customers
UNION ALL SELECT 'orders', count(*) FROM shop_orders
UNION ALL SELECT 'items', count(*) FROM order_items
UNION ALL SELECT 'payments', count(*) FROM order_payments
