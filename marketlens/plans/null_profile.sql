-- Missing values (nulls or CSV null tokens) per column of the four order exports.
SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS null_count FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_unique_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_unique_id IS NULL OR customer_unique_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS null_count FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_zip_code_prefix' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_zip_code_prefix IS NULL OR customer_zip_code_prefix IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS null_count FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_city' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_city IS NULL OR customer_city IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS null_count FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_state' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_state IS NULL OR customer_state IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS null_count FROM shop_customers
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_status IS NULL OR order_status IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_purchase_timestamp IS NULL OR order_purchase_timestamp IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_approved_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_approved_at IS NULL OR order_approved_at IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_delivered_carrier_date IS NULL OR order_delivered_carrier_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_customer_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_delivered_customer_date IS NULL OR order_delivered_customer_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS null_count FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_estimated_delivery_date IS NULL OR order_estimated_delivery_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS null_count FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS null_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS null_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE seller_id IS NULL OR seller_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS null_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE shipping_limit_date IS NULL OR shipping_limit_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS null_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_item_id IS NULL) AS null_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, count(*) AS rows, count(*) FILTER (WHERE price IS NULL) AS null_count FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, count(*) AS rows, count(*) FILTER (WHERE freight_value IS NULL) AS null_count FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS null_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE payment_type IS NULL OR payment_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS null_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, count(*) AS rows, count(*) FILTER (WHERE payment_sequential IS NULL) AS null_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, count(*) AS rows, count(*) FILTER (WHERE payment_installments IS NULL) AS null_count FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, count(*) AS rows, count(*) FILTER (WHERE payment_value IS NULL) AS null_count FROM order_payments
