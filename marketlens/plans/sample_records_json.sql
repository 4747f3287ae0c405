-- Each dataset's five-row sample as one JSON array.
WITH s AS (
SELECT 'customers' AS dataset, CAST(row_number() OVER (ORDER BY customer_id ASC NULLS LAST, customer_unique_id ASC NULLS LAST, customer_zip_code_prefix ASC NULLS LAST, customer_city ASC NULLS LAST, customer_state ASC NULLS LAST) AS INTEGER) AS position,
       to_json({'customer_id': customer_id, 'customer_unique_id': customer_unique_id, 'customer_zip_code_prefix': customer_zip_code_prefix, 'customer_city': customer_city, 'customer_state': customer_state}) AS row_json
FROM (SELECT DISTINCT * FROM shop_customers ORDER BY customer_id ASC NULLS LAST, customer_unique_id ASC NULLS LAST, customer_zip_code_prefix ASC NULLS LAST, customer_city ASC NULLS LAST, customer_state ASC NULLS LAST LIMIT 5)
UNION ALL
SELECT 'orders' AS dataset, CAST(row_number() OVER (ORDER BY order_id ASC NULLS LAST, customer_id ASC NULLS LAST, order_status ASC NULLS LAST, order_purchase_timestamp ASC NULLS LAST, order_approved_at ASC NULLS LAST, order_delivered_carrier_date ASC NULLS LAST, order_delivered_customer_date ASC NULLS LAST, order_estimated_delivery_date ASC NULLS LAST) AS INTEGER) AS position,
       to_json({'order_id': order_id, 'customer_id': customer_id, 'order_status': order_status, 'order_purchase_timestamp': order_purchase_timestamp, 'order_approved_at': order_approved_at, 'order_delivered_carrier_date': order_delivered_carrier_date, 'order_delivered_customer_date': order_delivered_customer_date, 'order_estimated_delivery_date': order_estimated_delivery_date}) AS row_json
FROM (SELECT DISTINCT * FROM shop_orders ORDER BY order_id ASC NULLS LAST, customer_id ASC NULLS LAST, order_status ASC NULLS LAST, order_purchase_timestamp ASC NULLS LAST, order_approved_at ASC NULLS LAST, order_delivered_carrier_date ASC NULLS LAST, order_delivered_customer_date ASC NULLS LAST, order_estimated_delivery_date ASC NULLS LAST LIMIT 5)
UNION ALL
SELECT 'items' AS dataset, CAST(row_number() OVER (ORDER BY order_id ASC NULLS LAST, order_item_id ASC NULLS LAST, product_id ASC NULLS LAST, seller_id ASC NULLS LAST, shipping_limit_date ASC NULLS LAST, price ASC NULLS LAST, freight_value ASC NULLS LAST) AS INTEGER) AS position,
       to_json({'order_id': order_id, 'order_item_id': order_item_id, 'product_id': product_id, 'seller_id': seller_id, 'shipping_limit_date': shipping_limit_date, 'price': price, 'freight_value': freight_value}) AS row_json
FROM (SELECT DISTINCT * FROM order_items ORDER BY order_id ASC NULLS LAST, order_item_id ASC NULLS LAST, product_id ASC NULLS LAST, seller_id ASC NULLS LAST, shipping_limit_date ASC NULLS LAST, price ASC NULLS LAST, freight_value ASC NULLS LAST LIMIT 5)
UNION ALL
SELECT 'payments' AS dataset, CAST(row_number() OVER (ORDER BY order_id ASC NULLS LAST, payment_sequential ASC NULLS LAST, payment_type ASC NULLS LAST, payment_installments ASC NULLS LAST, payment_value ASC NULLS LAST) AS INTEGER) AS position,
       to_json({'order_id': order_id, 'payment_sequential': payment_sequential, 'payment_type': payment_type, 'payment_installments': payment_installments, 'payment_value': payment_value}) AS row_json
FROM (SELECT DISTINCT * FROM order_payments ORDER BY order_id ASC NULLS LAST, payment_sequential ASC NULLS LAST, payment_type ASC NULLS LAST, payment_installments ASC NULLS LAST, payment_value ASC NULLS LAST LIMIT 5)
UNION ALL
SELECT 'synthetic_customers' AS dataset, CAST(row_number() OVER (ORDER BY customer_id ASC NULLS LAST, name ASC NULLS LAST, email ASC NULLS LAST, city ASC NULLS LAST) AS INTEGER) AS position,
       to_json({'customer_id': customer_id, 'name': name, 'email': email, 'city': city}) AS row_json
FROM (SELECT DISTINCT * FROM synthetic_customers ORDER BY customer_id ASC NULLS LAST, name ASC NULLS LAST, email ASC NULLS LAST, city ASC NULLS LAST LIMIT 5)
)
SELECT dataset, '[' || string_agg(row_json, ',' ORDER BY position) || ']' AS records,
       CAST(count(*) AS INTEGER) AS record_count
FROM s
GROUP BY dataset
