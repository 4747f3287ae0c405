-- The four headline figures in one row; ids are compared as exact text.
SELECT (SELECT count(*) FROM shop_orders) AS total_orders,
       (SELECT count(DISTINCT customer_id) FROM shop_customers) AS unique_customers,
       (SELECT CAST(round(sum(payment_value), 2) AS DOUBLE) FROM order_payments) AS total_revenue,
       (SELECT count(DISTINCT seller_id) FROM order_items) AS unique_sellers
