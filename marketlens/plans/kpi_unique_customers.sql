-- Distinct customer ids, as exact text.
SELECT count(DISTINCT customer_id) AS unique_customers FROM shop_customers
