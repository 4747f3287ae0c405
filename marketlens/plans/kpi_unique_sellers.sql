-- Distinct seller ids among order items, as exact text.
SELECT count(DISTINCT seller_id) AS unique_sellers FROM order_items
