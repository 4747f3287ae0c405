-- Rows of the order export.
SELECT count(*) AS total_orders FROM shop_orders
