-- Orders whose status is exactly 'delivered', columns as landed.
SELECT *
FROM shop_orders
WHERE order_status = 'delivered'
