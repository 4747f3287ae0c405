-- Rounded total of every payment value.
SELECT CAST(round(sum(payment_value), 2) AS DOUBLE) AS total_revenue FROM order_payments
