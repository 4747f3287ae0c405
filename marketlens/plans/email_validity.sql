-- Each contact row with whether its email is plausible.
SELECT customer_id, email, coalesce(regexp_matches(email, '^[^@]+@[^@]+\.[^@]'), false) AS valid
FROM synthetic_customers
