-- The contact list plus one more copy of its first ten rows when it has more than ten.
SELECT * FROM synthetic_customers
UNION ALL
SELECT * FROM (SELECT * FROM synthetic_customers ORDER BY customer_id ASC NULLS LAST, name ASC NULLS LAST, email ASC NULLS LAST, city ASC NULLS LAST LIMIT 10)
WHERE (SELECT count(*) FROM synthetic_customers) > 10
