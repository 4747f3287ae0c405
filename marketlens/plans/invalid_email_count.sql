-- Contact rows with an implausible email.
SELECT count(*) FILTER (WHERE NOT coalesce(regexp_matches(email, '^[^@]+@[^@]+\.[^@]'), false)) AS invalid_emails
FROM synthetic_customers
