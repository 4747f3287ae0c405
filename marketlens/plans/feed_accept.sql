-- Responses with HTTP status 200.
-- DuckDB over the landed feed responses.
SELECT * FROM feed_responses WHERE status_code = 200
