-- The ten most recently ingested feed rows.
-- DuckDB over the landed feed responses.
SELECT CAST(row_number() OVER (ORDER BY ingested_at DESC, response_id DESC) AS INTEGER) AS rank, *
FROM (
SELECT response_id, location_id,
       CASE WHEN json_valid(body) THEN try_cast(json_extract(body, '$.latitude') AS DOUBLE) END AS latitude,
       CASE WHEN json_valid(body) THEN try_cast(json_extract(body, '$.longitude') AS DOUBLE) END AS longitude,
       CASE WHEN json_valid(body) THEN try_cast(json_extract(body, '$.current.temperature_2m') AS DOUBLE) END AS temperature_2m,
       CASE WHEN json_valid(body) THEN try_cast(json_extract(body, '$.current.wind_speed_10m') AS DOUBLE) END AS wind_speed_10m,
       ingested_at, body AS raw_json
FROM feed_responses
WHERE status_code = 200
)
ORDER BY rank
LIMIT 10
