WITH r AS (
  SELECT DISTINCT ON (response_id) location_id,
    CASE WHEN regexp_full_match(body->>'$.current.time', '\d{4}-\d\d-\d\dT\d\d:\d\d') THEN try_cast(body->>'$.current.time' AS TIMESTAMP) END::DATE AS day,
    try_cast(body->>'$.current.temperature_2m' AS DOUBLE) AS t, try_cast(body->>'$.current.wind_speed_10m' AS DOUBLE) AS w
  FROM (SELECT * FROM feed_responses WHERE status_code = 200 AND json_valid(body)))
SELECT location_id, day, count(*) AS readings, avg(t) AS mean_temperature, min(t) AS min_temperature,
  max(t) AS max_temperature, max(w) AS max_wind_speed
FROM r WHERE day IS NOT NULL GROUP BY ALL
