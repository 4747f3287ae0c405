-- The last number forecast for each location and hour, and the mean measured in it.
WITH r AS (
  SELECT DISTINCT ON (response_id) response_id, location_id,
    CASE WHEN regexp_full_match(body->>'$.current.time', '\d{4}-\d\d-\d\dT\d\d:\d\d') THEN try_cast(body->>'$.current.time' AS TIMESTAMP) END AS made,
    try_cast(body->>'$.current.temperature_2m' AS DOUBLE) AS t,
    CASE WHEN json_type(body, '$.hourly.temperature_2m') = 'ARRAY' THEN CAST(body->'$.hourly.temperature_2m' AS JSON[]) END AS hours
  FROM (SELECT * FROM feed_responses WHERE status_code = 200 AND json_valid(body))),
f AS (
  SELECT response_id, location_id, made, generate_subscripts(hours, 1) AS i, unnest(hours) AS value
  FROM r WHERE made IS NOT NULL),
l AS (
  SELECT location_id, date_trunc('day', made) + to_hours(i - 1) AS hour,
    arg_max(struct_pack(made, value := CAST(value AS DOUBLE)), struct_pack(made, response_id)) AS last
  FROM f WHERE json_type(value) IN ('DOUBLE', 'BIGINT', 'UBIGINT') GROUP BY 1, 2),
m AS (SELECT location_id, date_trunc('hour', made) AS hour, avg(t) AS measured FROM r GROUP BY 1, 2)
SELECT location_id, hour, last.value AS forecast, last.made AS forecast_at, measured
FROM l LEFT JOIN m USING (location_id, hour)
