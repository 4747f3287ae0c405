-- Per known location: responses, accepted, rejected, unreadable, without temperature, last landing.
-- DuckDB over the landed feed responses.
WITH g AS (
  SELECT location_id, count(*) AS responses,
         count(*) FILTER (WHERE status_code = 200) AS accepted,
         count(*) FILTER (WHERE status_code IS DISTINCT FROM 200) AS rejected,
         count(*) FILTER (WHERE status_code = 200 AND NOT coalesce(json_valid(body), false)) AS unreadable,
         count(*) FILTER (WHERE status_code = 200 AND coalesce(json_valid(body), false)
                          AND CASE WHEN coalesce(json_valid(body), false)
                                   THEN try_cast(json_extract(body, '$.current.temperature_2m') AS DOUBLE)
                              END IS NULL) AS no_temperature,
         max(ingested_at) AS last_ingested_at
  FROM feed_responses
  GROUP BY location_id
)
SELECT l.location_id, l.location_name,
       coalesce(g.responses, 0) AS responses, coalesce(g.accepted, 0) AS accepted,
       coalesce(g.rejected, 0) AS rejected, coalesce(g.unreadable, 0) AS unreadable,
       coalesce(g.no_temperature, 0) AS no_temperature, g.last_ingested_at
FROM feed_locations l LEFT JOIN g ON l.location_id = g.location_id
