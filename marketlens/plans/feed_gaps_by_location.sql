-- Per known location: accepted measurements, first and last landing, longest gap between
-- consecutive accepted landings (hours) and days without any between the first and last.
-- DuckDB over the landed feed tables.
WITH a AS (
  SELECT location_id, ingested_at,
         epoch_us(ingested_at) - lag(epoch_us(ingested_at)) OVER (PARTITION BY location_id ORDER BY ingested_at) AS gap
  FROM feed_responses
  WHERE status_code = 200
),
g AS (
  SELECT location_id, count(*) AS accepted, min(ingested_at) AS first_ingested_at,
         max(ingested_at) AS last_ingested_at, max(gap) / 3.6e9 AS longest_gap_hours,
         count(DISTINCT CAST(ingested_at AS DATE)) AS days_with_data,
         min(CAST(ingested_at AS DATE)) AS first_day, max(CAST(ingested_at AS DATE)) AS last_day
  FROM a
  GROUP BY location_id
)
SELECT l.location_id, l.location_name, coalesce(g.accepted, 0) AS accepted,
       g.first_ingested_at, g.last_ingested_at, g.longest_gap_hours,
       CAST(date_diff('day', g.first_day, g.last_day) + 1 - g.days_with_data AS BIGINT) AS days_without_data
FROM feed_locations l LEFT JOIN g ON l.location_id = g.location_id
