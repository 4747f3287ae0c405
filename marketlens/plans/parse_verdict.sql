-- Each reply read into status, score and issues.
-- DuckDB over the landed model replies.
WITH r AS (
  SELECT reply_id, dataset, received_at,
         CASE WHEN contains(reply, '```json')
              THEN regexp_replace(split_part(split_part(reply, '```json', 2), '```', 1), '^\s+|\s+$', '', 'g')
              ELSE reply END AS cand
  FROM judge_replies
),
v AS (
  SELECT *, CASE WHEN coalesce(json_valid(cand), false) THEN json_type(cand) = 'OBJECT' ELSE false END AS is_obj
  FROM r
),
verdicts AS (
  SELECT reply_id, dataset, received_at,
         CASE WHEN is_obj THEN 'OK' ELSE 'ERROR' END AS status,
         CASE WHEN is_obj AND json_type(json_extract(cand, '$.quality_score_1_to_10')) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(json_extract(cand, '$.quality_score_1_to_10') AS DOUBLE) END AS score,
         CASE WHEN is_obj THEN try_cast(json_extract(cand, '$.issues_found') AS VARCHAR[]) END AS issues
  FROM v
)
SELECT reply_id, dataset, status, score, issues FROM verdicts
