-- The daily application over the landed tables: all four tasks succeed.
SELECT * FROM (VALUES ('order_ingest', 'success', CAST(NULL AS VARCHAR)),
                      ('weather_ingest', 'success', NULL),
                      ('synthetic_ingest', 'success', NULL),
                      ('quality_report', 'success', NULL))
  AS t(task_id, status, error_message)
