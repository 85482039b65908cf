-- Busiest content-creating centers of the run day, capped.
WITH params AS (
  SELECT max(log_date) AS as_of,
         CAST(date_trunc('month', max(log_date) - INTERVAL 1 MONTH) AS TIMESTAMP) AS window_start
  FROM activity_log
), ids AS (
  SELECT center AS center_id, count(*) AS event_count FROM activity_log
  WHERE log_date = (SELECT as_of FROM params) AND menu IN ('report', 'album', 'notice') AND action = 'create'
    AND center IS NOT NULL
  GROUP BY center ORDER BY event_count DESC, center_id ASC LIMIT 50000
), details AS (
  SELECT c.*, ch.alpha2 AS address__country__alpha2 FROM centers c
  JOIN ids ON ids.center_id = c.id LEFT JOIN chosen ch ON ch.center_id = c.id
)
SELECT center_id, event_count FROM ids
