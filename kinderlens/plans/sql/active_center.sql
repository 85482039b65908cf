-- Active centers per domestic kind, plus not_kr always.
WITH params AS (
  SELECT max(log_date) AS as_of,
         CAST(date_trunc('month', max(log_date) - INTERVAL 1 MONTH) AS TIMESTAMP) AS window_start
  FROM activity_log
), addr AS (
  SELECT a.center_id, co.alpha2, a.state, a.city
  FROM center_addresses a LEFT JOIN countries co ON co.id = a.country_id
), chosen AS (
  SELECT center_id, alpha2 FROM (
    SELECT *, row_number() OVER (PARTITION BY center_id
                                 ORDER BY alpha2 ASC NULLS LAST, state ASC NULLS LAST, city ASC NULLS LAST) AS rn
    FROM addr) WHERE rn = 1
), ids AS (
  SELECT center AS center_id, count(*) AS event_count FROM activity_log
  WHERE log_date = (SELECT as_of FROM params) AND menu IN ('report', 'album', 'notice') AND action = 'create'
    AND center IS NOT NULL
  GROUP BY center ORDER BY event_count DESC, center_id ASC LIMIT 50000
), details AS (
  SELECT c.*, ch.alpha2 AS address__country__alpha2 FROM centers c
  JOIN ids ON ids.center_id = c.id LEFT JOIN chosen ch ON ch.center_id = c.id
), b AS (
  SELECT CASE WHEN address__country__alpha2 = 'KR' THEN kind ELSE 'not_kr' END AS kind FROM details
)
SELECT kind, sum(n)::BIGINT AS active_center_count FROM (
  SELECT kind, 1 AS n FROM b WHERE kind IS NOT NULL
  UNION ALL SELECT 'not_kr', 0)
GROUP BY kind
