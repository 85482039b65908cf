-- active_center for every filed day (cap per day), not_kr on every day.
WITH addr AS (
  SELECT a.center_id, co.alpha2, a.state, a.city
  FROM center_addresses a LEFT JOIN countries co ON co.id = a.country_id
), chosen AS (
  SELECT center_id, alpha2 FROM (
    SELECT *, row_number() OVER (PARTITION BY center_id
                                 ORDER BY alpha2 ASC NULLS LAST, state ASC NULLS LAST, city ASC NULLS LAST) AS rn
    FROM addr) WHERE rn = 1
), counts AS (
  SELECT log_date, center, count(*) AS n FROM activity_log
  WHERE menu IN ('report', 'album', 'notice') AND action = 'create' AND center IS NOT NULL
  GROUP BY log_date, center
), capped AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY log_date ORDER BY n DESC, center ASC) AS rn FROM counts)
  WHERE rn <= 50000
), b AS (
  SELECT capped.log_date, CASE WHEN ch.alpha2 = 'KR' THEN c.kind ELSE 'not_kr' END AS kind
  FROM capped JOIN centers c ON c.id = capped.center LEFT JOIN chosen ch ON ch.center_id = c.id
)
SELECT log_date, kind, sum(n)::BIGINT AS active_center_count FROM (
  SELECT log_date, kind, 1 AS n FROM b WHERE kind IS NOT NULL
  UNION ALL SELECT DISTINCT log_date, 'not_kr', 0 FROM activity_log)
GROUP BY log_date, kind
