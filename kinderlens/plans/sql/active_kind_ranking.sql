-- Domestic center kinds per filed day by their number of active centers, no cap.
WITH chosen AS (
  SELECT center_id, alpha2 FROM (
    SELECT a.center_id, co.alpha2, row_number() OVER (PARTITION BY a.center_id
        ORDER BY co.alpha2 ASC NULLS LAST, a.state ASC NULLS LAST, a.city ASC NULLS LAST) AS rn
    FROM center_addresses a LEFT JOIN countries co ON co.id = a.country_id) WHERE rn = 1
), counts AS (
  SELECT l.log_date, c.kind, count(DISTINCT c.id) AS active_center_count
  FROM activity_log l JOIN centers c ON c.id = l.center JOIN chosen ch ON ch.center_id = c.id
  WHERE l.menu IN ('report', 'album', 'notice') AND l.action = 'create' AND ch.alpha2 = 'KR' AND c.kind IS NOT NULL
  GROUP BY l.log_date, c.kind
)
SELECT log_date, kind, active_center_count,
  CAST(row_number() OVER (PARTITION BY log_date ORDER BY active_center_count DESC, kind) AS INTEGER) AS position
FROM counts
