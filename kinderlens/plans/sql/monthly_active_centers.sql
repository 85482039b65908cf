-- Known centers active in the latest filed calendar month, per bucket, not_kr always.
WITH addr AS (
  SELECT a.center_id, co.alpha2, a.state, a.city
  FROM center_addresses a LEFT JOIN countries co ON co.id = a.country_id
), chosen AS (
  SELECT center_id, alpha2 FROM (
    SELECT *, row_number() OVER (PARTITION BY center_id
                                 ORDER BY alpha2 ASC NULLS LAST, state ASC NULLS LAST, city ASC NULLS LAST) AS rn
    FROM addr) WHERE rn = 1
), params AS (
  SELECT CAST(date_trunc('month', max(log_date)) AS DATE) AS month_start,
         CAST(date_trunc('month', max(log_date)) + INTERVAL 1 MONTH AS DATE) AS month_end
  FROM activity_log
), act AS (
  SELECT DISTINCT center FROM activity_log
  WHERE log_date >= (SELECT month_start FROM params) AND log_date < (SELECT month_end FROM params)
    AND menu IN ('report', 'album', 'notice') AND action = 'create' AND center IS NOT NULL
), b AS (
  SELECT CASE WHEN ch.alpha2 = 'KR' THEN c.kind ELSE 'not_kr' END AS kind
  FROM act JOIN centers c ON c.id = act.center LEFT JOIN chosen ch ON ch.center_id = c.id
)
SELECT kind, sum(n)::BIGINT AS active_center_count FROM (
  SELECT kind, 1 AS n FROM b WHERE kind IS NOT NULL UNION ALL SELECT 'not_kr', 0)
GROUP BY kind
