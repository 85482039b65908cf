-- Centers per creation month and bucket.
WITH addr AS (
  SELECT a.center_id, co.alpha2, a.state, a.city
  FROM center_addresses a LEFT JOIN countries co ON co.id = a.country_id
), chosen AS (
  SELECT center_id, alpha2 FROM (
    SELECT *, row_number() OVER (PARTITION BY center_id
                                 ORDER BY alpha2 ASC NULLS LAST, state ASC NULLS LAST, city ASC NULLS LAST) AS rn
    FROM addr) WHERE rn = 1
), b AS (
  SELECT CAST(date_trunc('month', c.created) AS DATE) AS created_month,
         CASE WHEN ch.alpha2 = 'KR' THEN c.kind ELSE 'not_kr' END AS kind
  FROM centers c LEFT JOIN chosen ch ON ch.center_id = c.id
)
SELECT created_month, kind, count(*) AS center_count FROM b WHERE kind IS NOT NULL GROUP BY created_month, kind
