-- Each center's bucket: kind when its chosen country is KR, else not_kr.
WITH addr AS (
  SELECT a.center_id, co.alpha2, a.state, a.city
  FROM center_addresses a LEFT JOIN countries co ON co.id = a.country_id
), chosen AS (
  SELECT center_id, alpha2 FROM (
    SELECT *, row_number() OVER (PARTITION BY center_id
                                 ORDER BY alpha2 ASC NULLS LAST, state ASC NULLS LAST, city ASC NULLS LAST) AS rn
    FROM addr) WHERE rn = 1
)
SELECT c.id AS center_id, CASE WHEN ch.alpha2 = 'KR' THEN c.kind ELSE 'not_kr' END AS bucket
FROM centers c LEFT JOIN chosen ch ON ch.center_id = c.id
