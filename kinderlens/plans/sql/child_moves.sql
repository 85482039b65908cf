-- Children who left a center, by the kind of their next one.
WITH buckets AS (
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
), stays AS (
  SELECT e.child_id, e.center_id, b.bucket, e.date_approved, e.date_left, e.id
  FROM enrollments e JOIN buckets b USING (center_id)
  WHERE e.child_id IN (SELECT id FROM children) AND date_approved IS NOT NULL AND (date_left IS NULL OR date_left >= date_approved)
), ended AS (
  SELECT child_id, center_id, any_value(bucket) AS from_kind, max(date_left) AS left_time
  FROM stays GROUP BY child_id, center_id HAVING count(*) = count(date_left)
), moved AS (
  SELECT e.child_id, e.center_id, s.bucket,
         row_number() OVER (PARTITION BY e.child_id, e.center_id ORDER BY s.date_approved, s.id) AS place
  FROM ended e JOIN stays s ON s.child_id = e.child_id AND s.center_id <> e.center_id AND (s.date_left IS NULL OR s.date_left > e.left_time)
)
SELECT CAST(date_trunc('month', left_time) AS DATE) AS left_month, from_kind,
       CASE WHEN m.place IS NULL THEN 'gone' ELSE m.bucket END AS to_kind, count(*) AS leaver_count
FROM ended e LEFT JOIN moved m ON m.child_id = e.child_id AND m.center_id = e.center_id AND m.place = 1
GROUP BY ALL
