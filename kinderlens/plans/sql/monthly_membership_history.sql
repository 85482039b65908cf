-- Per month, role and center kind: memberships that began, ended and were open at its end, and their people.
WITH addr AS (
  SELECT a.center_id, co.alpha2, a.state, a.city
  FROM center_addresses a LEFT JOIN countries co ON co.id = a.country_id
), chosen AS (
  SELECT center_id, alpha2 FROM (
    SELECT *, row_number() OVER (PARTITION BY center_id
                                 ORDER BY alpha2 ASC NULLS LAST, state ASC NULLS LAST, city ASC NULLS LAST) AS rn
    FROM addr) WHERE rn = 1
), buckets AS (
  SELECT c.id, CASE WHEN ch.alpha2 = 'KR' THEN c.kind ELSE 'not_kr' END AS kind
  FROM centers c LEFT JOIN chosen ch ON ch.center_id = c.id
), links AS (
  SELECT 'teacher' AS role, teacher_id AS person, center_id, date_approved, date_left FROM employments
  WHERE teacher_id IN (SELECT id FROM teachers)
  UNION ALL
  SELECT 'child', child_id, center_id, date_approved, date_left FROM enrollments
  WHERE child_id IN (SELECT id FROM children)
), m AS (
  SELECT role, person, kind, date_trunc('month', date_approved) AS a, date_trunc('month', date_left) AS l
  FROM links JOIN buckets b ON b.id = center_id
  WHERE date_approved IS NOT NULL AND (date_left IS NULL OR date_left >= date_approved) AND kind IS NOT NULL
), months AS (
  SELECT unnest(generate_series(CAST(min(a) AS TIMESTAMP), CAST(greatest(max(a), max(l)) AS TIMESTAMP), INTERVAL 1 MONTH)) AS month FROM m
)
SELECT CAST(month AS DATE) AS month, role, kind,
       count(*) FILTER (a = month) AS joined_count, count(*) FILTER (l = month) AS left_count,
       count(*) FILTER (l IS NULL OR l > month) AS open_count,
       count(DISTINCT person) FILTER (l IS NULL OR l > month) AS person_count
FROM months JOIN m ON a <= month
GROUP BY ALL HAVING joined_count + left_count + open_count > 0
