-- Active users per account type and bucket of the affiliated center.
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
), uc AS (
  SELECT c.id AS center_id, c.name, c.kind, c.type_name AS type__name, c.status, ch.alpha2 AS address__country__alpha2
  FROM centers c LEFT JOIN chosen ch ON ch.center_id = c.id
), links AS (
  SELECT user_id, center_id, 0 AS role, id AS admin_id, NULL::BIGINT AS employment_id,
         NULL::BIGINT AS child_id, NULL::BIGINT AS enrollment_id
  FROM center_admins WHERE center_id IS NOT NULL
  UNION ALL
  SELECT te.user_id, e.center_id, 1, NULL, e.id, NULL, NULL
  FROM employments e JOIN teachers te ON te.id = e.teacher_id WHERE e.center_id IS NOT NULL
  UNION ALL
  SELECT p.user_id, en.center_id, 2, NULL, NULL, ch.id, en.id
  FROM enrollments en JOIN children ch ON ch.id = en.child_id JOIN parents p ON p.id = ch.parent_id
  WHERE en.center_id IS NOT NULL
), aff AS (
  SELECT user_id, center_id, name, kind, type__name, status, address__country__alpha2 FROM (
    SELECT l.user_id, uc.*, row_number() OVER (
             PARTITION BY l.user_id ORDER BY l.role, l.admin_id ASC NULLS LAST, l.employment_id DESC NULLS LAST,
                                             l.child_id ASC NULLS LAST, l.enrollment_id ASC NULLS LAST) AS rn
    FROM links l JOIN uc ON uc.center_id = l.center_id) WHERE rn = 1
), ids AS (
  SELECT center AS center_id, count(*) AS event_count FROM activity_log
  WHERE log_date = (SELECT as_of FROM params) AND menu IN ('report', 'album', 'notice') AND action = 'create'
    AND center IS NOT NULL
  GROUP BY center ORDER BY event_count DESC, center_id ASC LIMIT 50000
), details AS (
  SELECT c.*, ch.alpha2 AS address__country__alpha2 FROM centers c
  JOIN ids ON ids.center_id = c.id LEFT JOIN chosen ch ON ch.center_id = c.id
), recent AS (
  SELECT u.id AS user_id, u.type, u.last_login FROM accounts u JOIN countries co ON co.id = u.country_id
  WHERE u.last_login >= (SELECT window_start FROM params)
), admin_ids AS (
  SELECT user_id FROM center_admins WHERE center_id IN (SELECT id FROM details)
), teacher_ids AS (
  SELECT user_id FROM teachers WHERE id IN (SELECT teacher_id FROM employments WHERE date_approved IS NOT NULL)
), parent_ids AS (
  SELECT user_id FROM parents WHERE id IN (
    SELECT parent_id FROM children WHERE id IN (SELECT child_id FROM enrollments WHERE date_approved IS NOT NULL))
), active AS (
  SELECT user_id, type FROM recent
  WHERE user_id IN (SELECT user_id FROM admin_ids UNION ALL SELECT user_id FROM teacher_ids
                    UNION ALL SELECT user_id FROM parent_ids)
), b AS (
  SELECT a.type, CASE WHEN aff.address__country__alpha2 = 'KR' THEN aff.kind ELSE 'not_kr' END AS kind
  FROM active a LEFT JOIN aff ON aff.user_id = a.user_id WHERE a.type IS NOT NULL
)
SELECT type, kind, count(*) AS active_user_count FROM b WHERE kind IS NOT NULL GROUP BY type, kind
